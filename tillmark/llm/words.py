"""Splitting and hashing the words of many texts at once, on their UTF-8 bytes, inside a task."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

# Texts are taken about a megabyte at a time, which bounds memory and keeps arrays in the cache.
_SLICE_BYTES = 1 << 20
_BYTES_PER_ROW = 256
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def batch_slices_by_size(lengths: Sequence[int] | np.ndarray) -> list[slice]:
    """Cut texts with these lengths in bytes into runs that are short enough to work on at once."""
    before = counts_to_offsets(np.asarray(lengths, np.int64) + _BYTES_PER_ROW)[:-1]
    firsts = np.flatnonzero(np.diff(before // _SLICE_BYTES, prepend=-1))
    return [slice(*ends) for ends in pairwise([*firsts.tolist(), len(lengths)])]


def iter_text_batches(texts: pa.Array) -> Iterator[tuple[slice, list[bytes]]]:
    """The `short_runs` of a binary column without nulls, each with its whole texts."""
    for rows in batch_slices_by_size(pc.binary_length(texts).to_numpy()):
        yield rows, texts[rows].to_pylist()


def binary_array(bounds: Sequence[int], data: Sequence[int]) -> pa.Array:
    """The stretches of a buffer of bytes between those in a buffer of 64-bit `bounds`, uncopied."""
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def counts_to_offsets(counts: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where runs of the given lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """The ranges of `counts` numbers from each of `starts`, laid end to end."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a one-to-one mixing of unsigned 64-bit numbers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def non_whitespace_mask(data: np.ndarray) -> np.ndarray:
    """Marks every byte but the space and the controls from tab to carriage return."""
    return (data != 32) & ((data < 9) | (data > 13))


class Words:
    """The words of some texts: the longest runs of the bytes that `in_word` marks.

    `data` holds the texts, each followed by a space, and text i begins at `text_starts[i]`. Word j
    is `data[starts[j]:ends[j]]`, and text i has the `counts[i]` words from `bounds[i]` on.
    """

    def __init__(
        self,
        texts: Sequence[bytes],
        in_word: Callable[[np.ndarray], np.ndarray] = non_whitespace_mask,
    ):
        self._joined = b" ".join(texts) + b" " * 8
        self.data = np.frombuffer(self._joined, np.uint8)
        self._inside = in_word(self.data)
        edges = np.flatnonzero(np.diff(self._inside, prepend=False))
        self.starts = edges[0::2].copy()
        self.ends = edges[1::2].copy()
        self.text_starts = counts_to_offsets([len(text) + 1 for text in texts])
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self, keep_case: bool = False) -> np.ndarray:
        """A 64-bit hash of each whole word, by default with A to Z in lower case."""
        joined = self._joined if keep_case else self._joined.lower()
        eight_bytes_at = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))
        lengths = self.ends - self.starts
        sums = eight_bytes_at[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        long = np.flatnonzero(lengths > 8)
        further = (lengths[long] - 1) // 8
        skipped = 8 * concat_ranges(1, further)
        word = np.repeat(long, further)
        blocks = eight_bytes_at[self.starts[word] + skipped]
        blocks &= _LOW_BYTE_MASKS[np.minimum(lengths[word] - skipped, 8)]
        np.add.at(
            sums,
            word,
            splitmix64_mix(blocks + skipped.astype(np.uint64) * GOLDEN_RATIO_64),
        )
        return splitmix64_mix(sums + lengths.astype(np.uint64) * GOLDEN_RATIO_64)

    def to_arrow(self) -> pa.Array:
        """The words themselves."""
        return binary_array(
            counts_to_offsets(self.ends - self.starts), self.data[self._inside]
        )


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of `width` consecutive `hashes`."""
    count = max(len(hashes) - width + 1, 0)
    combined = hashes[:count]
    for shift in range(1, width):
        combined = combined * GOLDEN_RATIO_64 + hashes[shift : shift + count]
    return splitmix64_mix(combined)
