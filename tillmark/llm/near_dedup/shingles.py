"""Word shingling and the Jaccard similarity threshold for near duplicates."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tillmark.llm.words import Words, counts_to_offsets, concat_ranges, ngram_hashes


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate criterion: shingle sets must have a Jaccard similarity of at least `percent`.

    A shingle is an n-gram of `words` words, with ASCII letters lowercased. A shorter text yields
    a single shingle, and a text with no words yields none.
    """

    words: int = 5
    percent: int = 80

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the exact, unhashed shingle set of `text`."""
        words = text.lower().split()
        return set(
            zip(*(words[shift:] for shift in range(min(self.words, len(words)))))
        )

    def links(self, left: bytes, right: bytes) -> bool:
        """Return whether the exact Jaccard similarity of two texts meets the threshold."""
        left_set = self.shingles(left)
        right_set = self.shingles(right)
        overlap = len(left_set & right_set)
        return overlap > 0 and 100 * overlap >= self.percent * (
            len(left_set) + len(right_set) - overlap
        )

    def hashed_sets(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes as a flat array and offsets."""
        words = Words(texts)
        # Zero-pad short texts to the length of one shingle.
        padded_offsets = counts_to_offsets(np.maximum(words.counts, self.words))
        padded = np.zeros(padded_offsets[-1], np.uint64)
        padded[concat_ranges(padded_offsets[:-1], words.counts)] = words.hashes()
        shingle_counts = np.where(
            words.counts > 0, np.diff(padded_offsets) - self.words + 1, 0
        )
        hashes = ngram_hashes(padded, self.words)[
            concat_ranges(padded_offsets[:-1], shingle_counts)
        ]
        offsets = counts_to_offsets(shingle_counts)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_first_occurrence = np.ones(len(hashes), bool)
        is_first_occurrence[1:] = hashes[1:] != hashes[:-1]
        is_first_occurrence[offsets[:-1][shingle_counts > 0]] = True
        return (
            hashes[is_first_occurrence],
            counts_to_offsets(is_first_occurrence)[offsets],
        )
