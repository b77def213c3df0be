"""Turning texts into token ids inside a task, and finding where their sentences end."""

import re
from array import array
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillmark.llm.words import (
    Words,
    binary_array,
    non_whitespace_mask,
    counts_to_offsets,
    concat_ranges,
    batch_slices_by_size,
)

_REMEMBERED_WORDS = 1_000_000
_MAX_CACHE_BYTES = 16 << 20
_SLOT_BITS = 22
_WORDS_PER_CALL = 32
# What may stand between the words of one call, cheapest first: white space is slow to normalise.
_SEPARATORS = ("½", " ~ ")
_WORD_END = -1
_SENTENCE_END = re.compile(r"[.!?](?=\s)|\S(?=[\r\n])")
_PROBE_TEXT = " It's  12\tnaïve,\r\n\n(words) .\v.\f3 4 The end. "
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


class Tokens(NamedTuple):
    """The ids of some texts end to end, how many each text has, and where in them sentences end."""

    ids: np.ndarray
    counts: np.ndarray
    sentence_ends: np.ndarray


def load_encoder(definition: str) -> Callable[[Sequence[bytes]], Tokens]:
    """A function that encodes whole UTF-8 texts with the tokenizer of a JSON `definition`.

    It adds no special tokens and truncates nothing. A tokenizer that splits at white space and
    drops it gives a word the same ids wherever it stands. Such a one is asked only about words not
    met before, which is many times faster.
    """
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode = partial(tokenizer.encode, add_special_tokens=False)
    words = _PROBE_TEXT.split()
    if encode(_PROBE_TEXT).ids == encode(words, is_pretokenized=True).ids:
        for separator in _SEPARATORS:
            parts = [part for word in words for part in (word, separator)]
            stays_apart = (
                encode("".join(parts)).ids == encode(parts, is_pretokenized=True).ids
            )
            if stays_apart and len(encode(separator)) == 1:
                return _CachingWordEncoder(tokenizer, separator)
    return lambda texts: _joined([_encode_text(tokenizer, text) for text in texts])


def _joined(parts: Sequence[Tokens]) -> Tokens:
    ids, counts, ends = zip(*parts)
    shifted = [
        own + start
        for own, start in zip(ends, counts_to_offsets([len(each) for each in ids]))
    ]
    return Tokens(*map(np.concatenate, (ids, counts, shifted)))


def _encode_text(tokenizer: Tokenizer, raw: bytes) -> Tokens:
    text = raw.decode(errors="replace")
    encoded = tokenizer.encode(text, add_special_tokens=False)
    stops = [found.end() for found in _SENTENCE_END.finditer(text)]
    ends = np.searchsorted([start for start, _ in encoded.offsets], stops)
    return Tokens(np.array(encoded.ids, np.uint32), np.array([len(encoded)]), ends)


def _normalize_texts(texts: Sequence[bytes]) -> list[bytes]:
    """The `texts` with 'Word.' as 'word .' and 'word,' as 'word ,', so that fewer words are new.

    Only what stands beside a letter from A to Z changes, which leaves accents and symbols alone.
    """
    data = np.frombuffer(bytearray(b" ").join([b"", *texts, b""]), np.uint8)
    capitals = np.flatnonzero((data >= ord("A")) & (data <= ord("Z")))
    initials = capitals[
        ~non_whitespace_mask(data[capitals - 1]) & _IS_LETTER[data[capitals + 1]]
    ]
    data[initials] += ord("a") - ord("A")
    marks = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    finals = marks[_IS_LETTER[data[marks - 1]] & ~non_whitespace_mask(data[marks + 1])]
    spaced = np.insert(data, finals, ord(" ")).tobytes()
    bounds = counts_to_offsets([len(text) + 1 for text in texts])
    bounds += np.searchsorted(finals, bounds)
    return [spaced[first:last] for first, last in pairwise(bounds.tolist())]


def _is_normalization_invariant(tokenizer: Tokenizer) -> bool:
    """Whether it lowers capitals and splits off marks itself, and no added token needs them."""
    added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    if any(re.search(r"^\w|[\s.,]", content) for content in added):
        return False
    texts = [_PROBE_TEXT, _normalize_texts([_PROBE_TEXT.encode()])[0].decode()]
    before, after = (tokenizer.encode(text, add_special_tokens=False) for text in texts)
    return (before.ids, before.word_ids) == (after.ids, after.word_ids)


class _CachingWordEncoder:
    """Encodes word by word, and remembers the ids of a bounded number of words.

    Entry i has the stretch of `_spellings` and that of `_ids` between their bounds i and i + 1. A
    word's hash picks a slot that names an entry, which counts only if its bytes are the word's.
    Entry 0 is the empty word and so matches none.
    """

    def __init__(self, tokenizer: Tokenizer, separator: str):
        self._tokenizer = tokenizer
        self._separator = separator.encode()
        [self._separator_id] = self._encode(self._separator)
        self._simplified = (
            _normalize_texts if _is_normalization_invariant(tokenizer) else list
        )
        self._slots = np.zeros(1 << _SLOT_BITS, np.int32)
        self._spellings = bytearray()
        self._spelling_bounds = array("q", [0, 0])
        self._ids = array("I")
        self._id_bounds = array("q", [0, 0])

    def __call__(self, texts: Sequence[bytes]) -> Tokens:
        runs = batch_slices_by_size([len(text) for text in texts])
        return _joined(
            [self._encode_words(Words(self._simplified(texts[run]))) for run in runs]
        )

    def _encode_words(self, words: Words) -> Tokens:
        if (
            len(self._id_bounds) > _REMEMBERED_WORDS
            or len(self._spellings) > _MAX_CACHE_BYTES
        ):
            self._forget_from(len(self._id_bounds) * 3 // 4)
        entries = self._entries(words)
        bounds = np.frombuffer(self._id_bounds, np.int64)
        counts = bounds[entries + 1] - bounds[entries]
        ids = np.frombuffer(self._ids, np.uint32)[
            concat_ranges(bounds[entries], counts)
        ]
        positions = counts_to_offsets(counts)
        stop = np.isin(words.data[words.ends - 1], list(b".!?"))
        line_end = np.isin(words.data[words.ends], list(b"\r\n"))
        return Tokens(
            ids, np.diff(positions[words.bounds]), positions[1:][stop | line_end]
        )

    def _entries(self, words: Words) -> np.ndarray:
        """The entry of each word, made now if it has none."""
        spelled = words.to_arrow()
        slots = words.hashes(keep_case=True) >> np.uint64(64 - _SLOT_BITS)
        entries = self._slots[slots]
        remembered = binary_array(self._spelling_bounds, self._spellings).take(entries)
        missed = np.flatnonzero(pc.not_equal(remembered, spelled))
        new = spelled.take(missed).dictionary_encode()
        entries[missed] = len(self._id_bounds) - 1 + new.indices.to_numpy()
        self._slots[slots[missed]] = entries[missed]
        if len(missed):
            self._learn(new.dictionary.to_numpy(zero_copy_only=False).tolist())
        return entries

    def _learn(self, words: list[bytes]) -> None:
        firsts = range(0, len(words), _WORDS_PER_CALL)
        ids = np.concatenate(
            [self._encode_each(words[at : at + _WORDS_PER_CALL]) for at in firsts]
        )
        id_ends = (
            len(self._ids) + np.flatnonzero(ids == _WORD_END) - np.arange(len(words))
        )
        spelling_ends = len(self._spellings) + np.cumsum(
            list(map(len, words)), dtype=np.int64
        )
        self._id_bounds.frombytes(id_ends.tobytes())
        self._ids.frombytes(ids[ids != _WORD_END].astype(np.uint32).tobytes())
        self._spelling_bounds.frombytes(spelling_ends.tobytes())
        self._spellings += b"".join(words)

    def _encode_each(self, words: list[bytes]) -> np.ndarray:
        """The ids of each word, followed by `_WORD_END`.

        One call serves all the words, unless one of them has the separator's id itself.
        """
        ids = np.array(self._encode(self._separator.join([*words, b""])))
        ends = ids == self._separator_id
        if np.count_nonzero(ends) == len(words):
            return np.where(ends, _WORD_END, ids)
        return np.array(
            [token for word in words for token in (*self._encode(word), _WORD_END)]
        )

    def _encode(self, raw: bytes) -> list[int]:
        texts = [raw.decode(errors="replace")]
        return self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)[0].ids

    def _forget_from(self, entry: int) -> None:
        """Frequent words turn up early, so the late entries are the ones to forget."""
        self._slots[self._slots >= entry] = 0
        del self._spelling_bounds[entry + 1 :], self._id_bounds[entry + 1 :]
        del (
            self._spellings[self._spelling_bounds[-1] :],
            self._ids[self._id_bounds[-1] :],
        )
