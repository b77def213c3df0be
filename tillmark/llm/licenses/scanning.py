"""Licence detection using winnowed fingerprints to find candidates and alignment to score them.

Templates are winnowed (Schleimer et al. 2003) into an inverted index small enough to ship to every
task. Each word n-gram of a document is looked up in the index, so a candidate is found wherever the
document contains five consecutive words of a template, or all of a shorter one. Each hit identifies
a template and a diagonal, and a banded alignment is run around that diagonal.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillmark.llm.expressions import text_bytes
from tillmark.llm.licenses.alignment import align
from tillmark.llm.licenses.templates import LicenseTemplate
from tillmark.llm.words import Words, counts_to_offsets, ngram_hashes, iter_text_batches

_MATCHES_SCHEMA = (
    "doc_id long, license string, category string, coverage double, start long, end long, "
    "spans array<struct<start:long,end:long>>"
)
_NGRAM_SIZE = 3
_WINNOW_WINDOW_SIZE = 3
_MIN_BAND_WIDTH = 4
_PREFILTER_MASK = np.uint64((1 << 20) - 1)

_IS_WORD_BYTE = np.array([byte >= 128 or chr(byte).isalnum() for byte in range(256)])
# UTF-8 lead bytes of non-ASCII quotes, dashes and symbols, mapped to the encoded length in bytes.
_PUNCTUATION_BYTES = {0xC2: 2, 0xE2: 3}


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate],
    min_coverage: float = 0.6,
) -> DataFrame:
    """Match `templates` against the full text of each document, without a shuffle.

    Returns one row per match: `doc_id`, `license`, `category`, `coverage` (the fraction of template
    words matched in order, at least `min_coverage`), `start` and `end` as code point offsets, and
    the contiguous `spans` of matched words. Punctuation, whitespace and ASCII case are ignored.
    When matches overlap, the best alignment is kept, with ties going to the earlier template.

    Documents with no match, including those with null or empty text, produce no rows. Null and
    duplicate ids are passed through, other columns are ignored, and empty input gives empty output.
    """
    index = TemplateIndex(templates, min_coverage)
    schema = to_arrow_schema(StructType.fromDDL(_MATCHES_SCHEMA))

    def scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, texts in iter_text_batches(batch["text"]):
                doc_ids = batch["doc_id"][row_slice].to_pylist()
                matches = [
                    {"doc_id": doc_ids[text_idx], **match}
                    for text_idx, match in index.matches(texts)
                ]
                yield pa.RecordBatch.from_pylist(matches, schema)

    return documents.select(col("doc_id").cast("long"), text_bytes()).mapInArrow(
        scan_batches, _MATCHES_SCHEMA
    )


def winnow(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the distinct positions of the rightmost minimum hash in each sliding window."""
    windows = sliding_window_view(hashes, min(window_size, len(hashes)))
    window_ends = np.arange(len(windows)) + windows.shape[1] - 1
    return np.unique(window_ends - windows[:, ::-1].argmin(axis=1))


def _word_byte_mask(data: np.ndarray) -> np.ndarray:
    mask = _IS_WORD_BYTE[data]
    for lead_byte, length in _PUNCTUATION_BYTES.items():
        mask[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = False
    return mask


class _Alignment(NamedTuple):
    score: int
    coverage: float
    template: int
    places: np.ndarray


class TemplateIndex:
    """Inverted index from winnowed fingerprints to their (template, position) postings."""

    def __init__(self, templates: Sequence[LicenseTemplate], min_coverage: float):
        self._templates = list(templates)
        self._min_coverage = min_coverage
        self._words, self._required = [], []
        self._postings: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for template_idx, template in enumerate(templates):
            words = Words(re.split(rb"[{}]", template.text.encode()), _word_byte_mask)
            self._words.append(words.hashes())
            self._required.append(np.flatnonzero(words.owners() % 2))
            if not len(ngrams := ngram_hashes(self._words[-1], _NGRAM_SIZE)):
                raise ValueError(
                    f"a template of {template.license} has under {_NGRAM_SIZE} words"
                )
            for position in winnow(ngrams, _WINNOW_WINDOW_SIZE).tolist():
                self._postings[int(ngrams[position])].append((template_idx, position))
        self._fingerprints = np.array(list(self._postings), np.uint64)

    def matches(self, texts: Sequence[bytes]) -> Iterator[tuple[int, dict]]:
        """Yield (text index, match) for each match in the UTF-8 encoded `texts`."""
        words = Words(texts, _word_byte_mask)
        word_hashes = words.hashes()
        ngrams = ngram_hashes(word_hashes, _NGRAM_SIZE)
        prefilter = np.zeros(int(_PREFILTER_MASK) + 1, bool)
        prefilter[self._fingerprints & _PREFILTER_MASK] = True
        candidates = np.flatnonzero(prefilter[ngrams & _PREFILTER_MASK])
        hits = candidates[np.isin(ngrams[candidates], self._fingerprints)]
        text_indices = np.searchsorted(words.bounds, hits, "right") - 1

        for text_idx, text_hits in groupby(
            zip(text_indices.tolist(), hits.tolist()), lambda hit: hit[0]
        ):
            word_start, word_end = words.bounds[text_idx : text_idx + 2].tolist()
            votes_by_template = defaultdict(Counter)
            for _, hit in text_hits:
                for template_idx, position in self._postings[int(ngrams[hit])]:
                    votes_by_template[template_idx][hit - word_start - position] += 1
            alignments = [
                alignment
                for template_idx, diagonal_votes in votes_by_template.items()
                for alignment in self._alignments(
                    template_idx, diagonal_votes, word_hashes[word_start:word_end]
                )
            ]
            if alignments:
                code_point_offsets = counts_to_offsets(
                    np.frombuffer(texts[text_idx], np.uint8) & 0xC0 != 0x80
                )
                byte_offsets = np.stack(
                    [words.starts[word_start:word_end], words.ends[word_start:word_end]]
                )
                starts, ends = code_point_offsets[
                    byte_offsets - words.text_starts[text_idx]
                ]
                for alignment in _select_non_overlapping(
                    alignments, word_end - word_start
                ):
                    yield text_idx, self._described(alignment, starts, ends)

    def _alignments(
        self, template_idx: int, diagonal_votes: Counter, doc_words: np.ndarray
    ) -> Iterator[_Alignment]:
        """Align around each diagonal by descending hit count, skipping those already covered."""
        template_words = self._words[template_idx]
        covered_diagonals = set()
        band_width = min(
            max(len(template_words) // 4, _MIN_BAND_WIDTH), len(template_words) - 1
        )
        for diagonal, _ in diagonal_votes.most_common():
            if diagonal in covered_diagonals:
                continue
            score, pairs = align(
                template_words, doc_words, diagonal - band_width, diagonal + band_width
            )
            covered_diagonals.update((pairs[:, 1] - pairs[:, 0]).tolist())
            coverage = len(pairs) / len(template_words)
            meets_threshold = score and coverage >= self._min_coverage
            if (
                meets_threshold
                and np.isin(self._required[template_idx], pairs[:, 0]).all()
            ):
                yield _Alignment(score, coverage, template_idx, pairs[:, 1])

    def _described(
        self, alignment: _Alignment, starts: np.ndarray, ends: np.ndarray
    ) -> dict:
        runs = np.split(
            alignment.places, np.flatnonzero(np.diff(alignment.places) > 1) + 1
        )
        spans = [
            {"start": int(starts[run[0]]), "end": int(ends[run[-1]])} for run in runs
        ]
        template = self._templates[alignment.template]
        return {
            "license": template.license,
            "category": template.category,
            "coverage": alignment.coverage,
            "start": spans[0]["start"],
            "end": spans[-1]["end"],
            "spans": spans,
        }


def _select_non_overlapping(
    alignments: list[_Alignment], num_words: int
) -> list[_Alignment]:
    """Greedily select the best non-overlapping alignments and return them in text order."""
    occupied, selected = np.zeros(num_words, bool), []
    for alignment in sorted(
        alignments, key=lambda a: (-a.score, -a.coverage, a.template)
    ):
        span_occupied = occupied[alignment.places[0] : alignment.places[-1] + 1]
        if not span_occupied.any():
            span_occupied[:] = True
            selected.append(alignment)
    return sorted(selected, key=lambda a: a.places[0])
