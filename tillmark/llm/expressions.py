"""Column expressions shared by the corpus operators. All of them run in the JVM."""

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    element_at,
    flatten,
    from_json,
    greatest,
    lit,
    regexp_extract_all,
    sequence,
    size,
    substring,
    transform,
)

_SCAN_BLOCK_SIZE = 64
_PAGE_CHARS = 1024


def text_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(column), lit("")).cast("binary").alias(column)


def nested_literal(value: Any, data_type: str) -> Column:
    """Build a single literal from nested lists and dictionaries of any size."""
    return from_json(lit(json.dumps(value)), data_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once; in lambdas, Spark re-evaluates it per use."""
    return transform(array(value), lambda bound: body(bound))[0]


def exclusive_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the exclusive prefix scan of an integer array using `combine`, starting from 0.

    Appending to an array copies it, so long arrays are scanned in blocks.
    """

    def fold(values: Column) -> Column:
        return aggregate(values, lit(0), lambda acc, x: combine(acc, x))

    def scan(values: Column, initial: Column) -> Column:
        return aggregate(
            values,
            array(initial),
            lambda acc, x: array_append(acc, combine(element_at(acc, -1), x)),
            lambda acc: F.slice(acc, 1, size(acc) - 1),
        )

    def split_into_blocks(values: Column) -> Column:
        starts = sequence(lit(1), greatest(size(values), lit(1)), lit(_SCAN_BLOCK_SIZE))
        return transform(starts, lambda start: F.slice(values, start, _SCAN_BLOCK_SIZE))

    def scan_blocks(blocks: Column) -> Column:
        return let(
            scan(transform(blocks, fold), lit(0)),
            lambda prefixes: transform(
                blocks, lambda block, index: scan(block, prefixes[index])
            ),
        )

    return flatten(let(let(numbers, split_into_blocks), scan_blocks))


def extract_spans(text: Column, spans: Column) -> Column:
    """Extract substrings of `text` for an array of zero-based (`start`, `end`) code point spans.

    Seeking to a code point requires a linear scan, so the text is first split into fixed-size pages.
    """

    def extract_span(pages: Column, span: Column) -> Column:
        length = greatest(span["end"] - span["start"], lit(0))
        first_page = (span["start"] / _PAGE_CHARS).cast("int")
        num_pages = (length / _PAGE_CHARS).cast("int")
        page_text = array_join(F.slice(pages, first_page + 1, num_pages + 2), "")
        return substring(page_text, span["start"] % _PAGE_CHARS + 1, length)

    return let(
        regexp_extract_all(text, lit(f"(?s).{{1,{_PAGE_CHARS}}}+"), 0),
        lambda pages: transform(spans, lambda span: extract_span(pages, span)),
    )
