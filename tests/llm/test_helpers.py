"""Tests for shared helpers: word hashing, array expressions, prefix sums, connected components."""

import random
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.llm.corpus import documents, with_conflicting_columns
from tests.support import collect_sorted_rows, tuples_to_df
from tillmark.llm.components import MAX_LINKS_PER_TASK, connected_components
from tillmark.llm.expressions import extract_spans, exclusive_scan
from tillmark.llm.frames import (
    MAX_BROADCAST_IDS,
    join_on_doc_id,
    filter_kept_documents,
    with_exclusive_prefix_sums,
)
from tillmark.llm.words import Words
from tillmark.session import session_settings


@given(
    st.lists(
        st.text("aAb \t\n\0é", max_size=60).map(str.encode), min_size=1, max_size=5
    )
)
def test_hashes_match_iff_words_are_equal_ignoring_ascii_case(texts):
    words = Words(texts)
    expected_words = [word for text in texts for word in text.split()]
    assert words.to_arrow().to_pylist() == expected_words
    assert words.counts.tolist() == [len(text.split()) for text in texts]
    hashes = words.hashes().tolist()
    lowercased = [word.lower() for word in expected_words]
    assert len(set(zip(hashes, lowercased))) == len(set(hashes)) == len(set(lowercased))


def test_long_word_hash_depends_on_every_byte():
    variants = [b"x" * i + b"y" + b"x" * (99 - i) for i in range(100)]
    assert len(np.unique(Words(variants).hashes())) == 100


def test_exclusive_scan_across_block_boundaries(spark):
    arrays = [[(7 * i) % 11 for i in range(size)] for size in (0, 1, 63, 64, 65, 200)]
    df = tuples_to_df(spark, [(array,) for array in arrays], "numbers array<int>")
    result_df = df.withColumn(
        "sums", exclusive_scan(col("numbers"), lambda a, b: a + b)
    )
    for numbers, sums in collect_sorted_rows(result_df):
        assert sums == [0, *accumulate(numbers)][:-1]


def test_extract_spans_uses_code_point_offsets_across_chunks(spark):
    text = "aé😀\n" * 900
    spans = [(0, 0), (0, 3600), (1023, 1025), (1000, 3100), (3599, 3600), (3600, 3600)]
    df = tuples_to_df(
        spark, [(text, spans)], "text string, spans array<struct<start:int,end:int>>"
    )
    [(actual,)] = df.select(extract_spans(col("text"), col("spans"))).collect()
    assert actual == [text[start:end] for start, end in spans]


def test_prefix_sums_accumulate_across_range_partitions(spark, as_if_huge):
    df = spark.range(500, numPartitions=3).select(((col("id") * 7) % 500).alias("key"))
    totals_df = with_exclusive_prefix_sums(df, ["key"], rows=lit(1), keys=col("key"))
    assert collect_sorted_rows(totals_df) == [
        (key, key, key * (key - 1) // 2) for key in range(500)
    ]


def test_connected_components_assigns_min_id_across_tasks(spark, as_if_huge):
    chain = random.Random(1).sample(range(-20, 100), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(500, 600)),
        (7000, 7000),
    ]
    edges_df = tuples_to_df(spark, edges, "a long, b long").repartition(4)
    with session_settings(spark, {MAX_LINKS_PER_TASK.setting: "60"}):
        actual = dict(collect_sorted_rows(connected_components(edges_df)))
    star_component = dict.fromkeys([*range(501, 600), 900], 500)
    assert actual == dict.fromkeys(range(-19, 100), -20) | star_component


@pytest.mark.parametrize("how", ["inner", "semi", "anti"])
def test_join_above_broadcast_threshold_matches_regular_join(spark, as_if_huge, how):
    df = with_conflicting_columns(
        spark.range(2000).selectExpr("int(id) AS doc_id"), "_word", "_bits"
    )
    ids_df = spark.range(0, 3000, 7).toDF("doc_id")
    with session_settings(spark, {MAX_BROADCAST_IDS.setting: "20"}):
        assert collect_sorted_rows(
            join_on_doc_id(df, ids_df, how)
        ) == collect_sorted_rows(df.join(ids_df, "doc_id", how))


@pytest.mark.parametrize("most_ids", ["0", "100"])
def test_filter_kept_documents_deduplicates_and_preserves_columns(spark, most_ids):
    rows = [(1, "a"), (1, "a"), (2, "b"), (3, None), (None, "c")]
    docs_df = with_conflicting_columns(documents(spark, rows), "kept", "n", "row")
    keep_flags = [(1, True), (1, True), (2, False), (3, True)]
    keep_flags_df = tuples_to_df(spark, keep_flags, "doc_id long, kept boolean")
    with session_settings(spark, {MAX_BROADCAST_IDS.setting: most_ids}):
        filtered_df = filter_kept_documents(docs_df, keep_flags_df)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_rows(filtered_df, "doc_id", "text", "kept") == [
        (1, "a", "own"),
        (3, None, "own"),
    ]
