"""Tests for exact deduplication and Golomb coding of fingerprints."""

import hashlib
import uuid

import duckdb
import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, udf

from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support import assert_results_equal, collect_sorted_rows
from tillmark.llm import exact_dedup, golomb
from tillmark.llm.exact_dedup import find_exact_duplicates
from tillmark.llm.queries import exact_duplicate_groups
from tillmark.llm.queries.definitions import EXACT_DUPLICATE_GROUPS_SQL
from tillmark.session import session_settings


@given(st.sets(st.integers(0, 2**62), min_size=1, max_size=50).map(sorted))
def test_golomb_codes_round_trip(values):
    assert (
        golomb.decode(golomb.encode(np.array(values)), len(values)).tolist() == values
    )


def test_golomb_overhead_is_under_two_bits_per_value():
    values = np.unique(np.random.default_rng(0).integers(0, 10_000 << 10, 10_000))
    assert 8 * len(golomb.encode(values)) < 12 * len(values)


def test_sample_corpus_matches_reference_sql(spark, sample_folder):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_folder}/documents.parquet").create_view("documents")
        expected = conn.sql(EXACT_DUPLICATE_GROUPS_SQL).to_arrow_table()
    assert_results_equal(exact_duplicate_groups(spark, sample_folder), expected)


@pytest.mark.parametrize("false_alarm_bits", [0, 10])
def test_groups_edge_case_rows_regardless_of_fingerprint_collisions(
    spark, false_alarm_bits
):
    long_text = generate_text(1, 200_000)
    rows = [
        *[(5, "a b"), (3, "a \t\r\nb"), (4, " a b"), (6, "A b"), (7, "a\u00a0b")],
        *[(8, None), (9, ""), (10, "twice"), (10, "twice"), (None, "a b")],
        *[(11, long_text), (12, long_text), (13, long_text + "!")],
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows, 5), "digest", "bundle", "keep_id"
    )
    result = find_exact_duplicates(docs_df, false_alarm_bits).toArrow()
    assert collect_sorted_rows(result, "doc_id", "keep_id", "group_size") == [
        *[(3, 3, 2), (4, 4, 1), (5, 3, 2), (6, 6, 1), (7, 7, 1), (8, 8, 2), (9, 8, 2)],
        *[(10, 10, 2), (10, 10, 2), (11, 11, 2), (12, 11, 2), (13, 13, 1)],
    ]
    assert (
        dict(collect_sorted_rows(result, "doc_id", "text_sha256"))[3]
        == hashlib.sha256(b"a b").hexdigest()
    )


def test_only_duplicate_candidates_retain_text_once_per_partition(spark):
    rows = [
        (doc_id, "hot" if doc_id % 3 == 0 else f"text {doc_id}")
        for doc_id in range(3000)
    ]
    texts_df = documents(spark, rows, 4).selectExpr("doc_id", "binary(text) AS text")
    retained_texts = [
        text
        for (text,) in collect_sorted_rows(
            exact_dedup._group_within_partitions(texts_df, 10), "text"
        )
        if text
    ]
    assert retained_texts.count(b"hot") == 4
    assert len(retained_texts) < 20


def test_tree_aggregation_merges_duplicates_across_partitions(spark):
    texts = [
        "hot" if doc_id % 3 == 0 else f"text {doc_id % 200}" for doc_id in range(300)
    ]
    with session_settings(spark, {exact_dedup.MAX_COPIES_PER_TASK.setting: "2"}):
        result_df = find_exact_duplicates(documents(spark, enumerate(texts), 7))
    expected = [
        (doc_id, texts.index(text), texts.count(text))
        for doc_id, text in enumerate(texts)
    ]
    assert collect_sorted_rows(result_df, "doc_id", "keep_id", "group_size") == expected


def test_nondeterministic_input_fails_the_job(spark):
    random_text_udf = udf(lambda: uuid.uuid4().hex).asNondeterministic()
    docs_df = spark.range(0, 20, 1, 2).select(
        col("id").alias("doc_id"), random_text_udf().alias("text")
    )
    with pytest.raises(Exception, match="changed between two reads"):
        find_exact_duplicates(docs_df)


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).count() == 0
