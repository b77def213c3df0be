"""Test that skew-aware joins match standard joins and distribute hot keys across partitions."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import count, expr, spark_partition_id

from tests.support import assert_results_equal, collect_sorted_rows, tuples_to_df
from tillmark import limits
from tillmark.operators.as_of import as_of_join
from tillmark.operators.joins import (
    fits_broadcast,
    lookup_join,
    materialize_summary,
    filter_by_batch_keys,
    prefilter_by_keys,
)
from tillmark.session import session_settings


@pytest.mark.parametrize("hot_key", [1, None])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_null_safe_join(spark, either_size, how, hot_key):
    facts_df = tuples_to_df(
        spark, [(hot_key if x % 2 else x % 20, x) for x in range(400)], "k INT, x INT"
    )
    lookup_df = tuples_to_df(
        spark, zip([None, 1, 1, 2, 99], "abcde"), "k INT, y STRING"
    )
    expected_df = facts_df.join(
        lookup_df.withColumnRenamed("k", "other"), expr("k <=> other"), how
    )
    assert_results_equal(
        lookup_join(facts_df, lookup_df, ["k"], how), expected_df.drop("other")
    )


@pytest.mark.parametrize("counted", [False, True])
@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_lookup_join_distributes_identical_hot_key_rows_across_partitions(
    spark, as_if_huge, hot_key, counted
):
    facts_df = spark.range(6400, numPartitions=64).selectExpr(
        f"if(id % 2 = 0, {hot_key}, id) AS k"
    )
    lookup_df = spark.range(6400).selectExpr("id AS k", "-id AS y")
    key_counts_df = (
        facts_df.groupBy("k").agg(count("*").alias("line_count")) if counted else None
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        joined_df = lookup_join(facts_df, lookup_df, ["k"], line_counts=key_counts_df)
        partition_sizes = collect_sorted_rows(
            joined_df.groupBy(spark_partition_id()).count(), "count"
        )
    assert sum(size for (size,) in partition_sizes) == 6400
    assert max(partition_sizes) < (6400 / 6,)


def test_lookup_join_handles_empty_facts_with_large_lookup(spark, as_if_huge):
    assert lookup_join(spark.range(9).where("id < 0"), spark.range(9), ["id"]).isEmpty()


def test_broadcast_size_check_accounts_for_string_length(spark):
    with session_settings(spark, {limits.MAX_BROADCAST_BYTES.setting: "1000"}):
        assert fits_broadcast(tuples_to_df(spark, [("short",)], "text STRING"))
        assert not fits_broadcast(tuples_to_df(spark, [("long" * 300,)], "text STRING"))
        assert not fits_broadcast(spark.range(1000))


def test_only_small_summaries_materialize_as_local_relations(spark):
    with session_settings(spark, {limits.MAX_SUMMARY_ROWS.setting: "10"}):
        small_df = materialize_summary(spark.range(10))
        large_df = materialize_summary(spark.range(50))
    assert (small_df.isLocal(), small_df.count()) == (True, 10)
    assert (large_df.isLocal(), large_df.count()) == (False, 50)


def test_as_of_join_matches_brute_force_search(spark, either_size):
    rng = random.Random(0)

    def generate_key_and_timestamp():
        timestamp = datetime(2024, 3, 9) + timedelta(minutes=20 * rng.randrange(200))
        return rng.choice([1, 1, 1, 2, 3, None]), rng.choice([timestamp] * 9 + [None])

    left_rows = [generate_key_and_timestamp() for _ in range(200)]
    right_rows = [
        (*generate_key_and_timestamp(), rng.choice("abc")) for _ in range(200)
    ]

    def find_latest_match(left_key, left_ts):
        candidates = [
            (right_ts, label)
            for right_key, right_ts, label in right_rows
            if None not in (left_key, left_ts, right_ts)
            and right_key == left_key
            and right_ts <= left_ts
        ]
        return max(candidates, default=(None, None))

    left_schema = "k INT, asked_at TIMESTAMP_NTZ"
    match_schema = "offered_at TIMESTAMP_NTZ, label STRING"
    input_dfs = tuples_to_df(spark, left_rows, left_schema), tuples_to_df(
        spark, right_rows, f"k INT, {match_schema}"
    )
    expected_df = tuples_to_df(
        spark,
        [(*row, *find_latest_match(*row)) for row in left_rows],
        f"{left_schema}, {match_schema}",
    )
    assert_results_equal(
        as_of_join(*input_dfs, ["k"], "asked_at", "offered_at"), expected_df
    )


def test_as_of_join_forward_fills_across_partitions_without_right_rows(
    spark, as_if_huge
):
    left_df = spark.range(1000).selectExpr("if(id < 900, 1, 2) AS k", "id AS asked_at")
    right_df = tuples_to_df(
        spark, [(1, 10, "a"), (2, None, "b")], "k INT, offered_at BIGINT, y STRING"
    )
    actual_df = (
        as_of_join(left_df, right_df, ["k"], "asked_at", "offered_at")
        .groupBy("k", "y")
        .count()
    )
    assert collect_sorted_rows(actual_df) == [
        (1, "a", 890),
        (1, None, 10),
        (2, None, 100),
    ]


def test_prefilters_large_table_by_batch_keys_without_shuffle(spark, either_size):
    stored_df = spark.range(50_000, numPartitions=7).selectExpr(
        "nullif(id, 0) AS k", "'x' AS tag"
    )
    batch_df = stored_df.where("k IS NULL OR k % 100 = 0")
    prefiltered_df = prefilter_by_keys(stored_df, batch_df, ["k", "tag"])
    assert prefiltered_df.rdd.getNumPartitions() == 7
    assert (
        set(collect_sorted_rows(batch_df)) <= set(collect_sorted_rows(prefiltered_df))
        and prefiltered_df.count() < 1200
    )
    assert collect_sorted_rows(
        filter_by_batch_keys(stored_df, batch_df, ["k", "tag"])
    ) == collect_sorted_rows(batch_df)
