"""Tests that high-cardinality aggregations scale the task count to bound per-task memory."""

import uuid

import pyarrow.parquet as pq
import pytest

from tests.support import assert_results_equal, run_reference_sql, records_to_df
from tillmark.operators import measures, quality
from tillmark.queries.registry import all_queries
from tillmark.schemas import REPORT_FILTERS
from tillmark.session import session_settings
from tillmark.workspace import materialize_table

MAX_GROUPS_PER_TASK_KEY = "spark.tillmark.maxGroupsPerTask"


def make_skewed_lines(spark, count):
    """Generate clean lines, one per invoice, with a third belonging to a single customer."""
    return spark.range(count, numPartitions=2).selectExpr(
        "string(id) AS invoice_no",
        "string(id % 7) AS stock_code",
        "TIMESTAMP_NTZ '2024-06-01' AS invoice_date",
        "int(if(id % 3 = 0, 0, id)) AS customer_id",
        "'Home' AS country",
        "10D AS total_price",
    )


def collect_with_max_task_count(df):
    """Collect `df` and return its rows and the maximum task count across its stages."""
    sc = df.sparkSession.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        rows = df.collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = [
        tracker.getJobInfo(job_id) for job_id in tracker.getJobIdsForGroup(job_group_id)
    ]
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    return rows, max(stage.numTasks for stage in stages if stage)


@pytest.fixture
def hundred_groups(spark):
    with session_settings(spark, {MAX_GROUPS_PER_TASK_KEY: "100"}):
        yield


@pytest.mark.parametrize(
    "name",
    [
        "measures_by_saved_filter",
        "measures_by_product",
        "measures_with_subtotals",
        "repeated_lines",
    ],
)
def test_low_group_limit_does_not_change_results(
    spark, odd_folder, hundred_groups, name
):
    assert_results_equal(
        all_queries()[name](spark, odd_folder), run_reference_sql(name, odd_folder)
    )


def test_task_count_scales_with_matching_filters_per_order(spark, hundred_groups):
    filters_df = records_to_df(
        spark, [{"filter_id": filter_id} for filter_id in range(5)], REPORT_FILTERS
    )
    result_df = measures.measures_by_saved_filter(
        make_skewed_lines(spark, 600), filters_df
    )
    rows, max_tasks = collect_with_max_task_count(result_df)
    assert [(row.total_orders, row.total_customers) for row in rows] == [(600, 401)] * 5
    assert max_tasks >= 5 * (600 + 401) / 100


def test_task_count_scales_with_orders_and_customers_per_product(spark, hundred_groups):
    rows, max_tasks = collect_with_max_task_count(
        measures.measures_by_product(make_skewed_lines(spark, 2100))
    )
    totals = [
        (row.total_revenue, row.total_orders, row.total_customers) for row in rows
    ]
    assert totals == [(3000, 300, 201)] * 7
    assert max_tasks >= 7 * (300 + 201) / 100


def test_task_count_scales_with_subtotal_levels(spark, hundred_groups):
    orders_df = measures.segmented_orders(make_skewed_lines(spark, 600), ["country"])
    grouping_flags = {"country": "by_country", "segment": "by_segment"}
    rows, max_tasks = collect_with_max_task_count(
        measures.measures_with_subtotals(orders_df, grouping_flags)
    )
    totals = [
        (row.total_orders, row.total_customers) for row in rows if not row.by_segment
    ]
    assert totals == [(600, 401)] * 2
    assert max_tasks >= 4 * (600 + 401) / 100


def test_order_aggregation_and_join_use_small_partitions_regardless_of_session_config(
    spark, hundred_groups, monkeypatch
):
    max_file_row_counts = []

    def materialize_spy(df):
        materialized_df = materialize_table(df)
        max_file_row_counts.append(
            max(
                pq.read_metadata(path).num_rows for path in materialized_df.inputFiles()
            )
        )
        return materialized_df

    monkeypatch.setattr(measures, "materialize_table", materialize_spy)
    settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.tillmark.maxBroadcastBytes": "0",
    }
    with session_settings(spark, settings):
        orders_df = measures.segmented_orders(
            make_skewed_lines(spark, 1500), ["country"]
        )
        assert {key: spark.conf.get(key) for key in settings} == settings
    assert orders_df.where("segment IS NOT NULL").count() == 1500
    assert max(max_file_row_counts) <= 300
    assert len(max_file_row_counts) == 2


def test_duplicate_detection_uses_small_tasks_and_counts_across_partitions(
    spark, hundred_groups
):
    duplicates_df = spark.range(40, numPartitions=20).crossJoin(
        make_skewed_lines(spark, 1).hint("broadcast")
    )
    lines_df = (
        make_skewed_lines(spark, 5000)
        .union(duplicates_df.drop("id"))
        .union(make_skewed_lines(spark, 2))
    )
    rows, max_tasks = collect_with_max_task_count(quality.repeated_lines(lines_df))
    actual = sorted((row.invoice_no, row.copies, row.extra_revenue) for row in rows)
    assert actual == [("0", 42, 410), ("1", 2, 10)]
    assert max_tasks >= 5000 / 100
