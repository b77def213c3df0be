"""Check physical query plans for the properties needed to run at scale."""

import re

import pytest

from tillmark import limits
from tillmark.operators.ranking import order_statistics
from tillmark.queries.inputs import build_master
from tillmark.queries.registry import all_queries
from tillmark.session import session_settings

# These queries return a row per line item, customer or product, so must avoid single-partition stages.
LARGE_RESULT_QUERIES = [
    "campaign_control_sample",
    "cancellation_matches",
    "customer_master",
    "entry_product_value",
    "invoice_totals",
    "master_changes",
    "measures_by_product",
    "rfm_segmented_by_country",
    "segments_by_rule_set",
]


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def query(spark, odd_folder):
    return lambda name: all_queries()[name](spark, odd_folder)


@pytest.mark.parametrize("name", LARGE_RESULT_QUERIES)
def test_large_queries_stay_distributed_and_avoid_python_udfs(
    spark, query, plan_of, as_if_huge, name
):
    forbidden_pattern = (
        r"SinglePartition|Broadcast|Cartesian|EvalPython|InPandas|InArrow"
    )
    with session_settings(spark, {limits.MAX_FILTER_WORDS.setting: "0"}):
        assert re.findall(forbidden_pattern, plan_of(query(name))) == []


def test_cleaning_pushes_down_string_filters_and_avoids_shuffle(query, plan_of):
    plan = plan_of(query("clean_transactions"))
    [pushed_filters] = re.findall(r"PushedFilters: (.*)", plan)
    assert (
        "IsNotNull(customer_id)" in pushed_filters
        and "Not(StringStartsWith(invoice_no,C))" in pushed_filters
    )
    assert "Exchange" not in plan


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("quality_profile", "invoice_no quantity unit_price customer_id"),
        ("cleaning_funnel", "invoice_no quantity unit_price customer_id"),
        ("monthly_revenue", "invoice_no quantity invoice_date unit_price customer_id"),
        ("revenue_bridge", "invoice_no quantity invoice_date unit_price customer_id"),
    ],
)
def test_query_uses_single_scan_with_column_pruning(query, plan_of, name, columns):
    [schema] = re.findall(r"ReadSchema: (.*)", plan_of(query(name)))
    assert re.findall(r"(\w+):string", schema) == columns.split()


def test_scoring_avoids_shuffles_windows_and_joins(query, plan_of):
    assert re.findall(r"Exchange|Window|Join", plan_of(query("customer_master"))) == []


def test_quantiles_avoid_single_partition_exchange(spark, odd_folder, plan_of):
    master = build_master(spark, odd_folder)
    medians = order_statistics(
        master, ["segment"], "monetary", "customer_id", ["n DIV 2"]
    )
    assert "SinglePartition" not in plan_of(medians)


def test_top_n_queries_apply_limit_before_shuffle(query, plan_of):
    assert "TakeOrderedAndProject" in plan_of(query("top_customers_by_clv"))
    assert re.search(
        r"row_number\(\), 10, Partial", plan_of(query("top_products_by_segment"))
    )


@pytest.mark.parametrize(
    ("name", "scans"), [("validation_report", 1), ("measures_total", 0)]
)
def test_queries_reuse_materialized_lines_without_extra_raw_scans(
    query, plan_of, name, scans
):
    plan = plan_of(query(name))
    assert plan.count("raw_transactions.parquet") == scans
    assert "scratch-" in plan


def test_validation_shuffles_ids_once_for_lines_and_once_for_downstream_stages(
    query, plan_of
):
    assert (
        plan_of(query("validation_report")).count("hashpartitioning(customer_id") == 2
    )


def test_total_measures_avoid_joins(query, plan_of):
    assert "Join" not in plan_of(query("measures_total"))
