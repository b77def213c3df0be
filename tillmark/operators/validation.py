"""Reconciliation checks between pipeline stages. Failures are reported as rows, not raised."""

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_distinct, expr

from tillmark.functions.money import exact_sum_if
from tillmark.operators.cleaning import IS_CLEAN, with_parsed_columns
from tillmark.operators.customer_reports import segment_report
from tillmark.operators.master import IS_ACTIVE, IS_CHURNED

CUSTOMER_STAGES = (
    "rfm_base",
    "rfm_scored",
    "rfm_segmented",
    "customer_tenure",
    "clv_analysis",
    "churn_analysis",
    "customer_master",
)

# Maps each check to (expected, actual) SQL expressions over `_collect_check_metrics` columns.
_CHECKS = {
    "clean_rows": ("raw_rows - rejected_rows", "clean_rows"),
    "date_range": ("0", "lines_out_of_range"),
    "stage_customers": (
        "buyers",
        f"least({', '.join(f'{x}_ids' for x in CUSTOMER_STAGES)})",
    ),
    "master_rows": ("customer_master_ids", "customer_master_rows"),
    "revenue": ("identified_revenue", "flagged_revenue"),
    "churn_customers": ("customer_master_rows", "flagged_customers"),
    "segment_customers": ("rfm_base_rows", "segment_customers"),
    "null_id_lines": ("0", "null_id_lines"),
}

# Half a cent: counts must match exactly, and amounts must match to the cent.
_TOLERANCE = 0.005


def validation_report(
    stages: Mapping[str, DataFrame], start_date: date, end_date: date
) -> DataFrame:
    """Return one row per check with the expected value, the actual value and whether they match.

    Args:
        stages: `raw_transactions`, `clean_transactions` and the `CUSTOMER_STAGES`, keyed by name.
        start_date, end_date: the expected date range of the input, inclusive.
    """
    metrics = _collect_check_metrics(stages, start_date, end_date)
    checks = [
        f"'{name}', double({expected}), double({actual})"
        for name, (expected, actual) in _CHECKS.items()
    ]
    return metrics.selectExpr(
        f"stack({len(checks)}, {', '.join(checks)}) AS (check_name, expected, actual)"
    ).selectExpr("*", f"abs(expected - actual) < {_TOLERANCE}D AS ok")


def reconcile_measures(
    stage_measures: DataFrame, dashboard_measures: DataFrame
) -> DataFrame:
    """Compare measures from the stage tables with the dashboard's. Each input has a single row."""
    measure_cols = stage_measures.columns
    stage_values, dashboard_values = (
        df.select([col(name).cast("double") for name in measure_cols]).unpivot(
            [], measure_cols, "measure_name", value_col
        )
        for df, value_col in (
            (stage_measures, "stage_value"),
            (dashboard_measures, "dashboard_value"),
        )
    )
    within_tolerance = (
        f"abs(stage_value - dashboard_value) < {_TOLERANCE}D + 1e-12 * stage_value"
    )
    joined = stage_values.join(dashboard_values, "measure_name", "left")
    return joined.selectExpr(
        "*", f"stage_value <=> dashboard_value OR ({within_tolerance}) IS TRUE AS ok"
    )


def _collect_check_metrics(
    stages: Mapping[str, DataFrame], start_date: date, end_date: date
) -> DataFrame:
    """Return a single row of all metrics used by the checks, each computed from its own stage."""
    has_churn_status = f"{IS_ACTIVE} OR {IS_CHURNED}"
    in_range = f"date(invoice_date) BETWEEN DATE '{start_date}' AND DATE '{end_date}'"
    stage_metrics = [
        with_parsed_columns(stages["raw_transactions"]).selectExpr(
            "count(*) AS raw_rows", f"count_if({IS_CLEAN} IS NOT TRUE) AS rejected_rows"
        ),
        stages["clean_transactions"].agg(
            count("*").alias("clean_rows"),
            count_distinct("customer_id").alias("buyers"),
            expr(f"count_if(NOT {in_range}) AS lines_out_of_range"),
            expr("count_if(customer_id IS NULL) AS null_id_lines"),
            exact_sum_if("customer_id IS NOT NULL", "total_price").alias(
                "identified_revenue"
            ),
        ),
        _customer_counts(stages),
        stages["churn_analysis"].agg(
            expr(f"count_if({has_churn_status}) AS flagged_customers"),
            exact_sum_if(has_churn_status, "monetary").alias("flagged_revenue"),
        ),
        segment_report(stages["rfm_segmented"]).selectExpr(
            "sum(customers) AS segment_customers"
        ),
    ]
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), stage_metrics
    )
    return unioned.selectExpr(
        *[f"coalesce(max({name}), 0) AS {name}" for name in unioned.columns]
    )


def _customer_counts(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows and distinct customer IDs for each of the `CUSTOMER_STAGES` in a single shuffle."""
    tagged_stages = [
        stages[x].selectExpr("customer_id", f"'{x}' AS stage") for x in CUSTOMER_STAGES
    ]
    count_exprs = [expr(f"count_if(stage = '{x}') AS {x}") for x in CUSTOMER_STAGES]
    counts_by_customer = (
        reduce(DataFrame.union, tagged_stages).groupBy("customer_id").agg(*count_exprs)
    )
    return counts_by_customer.selectExpr(
        *[f"sum({x}) AS {x}_rows" for x in CUSTOMER_STAGES],
        *[
            f"count_if({x} > 0 AND customer_id IS NOT NULL) AS {x}_ids"
            for x in CUSTOMER_STAGES
        ],
    )
