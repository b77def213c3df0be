"""Sensitivity analysis and backtests for the churn and CLV assumptions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, datediff, explode, expr, lit

from tillmark.assumptions import DAYS_PER_MONTH, DEFAULT_ASSUMPTIONS, Assumptions
from tillmark.functions.money import exact_sum, exact_sum_if, percent
from tillmark.operators.cleaning import dated_lines
from tillmark.operators.joins import with_summary
from tillmark.operators.master import (
    filter_identified_customers,
    master_from_orders,
    valued_customers,
)
from tillmark.operators.orders import order_facts, purchase_days
from tillmark.operators.ranking import with_tiles
from tillmark.workspace import materialize, materialize_table

CHURN_THRESHOLDS = (30, 60, 90, 120, 180, 365)


def _explode_values(df: DataFrame, output_col: str, values: Sequence[int]) -> DataFrame:
    return df.withColumn(output_col, explode(lit(sorted(set(values)))))


def with_cutoff(df: DataFrame, holdout_days: int) -> DataFrame:
    """Add a `cutoff` date, `holdout_days` before the latest `invoice_day`, to a materialized `df`."""
    cutoff = df.selectExpr(f"date_sub(max(invoice_day), {holdout_days}) AS cutoff")
    return with_summary(df, cutoff)


def churn_threshold_sweep(
    master: DataFrame, thresholds: Sequence[int] = CHURN_THRESHOLDS
) -> DataFrame:
    """Compute churn and revenue at risk per segment for each threshold (in days)."""
    is_churned = "recency > threshold_days"
    return (
        _explode_values(master, "threshold_days", thresholds)
        .groupBy("threshold_days", "segment")
        .agg(
            count("*").alias("customers"),
            expr(f"count_if({is_churned}) AS churned_customers"),
            percent(f"count_if({is_churned})", "count(*)").alias("churn_rate_pct"),
            exact_sum_if(is_churned, "monetary").alias("revenue_at_risk"),
        )
    )


def clv_sensitivity(
    master: DataFrame,
    floors: Sequence[int] = (1, 7, 30, 90),
    lifespans: Sequence[int] = (6, 12, 24),
) -> DataFrame:
    """Compute predicted CLV per segment for each tenure floor (days) and lifespan (months)."""
    if min(floors) < 1:
        raise ValueError("floors must be at least 1")
    monthly_spend = f"monetary * {DAYS_PER_MONTH} / greatest(tenure_days, floor_days)"
    monthly_stats = (
        _explode_values(master, "floor_days", floors)
        .groupBy("floor_days", "segment")
        .agg(
            expr(
                "count_if(coalesce(tenure_days, 0) < floor_days) AS floored_customers"
            ),
            expr(f"sum({monthly_spend}) AS total"),
            expr(f"avg({monthly_spend}) AS avg"),
            expr(f"max({monthly_spend}) AS max"),
        )
    )
    return _explode_values(monthly_stats, "lifespan_months", lifespans).selectExpr(
        "floor_days",
        "lifespan_months",
        "segment",
        "floored_customers",
        *[
            f"{metric} * lifespan_months AS {metric}_clv"
            for metric in ("total", "avg", "max")
        ],
    )


def _orders_with_cutoff(lines: DataFrame, holdout_days: int) -> DataFrame:
    orders = materialize_table(order_facts(dated_lines(lines), ["invoice_day"]))
    return with_cutoff(orders, holdout_days)


def _with_actual_spend(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Add each customer's spend after the cutoff as `actual`."""
    holdout_orders = orders.where("invoice_day > cutoff")
    actual_spend = holdout_orders.groupBy("customer_id").agg(
        F.sum("revenue").alias("actual")
    )
    return customers.join(actual_spend, "customer_id", "left").fillna(0, "actual")


def clv_backtest(
    lines: DataFrame,
    holdout_days: int = 365,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Compare CLV predicted at the cutoff with actual spend in the holdout period, per segment."""
    orders = _orders_with_cutoff(lines, holdout_days)
    predictions = master_from_orders(orders.where("invoice_day <= cutoff"), assumptions)
    return (
        _with_actual_spend(predictions, orders)
        .groupBy("segment")
        .agg(
            count("*").alias("customers"),
            exact_sum("predicted_clv").alias("predicted_total"),
            F.sum("actual").alias("actual_total"),
            expr("avg(abs(predicted_clv - actual)) AS mean_abs_error"),
        )
    )


def clv_gains(
    lines: DataFrame,
    holdout_days: int = 365,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Build a cumulative gains table of holdout spend by decile of CLV predicted at the cutoff.

    A model can greatly overestimate CLV and still rank customers correctly. In that case, the top
    deciles account for most of the actual spend.
    """
    orders = _orders_with_cutoff(lines, holdout_days)
    predictions = valued_customers(orders.where("invoice_day <= cutoff"), assumptions)
    customer_clv = materialize(predictions.select("customer_id", "predicted_clv"))
    ranked = with_tiles(customer_clv, {"decile": "-predicted_clv"}, "customer_id", 10)
    running_total = "sum(actual_total) OVER (ORDER BY decile)"
    grand_total = "sum(actual_total) OVER ()"
    return (
        _with_actual_spend(ranked, orders)
        .groupBy("decile")
        .agg(
            count("*").alias("customers"),
            exact_sum("predicted_clv").alias("predicted_total"),
            F.sum("actual").alias("actual_total"),
        )
        .withColumn("cumulative_actual_pct", percent(running_total, grand_total))
    )


def churn_threshold_backtest(
    lines: DataFrame,
    holdout_days: int = 180,
    thresholds: Sequence[int] = CHURN_THRESHOLDS,
) -> DataFrame:
    """Compute the precision and recall of each churn threshold applied at the cutoff.

    A customer has actually churned if they made no purchase in the holdout period.
    """
    customers = (
        filter_identified_customers(
            with_cutoff(materialize_table(purchase_days(lines)), holdout_days)
        )
        .withColumn("ago", datediff("cutoff", "invoice_day"))
        .groupBy("customer_id")
        .agg(
            expr("min(ago) FILTER (WHERE ago >= 0) AS silent"),
            expr("every(ago >= 0) AS is_gone"),
        )
        .where("silent IS NOT NULL")
    )
    threshold_exprs = [
        f"{days}, count_if(silent > {days}), count_if(silent > {days} AND is_gone)"
        for days in sorted(set(thresholds))
    ]
    counts = customers.selectExpr(
        "count(*) AS customers",
        "count_if(is_gone) AS gone",
        f"stack({len(threshold_exprs)}, {', '.join(threshold_exprs)})"
        " AS (threshold_days, flagged, flagged_and_gone)",
    )
    return counts.select(
        "threshold_days",
        "customers",
        "flagged",
        "gone",
        "flagged_and_gone",
        percent("flagged_and_gone", "flagged").alias("precision_pct"),
        percent("flagged_and_gone", "gone").alias("recall_pct"),
    )
