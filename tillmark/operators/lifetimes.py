"""Customer purchase intervals, cohort retention and survival analysis.

Window functions here run over days or months, so their size is bounded by the date range rather
than the data volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, median, product

from tillmark.assumptions import DAYS_PER_MONTH, DEFAULT_ASSUMPTIONS, Assumptions
from tillmark.functions.dates import days_between, calendar_months_between
from tillmark.functions.money import percent
from tillmark.operators.joins import with_summary
from tillmark.operators.master import IS_ACTIVE, IS_CHURNED, filter_identified_customers
from tillmark.operators.orders import purchase_days, purchase_months
from tillmark.operators.rfm import with_recency
from tillmark.workspace import materialize


def purchase_intervals(lines: DataFrame) -> DataFrame:
    """Summarize the gaps between each customer's purchase days, and recency relative to the mean."""
    previous_day = (
        "lag(invoice_day) OVER (PARTITION BY customer_id ORDER BY invoice_day)"
    )
    interval_stats = (
        purchase_days(lines)
        .withColumn("gap", days_between(previous_day, "invoice_day"))
        .groupBy("customer_id")
        .agg(
            count("*").alias("purchase_days"),
            avg("gap").alias("avg_gap_days"),
            median("gap").alias("median_gap_days"),
            F.max("gap").alias("max_gap_days"),
            F.max("invoice_day").alias("last_purchase"),
        )
    )
    return (
        filter_identified_customers(with_recency(materialize(interval_stats)))
        .selectExpr("*", "recency / avg_gap_days AS overdue_ratio")
        .drop("last_purchase", "reference_day", "recency")
    )


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Return buyers, retention and revenue by acquisition month and months since acquisition."""
    first_month = F.min("invoice_month").over(Window.partitionBy("customer_id"))
    months_since = calendar_months_between("cohort_month", "invoice_month").alias(
        "months_since"
    )
    return (
        purchase_months(lines)
        .withColumn("cohort_month", first_month)
        .groupBy("cohort_month", months_since)
        .agg(count("*").alias("buyers"), F.sum("revenue").alias("revenue"))
        .withColumn(
            "cohort_size", F.max("buyers").over(Window.partitionBy("cohort_month"))
        )
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "buyers",
            percent("buyers", "cohort_size").alias("retention_pct"),
            "revenue",
        )
    )


def survival_curve(customers: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of customer lifetime in days.

    A churn event is dated to the customer's last purchase. Active customers are only observed up to
    the reference day, so they are right-censored there rather than counted as churned.
    """
    duration = f"tenure_days + if({IS_CHURNED}, 0, recency) AS duration_days"
    cumulative_window = Window.orderBy("duration_days")
    return (
        customers.where("recency IS NOT NULL")
        .groupBy(expr(duration))
        .agg(
            expr(f"count_if({IS_CHURNED}) AS churned"),
            expr(f"count_if({IS_ACTIVE}) AS censored"),
        )
        .selectExpr(
            "duration_days",
            "sum(churned + censored) OVER (ORDER BY duration_days DESC) AS at_risk",
            "churned",
            "censored",
        )
        .withColumn(
            "survival", product(expr("1 - churned / at_risk")).over(cumulative_window)
        )
    )


def mean_lifespan(curve: DataFrame, horizon_days: int) -> DataFrame:
    """Return the restricted mean survival time as a single row with `lifespan_months`.

    This is the area under a `survival_curve` up to the horizon, computed by subtracting each drop
    in survival, weighted by the days remaining, from the horizon.
    """
    survival_drop = "lag(survival, 1, 1D) OVER (ORDER BY duration_days) - survival"
    days_lost = curve.selectExpr(
        f"({survival_drop}) * greatest({horizon_days} - duration_days, 0) AS days"
    )
    lifespan_days = f"greatest({horizon_days} - coalesce(sum(days), 0), 0)"
    return days_lost.selectExpr(
        f"{lifespan_days} / {DAYS_PER_MONTH} AS lifespan_months"
    )


def survival_adjusted_clv(
    master: DataFrame,
    horizon_days: int = 720,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Return each customer's CLV under both the observed mean lifespan and the assumed one."""
    monthly_spend = (
        f"monetary * {DAYS_PER_MONTH} / greatest(tenure_days, {assumptions.floor_days})"
    )
    return with_summary(
        master, mean_lifespan(survival_curve(master), horizon_days)
    ).selectExpr(
        "customer_id",
        "segment",
        "predicted_clv",
        "lifespan_months",
        f"{monthly_spend} * lifespan_months AS adjusted_clv",
    )
