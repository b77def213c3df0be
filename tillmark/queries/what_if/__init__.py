"""Sensitivity analyses and backtests of the churn and CLV assumptions."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.operators import lifetimes, rfm, what_if
from tillmark.operators.master import filter_identified_customers, with_churn_status
from tillmark.queries.inputs import build_master, read_lines
from tillmark.workspace import materialize


def churn_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn and revenue at risk per segment for thresholds from 30 to 365 days."""
    return what_if.churn_threshold_sweep(build_master(spark, data_dir))


def churn_threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the precision and recall of each churn threshold on the last 180 days."""
    return what_if.churn_threshold_backtest(read_lines(spark, data_dir))


def clv_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute predicted CLV per segment for alternative minimum tenures and lifespans."""
    return what_if.clv_sensitivity(build_master(spark, data_dir))


def clv_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare CLV predicted as of a year ago with those customers' actual spend since then."""
    return what_if.clv_backtest(read_lines(spark, data_dir))


def clv_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well CLV predicted as of a year ago ranks customers by subsequent spend."""
    return what_if.clv_gains(read_lines(spark, data_dir))


def purchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's purchase interval and how overdue their next purchase is."""
    return lifetimes.purchase_intervals(read_lines(spark, data_dir))


def survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the customer survival rate by tenure in days. Only purchase dates are required."""
    customers_df = rfm.with_recency(
        materialize(rfm.customer_tenure(read_lines(spark, data_dir)))
    )
    return lifetimes.survival_curve(
        with_churn_status(filter_identified_customers(customers_df))
    )


def survival_adjusted_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's CLV using the measured lifespan instead of the assumed one."""
    return lifetimes.survival_adjusted_clv(build_master(spark, data_dir))
