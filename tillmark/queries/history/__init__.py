"""Customer history: month-end snapshots, transitions between snapshots, and cohorts."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.operators import lifetimes, snapshots
from tillmark.operators.master import filter_identified_customers, with_churn_status
from tillmark.plans.backfill import backfill_snapshots
from tillmark.queries.inputs import read_lines
from tillmark.sources.tables import write_table
from tillmark.workspace import new_folder


def _build_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.monthly_snapshots(
        snapshots.month_end_facts(read_lines(spark, data_dir))
    )


def monthly_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return customer table snapshots for the last twelve month ends."""
    return backfill_snapshots(
        read_lines(spark, data_dir), new_folder(spark, "snapshots")
    )


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer transitions between each pair of segments, by month."""
    return snapshots.segment_migration(_build_snapshots(spark, data_dir))


def segment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each customer's periods of unchanged segment and churn status (SCD Type 2)."""
    history = snapshots.segment_history(_build_snapshots(spark, data_dir))
    return write_table(history, new_folder(spark, "history"), "segment_history")


def monthly_churn_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the monthly change in active customers into inflows and outflows."""
    customers = filter_identified_customers(
        snapshots.month_end_facts(read_lines(spark, data_dir))
    )
    return snapshots.monthly_churn_flow(with_churn_status(customers))


def segment_mix_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the segment distribution of current customers over the next twelve months."""
    return snapshots.segment_mix_forecast(_build_snapshots(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention and revenue for each first-purchase cohort."""
    return lifetimes.cohort_retention(read_lines(spark, data_dir))
