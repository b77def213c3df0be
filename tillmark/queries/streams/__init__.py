"""Streaming jobs, each run until all available feed data has been processed."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.queries.inputs import read_lines
from tillmark.sources.tables import input_path
from tillmark.streaming import churn, ingest, totals
from tillmark.streaming.feed import stream_feed
from tillmark.workspace import new_folder


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_feed(spark, input_path(data_dir, "transaction_feed"))


def stream_clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate the feed records."""
    return ingest.clean_lines_job(
        _read_feed_stream(spark, data_dir), new_folder(spark, "stream")
    ).catch_up()


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count redeliveries, late records and known data quality issues by send date."""
    job_dir = new_folder(spark, "stream")
    return ingest.quality_monitor_job(
        _read_feed_stream(spark, data_dir), job_dir
    ).catch_up()


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, order count and order value by day and country."""
    return totals.daily_revenue_job(
        _read_feed_stream(spark, data_dir), new_folder(spark, "stream")
    ).catch_up()


def stream_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchase dates, orders and spend per customer in the feed, including history."""
    history_df = read_lines(spark, data_dir)
    job_dir = new_folder(spark, "stream")
    return totals.customer_totals_job(
        _read_feed_stream(spark, data_dir), history_df, job_dir
    ).catch_up()


def stream_winback_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect churned customers who purchase again, and report the recovered revenue."""
    history_df = read_lines(spark, data_dir)
    job_dir = new_folder(spark, "stream")
    return churn.winback_job(
        _read_feed_stream(spark, data_dir), history_df, job_dir
    ).catch_up()


def stream_churn_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates on which inactive customers crossed the churn threshold."""
    history_df = read_lines(spark, data_dir)
    job_dir = new_folder(spark, "stream")
    return churn.churn_events_job(
        _read_feed_stream(spark, data_dir), history_df, job_dir
    ).catch_up()
