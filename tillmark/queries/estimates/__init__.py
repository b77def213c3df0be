"""Approximate queries based on data sketches."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.operators import sketches
from tillmark.operators.measures import segmented_orders
from tillmark.operators.rfm import rfm_base
from tillmark.queries.inputs import read_lines
from tillmark.sources.tables import write_table
from tillmark.workspace import new_folder


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return RFM scores and segments based on approximate quintile boundaries."""
    return sketches.approx_rfm_scores(rfm_base(read_lines(spark, data_dir)))


def approx_distinct_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a summary per month and country, then estimate all subtotals from the summaries alone."""
    summaries = sketches.market_summaries(read_lines(spark, data_dir))
    stored_summaries = write_table(
        summaries, new_folder(spark, "summaries"), "market_summaries"
    )
    return sketches.approx_distinct_measures(stored_summaries)


def approx_order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value percentiles per segment."""
    return sketches.approx_order_value_percentiles(
        segmented_orders(read_lines(spark, data_dir))
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active customers on each day."""
    return sketches.approx_active_customers(read_lines(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which products appear on at least 0.5% of each month's lines."""
    return sketches.approx_top_products(read_lines(spark, data_dir))
