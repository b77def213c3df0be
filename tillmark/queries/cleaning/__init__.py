"""Queries for clean lines, raw data quality and the records that cleaning excludes."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.operators import blind_spots, cleaning, orders, quality
from tillmark.queries.inputs import build_master, read_lines, read_raw_lines
from tillmark.sources.tables import write_table
from tillmark.workspace import new_folder


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid purchase lines with typed columns."""
    return read_lines(spark, data_dir)


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the lines that cleaning drops, with all rejection reasons for each."""
    rejected = cleaning.rejected_lines(read_raw_lines(spark, data_dir))
    return write_table(rejected, new_folder(spark, "quarantine"), "rejected_lines")


def quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw lines that have no customer, are cancelled, or lack a positive quantity or price."""
    return quality.quality_profile(read_raw_lines(spark, data_dir))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts from raw to clean as each cleaning rule is applied."""
    return quality.cleaning_funnel(read_raw_lines(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column: null, empty, distinct and unparseable counts, and maximum length."""
    return quality.column_profile(read_raw_lines(spark, data_dir))


def clean_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and date range of the clean lines."""
    raw_lines = read_raw_lines(spark, data_dir)
    return quality.cleaning_summary(raw_lines, cleaning.clean_transactions(raw_lines))


def daily_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily clean line counts with a baseline to detect missing or duplicated exports."""
    return quality.daily_volume_check(read_lines(spark, data_dir))


def stage_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column names, types and null counts of the raw, clean and customer tables."""
    return quality.describe_tables(
        {
            "raw_transactions": read_raw_lines(spark, data_dir),
            "clean_transactions": read_lines(spark, data_dir),
            "customer_master": build_master(spark, data_dir),
        }
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicated clean lines and the revenue that the duplicates add."""
    return quality.repeated_lines(read_lines(spark, data_dir))


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals per invoice, flagging invoices with inconsistent lines."""
    return orders.invoice_totals(read_lines(spark, data_dir))


def cancellation_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each cancelled line to the purchase it most likely reverses."""
    return blind_spots.cancellation_matches(read_raw_lines(spark, data_dir))


def customer_net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's revenue before and after refunds."""
    return blind_spots.customer_net_revenue(read_raw_lines(spark, data_dir))


def product_net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's units and revenue before and after refunds."""
    return blind_spots.product_net_revenue(read_raw_lines(spark, data_dir))


def unattributed_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales without a valid customer ID, by month and country."""
    return blind_spots.unattributed_revenue(read_raw_lines(spark, data_dir))
