"""Common input DataFrames shared by most queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillmark.operators.cleaning import clean_transactions
from tillmark.operators.master import customer_master, valued_customers
from tillmark.operators.orders import order_facts
from tillmark.operators.rfm import segmented_customers
from tillmark.sources.tables import read_input

# Expected date range of the raw history, inclusive.
TRADING_PERIOD = (date(2023, 1, 1), date(2024, 12, 31))


def read_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw invoice lines, with all columns as strings."""
    return read_input(spark, data_dir, "raw_transactions")


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the invoice lines."""
    return clean_transactions(read_raw_lines(spark, data_dir))


def build_valued_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM metrics, CLV and churn status for identified customers, without RFM scores."""
    return valued_customers(order_facts(read_lines(spark, data_dir)))


def build_segmented_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM metrics, tenure, scores and segment per customer, including the null ID."""
    return segmented_customers(order_facts(read_lines(spark, data_dir)))


def build_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer master table."""
    return customer_master(build_segmented_customers(spark, data_dir))
