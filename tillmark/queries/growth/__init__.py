"""Customer acquisition and retention, and their impact on revenue."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.operators import growth, products
from tillmark.queries.inputs import build_master, build_valued_customers, read_lines


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly revenue change by new, returning, expanding, contracting and lapsed customers."""
    return growth.revenue_bridge(read_lines(spark, data_dir))


def second_purchase_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each month's new customers who repurchased within 30, 60, 90 and 180 days."""
    return growth.second_purchase_rates(read_lines(spark, data_dir))


def entry_product_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer repeat rate, churn and value by the products bought on their first purchase day."""
    return growth.entry_product_value(
        read_lines(spark, data_dir), build_valued_customers(spark, data_dir)
    )


def product_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's repurchase rate and time to repurchase."""
    return products.product_retention(read_lines(spark, data_dir))


def discount_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each customer's spend comes from discounted purchases."""
    return products.discount_dependence(
        read_lines(spark, data_dir), build_master(spark, data_dir)
    )
