"""The ten dashboard measures, aggregated by different dimensions."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.functions.dates import truncate_to_month
from tillmark.operators import measures as slicing
from tillmark.operators.master import valued_customers
from tillmark.operators.measures import measures, segmented_orders, valued_orders
from tillmark.operators.orders import order_facts
from tillmark.queries.inputs import read_lines
from tillmark.sources.tables import read_input
from tillmark.workspace import materialize_table


def measures_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard measures over all data."""
    orders_df = materialize_table(order_facts(read_lines(spark, data_dir)))
    return slicing.total_measures(orders_df, valued_customers(orders_df))


def measures_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the measures per segment, over its customers and their invoice lines."""
    return measures(segmented_orders(read_lines(spark, data_dir)), ["segment"])


def measures_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the measures per country, over its sales and the customers who purchased there."""
    return measures(
        valued_orders(read_lines(spark, data_dir), ["country"]), ["country"]
    )


def measures_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the measures per product, covering its revenue and its buyers' CLV and churn."""
    return slicing.measures_by_product(read_lines(spark, data_dir))


def measures_with_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the measures by month, country and segment, with all subtotals."""
    month = truncate_to_month("invoice_date").alias("invoice_month")
    orders_df = segmented_orders(read_lines(spark, data_dir), [month, "country"])
    grouping_flags = {
        "invoice_month": "by_month",
        "country": "by_country",
        "segment": "by_segment",
    }
    return slicing.measures_with_subtotals(orders_df, grouping_flags)


def measures_by_saved_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the measures for each saved dashboard filter."""
    filters_df = read_input(spark, data_dir, "report_filters")
    return slicing.measures_by_saved_filter(read_lines(spark, data_dir), filters_df)
