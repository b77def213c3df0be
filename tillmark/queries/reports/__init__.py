"""Reporting datasets for segments, CLV, churn and sales."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.functions.dates import truncate_to_month
from tillmark.operators import customer_reports, sales_reports
from tillmark.operators.orders import order_facts
from tillmark.queries import customers
from tillmark.queries.inputs import (
    build_master,
    build_segmented_customers,
    build_valued_customers,
    read_lines,
)


def segment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer count, average spend and revenue per segment."""
    return customer_reports.segment_report(build_segmented_customers(spark, data_dir))


def segment_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's share of customers and revenue."""
    return customer_reports.segment_shares(build_master(spark, data_dir))


def recency_frequency_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer count and spend for each point on the recency-frequency chart."""
    return customer_reports.recency_frequency_map(build_master(spark, data_dir))


def rfm_cell_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer count, churn and revenue for all 125 RFM cells."""
    return customer_reports.rfm_cell_grid(build_master(spark, data_dir))


def score_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each score's value range and the number of customers assigned by a tie-break."""
    return customer_reports.score_boundaries(customers.rfm_scored(spark, data_dir))


def average_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean tenure of repeat customers."""
    return customer_reports.average_tenure(customers.customer_tenure(spark, data_dir))


def clv_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return historical and predicted CLV per segment."""
    return customer_reports.clv_by_segment(customers.clv_analysis(spark, data_dir))


def top_customers_by_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 customers by predicted CLV."""
    return customer_reports.top_customers_by_clv(
        customers.clv_analysis(spark, data_dir)
    )


def clv_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of predicted CLV across ten bins."""
    return customer_reports.clv_histogram(build_valued_customers(spark, data_dir))


def clv_outliers_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted CLV quartiles per segment and the effect of outliers on the mean."""
    return customer_reports.clv_outliers_by_segment(build_master(spark, data_dir))


def churn_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, share and revenue of active and churned customers."""
    return customer_reports.churn_summary(build_valued_customers(spark, data_dir))


def churn_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the churn rate per segment."""
    return customer_reports.churn_by_segment(customers.churn_analysis(spark, data_dir))


def revenue_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return historical revenue from churned customers, per segment and overall."""
    return customer_reports.revenue_at_risk(build_master(spark, data_dir))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly trend in revenue, orders and buyers."""
    month = truncate_to_month("invoice_date").alias("invoice_month")
    return sales_reports.monthly_revenue(
        order_facts(read_lines(spark, data_dir), [month])
    )


def country_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by revenue, with cumulative shares."""
    return sales_reports.country_concentration(read_lines(spark, data_dir))


def customer_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by spend and flag those who account for 80% of the total."""
    return sales_reports.customer_pareto(read_lines(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products by revenue."""
    return sales_reports.top_products(read_lines(spark, data_dir))


def top_products_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products by revenue for each segment."""
    segmented_df = build_segmented_customers(spark, data_dir)
    return sales_reports.top_products_by_segment(
        read_lines(spark, data_dir), segmented_df
    )
