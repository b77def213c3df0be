"""Customer-level tables, from RFM metrics to the final customer master."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.operators import master, rfm
from tillmark.operators.segments import with_segment
from tillmark.queries.inputs import build_master, build_segmented_customers, read_lines


def rfm_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's recency, frequency and monetary value."""
    return rfm.rfm_base(read_lines(spark, data_dir))


def rfm_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return RFM values with their exact quintile scores."""
    return rfm.with_scores(rfm_base(spark, data_dir))


def rfm_segmented(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return RFM scores with their three-digit code and business segment."""
    return with_segment(rfm_scored(spark, data_dir))


def rfm_segmented_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and segment customers per country, so the domestic market doesn't skew the quintiles."""
    return rfm.segmented_within(read_lines(spark, data_dir), "country")


def customer_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's first and last purchase dates and the days between them."""
    return rfm.customer_tenure(read_lines(spark, data_dir))


def clv_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's historical CLV and predicted CLV for the next twelve months."""
    return master.clv_analysis(build_segmented_customers(spark, data_dir))


def churn_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag customers as churned after more than 90 days without a purchase."""
    return master.churn_analysis(build_segmented_customers(spark, data_dir))


def customer_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer with RFM scores, segment, CLV and churn status."""
    return build_master(spark, data_dir)
