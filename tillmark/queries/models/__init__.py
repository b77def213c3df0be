"""Model training and prediction queries. Each model is saved with its evaluation metrics."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.models.rule_tuning import tune_segment_rules
from tillmark.plans import training
from tillmark.queries.inputs import build_master, read_lines
from tillmark.workspace import new_folder


def rfm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit nine customer clusters for comparison with the nine rule-based segments."""
    return training.train_clusters(
        build_master(spark, data_dir), new_folder(spark, "models")
    )


def churn_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's churn probability, evaluated on the last 91 days."""
    return training.train_churn_model(
        read_lines(spark, data_dir), new_folder(spark, "models")
    )


def future_spend_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's next-quarter spend, evaluated on the last 91 days."""
    return training.train_spend_model(
        read_lines(spark, data_dir), new_folder(spark, "models")
    )


def next_quarter_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's churn probability and spend for the 91 days after the data ends."""
    lines_df = read_lines(spark, data_dir)
    model_dir = new_folder(spark, "models")
    training.train_outlook_models(lines_df, model_dir)
    return training.score_outlook(lines_df, model_dir)


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 91 days of daily revenue by trend, season and weekday, backtested on the last 91."""
    return training.forecast_revenue(
        read_lines(spark, data_dir), new_folder(spark, "models")
    )


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each customer's probability of being active and expected purchases over a year."""
    return training.train_purchase_model(
        read_lines(spark, data_dir), new_folder(spark, "models")
    )


def probabilistic_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each customer's one-year CLV, adjusted for churn."""
    return training.train_value_model(
        read_lines(spark, data_dir), new_folder(spark, "models")
    )


def churn_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the purchase history features that raise churn risk, per customer and segment."""
    return training.train_churn_factors(
        read_lines(spark, data_dir), new_folder(spark, "models")
    )


def segment_rule_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Widen score bounds to shrink the catch-all segment while preserving each label's meaning."""
    return tune_segment_rules(build_master(spark, data_dir))
