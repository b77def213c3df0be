"""Jobs that train models, save them under `model_folder` and use them to score customers."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.functions.dates import truncate_to_day
from tillmark.models import next_quarter, repeat_purchase, seasons
from tillmark.models.clusters import cluster_customers
from tillmark.models.likelihood import FitResult
from tillmark.models.logistic import LogisticModel
from tillmark.operators.orders import order_facts, purchase_days
from tillmark.operators.rfm import segmented_customers
from tillmark.operators.what_if import with_cutoff
from tillmark.session import run_concurrently
from tillmark.sources.tables import read_table, write_table
from tillmark.workspace import materialize, materialize_table

logger = logging.getLogger(__name__)


def _save_model(
    spark: SparkSession, model: LogisticModel | FitResult, model_folder: str, name: str
) -> None:
    write_table(model.as_table(spark), model_folder, name)


def _save_and_log_metrics(metrics: DataFrame, model_folder: str, name: str) -> None:
    logger.info(
        "%s: %s", name, write_table(metrics, model_folder, name).first().asDict()
    )


def _days_with_cutoff(lines: DataFrame, holdout_days: int) -> DataFrame:
    return with_cutoff(materialize_table(purchase_days(lines)), holdout_days)


def _examples_and_features(
    daily_purchases: DataFrame, seasonal: bool
) -> tuple[DataFrame, dict[str, str]]:
    return next_quarter.build_training_examples(
        daily_purchases
    ), next_quarter.model_features(daily_purchases, seasonal)


def train_churn_model(
    lines: DataFrame, model_folder: str, seasonal: bool = True
) -> DataFrame:
    """Train the churn model with the last quarter held out, and save it with its holdout metrics."""
    daily_purchases = _days_with_cutoff(lines, seasons.QUARTER_DAYS)
    model = next_quarter.fit_churn(*_examples_and_features(daily_purchases, seasonal))
    _save_model(lines.sparkSession, model, model_folder, "churn_model")
    histories = next_quarter.histories_at_cutoff(daily_purchases)
    predictions = materialize(next_quarter.predict_churn(histories, model))
    _save_and_log_metrics(
        next_quarter.evaluate_churn(predictions), model_folder, "churn_model_quality"
    )
    return predictions


def train_spend_model(
    lines: DataFrame, model_folder: str, seasonal: bool = True
) -> DataFrame:
    """Train the spend model with the last quarter held out, and save it with its holdout metrics."""
    daily_purchases = _days_with_cutoff(lines, seasons.QUARTER_DAYS)
    model = next_quarter.fit_activity(
        *_examples_and_features(daily_purchases, seasonal)
    )
    _save_model(lines.sparkSession, model, model_folder, "spend_model")
    histories = next_quarter.histories_at_cutoff(daily_purchases)
    predictions = materialize(next_quarter.predict_spend(histories, model))
    _save_and_log_metrics(
        next_quarter.evaluate_spend(predictions), model_folder, "spend_model_quality"
    )
    return predictions


def train_outlook_models(
    lines: DataFrame, model_folder: str, seasonal: bool = True
) -> None:
    """Train the churn and spend models on all labelled data, with no holdout, and save them."""
    examples, features = _examples_and_features(_days_with_cutoff(lines, 0), seasonal)
    churn_model, activity_model = run_concurrently(
        lines.sparkSession,
        lambda: next_quarter.fit_churn(examples, features),
        lambda: next_quarter.fit_activity(examples, features),
    )
    _save_model(lines.sparkSession, churn_model, model_folder, "churn_model")
    _save_model(lines.sparkSession, activity_model, model_folder, "spend_model")


def score_outlook(lines: DataFrame, model_folder: str) -> DataFrame:
    """Use the saved models to predict churn and spend for the quarter after the last transaction."""
    churn_model, activity_model = (
        LogisticModel.from_table(read_table(lines.sparkSession, model_folder, name))
        for name in ("churn_model", "spend_model")
    )
    histories = next_quarter.histories_at_cutoff(_days_with_cutoff(lines, 0))
    return next_quarter.predict_outlook(histories, churn_model, activity_model)


def forecast_revenue(lines: DataFrame, model_folder: str) -> DataFrame:
    """Forecast daily revenue for the last and next quarters, and save the last one's backtest metrics."""
    forecast = seasons.revenue_forecast(lines)
    _save_and_log_metrics(
        seasons.evaluate_forecast(forecast), model_folder, "revenue_forecast_quality"
    )
    return forecast


def train_churn_factors(lines: DataFrame, model_folder: str) -> DataFrame:
    """Train and save the churn factor model on all labelled data, and explain each customer's risk."""
    orders = materialize_table(
        order_facts(lines, [truncate_to_day("invoice_date").alias("invoice_day")])
    )
    daily_purchases = (
        with_cutoff(orders, 0)
        .where("invoice_day IS NOT NULL")
        .groupBy("customer_id", "invoice_day", "cutoff")
        .agg(F.sum("revenue").alias("revenue"), F.sum("line_count").alias("line_count"))
    )

    def build_segmented_histories() -> DataFrame:
        segments = segmented_customers(orders).select("customer_id", "segment")
        return materialize(
            next_quarter.histories_at_cutoff(daily_purchases).join(
                segments, "customer_id"
            )
        )

    model, customers = run_concurrently(
        lines.sparkSession,
        lambda: next_quarter.fit_churn_factors(
            next_quarter.build_training_examples(daily_purchases)
        ),
        build_segmented_histories,
    )
    _save_model(lines.sparkSession, model, model_folder, "churn_factor_model")
    return next_quarter.explain_churn(customers, model)


def train_purchase_model(lines: DataFrame, model_folder: str) -> DataFrame:
    """Fit the BG/NBD model, save its parameters and convergence status, and predict purchases."""
    histories = repeat_purchase.purchase_histories(lines)
    fit = repeat_purchase.fit_purchases(histories)
    _save_model(lines.sparkSession, fit, model_folder, "purchase_model")
    return repeat_purchase.predict_purchases(histories, fit).drop(
        "purchases", "avg_spend"
    )


def train_value_model(lines: DataFrame, model_folder: str) -> DataFrame:
    """Fit and save the BG/NBD and Gamma-Gamma models, and multiply their predictions to estimate CLV."""
    histories = repeat_purchase.purchase_histories(lines)
    purchase_fit, spend_fit = run_concurrently(
        lines.sparkSession,
        lambda: repeat_purchase.fit_purchases(histories),
        lambda: repeat_purchase.fit_spend(histories),
    )
    _save_model(lines.sparkSession, purchase_fit, model_folder, "purchase_model")
    _save_model(lines.sparkSession, spend_fit, model_folder, "purchase_value_model")
    purchases = repeat_purchase.predict_purchases(histories, purchase_fit)
    return repeat_purchase.predict_value(purchases, spend_fit).select(
        "customer_id",
        "purchases",
        "avg_spend",
        *spend_fit.parameters,
        "expected_spend",
        "expected_purchases",
        "expected_clv",
    )


def train_clusters(master: DataFrame, model_folder: str) -> DataFrame:
    """Cluster the customers and save the centroids and feature scaling parameters."""
    clustering = cluster_customers(master)
    write_table(clustering.centres.coalesce(1), model_folder, "cluster_centres")
    write_table(clustering.scaling, model_folder, "cluster_scaling")
    return clustering.customers
