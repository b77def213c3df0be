"""Next-quarter churn and spend prediction, trained on past quarters.

Features are computed from a customer's purchases up to an as-of date, the *origin*, and labels from
the following 91 days. The training set includes every quarter since the customer's first purchase
whose outcome is known.
"""

import json
import sys

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, collect_list, sort_array, struct

from tillmark.assumptions import DEFAULT_ASSUMPTIONS
from tillmark.models.logistic import LogisticModel
from tillmark.models.seasons import QUARTER_DAYS, SeasonalModel
from tillmark.operators.joins import with_summary
from tillmark.operators.master import filter_identified_customers
from tillmark.workspace import materialize_table

# Caps sums that an extreme price has overflowed to infinity. Finite values are unaffected.
_MAX_DOUBLE = f"{sys.float_info.max}D"
_AVG_SPEND = f"least(past_spend / purchases, {_MAX_DOUBLE})"

_ACTIVITY_FEATURES = {
    "silence": "log1p(days_silent)",
    "age": "log1p(age_days)",
    "purchase_count": "ln(purchases)",
    "last_quarter": "log1p(purchases_last_quarter)",
    "last_year": "log1p(purchases_last_year)",
    "missed_purchases": "log1p(days_silent * purchases / (age_days - days_silent + 30))",
    "daily_habit": f"-ln(1 - purchases_last_quarter / {QUARTER_DAYS + 1})",
}

# Features with low collinearity, so that each effect can be interpreted on its own.
CHURN_FACTORS = {
    "days_silent": "days_silent",
    "purchase_days": "purchases",
    "days_as_customer": "age_days",
    "spend_per_purchase": _AVG_SPEND,
    "lines_per_purchase": "past_lines / purchases",
}


def _histories_as_of(daily_purchases: DataFrame, origins_expr: str) -> DataFrame:
    """Compute each customer's point-in-time history and outcome for every origin date.

    `origins_expr` is a SQL array expression that may reference the customer's `days` column. That
    column has at most one entry per calendar day and is shuffled once for any number of origins.
    """

    def build_sum_expr(field: str, array_col: str) -> str:
        return f"aggregate({array_col}, 0D, (total, day) -> total + day.{field})"

    def build_count_expr(condition: str) -> str:
        return f"bigint(size(filter(past, day -> {condition})))"

    day_struct = struct("invoice_day", "revenue", "line_count")
    days_ago = "datediff(origin, day.invoice_day)"
    return (
        filter_identified_customers(daily_purchases)
        .groupBy("customer_id", "cutoff")
        .agg(sort_array(collect_list(day_struct)).alias("days"))
        .selectExpr("*", f"explode({origins_expr}) AS origin")
        .where("days[0].invoice_day <= origin")
        .selectExpr(
            "customer_id",
            "origin",
            f"filter(days, day -> {days_ago} >= 0) AS past",
            f"filter(days, day -> {days_ago} < 0 AND {days_ago} >= -{QUARTER_DAYS}) AS outcome",
        )
        .selectExpr(
            "customer_id",
            "origin",
            "bigint(datediff(origin, array_max(past.invoice_day))) AS days_silent",
            "bigint(datediff(origin, array_min(past.invoice_day))) AS age_days",
            "bigint(size(past)) AS purchases",
            f"{build_count_expr(f'{days_ago} < {QUARTER_DAYS}')} AS purchases_last_quarter",
            f"{build_count_expr(f'{days_ago} < 365')} AS purchases_last_year",
            f"{build_sum_expr('revenue', 'past')} AS past_spend",
            f"{build_sum_expr('line_count', 'past')} AS past_lines",
            "bigint(size(outcome)) AS actual_purchases",
            f"{build_sum_expr('revenue', 'outcome')} AS actual_spend",
        )
    )


def build_training_examples(daily_purchases: DataFrame) -> DataFrame:
    """Materialise all histories whose outcome is known by the `cutoff` of `purchase_days`.

    Origins step back from the cutoff one quarter at a time, up to the customer's first purchase.
    """
    num_quarters = (
        f"greatest(int(datediff(cutoff, days[0].invoice_day) DIV {QUARTER_DAYS}), 1)"
    )
    origins_expr = f"transform(sequence(1, {num_quarters}), back -> cutoff - {QUARTER_DAYS} * back)"
    return materialize_table(
        _histories_as_of(daily_purchases.where("invoice_day <= cutoff"), origins_expr)
    )


def histories_at_cutoff(daily_purchases: DataFrame) -> DataFrame:
    """Return customer histories as of the `cutoff`. Later days only affect `actual_` columns."""
    return _histories_as_of(daily_purchases, "array(cutoff)")


def model_features(daily_purchases: DataFrame, seasonal: bool = True) -> dict[str, str]:
    """Return the activity features and, if `seasonal`, the quarter-on-quarter seasonal change.

    Seasonality is estimated from all buyers up to the `cutoff`, so that a peak quarter isn't
    mistaken for a lasting increase in activity. Months missing from the history are neutral.
    """
    if not seasonal:
        return _ACTIVITY_FEATURES
    daily_buyers = (
        filter_identified_customers(daily_purchases)
        .where("invoice_day <= cutoff")
        .groupBy("invoice_day")
        .count()
    )
    changes_json = json.dumps(
        SeasonalModel.fit(dict(daily_buyers.collect())).coming_change()
    )
    change_expr = (
        f"element_at(from_json('{changes_json}', 'ARRAY<DOUBLE>'), dayofyear(origin))"
    )
    return {**_ACTIVITY_FEATURES, "season_change": change_expr}


def fit_churn(examples: DataFrame, features: dict[str, str]) -> LogisticModel:
    """Fit a model for the probability of making no purchase in the next quarter."""
    return LogisticModel.fit(examples, features, "actual_purchases = 0")


def predict_churn(histories: DataFrame, model: LogisticModel) -> DataFrame:
    """Return each customer's `churn_probability` and the observed `churned` label."""
    return histories.selectExpr(
        "customer_id",
        "days_silent",
        "actual_purchases = 0 AS churned",
        f"{model.probability} AS churn_probability",
    )


def evaluate_churn(predictions: DataFrame) -> DataFrame:
    """Compute ROC AUC and mean squared error, with the best constant predictor as a baseline.

    For the AUC, probabilities are bucketed to four decimals to bound the number of rows sorted.
    """
    buckets = predictions.groupBy(F.expr("rint(churn_probability * 1e4) AS level")).agg(
        F.expr("double(count_if(churned)) AS gone"),
        F.expr("double(count_if(NOT churned)) AS stayed"),
        F.expr("sum(pow(churn_probability - int(churned), 2)) AS squared_error"),
    )
    ranked = buckets.selectExpr(
        "*", "sum(stayed) OVER (ORDER BY level) - stayed / 2 AS outranked"
    )
    return ranked.selectExpr(
        "bigint(sum(gone + stayed)) AS customers",
        "try_divide(sum(gone * outranked), sum(gone) * sum(stayed)) AS area_under_roc",
        "sum(squared_error) / sum(gone + stayed) AS mean_squared_error",
        "sum(gone) * sum(stayed) / pow(sum(gone + stayed), 2) AS constant_squared_error",
    )


def fit_activity(examples: DataFrame, features: dict[str, str]) -> LogisticModel:
    """Fit a model for the fraction of days in a quarter on which a customer buys.

    Spend is too heavy-tailed to be a regression target. A fraction of days is bounded, so even an
    extreme outlier gets a reasonable forecast.
    """
    return LogisticModel.fit(examples, features, f"actual_purchases / {QUARTER_DAYS}")


def _expected_spend(activity_model: LogisticModel) -> str:
    """Return SQL for expected purchase days multiplied by average spend per purchase day."""
    return f"least({QUARTER_DAYS} * {activity_model.probability} * {_AVG_SPEND}, {_MAX_DOUBLE})"


def predict_spend(histories: DataFrame, model: LogisticModel) -> DataFrame:
    """Return each customer's `predicted_spend`, formula-based baseline and actual spend."""
    tenure = f"greatest(age_days - days_silent, {DEFAULT_ASSUMPTIONS.floor_days})"
    return histories.selectExpr(
        "customer_id",
        "past_spend",
        "actual_spend",
        f"past_spend * {QUARTER_DAYS} / {tenure} AS formula_spend",
        f"{_expected_spend(model)} AS predicted_spend",
    )


def evaluate_spend(predictions: DataFrame) -> DataFrame:
    """Compute spend totals and the mean absolute errors of the model and the baseline formula."""
    return predictions.selectExpr(
        "count(*) AS customers",
        "sum(actual_spend) AS actual_total",
        "sum(predicted_spend) AS predicted_total",
        "avg(abs(predicted_spend - actual_spend)) AS mean_abs_error",
        "avg(abs(formula_spend - actual_spend)) AS formula_abs_error",
    )


def predict_outlook(
    histories: DataFrame, churn_model: LogisticModel, activity_model: LogisticModel
) -> DataFrame:
    """Predict churn and spend for a quarter whose outcome is not yet known."""
    return histories.selectExpr(
        "customer_id",
        "origin AS scored_on",
        "days_silent",
        f"{churn_model.probability} AS churn_probability",
        f"{_expected_spend(activity_model)} AS predicted_spend",
    )


def fit_churn_factors(examples: DataFrame) -> LogisticModel:
    """Fit a churn model on `CHURN_FACTORS` only, trading a little accuracy for interpretability."""
    features = {name: f"log1p({expr})" for name, expr in CHURN_FACTORS.items()}
    has_finite_spend = f"past_spend <= {_MAX_DOUBLE}"
    return LogisticModel.fit(
        examples, features, "actual_purchases = 0", has_finite_spend
    )


def explain_churn(customers: DataFrame, model: LogisticModel) -> DataFrame:
    """Return one row per customer and factor, given materialised histories with a `segment`.

    `risk_effect` is the factor's contribution to the log-odds of churn, relative to an average
    customer; `risk_rank` 1 is the largest. `segment_risk_effect` is its mean within the segment.
    """
    factor_structs = [
        f"({term.effect} AS risk_effect, '{term.name}' AS factor,"
        f" double({CHURN_FACTORS[term.name]}) AS factor_value)"
        for term in model.terms
    ]
    effects = customers.selectExpr(
        "customer_id",
        "segment",
        f"{model.probability} AS churn_probability",
        f"posexplode(sort_array(array({', '.join(factor_structs)}), false)) AS (place, found)",
    ).selectExpr(
        "* EXCEPT (place, found)",
        "found.factor",
        "found.factor_value",
        "found.risk_effect",
        "place + 1 AS risk_rank",
    )
    group_keys = ["segment", "factor"]
    segment_effects = effects.groupBy(*group_keys).agg(
        avg("risk_effect").alias("segment_risk_effect")
    )
    return with_summary(effects, segment_effects, group_keys)
