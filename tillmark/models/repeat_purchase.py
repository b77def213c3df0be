"""Repeat purchase and spend models that account for customer dropout.

Purchases follow the BG/NBD model (Fader, Hardie and Lee, 2005): each customer has their own
constant purchase rate and may drop out permanently after any repeat purchase. Spend per purchase
follows the Gamma-Gamma model, which shrinks averages based on few purchases towards the population
mean. A purchase is a calendar day with at least one invoice line.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, lit

from tillmark.models.likelihood import FitResult, log_gamma, maximize_likelihood
from tillmark.operators.joins import with_summary
from tillmark.operators.master import filter_identified_customers
from tillmark.operators.orders import purchase_days
from tillmark.operators.rfm import with_recency, with_tenure
from tillmark.workspace import materialize

_HISTORY_COLUMNS = ("repeat_purchases", "last_age_days", "age_days")

# Log-odds that a repeat buyer dropped out after their last purchase rather than remaining active.
_DROPOUT_LOG_ODDS = """(
    ln(param_a / (param_b + (repeat_purchases - 1)))
    + (param_r + repeat_purchases) * ln((param_alpha + age_days) / (param_alpha + last_age_days))
)"""

_PURCHASE_LIKELIHOOD = f"""
    - param_r * log1p(age_days / param_alpha)
    - repeat_purchases * ln(param_alpha + age_days)
    + ({log_gamma("param_r + repeat_purchases")} - {log_gamma("param_r")})
    + ({log_gamma("param_b + repeat_purchases")} - {log_gamma("param_b")})
    - ({log_gamma("param_a + param_b + repeat_purchases")} - {log_gamma("param_a + param_b")})
    + if(repeat_purchases = 0, 0, greatest({_DROPOUT_LOG_ODDS}, 0) + log1p(exp(-abs({_DROPOUT_LOG_ODDS}))))
"""

# Parameterised by q - 1, which keeps q above 1 and therefore the mean spend finite.
_SPEND_LIKELIHOOD = f"""
    {log_gamma("param_p * purchases + 1 + q_excess")}
    - {log_gamma("param_p * purchases")} - {log_gamma("1 + q_excess")}
    - param_p * purchases * log1p(param_gamma / (purchases * avg_spend))
    - (1 + q_excess) * log1p(purchases * avg_spend / param_gamma)
    - ln(avg_spend)
"""


def purchase_histories(lines: DataFrame) -> DataFrame:
    """Build both models' inputs for each customer with a dated line, materialised for reuse."""
    daily_purchases = purchase_days(lines)
    totals = daily_purchases.groupBy("customer_id").agg(
        F.count("*").alias("purchases"),
        avg("revenue").alias("avg_spend"),
        F.min("invoice_day").alias("first_purchase"),
        F.max("invoice_day").alias("last_purchase"),
    )
    return filter_identified_customers(
        with_tenure(with_recency(materialize(totals)))
    ).selectExpr(
        "customer_id",
        "purchases",
        "avg_spend",
        "purchases - 1 AS repeat_purchases",
        "tenure_days AS last_age_days",
        "tenure_days + recency AS age_days",
    )


def _with_parameters(df: DataFrame, fit: FitResult) -> DataFrame:
    return df.withColumns({name: lit(value) for name, value in fit.parameters.items()})


def fit_purchases(histories: DataFrame) -> FitResult:
    """Fit the BG/NBD model. Identical histories are evaluated once, weighted by customer count."""
    history_counts = materialize(
        histories.groupBy(*_HISTORY_COLUMNS).agg(F.count("*").alias("customers"))
    )
    initial_values = {
        "param_r": (0.25, 1),
        "param_alpha": (5, 25, 125),
        "param_a": (0.1, 1),
        "param_b": (1, 5, 25),
    }
    return maximize_likelihood(
        history_counts, _PURCHASE_LIKELIHOOD, initial_values, weight="customers"
    )


def _purchases_if_alive(
    histories: DataFrame, fit: FitResult, horizon_days: int
) -> DataFrame:
    """Compute expected purchases for an active customer, per repeat purchase count and age.

    The closed form needs a hypergeometric function, whose series converges slowly for new
    customers. Instead, the expectation for a given dropout probability is integrated numerically
    over that probability's beta distribution. The quadrature nodes are in log-odds space, dense at
    the mode and increasingly sparse in the tails.
    """
    nodes = "explode(sequence(-200, 200)) AS node"
    scale = "least(1, sqrt(1 / param_a + 1 / stays))"
    log_dropout_prob = "least(log_odds, 0) - log1p(exp(-abs(log_odds)))"
    log_density = """
        param_a * (log_chance + log1p(stays / param_a))
        + stays * (log_chance - log_odds + log1p(param_a / stays))
    """
    exposure = f"{horizon_days} / (param_alpha + age_days)"
    expected = (
        f"-expm1(-(param_r + repeat_purchases) * log1p(chance * {exposure})) / chance"
    )
    return (
        _with_parameters(
            histories.select("repeat_purchases", "age_days").distinct(), fit
        )
        .selectExpr("*", "param_b + repeat_purchases AS stays", nodes)
        .selectExpr("*", f"ln(param_a / stays) + {scale} * sinh(node / 10) AS log_odds")
        .selectExpr("*", f"{log_dropout_prob} AS log_chance")
        .selectExpr(
            "*",
            "exp(greatest(log_chance, -100)) AS chance",
            f"cosh(node / 10) * exp({log_density}) AS weight",
        )
        .groupBy("repeat_purchases", "age_days")
        .agg(expr(f"sum(weight * {expected}) / sum(weight) AS purchases_if_alive"))
    )


def predict_purchases(
    histories: DataFrame, fit: FitResult, horizon_days: int = 365
) -> DataFrame:
    """Add the fitted parameters, `p_alive` and the `expected_purchases` within the horizon."""
    expected_if_alive = _purchases_if_alive(histories, fit, horizon_days)
    return (
        _with_parameters(
            with_summary(
                histories, expected_if_alive, ["repeat_purchases", "age_days"]
            ),
            fit,
        )
        .selectExpr(
            "*",
            f"if(repeat_purchases = 0, 1, 1 / (1 + exp({_DROPOUT_LOG_ODDS}))) AS p_alive",
        )
        .selectExpr("*", "p_alive * purchases_if_alive AS expected_purchases")
        .drop("purchases_if_alive")
    )


def fit_spend(histories: DataFrame) -> FitResult:
    """Fit the Gamma-Gamma model to all purchases, including first purchases.

    Customers whose spend has overflowed to infinity are excluded and counted.
    """
    finite_spends = histories.where("avg_spend < double('inf')").select(
        "purchases", "avg_spend"
    )
    [(count, geometric_mean)] = finite_spends.selectExpr(
        "count(*)", "nvl(exp(avg(ln(avg_spend))), 1)"
    ).collect()
    initial_values = {
        "param_p": (1, 4),
        "q_excess": (0.5, 2, 8),
        "param_gamma": (geometric_mean / 2, 2 * geometric_mean, 8 * geometric_mean),
    }
    fit = maximize_likelihood(finite_spends, _SPEND_LIKELIHOOD, initial_values)
    p, q_excess, gamma = fit.parameters.values()
    parameters = {"param_p": p, "param_q": 1 + q_excess, "param_gamma": gamma}
    return replace(fit, parameters=parameters, left_out=histories.count() - count)


def predict_value(purchase_predictions: DataFrame, fit: FitResult) -> DataFrame:
    """Add the parameters, `expected_spend` and `expected_clv` to `predict_purchases` output."""
    spend_expr = "param_p * (param_gamma + purchases * avg_spend) / (param_p * purchases + param_q - 1)"
    return (
        _with_parameters(purchase_predictions, fit)
        .selectExpr("*", f"{spend_expr} AS expected_spend")
        .selectExpr("*", "expected_spend * expected_purchases AS expected_clv")
    )
