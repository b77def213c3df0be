"""Growth analysis: customer acquisition, retention and churn, and the value of entry products.

Window functions here run over days or months, so their size is bounded by the date range rather
than the data volume.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, lit

from tillmark.functions.dates import truncate_to_month
from tillmark.functions.money import exact_sum, percent
from tillmark.operators.cleaning import dated_lines
from tillmark.operators.joins import prefilter_by_keys
from tillmark.operators.master import IS_CHURNED, filter_identified_customers
from tillmark.operators.orders import purchase_days, purchase_months
from tillmark.operators.rfm import with_recency, with_tenure
from tillmark.workspace import materialize

# Revenue bridge components, from a customer's monthly `revenue` and prior-month revenue (`before`).
_REVENUE_MOVEMENT_EXPRS = {
    "opening_revenue": "before",
    "new_revenue": "if(is_new, revenue, 0)",
    "returning_revenue": "if(NOT is_new AND before IS NULL, revenue, 0)",
    "expansion": "greatest(revenue - before, 0)",
    "contraction": "greatest(before - revenue, 0)",
    "lapsed_revenue": "if(revenue IS NULL, before, 0)",
    "closing_revenue": "revenue",
}


def revenue_bridge(lines: DataFrame) -> DataFrame:
    """Break down the month-over-month change in revenue from identified customers.

    New customers, reactivated customers and expansion add to the opening revenue. Contraction and
    lapsed customers (no purchase that month) subtract from it. Returns one row per month with
    opening or closing revenue, up to the last month with sales.
    """
    customer_window = "OVER (PARTITION BY customer_id ORDER BY invoice_month)"
    is_consecutive = (
        f"lag(invoice_month) {customer_window} = add_months(invoice_month, -1)"
    )
    lapse_row = "(add_months(invoice_month, 1), double(NULL), revenue, false)"
    purchase_row = "(invoice_month, revenue, before, is_new)"
    row_schema = (
        "STRUCT<invoice_month DATE, revenue DOUBLE, before DOUBLE, is_new BOOLEAN>"
    )
    return (
        purchase_months(lines)
        .selectExpr(
            "*",
            f"if({is_consecutive}, lag(revenue) {customer_window}, NULL) AS before",
            f"row_number() {customer_window} = 1 AS is_new",
            f"lead(invoice_month) {customer_window} <=> add_months(invoice_month, 1) AS stays",
        )
        .selectExpr(
            f"inline(slice(array({purchase_row}, {lapse_row}::{row_schema}), 1, if(stays, 1, 2)))"
        )
        .groupBy("invoice_month")
        .agg(
            *[
                F.expr(f"nvl(sum({expr}), 0) AS {name}")
                for name, expr in _REVENUE_MOVEMENT_EXPRS.items()
            ]
        )
        .selectExpr("*", "max(invoice_month) OVER () AS month_after_data")
        .where("invoice_month < month_after_data")
        .drop("month_after_data")
    )


def second_purchase_rates(
    lines: DataFrame, window_days: Sequence[int] = (30, 60, 90, 180)
) -> DataFrame:
    """Return each monthly cohort's repeat purchase rate within each of `window_days`.

    A repeat purchase must fall on a later day than the first. Only customers whose window has fully
    elapsed are counted, to avoid bias against recent cohorts.
    """
    next_day = "lead(invoice_day) OVER (PARTITION BY customer_id ORDER BY invoice_day)"
    customers = materialize(
        purchase_days(lines)
        .selectExpr("*", f"{next_day} AS next_day")
        .groupBy("customer_id")
        .agg(
            F.min("invoice_day").alias("first_purchase"),
            F.max("invoice_day").alias("last_purchase"),
            F.expr("datediff(min(next_day), min(invoice_day)) AS days_to_second"),
        )
    )
    return (
        filter_identified_customers(with_tenure(with_recency(customers)))
        .withColumn("within_days", explode(lit(sorted(set(window_days)))))
        .where("tenure_days + recency >= within_days")
        .groupBy(
            truncate_to_month("first_purchase").alias("cohort_month"), "within_days"
        )
        .agg(
            count("*").alias("customers"),
            F.expr("count_if(days_to_second <= within_days) AS repeat_customers"),
        )
        .withColumn("repeat_pct", percent("repeat_customers", "customers"))
    )


def entry_product_value(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Return repeat rate, churn rate and mean CLV of `valued_customers` by first-day product."""
    purchases = filter_identified_customers(
        dated_lines(lines.where("stock_code IS NOT NULL"))
    )
    outcomes = customers.selectExpr(
        "customer_id",
        "date(first_purchase) AS invoice_day",
        "tenure_days > 0 AS came_back",
        f"{IS_CHURNED} AS churned",
        "predicted_clv",
    )
    join_keys = ["customer_id", "invoice_day"]
    candidates = prefilter_by_keys(
        purchases.select(*join_keys, "stock_code"), outcomes, join_keys
    ).distinct()
    return (
        candidates.join(outcomes, join_keys)
        .groupBy("stock_code")
        .agg(
            count("*").alias("customers_won"),
            percent("count_if(came_back)", "count(*)").alias("repeat_pct"),
            percent("count_if(churned)", "count(*)").alias("churn_rate_pct"),
            (exact_sum("predicted_clv") / count("*")).alias("avg_predicted_clv"),
        )
    )
