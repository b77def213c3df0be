"""Reports on data that cleaning excludes from customer tables: refunds and unattributed sales."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tillmark.functions.dates import days_between, truncate_to_month
from tillmark.functions.money import exact_sum, exact_sum_if, percent
from tillmark.operators.as_of import as_of_join
from tillmark.operators.cleaning import (
    CANCELLED,
    IS_SALE,
    MISSING_CUSTOMER,
    clean_transactions,
    typed_lines,
)
from tillmark.operators.master import filter_identified_customers

IS_REFUND = f"({CANCELLED} AND parsed_quantity < 0 AND parsed_unit_price > 0)"


def cancellation_matches(raw: DataFrame) -> DataFrame:
    """Match each cancelled line to the customer's latest prior purchase of the same product.

    Cancellations don't reference the original invoice, so the match is a heuristic.
    """
    output_columns = ["invoice_no", "stock_code", "customer_id", "quantity"]
    cancellations = typed_lines(raw, CANCELLED).selectExpr(
        *output_columns, "invoice_date AS cancelled_at"
    )
    join_keys = ["customer_id", "stock_code"]
    purchases = clean_transactions(raw).selectExpr(
        *join_keys, "invoice_date AS purchased_at", "invoice_no AS purchase_invoice_no"
    )
    return as_of_join(
        cancellations, purchases, join_keys, "cancelled_at", "purchased_at"
    ).select(
        *cancellations.columns,
        "purchase_invoice_no",
        "purchased_at",
        days_between("purchased_at", "cancelled_at").alias("days_between"),
    )


def _net_revenue(
    sales_and_refunds: DataFrame, group_key: str, *extra_aggs: Column
) -> DataFrame:
    return (
        sales_and_refunds.groupBy(group_key)
        .agg(
            *extra_aggs,
            exact_sum_if("quantity > 0", "total_price").alias("gross_revenue"),
            exact_sum_if("quantity < 0", "-total_price").alias("refunded"),
            exact_sum("total_price").alias("net_revenue"),
        )
        .withColumn("refund_pct", percent("refunded", "gross_revenue"))
    )


def customer_net_revenue(raw: DataFrame) -> DataFrame:
    """Return gross revenue, refunds and net revenue per customer."""
    lines = typed_lines(raw, f"NOT {MISSING_CUSTOMER} AND ({IS_SALE} OR {IS_REFUND})")
    return _net_revenue(filter_identified_customers(lines), "customer_id")


def product_net_revenue(raw: DataFrame) -> DataFrame:
    """Return units sold and returned, and gross and net revenue, per product.

    Includes lines without a customer. A product that looks like a best seller in the clean lines
    may owe that to one large order that was cancelled minutes later.
    """
    return _net_revenue(
        typed_lines(raw, f"{IS_SALE} OR {IS_REFUND}"),
        "stock_code",
        expr("sum(greatest(quantity, 0)) AS units_sold"),
        expr("-sum(least(quantity, 0)) AS units_returned"),
    )


def unattributed_revenue(raw: DataFrame) -> DataFrame:
    """Return the share of sales without a valid customer id, by month and country."""
    return (
        typed_lines(raw, IS_SALE)
        .groupBy(truncate_to_month("invoice_date").alias("invoice_month"), "country")
        .agg(
            expr("count(*) AS sale_rows"),
            expr("sum(total_price) AS revenue"),
            expr("count_if(customer_id IS NULL) AS unattributed_rows"),
            expr(
                "sum(if(customer_id IS NULL, total_price, 0)) AS unattributed_revenue"
            ),
        )
        .withColumn("unattributed_pct", percent("unattributed_revenue", "revenue"))
    )
