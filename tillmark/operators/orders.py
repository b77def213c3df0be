"""Aggregate clean line items to orders and purchase days, the base grains for most analyses."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from tillmark.functions.dates import truncate_to_month
from tillmark.functions.money import sum_to_subtotal
from tillmark.operators.cleaning import dated_lines


def order_facts(lines: DataFrame, by: Sequence[str | Column] = ()) -> DataFrame:
    """Aggregate line items to one row per customer, invoice and `by` group.

    An order's many line items are usually co-located, so map-side aggregation greatly reduces the
    shuffle. Including the invoice in the key spreads a skewed customer across all partitions.
    `spend` is an exact subtotal, and `revenue` is the plain unrounded sum.
    """
    return lines.groupBy("customer_id", "invoice_no", *by).agg(
        F.min("invoice_date").alias("first_purchase"),
        F.max("invoice_date").alias("last_purchase"),
        sum_to_subtotal("total_price").alias("spend"),
        F.sum("total_price").alias("revenue"),
        count("*").alias("line_count"),
    )


def purchase_days(lines: DataFrame) -> DataFrame:
    """Aggregate `revenue` and `line_count` per customer and `invoice_day`.

    Null customer ids are kept because they count towards the latest date in the data. Each
    customer has at most one row per day, so windows partitioned by customer are safe on the result.
    """
    return (
        dated_lines(lines)
        .groupBy("customer_id", "invoice_day")
        .agg(F.sum("total_price").alias("revenue"), count("*").alias("line_count"))
    )


def purchase_months(lines: DataFrame) -> DataFrame:
    """Aggregate `revenue` per identified customer and `invoice_month`."""
    return (
        dated_lines(lines)
        .where("customer_id IS NOT NULL")
        .groupBy("customer_id", truncate_to_month("invoice_day").alias("invoice_month"))
        .agg(F.sum("total_price").alias("revenue"))
    )


def invoice_totals(lines: DataFrame) -> DataFrame:
    """Aggregate per invoice, setting `conflicting` if its lines differ in customer, country or day."""
    return (
        lines.groupBy("invoice_no")
        .agg(
            count("*").alias("line_count"),
            F.sum("quantity").alias("units"),
            F.sum("total_price").alias("order_value"),
            F.min("invoice_date").alias("first_line_at"),
            F.max("invoice_date").alias("last_line_at"),
            count_distinct("stock_code").alias("products"),
            count_distinct("customer_id").alias("customers"),
            count_distinct("country").alias("countries"),
        )
        .selectExpr(
            "*",
            """customers > 1 OR countries > 1
            OR date(first_line_at) IS DISTINCT FROM date(last_line_at) AS conflicting""",
        )
    )
