"""Revenue reports by month, country, product and customer."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    count_distinct,
    desc,
    expr,
    try_divide,
)

from tillmark.functions.money import (
    exact_sum,
    merge_subtotals_to_double,
    percent,
    subtotal_to_double,
    sum_to_subtotal,
    to_subtotal,
)
from tillmark.operators.joins import lookup_join
from tillmark.operators.master import filter_identified_customers
from tillmark.operators.ranking import top_n_per_group, with_position


def monthly_revenue(orders: DataFrame) -> DataFrame:
    """Compute revenue, order and customer counts, and month-over-month growth by `invoice_month`."""
    monthly_totals = orders.groupBy("invoice_month").agg(
        F.sum("revenue").alias("revenue"),
        count_distinct("invoice_no").alias("total_orders"),
        count_distinct("customer_id").alias("customers"),
    )
    month_window = "OVER (ORDER BY invoice_month)"
    is_consecutive = (
        f"lag(invoice_month) {month_window} = add_months(invoice_month, -1)"
    )
    return monthly_totals.selectExpr(
        "*",
        f"if({is_consecutive}, try_divide(revenue, lag(revenue) {month_window}), NULL) AS growth_factor",
    )


def _rank_by_amount_desc(
    df: DataFrame, amount_col: str, tiebreakers: Sequence[Column]
) -> DataFrame:
    """Rank by `amount_col` descending and add subtotal structs.

    `own` is the row's amount, `so_far` the running total and `overall` the grand total.
    """
    subtotals = df.withColumn("own", to_subtotal(amount_col)).select("*", "own.*")
    return with_position(
        subtotals, [desc(amount_col), *tiebreakers], running=["whole", "micros"]
    ).selectExpr(
        "*",
        "named_struct('whole', whole_so_far, 'micros', micros_so_far) AS so_far",
        "named_struct('whole', whole_total, 'micros', micros_total) AS overall",
    )


def _percent_of_overall(subtotal_col: str) -> Column:
    return 100 * try_divide(
        subtotal_to_double(subtotal_col), subtotal_to_double("overall")
    )


def country_concentration(lines: DataFrame) -> DataFrame:
    """Rank countries by revenue, with cumulative shares to show revenue concentration."""
    country_revenue = lines.groupBy("country").agg(
        exact_sum("total_price").alias("revenue")
    )
    return _rank_by_amount_desc(
        country_revenue, "revenue", [asc_nulls_last("country")]
    ).select(
        "country",
        col("position").cast("int").alias("revenue_rank"),
        "revenue",
        _percent_of_overall("own").alias("revenue_pct"),
        _percent_of_overall("so_far").alias("cumulative_pct"),
    )


def customer_pareto(lines: DataFrame) -> DataFrame:
    """Rank customers by spend with cumulative shares, flagging those in the top 80% of revenue."""
    # Compare whole numbers so that rounding errors cannot affect the result at exactly 80%.
    whole_diff, micros_diff = (
        f"(5 * (so_far.{x} - own.{x}) - 4 * overall.{x})" for x in ("whole", "micros")
    )
    spend = (
        filter_identified_customers(lines)
        .groupBy("customer_id")
        .agg(exact_sum("total_price").alias("monetary"))
    )
    return _rank_by_amount_desc(spend, "monetary", [asc("customer_id")]).select(
        "customer_id",
        "monetary",
        col("position").alias("spend_rank"),
        percent("position", "group_rows").alias("cumulative_customer_pct"),
        _percent_of_overall("so_far").alias("cumulative_revenue_pct"),
        expr(f"{whole_diff} * 1e6 + {micros_diff} < 0 AS in_top_80"),
    )


def top_products(lines: DataFrame, count: int = 10) -> DataFrame:
    """Return the top `count` products by revenue, each with its most frequent description."""
    most_frequent_description = (
        "min_by(description, (-uses, description)) FILTER (WHERE uses > 0)"
    )
    products = (
        lines.where("stock_code IS NOT NULL")
        .groupBy("stock_code", "description")
        .agg(
            F.count("description").alias("uses"),
            sum_to_subtotal("total_price").alias("spend"),
            F.sum("quantity").alias("units"),
        )
        .groupBy("stock_code")
        .agg(
            expr(most_frequent_description).alias("description"),
            merge_subtotals_to_double("spend").alias("revenue"),
            F.sum("units").alias("units"),
        )
    )
    order_by = [desc("revenue"), asc("stock_code")]
    top_ranked = top_n_per_group(products, order_by, count, "revenue_rank")
    return top_ranked.select("revenue_rank", *products.columns)


def top_products_by_segment(
    lines: DataFrame, customers: DataFrame, count: int = 10
) -> DataFrame:
    """Return the top `count` products by revenue for each segment of `segmented_customers`."""
    product_lines = filter_identified_customers(lines).where("stock_code IS NOT NULL")
    segments = customers.select("customer_id", "segment")
    products = (
        lookup_join(
            product_lines, segments, ["customer_id"], "inner", line_counts=customers
        )
        .groupBy("segment", "stock_code")
        .agg(
            exact_sum("total_price").alias("revenue"),
            count_distinct("customer_id").alias("buyers"),
        )
    )
    order_by = [desc("revenue"), asc("stock_code")]
    return top_n_per_group(
        products, order_by, count, "revenue_rank", ["segment"]
    ).select("segment", "revenue_rank", "stock_code", "revenue", "buyers")
