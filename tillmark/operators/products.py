"""Product retention, regular prices and customer discount dependence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr, get, sort_array, struct

from tillmark.functions.money import exact_sum, percent
from tillmark.operators.cleaning import dated_lines
from tillmark.operators.joins import lookup_join
from tillmark.operators.master import filter_identified_customers
from tillmark.workspace import materialize, materialize_table


def product_retention(lines: DataFrame) -> DataFrame:
    """Compute returning buyers, repeat buyers and median days to repurchase for each product.

    `retention_pct` covers only buyers who later purchased anything, so customer churn doesn't
    penalize a product. The median buffers one count per distinct interval, not one value per buyer.
    """
    sorted_days = sort_array(collect_set("invoice_day"))
    customer_products = materialize_table(
        filter_identified_customers(dated_lines(lines))
        .groupBy("customer_id", "stock_code")
        .agg(
            get(sorted_days, 0).alias("first_day"),
            get(sorted_days, 1).alias("next_day"),
            F.max("invoice_day").alias("last_day"),
        )
    )
    last_seen = materialize(
        customer_products.groupBy("customer_id").agg(
            F.max("last_day").alias("last_seen")
        )
    )
    return (
        lookup_join(
            customer_products.where("stock_code IS NOT NULL"),
            last_seen,
            ["customer_id"],
        )
        .groupBy("stock_code")
        .agg(
            expr("count(*) AS buyers"),
            expr("count_if(last_seen > first_day) AS returned_buyers"),
            expr("count(next_day) AS repeat_buyers"),
            percent("count(next_day)", "count_if(last_seen > first_day)").alias(
                "retention_pct"
            ),
            expr("median(datediff(next_day, first_day)) AS median_days_to_repeat"),
        )
    )


def regular_prices(lines: DataFrame) -> DataFrame:
    """Return each product's most frequent price as `regular_price`, taking the highest on ties."""
    price_counts = (
        lines.where("stock_code IS NOT NULL")
        .groupBy("stock_code", "unit_price")
        .count()
    )
    modal_price = F.max(struct("count", "unit_price"))["unit_price"]
    return price_counts.groupBy("stock_code").agg(
        modal_price.alias("regular_price"), F.sum("count").alias("line_count")
    )


def discount_dependence(lines: DataFrame, master: DataFrame) -> DataFrame:
    """Compute each customer's spend on items sold below `regular_prices` and the total discount."""
    prices = materialize(regular_prices(lines))
    priced_lines = lookup_join(
        lines, prices, ["stock_code"], "inner", line_counts=prices
    )
    discounts = (
        priced_lines.where("stock_code IS NOT NULL AND unit_price < regular_price")
        .groupBy("customer_id")
        .agg(
            exact_sum("total_price").alias("discounted_revenue"),
            exact_sum("quantity * (regular_price - unit_price)").alias(
                "discount_given"
            ),
        )
    )
    return (
        master.select("customer_id", "segment", "churn_status", "monetary")
        .join(discounts, "customer_id", "left")
        .fillna(0, ["discounted_revenue", "discount_given"])
        .withColumn("discounted_pct", percent("discounted_revenue", "monetary"))
    )
