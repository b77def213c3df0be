"""Approximate aggregations that use fixed-size sketches to avoid large shuffles."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    xxhash64,
)

from tillmark.assumptions import DEFAULT_ASSUMPTIONS
from tillmark.functions.dates import truncate_to_month
from tillmark.functions.money import subtotal_to_double
from tillmark.operators.cleaning import dated_lines
from tillmark.operators.joins import with_summary
from tillmark.operators.master import filter_identified_customers
from tillmark.operators.measures import expand_grouping_sets
from tillmark.operators.rfm import SCORE_ORDERS
from tillmark.operators.segments import segment_label
from tillmark.rules import MAX_SCORE

# 2^14 HyperLogLog registers: at most 16 kB per sketch, with a standard error of 0.8%.
_HLL_BITS = 14

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000


def _merged_hll_estimate(sketch_col: str) -> Column:
    """Merge HyperLogLog sketches into a distinct count estimate that is independent of row order.

    An unmerged sketch uses an estimator that is sensitive to insertion order. Merging the sketch
    with itself disables that estimator.
    """
    merged = hll_union_agg(sketch_col)
    return hll_sketch_estimate(hll_union(merged, merged))


def approx_rfm_scores(rfm_base: DataFrame) -> DataFrame:
    """Score customers using approximate quintile boundaries. Equal values always get equal scores."""
    quantiles = ", ".join(f"{tile / MAX_SCORE}D" for tile in range(1, MAX_SCORE))
    sort_exprs = {
        score_col: f"coalesce({expr}, double('inf'))"
        for score_col, expr in SCORE_ORDERS.items()
    }
    boundaries = rfm_base.selectExpr(
        *[
            f"percentile_approx({expr}, array({quantiles}), {_PERCENTILE_ACCURACY}) AS {score_col}_cuts"
            for score_col, expr in sort_exprs.items()
        ]
    )

    def build_score(score_col: str) -> Column:
        exceeds_boundary = [
            f"int({sort_exprs[score_col]} > {score_col}_cuts[{i}])"
            for i in range(MAX_SCORE - 1)
        ]
        return F.expr(" + ".join(["1", *exceeds_boundary])).alias(score_col)

    scored = with_summary(rfm_base, boundaries).select(
        *rfm_base.columns, *map(build_score, sort_exprs)
    )
    return scored.withColumn("segment", segment_label())


def market_summaries(lines: DataFrame) -> DataFrame:
    """Aggregate revenue and mergeable customer and order sketches by month and country."""
    return lines.groupBy(
        truncate_to_month("invoice_date").alias("invoice_month"), "country"
    ).agg(
        F.sum("total_price").alias("revenue"),
        hll_sketch_agg("customer_id", _HLL_BITS).alias("customer_sketch"),
        # Hash first because sketches ignore empty strings, which are valid invoice numbers.
        hll_sketch_agg(xxhash64("invoice_no"), _HLL_BITS).alias("order_sketch"),
    )


def approx_distinct_measures(summaries: DataFrame) -> DataFrame:
    """Aggregate `market_summaries` into revenue, customers and orders for every grouping set."""
    dimensions = {"invoice_month": "by_month", "country": "by_country"}
    return (
        expand_grouping_sets(summaries, dimensions)
        .groupBy(*dimensions.values(), *dimensions)
        .agg(
            F.sum("revenue").alias("revenue"),
            _merged_hll_estimate("customer_sketch").alias("approx_customers"),
            _merged_hll_estimate("order_sketch").alias("approx_orders"),
        )
    )


def approx_order_value_percentiles(
    orders: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate order value percentiles per segment from unsplit `segmented_orders`."""
    quantiles = [percentile / 100 for percentile in percentiles]
    percentile_values = percentile_approx(
        subtotal_to_double("spend"), quantiles, _PERCENTILE_ACCURACY
    )
    return (
        filter_identified_customers(orders)
        .groupBy("segment")
        .agg(
            count("*").alias("total_orders"),
            map_from_arrays(lit(list(percentiles)), percentile_values).alias(
                "percentiles"
            ),
        )
        .selectExpr("*", "explode(percentiles) AS (percent_point, order_value)")
        .select("segment", "percent_point", "total_orders", "order_value")
    )


def approx_active_customers(
    lines: DataFrame, churn_days: int = DEFAULT_ASSUMPTIONS.churn_days
) -> DataFrame:
    """For each day with sales, estimate distinct buyers over that day and the prior `churn_days`.

    Only one sketch per day is exploded across the rolling window, rather than customer-level rows.
    """
    return (
        dated_lines(lines)
        .groupBy("invoice_day")
        .agg(hll_sketch_agg("customer_id", _HLL_BITS).alias("buyers"))
        .selectExpr("*", f"explode(sequence(0, {churn_days})) AS days_later")
        .groupBy(F.expr("date_add(invoice_day, days_later) AS activity_day"))
        .agg(
            _merged_hll_estimate("buyers").alias("approx_active"),
            F.expr("any(days_later = 0) AS has_sales"),
        )
        .where("has_sales")
        .drop("has_sales")
    )


def approx_top_products(
    lines: DataFrame, share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find products on at least `share` of each month's lines, using a frequent-items sketch.

    Products below `share - error` are never returned. Counts are accurate to within `error` times
    the month's line count.
    """
    if not 0 < error < share:
        raise ValueError("error must be positive and below share")
    # A sketch that tracks k items miscounts by less than 3 / k of the rows, which is error / 2 here.
    num_candidates = math.ceil(1 / (share - error))
    items_tracked = math.ceil(6 / error)
    return (
        dated_lines(lines.where("stock_code IS NOT NULL"))
        .groupBy(truncate_to_month("invoice_day").alias("invoice_month"))
        .agg(
            count("*").alias("month_rows"),
            F.expr(
                f"approx_top_k(stock_code, {num_candidates}, {max(items_tracked, num_candidates)}) AS top"
            ),
        )
        .selectExpr("*", "inline(top) AS (stock_code, approx_rows)")
        .where(f"approx_rows >= {share - error / 2}D * month_rows")
        .select("invoice_month", "stock_code", "month_rows", "approx_rows")
    )
