"""Summaries of the customer tables by segment, customer lifetime value (CLV) and churn.

Window functions here run over a fixed number of aggregated rows, such as the nine segments.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count_if,
    desc,
    element_at,
    expr,
    lit,
    try_element_at,
)

from tillmark.functions.money import (
    exact_sum,
    exact_sum_if,
    percent,
    round_half_away_from_zero,
)
from tillmark.operators.joins import with_summary
from tillmark.operators.master import IS_CHURNED
from tillmark.operators.ranking import order_statistics, top_n_per_group
from tillmark.operators.rfm import RFM_VALUES
from tillmark.operators.segments import expand_score_cells, segment_label
from tillmark.rules import SCORE_COLUMNS, MAX_SCORE

# Lower bounds of the CLV bands. Bands widen at higher values, where the data is sparser.
CLV_BAND_EDGES = (0, 100, 250, 500, 1_000, 2_500, 5_000, 10_000, 25_000, 100_000)


def segment_report(segmented: DataFrame) -> DataFrame:
    """Return customer count, average spend and revenue per segment, by descending revenue."""
    return (
        segmented.groupBy("segment")
        .agg(F.count("*").alias("customers"), exact_sum("monetary").alias("revenue"))
        .select(
            "segment",
            "customers",
            round_half_away_from_zero("revenue / customers").alias("avg_monetary"),
            round_half_away_from_zero("revenue").alias("total_revenue"),
        )
        .orderBy(desc("total_revenue"), "segment")
    )


def segment_shares(master: DataFrame) -> DataFrame:
    """Return each segment's share of customers and of revenue."""
    total_revenue = "sum(revenue) OVER ()"
    cumulative_revenue = "sum(revenue) OVER (ORDER BY revenue DESC, segment)"
    return (
        master.groupBy("segment")
        .agg(F.count("*").alias("customers"), exact_sum("monetary").alias("revenue"))
        .withColumns(
            {
                "customer_pct": percent("customers", "sum(customers) OVER ()"),
                "revenue_pct": percent("revenue", total_revenue),
                "cumulative_revenue_pct": percent(cumulative_revenue, total_revenue),
            }
        )
    )


def recency_frequency_map(master: DataFrame) -> DataFrame:
    """Aggregate customers and revenue by recency, frequency and segment for a scatter plot."""
    return master.groupBy("recency", "frequency", "segment").agg(
        F.count("*").alias("customers"), exact_sum("monetary").alias("revenue")
    )


def rfm_cell_grid(master: DataFrame) -> DataFrame:
    """Return customer count, churn and revenue for all 125 RFM cells, including empty ones."""
    empty_cells = expand_score_cells(
        master.sparkSession.range(1, numPartitions=1)
    ).select(*SCORE_COLUMNS)
    return (
        master.unionByName(empty_cells, allowMissingColumns=True)
        .groupBy(*SCORE_COLUMNS)
        .agg(
            segment_label().alias("segment"),
            F.count("customer_id").alias("customers"),
            expr(f"count_if({IS_CHURNED}) AS churned_customers"),
            exact_sum("coalesce(monetary, 0)").alias("revenue"),
        )
    )


def score_boundaries(scored: DataFrame) -> DataFrame:
    """Return the range of recency, frequency and monetary values covered by each score.

    `tied_customers` counts customers whose value also occurs under another score, meaning their
    score was decided by the customer id tiebreaker.
    """
    stack_args = [
        f"'{measure}', double({measure}), {score}"
        for measure, score in zip(RFM_VALUES, SCORE_COLUMNS)
    ]
    score_count_exprs = [
        f"{score}, count_if(score = {score})" for score in range(1, MAX_SCORE + 1)
    ]
    return (
        scored.selectExpr(
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (measure, value, score)"
        )
        .groupBy("measure", "value")
        .agg(
            expr(f"map({', '.join(score_count_exprs)}) AS per_score"),
            expr("min(score) < max(score) AS is_tied"),
        )
        .selectExpr("*", "explode(per_score) AS (score, customers)")
        .where("customers > 0")
        .groupBy("measure", "score")
        .agg(
            F.sum("customers").alias("customers"),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
            expr("sum(if(is_tied, customers, 0)) AS tied_customers"),
        )
    )


def average_tenure(tenure: DataFrame) -> DataFrame:
    """Return the mean tenure of customers who purchased on more than one day."""
    return tenure.where("tenure_days > 0").selectExpr(
        "count(*) AS customers", "avg(tenure_days) AS avg_tenure_days"
    )


def clv_by_segment(clv: DataFrame) -> DataFrame:
    """Return historical and predicted CLV per segment, by descending total predicted CLV."""
    return (
        clv.groupBy("segment")
        .agg(
            F.count("*").alias("customers"),
            exact_sum("historical_clv").alias("historical"),
            exact_sum("predicted_clv").alias("predicted"),
        )
        .select(
            "segment",
            "customers",
            round_half_away_from_zero("historical / customers").alias(
                "avg_historical_clv"
            ),
            round_half_away_from_zero("predicted / customers").alias(
                "avg_predicted_clv"
            ),
            round_half_away_from_zero("predicted").alias("total_predicted_clv"),
        )
        .orderBy(desc("total_predicted_clv"), "segment")
    )


def top_customers_by_clv(clv: DataFrame, count: int = 20) -> DataFrame:
    """Return the `count` customers with the highest predicted CLV."""
    sort_order = [desc("predicted_clv"), asc("customer_id")]
    return top_n_per_group(clv, sort_order, count, "clv_rank").select(
        "clv_rank", "customer_id", "segment", "historical_clv", "predicted_clv"
    )


def clv_histogram(
    master: DataFrame, edges: Sequence[float] = CLV_BAND_EDGES
) -> DataFrame:
    """Return customer count and predicted CLV per band of `edges`; the last band is unbounded."""
    if not edges or edges[0] > 0 or any(low >= high for low, high in pairwise(edges)):
        raise ValueError(
            "edges must rise, and start at or below 0 so that no customer is left out"
        )
    lower_bounds = lit([float(edge) for edge in edges])
    band_no = expr(
        " + ".join(f"int(predicted_clv >= double({edge}))" for edge in edges)
    )
    empty_bands = master.sparkSession.sql(
        f"SELECT explode(sequence(1, {len(edges)})) AS band_no"
    )
    return (
        master.withColumn("band_no", band_no)
        .unionByName(empty_bands, allowMissingColumns=True)
        .groupBy("band_no")
        .agg(
            element_at(lower_bounds, col("band_no")).alias("clv_from"),
            try_element_at(lower_bounds, col("band_no") + 1).alias("clv_to"),
            F.count("customer_id").alias("customers"),
            exact_sum("coalesce(predicted_clv, 0)").alias("total_predicted_clv"),
        )
        .withColumn("customer_pct", percent("customers", "sum(customers) OVER ()"))
    )


def clv_outliers_by_segment(master: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Return exact predicted CLV quartiles per segment, and the mean with and without outliers.

    An outlier is more than `iqr_multiplier` interquartile ranges above the third quartile.
    """
    quartiles = {
        "q1_clv": "(n + 3) DIV 4",
        "median_clv": "(n + 1) DIV 2",
        "q3_clv": "n - n DIV 4",
    }
    positions = list(quartiles.values())
    quartile_values = order_statistics(
        master, ["segment"], "predicted_clv", "customer_id", positions
    )
    segment_quartiles = quartile_values.groupBy("segment").agg(
        *[
            expr(f"max(sort_value) FILTER (WHERE target = {target}) AS {name}")
            for target, name in enumerate(quartiles)
        ]
    )
    value, q1, q3 = (
        f"rint({name} * 100)" for name in ("predicted_clv", "q1_clv", "q3_clv")
    )
    return (
        with_summary(master, segment_quartiles, ["segment"])
        .selectExpr(
            "*", f"{value} > {q3} + {iqr_multiplier} * ({q3} - {q1}) AS is_outlier"
        )
        .groupBy("segment")
        .agg(
            F.count("*").alias("customers"),
            *[F.max(name).alias(name) for name in quartiles],
            count_if("is_outlier").alias("outliers"),
            avg("predicted_clv").alias("avg_clv"),
            expr(
                "avg(predicted_clv) FILTER (WHERE NOT is_outlier) AS avg_clv_without_outliers"
            ),
        )
    )


def churn_summary(churn: DataFrame) -> DataFrame:
    """Return customer count, customer share and revenue by churn status."""
    return (
        churn.groupBy("churn_status")
        .agg(F.count("*").alias("customers"), exact_sum("monetary").alias("revenue"))
        .select(
            "churn_status",
            "customers",
            round_half_away_from_zero(
                "customers * 100D / sum(customers) OVER ()"
            ).alias("percentage"),
            round_half_away_from_zero("revenue").alias("total_revenue"),
        )
    )


def churn_by_segment(churn: DataFrame) -> DataFrame:
    """Return the churn rate per segment, in descending order."""
    return (
        churn.groupBy("segment")
        .agg(
            F.count("*").alias("total_customers"),
            expr(f"count_if({IS_CHURNED}) AS churned_customers"),
        )
        .withColumn(
            "churn_rate_pct",
            round_half_away_from_zero("churned_customers * 100D / total_customers"),
        )
        .orderBy(desc("churn_rate_pct"), "segment")
    )


def revenue_at_risk(master: DataFrame) -> DataFrame:
    """Return historical revenue from churned customers per segment, plus an 'All' total row."""
    total_row = master.sparkSession.sql("SELECT 'All' AS segment")
    total_at_risk = "max(if(segment = 'All', revenue_at_risk, NULL)) OVER ()"
    return (
        master.withColumn("segment", expr("explode(array(segment, 'All'))"))
        .unionByName(total_row, allowMissingColumns=True)
        .groupBy("segment")
        .agg(
            expr(f"count_if({IS_CHURNED}) AS churned_customers"),
            exact_sum("coalesce(monetary, 0)").alias("revenue"),
            exact_sum_if(IS_CHURNED, "monetary").alias("revenue_at_risk"),
        )
        .withColumns(
            {
                "at_risk_pct": percent("revenue_at_risk", "revenue"),
                "share_of_risk_pct": percent("revenue_at_risk", total_at_risk),
            }
        )
    )
