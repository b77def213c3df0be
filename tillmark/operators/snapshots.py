"""Month-end snapshots of the customer table, and segment and churn transitions between them."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    lit,
    map_from_arrays,
    when,
    zeroifnull,
)

from tillmark.assumptions import DEFAULT_ASSUMPTIONS, Assumptions
from tillmark.functions.dates import truncate_to_month
from tillmark.functions.money import merge_subtotals, percent, subtotal_to_double
from tillmark.operators.cleaning import dated_lines
from tillmark.operators.joins import with_summary
from tillmark.operators.master import IS_ACTIVE, IS_CHURNED, with_clv_and_churn_status
from tillmark.operators.orders import order_facts
from tillmark.operators.rfm import BASE_COLUMNS, with_recency, with_scores, with_tenure
from tillmark.operators.segments import with_segment
from tillmark.rules import SEGMENTS
from tillmark.workspace import materialize

SNAPSHOT_COLUMNS = (
    "snapshot_month",
    *BASE_COLUMNS,
    "rfm_segment_code",
    "segment",
    "predicted_clv",
    "churn_status",
)

_CUSTOMER_WINDOW = "OVER (PARTITION BY customer_id ORDER BY snapshot_month)"

# One Markov step: apply the monthly transitions (`moves`) to the customer counts per segment
# (`mix`). A segment with no outgoing transitions keeps its customers.
_NEXT_MIX = """transform_values(mix, (target, customers) -> aggregate(
    filter(moves, move -> move.segment = target),
    if(array_contains(moves.previous, target), 0D, customers),
    (arrived, move) -> arrived + mix[move.previous] * move.chance
))"""


def _running_totals(lines: DataFrame) -> DataFrame:
    """Compute running totals per customer and purchase month, each valid until `next_month`."""
    orders = order_facts(
        dated_lines(lines), [truncate_to_month("invoice_day").alias("month")]
    )
    is_first_invoice_month = (
        "month = min(month) OVER (PARTITION BY customer_id, invoice_no)"
    )
    window = "OVER (PARTITION BY customer_id ORDER BY month)"
    return (
        orders.selectExpr("*", f"{is_first_invoice_month} AS is_new")
        .groupBy("customer_id", "month")
        .agg(
            F.min("first_purchase").alias("first_purchase"),
            F.max("last_purchase").alias("last_purchase"),
            count_if("is_new").alias("new_orders"),
            merge_subtotals("spend").alias("spend"),
        )
        .selectExpr(
            "customer_id",
            "month",
            f"lead(month) {window} AS next_month",
            f"min(first_purchase) {window} AS first_purchase",
            "last_purchase",
            f"sum(new_orders) {window} AS frequency",
            f"(sum(spend.whole) {window} AS whole, sum(spend.micros) {window} AS micros) AS spend",
        )
        .withColumn("monetary", subtotal_to_double("spend"))
        .drop("spend")
    )


def month_end_facts(
    lines: DataFrame, months: int = 12, last_month: date | None = None
) -> DataFrame:
    """Compute point-in-time RFM values and tenure as of each of `months` month ends.

    The range ends at `last_month`, which defaults to the month of the latest line. Each month has
    its own reference date. The lines are scanned once, regardless of the number of months.
    """
    if months < 1:
        raise ValueError("months must be at least 1")
    totals = materialize(_running_totals(lines))
    if last_month is None:
        totals = with_summary(totals, totals.selectExpr("max(month) AS last_month"))
    else:
        totals = totals.withColumn("last_month", lit(last_month.replace(day=1)))
    month_end_totals = (
        totals.selectExpr("*", f"explode(sequence(0, {months - 1})) AS months_back")
        .selectExpr("*", "add_months(last_month, -months_back) AS snapshot_month")
        .where(
            "month <= snapshot_month AND (next_month IS NULL OR snapshot_month < next_month)"
        )
    )
    return with_tenure(with_recency(month_end_totals, ["snapshot_month"]))


def monthly_snapshots(
    facts: DataFrame, assumptions: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Build a customer snapshot for each month of `month_end_facts`, using per-month quintiles."""
    segmented = with_segment(
        with_scores(facts, ["snapshot_month"]), assumptions.segment_rules
    )
    return with_clv_and_churn_status(segmented, assumptions).select(*SNAPSHOT_COLUMNS)


def _count_transitions(snapshots: DataFrame, state_col: str) -> DataFrame:
    """Count customers by month, `state_col` and `previous` state (null for new customers).

    The result has on the order of months * states^2 rows, so an unpartitioned window is safe.
    """
    return (
        snapshots.selectExpr("*", f"lag({state_col}) {_CUSTOMER_WINDOW} AS previous")
        .groupBy("snapshot_month", "previous", state_col)
        .agg(count("*").alias("customers"))
        .selectExpr("*", "max(snapshot_month) OVER () AS last_month")
    )


def _after_first_month(transitions: DataFrame, months: int) -> DataFrame:
    return transitions.where(f"snapshot_month > add_months(last_month, {1 - months})")


def segment_migration(snapshots: DataFrame, months: int = 12) -> DataFrame:
    """Count month-over-month segment transitions in snapshots that span `months` months."""
    from_segment_total = "sum(customers) OVER (PARTITION BY snapshot_month, previous)"
    return _after_first_month(_count_transitions(snapshots, "segment"), months).select(
        "snapshot_month",
        col("previous").alias("from_segment"),
        col("segment").alias("to_segment"),
        "customers",
        percent("customers", from_segment_total).alias("share_pct"),
    )


def monthly_churn_flow(snapshots: DataFrame, months: int = 12) -> DataFrame:
    """Break down each month's change in active customers into new, reactivated and newly churned."""
    flow_conditions = {
        "opening_active": "previous = 'Active'",
        "new_customers": "previous IS NULL",
        "reactivated": f"previous = 'Churned' AND {IS_ACTIVE}",
        "newly_churned": f"previous = 'Active' AND {IS_CHURNED}",
        "closing_active": IS_ACTIVE,
    }
    return (
        _after_first_month(_count_transitions(snapshots, "churn_status"), months)
        .groupBy("snapshot_month")
        .agg(
            *[
                expr(f"sum(if({condition}, customers, 0)) AS {name}")
                for name, condition in flow_conditions.items()
            ]
        )
        .withColumn("monthly_churn_pct", percent("newly_churned", "opening_active"))
    )


def segment_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each customer's segment and churn status.

    `valid_to` is exclusive, and null for the current period.
    """
    state_struct = "(segment, churn_status)"
    next_valid_from = f"lead(snapshot_month) {_CUSTOMER_WINDOW}"
    return (
        snapshots.selectExpr("*", f"lag({state_struct}) {_CUSTOMER_WINDOW} AS previous")
        .where(f"previous IS DISTINCT FROM {state_struct}")
        .selectExpr(
            "customer_id",
            "snapshot_month AS valid_from",
            f"{next_valid_from} AS valid_to",
            "segment",
            "churn_status",
            f"{next_valid_from} IS NULL AS is_current",
        )
    )


def segment_mix_forecast(
    snapshots: DataFrame, months: int = 12, segments: Sequence[str] = SEGMENTS
) -> DataFrame:
    """Forecast customers per segment for the next `months` months from past transition rates.

    All snapshots are reduced to a Markov chain with one state per segment, which fits in one row
    and is then stepped forward. The forecast assumes no new customers.
    """
    transitions = (
        _count_transitions(snapshots, "segment")
        .groupBy("previous", "segment")
        .agg(
            F.sum("customers").alias("ever"),
            expr("sum(if(snapshot_month = last_month, customers, 0D)) AS today"),
        )
        .selectExpr("*", "ever / sum(ever) OVER (PARTITION BY previous) AS chance")
    )
    initial_counts = [
        zeroifnull(F.sum(when(transitions.segment == x, transitions.today)))
        for x in segments
    ]
    markov_chain = transitions.select(
        map_from_arrays(lit(list(segments)), array(*initial_counts)).alias("first_mix"),
        expr(
            "collect_list(if(previous IS NULL, NULL, (previous, segment, chance))) AS moves"
        ),
    )
    forecast_expr = (
        f"aggregate(array_repeat(0, months_ahead), first_mix, (mix, _) -> {_NEXT_MIX})"
    )
    return markov_chain.selectExpr(
        "*", f"explode(sequence(0, {months})) AS months_ahead"
    ).selectExpr(
        "months_ahead", f"explode({forecast_expr}) AS (segment, expected_customers)"
    )
