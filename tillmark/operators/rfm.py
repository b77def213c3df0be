"""Customer recency, frequency and monetary (RFM) values, tenure and quintile scores.

Line items with a null customer id are grouped as one customer. That customer counts towards the
reference day and the quintiles, and is dropped only from the CLV and churn tables.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, expr

from tillmark.functions.dates import days_between
from tillmark.functions.money import merge_subtotals_to_double
from tillmark.operators.joins import with_summary
from tillmark.operators.orders import order_facts
from tillmark.operators.ranking import with_tiles
from tillmark.operators.segments import with_segment
from tillmark.rules import SCORE_COLUMNS, STANDARD_RULES, MAX_SCORE, SegmentRule
from tillmark.workspace import materialize

RFM_VALUES = ("recency", "frequency", "monetary")
BASE_COLUMNS = ("customer_id", *RFM_VALUES)
TENURE_COLUMNS = ("customer_id", "first_purchase", "last_purchase", "tenure_days")

# Ascending sort expression for each score. Lower recency is better, so it is negated.
SCORE_ORDERS = dict(zip(SCORE_COLUMNS, ("-recency", "frequency", "monetary")))


def customer_totals(orders: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate first and last purchase, invoice count, exact spend and line count per customer."""
    return orders.groupBy(*by, "customer_id").agg(
        F.min("first_purchase").alias("first_purchase"),
        F.max("last_purchase").alias("last_purchase"),
        count_distinct("invoice_no").alias("frequency"),
        merge_subtotals_to_double("spend").alias("monetary"),
        F.sum("line_count").alias("line_count"),
    )


def with_recency(customers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add each `by` group's `reference_day`, and `recency` as the days from `last_purchase` to it.

    The reference day is the latest date in the data, not the current date, so scores are
    reproducible. `customers` is scanned twice, so it should be materialized or cheap to compute.
    """
    reference_days = customers.groupBy(*by).agg(
        expr("date(max(last_purchase)) AS reference_day")
    )
    recency = days_between("last_purchase", "reference_day")
    return with_summary(customers, reference_days, by).withColumn("recency", recency)


def with_tenure(customers: DataFrame) -> DataFrame:
    """Add `tenure_days`, the calendar days from first to last purchase."""
    return customers.withColumn(
        "tenure_days", days_between("first_purchase", "last_purchase")
    )


def with_scores(customers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Score customers from 1 to 5 by exact quintiles within each `by` group.

    Ties are broken by customer id, so scores are deterministic but equal values can fall into
    different quintiles.
    """
    return with_tiles(customers, SCORE_ORDERS, "customer_id", MAX_SCORE, by)


def customer_facts(orders: DataFrame) -> DataFrame:
    """Compute purchase dates, RFM values and tenure from one aggregation, materialized for reuse."""
    return with_tenure(with_recency(materialize(customer_totals(orders))))


def segmented_customers(
    orders: DataFrame, rules: Sequence[SegmentRule] = STANDARD_RULES
) -> DataFrame:
    """Return `customer_facts` with scores and segment, with no joins between customer tables."""
    return with_segment(with_scores(customer_facts(orders)), rules)


def rfm_base(lines: DataFrame) -> DataFrame:
    """Return days since last purchase, invoice count and total spend for each customer."""
    return customer_facts(order_facts(lines)).select(*BASE_COLUMNS)


def customer_tenure(lines: DataFrame) -> DataFrame:
    """Return each customer's first and last purchase and tenure; null if no line item has a date."""
    return with_tenure(
        lines.groupBy("customer_id").agg(
            F.min("invoice_date").alias("first_purchase"),
            F.max("invoice_date").alias("last_purchase"),
        )
    )


def segmented_within(lines: DataFrame, market_col: str) -> DataFrame:
    """Score and segment customers separately for each value of a line item column, such as country.

    Recency is still measured against the latest date in the whole dataset.
    """
    totals = materialize(
        customer_totals(order_facts(lines, [market_col]), [market_col])
    )
    identified_customers = (
        with_recency(totals)
        .where("customer_id IS NOT NULL")
        .select(market_col, *BASE_COLUMNS)
    )
    return with_segment(with_scores(identified_customers, [market_col]))
