"""The ten dashboard measures, grouped by any combination of line item and customer dimensions.

Cross-filtering is bidirectional. A customer dimension such as segment selects those customers'
line items, and a line item dimension such as country selects the customers with a matching line
item. A customer counts once, at full value, in every group they appear in, so customer measures
are not additive across line item dimensions.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    count,
    count_if,
    explode,
    expr,
    lit,
    size,
    when,
)

from tillmark.assumptions import DEFAULT_ASSUMPTIONS, Assumptions
from tillmark.functions.dates import truncate_to_day
from tillmark.functions.money import exact_sum, percent
from tillmark.operators.grouping import (
    SALT_COLUMN,
    SaltedRows,
    repartition_with_salt,
    sized_shuffle_partitions,
    estimate_partition_count,
)
from tillmark.operators.joins import lookup_join
from tillmark.operators.master import (
    IS_CHURNED,
    with_clv_and_churn_status,
    master_from_orders,
    valued_customers,
)
from tillmark.operators.orders import order_facts
from tillmark.operators.rfm import customer_facts
from tillmark.rules import CATCH_ALL
from tillmark.workspace import materialize_table

_CUSTOMER_METRIC_COLUMNS = ("customer_id", "churned", "monetary", "predicted_clv")


def _select_customer_metrics(
    customers: DataFrame, dimension_cols: Sequence[str] = ()
) -> DataFrame:
    return customers.withColumn("churned", expr(IS_CHURNED)).select(
        *_CUSTOMER_METRIC_COLUMNS, *dimension_cols
    )


def join_customer_metrics(
    facts: DataFrame, customers: DataFrame, dimension_cols: Sequence[str] = ()
) -> DataFrame:
    """Join customer metrics and `dimension_cols` to line items or orders; null ids get nulls."""
    return lookup_join(
        facts, _select_customer_metrics(customers, dimension_cols), ["customer_id"]
    )


def valued_orders(
    lines: DataFrame,
    by: Sequence[str | Column] = (),
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Return orders split by `by`, joined to customer metrics computed from the same orders."""
    return _build_enriched_orders(
        lines, by, lambda orders: valued_customers(orders, assumptions)
    )


def segmented_orders(
    lines: DataFrame,
    by: Sequence[str | Column] = (),
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Return `valued_orders` with each customer's `segment`."""
    return _build_enriched_orders(
        lines, by, lambda orders: master_from_orders(orders, assumptions), ["segment"]
    )


def _build_enriched_orders(
    lines: DataFrame,
    by: Sequence[str | Column],
    build_customers: Callable[[DataFrame], DataFrame],
    dimension_cols: Sequence[str] = (),
) -> DataFrame:
    """Aggregate `lines` to orders, join customer metrics and materialize. Scans `lines` twice.

    The order aggregation, the customer aggregation and the join each hold a full partition of
    orders in memory. The line count is an upper bound on orders, so it sets the partition count.
    """
    with sized_shuffle_partitions(lines):
        orders = materialize_table(order_facts(lines, by))
        return materialize_table(
            join_customer_metrics(orders, build_customers(orders), dimension_cols)
        )


def measures(enriched: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the ten measures per `by` group from the output of `join_customer_metrics`.

    Orders and customers are never shuffled on the grouping columns alone, so a large group causes
    no skew. `enriched` is counted first, so it should be materialized or cheap to compute.
    """
    entities, num_partitions = _preaggregate_entities(enriched, by)
    repartitioned = entities.repartition(
        num_partitions, *by, "invoice_no", "customer_id"
    )
    return _aggregate_measures(_merge_entities(repartitioned, by), by)


def total_measures(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute grand totals of the ten measures. Without dimensions, the inputs need no join."""
    per_invoice = orders.groupBy("invoice_no").agg(F.sum("revenue").alias("revenue"))
    entities = per_invoice.withColumn("is_order", lit(True))
    return _aggregate_measures(
        entities.unionByName(
            _select_customer_metrics(customers), allowMissingColumns=True
        ),
        (),
    )


def _preaggregate_entities(
    enriched: DataFrame, grain_cols: Sequence[str]
) -> SaltedRows:
    """Pre-aggregate each partition to order (`is_order`) and customer rows per `grain_cols` group.

    A skewed customer keeps several rows in a group, and a shared invoice keeps one per customer.
    """
    if {"churned", "churn_status"} & set(grain_cols):
        raise ValueError(
            "the churn measures set their own churn filter and can't be sliced by it"
        )
    salted = repartition_with_salt(
        enriched,
        [*grain_cols, "customer_id"],
        spread_by=["invoice_no"],
        groups_per_row=2,
    )
    exploded = salted.rows.withColumn("is_order", explode(lit([True, False])))

    def null_unless(condition: str, *names: str) -> dict[str, Column]:
        return {
            x: expr(f"if({condition}, {x}, NULL)") for x in names if x not in grain_cols
        }

    entities = (
        _merge_entities(
            exploded.withColumns(null_unless("is_order", "invoice_no")),
            [*grain_cols, SALT_COLUMN],
        )
        .withColumns(
            null_unless("is_order", "revenue")
            | null_unless("NOT is_order", *_CUSTOMER_METRIC_COLUMNS)
        )
        .drop(SALT_COLUMN)
    )
    return SaltedRows(entities, salted.tasks)


def _merge_entities(entities: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate to one row per distinct order and one per distinct customer in each `by` group."""
    columns = dict.fromkeys([*by, "is_order", "invoice_no", *_CUSTOMER_METRIC_COLUMNS])
    return entities.groupBy(*columns).agg(F.sum("revenue").alias("revenue"))


def _overlapping_measures(
    enriched: DataFrame,
    grain_cols: Sequence[str],
    expand_groups: Callable[[DataFrame], DataFrame],
    required: DataFrame,
) -> DataFrame:
    """Compute the measures for overlapping groups, such as subtotals.

    The rows of each order or customer, about one per `grain_cols` group, are co-located first.
    They are then expanded and merged within a partition, so the expanded rows are never shuffled.
    Those rows dominate task memory, so their count sets the partition count.

    Args:
        enriched: scanned three times, so it should be materialized or cheap to compute.
        grain_cols: the columns of `enriched` that determine which groups a row belongs to.
        expand_groups: replicates each row once per matching group and adds the group keys.
        required: the keys of the groups that must appear in the output even when empty.
    """
    by = required.columns
    input_cols = dict.fromkeys(
        [*grain_cols, "invoice_no", "revenue", *_CUSTOMER_METRIC_COLUMNS]
    )
    enriched = enriched.select(*input_cols)
    num_partitions = estimate_partition_count(
        enriched, 2 * expand_groups(enriched).count()
    )
    entities = _preaggregate_entities(enriched, grain_cols).rows.repartition(
        num_partitions, "invoice_no", "customer_id"
    )
    per_group = _merge_entities(expand_groups(entities), by)
    return _aggregate_measures(
        per_group.unionByName(required, allowMissingColumns=True), by
    )


def _aggregate_measures(entities: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the measures from each group's distinct orders and customers."""
    totals = entities.groupBy(*by).agg(
        expr("sum(revenue) FILTER (WHERE is_order) AS total_revenue"),
        count_if("is_order").alias("total_orders"),
        count("churned").alias("total_customers"),
        count_if("churned").alias("churned_customers"),
        exact_sum("predicted_clv").alias("total_predicted_clv"),
        exact_sum("if(churned, monetary, NULL)").alias("revenue_at_risk"),
    )
    return totals.select(
        *by,
        "total_revenue",
        "total_orders",
        expr("try_divide(total_revenue, total_orders) AS avg_order_value"),
        "total_customers",
        "churned_customers",
        expr("total_customers - churned_customers AS active_customers"),
        percent("churned_customers", "total_customers").alias("churn_rate_pct"),
        "total_predicted_clv",
        expr("try_divide(total_predicted_clv, total_customers) AS avg_predicted_clv"),
        "revenue_at_risk",
    )


def expand_grouping_sets(rows: DataFrame, dimensions: dict[str, str]) -> DataFrame:
    """Replicate each row once per subset of `dimensions`, setting excluded columns to null.

    `dimensions` maps each column to a flag column that distinguishes a subtotal from a real null.
    """
    for flag in dimensions.values():
        rows = rows.selectExpr("*", f"explode(array(true, false)) AS {flag}")
    return rows.withColumns(
        {name: expr(f"if({flag}, {name}, NULL)") for name, flag in dimensions.items()}
    )


def measures_with_subtotals(
    enriched: DataFrame, dimensions: dict[str, str]
) -> DataFrame:
    """Compute the measures for every grouping set of `dimensions`, without summing finer groups.

    `enriched` is counted first, so it should be materialized, as `segmented_orders` output is.
    """
    grand_total = enriched.sparkSession.range(1, numPartitions=1).select(
        *[lit(False).alias(flag) for flag in dimensions.values()],
        *[lit(None).alias(name) for name in dimensions],
    )
    return _overlapping_measures(
        enriched,
        list(dimensions),
        lambda rows: expand_grouping_sets(rows, dimensions),
        grand_total,
    )


def measures_by_product(
    lines: DataFrame, assumptions: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Compute the measures per stock code.

    Splitting orders by product yields about one row per line item, so it is cheaper to materialize
    the few required columns of `lines` than to build those orders.
    """
    input_cols = (
        "stock_code",
        "customer_id",
        "invoice_no",
        "invoice_date",
        "total_price",
    )
    lines = materialize_table(lines.select(*input_cols))
    customers = customer_facts(order_facts(lines))
    customer_metrics = _select_customer_metrics(
        with_clv_and_churn_status(customers, assumptions)
    )
    sales = lines.selectExpr(
        "stock_code", "customer_id", "invoice_no", "total_price AS revenue"
    )
    enriched = lookup_join(
        sales, customer_metrics, ["customer_id"], line_counts=customers
    )
    return measures(enriched, ["stock_code"])


def measures_by_saved_filter(
    lines: DataFrame, filters: DataFrame, assumptions: Assumptions = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Compute the measures for each saved filter on countries, products, segments and dates.

    Products that no filter references are interchangeable and are grouped together. This reduces
    the line items almost to order grain before the equi-join with the filters on segment.
    """
    referenced_codes = filters.selectExpr(
        "explode(stock_codes) AS stock_code"
    ).distinct()
    tagged_lines = lookup_join(
        lines,
        referenced_codes.selectExpr("*", "stock_code AS named_code"),
        ["stock_code"],
    )
    day = truncate_to_day("invoice_date").alias("invoice_day")
    orders = segmented_orders(tagged_lines, ["country", "named_code", day], assumptions)

    selected_segments = array_distinct(array_compact("segments"))
    labels = {CATCH_ALL, *(rule.label for rule in assumptions.segment_rules)}
    all_segments = lit([*sorted(labels), None])
    segment_filters = filters.withColumn(
        "segment",
        explode(when(size("segments") > 0, selected_segments).otherwise(all_segments)),
    )

    def join_matching_filters(rows: DataFrame) -> DataFrame:
        return lookup_join(rows, segment_filters, ["segment"], "inner").where("""
            if(size(countries) > 0, array_contains(countries, country), true)
            AND if(size(stock_codes) > 0, array_contains(stock_codes, named_code), true)
            AND (date_from IS NULL OR invoice_day >= date_from)
            AND (date_to IS NULL OR invoice_day <= date_to)
        """)

    grain_cols = ["segment", "country", "named_code", "invoice_day"]
    return _overlapping_measures(
        orders, grain_cols, join_matching_filters, filters.select("filter_id")
    )
