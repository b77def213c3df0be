"""Streaming jobs that maintain exact running totals, including distinct order counts.

Streaming aggregations don't support distinct counts. Each order's first occurrence is therefore
emitted as a separate event, and counting those events gives the exact number of orders.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillmark.functions.money import merge_subtotals, subtotal_to_double, to_subtotal
from tillmark.operators.cleaning import clean_transactions, dated_lines
from tillmark.operators.joins import filter_by_batch_keys, prefilter_by_keys
from tillmark.operators.master import filter_identified_customers
from tillmark.operators.orders import order_facts
from tillmark.schemas import BIGINT, DOUBLE, INT, TIMESTAMP, struct
from tillmark.sources.batch_table import BatchTable
from tillmark.sources.tables import get_or_create_table
from tillmark.streaming.feed import deduplicate_stream
from tillmark.streaming.job import StreamJob
from tillmark.workspace import cached

_CUSTOMER_TOTALS_SCHEMA = struct(
    customer_id=INT,
    first_purchase=TIMESTAMP,
    last_purchase=TIMESTAMP,
    frequency=BIGINT,
    monetary=DOUBLE,
    stream_rows=BIGINT,
)


def _flag_new_orders(stream: DataFrame, group_cols: list[str]) -> DataFrame:
    keys = [*group_cols, "invoice_no"]
    return deduplicate_stream(stream.select(*keys), keys).selectExpr(
        *group_cols, "true AS is_new_order"
    )


def daily_revenue_job(feed: DataFrame, folder: str) -> StreamJob:
    """Maintain `daily_revenue` by day and country. Late-arriving lines update their invoice day."""
    group_cols = ["invoice_day", "country"]
    lines = dated_lines(clean_transactions(feed))
    daily_revenue = (
        deduplicate_stream(
            lines.select("record_id", *group_cols, "total_price"), ["record_id"]
        )
        .unionByName(_flag_new_orders(lines, group_cols), allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(
            F.sum("total_price").alias("revenue"),
            count("is_new_order").alias("total_orders"),
        )
        .selectExpr("*", "revenue / total_orders AS avg_order_value")
    )
    table = BatchTable(
        feed.sparkSession, folder, "daily_revenue", daily_revenue.schema, group_cols
    )
    return StreamJob(daily_revenue, "update", table.upsert, table)


def _aggregate_customer_totals(partial_totals: DataFrame) -> DataFrame:
    """Merge partial aggregates of the `_CUSTOMER_TOTALS_SCHEMA` metrics into one row per customer."""
    totals = partial_totals.groupBy("customer_id").agg(
        F.min("first_purchase").alias("first_purchase"),
        F.max("last_purchase").alias("last_purchase"),
        F.sum("frequency").alias("frequency"),
        merge_subtotals("spend").alias("spend"),
        F.sum("stream_rows").alias("stream_rows"),
    )
    return totals.withColumn("monetary", subtotal_to_double("spend"))


def customer_totals_job(feed: DataFrame, history: DataFrame, folder: str) -> StreamJob:
    """Maintain `customer_totals` for the customers in the feed, including their `history`.

    The history is aggregated once into two static tables: orders and customer totals. Streaming
    state holds only the feed's records and orders. Each micro-batch looks up its new orders and its
    customers in those tables, then merges its changes into the running totals from previous batches.
    """
    spark = feed.sparkSession
    order_key = ["customer_id", "invoice_no"]
    order_count_cols = {"frequency": lit(1), "stream_rows": lit(0)}
    history_orders = get_or_create_table(
        spark,
        folder,
        "history_orders",
        lambda: order_facts(filter_identified_customers(history)),
    )
    history_totals = get_or_create_table(
        spark,
        folder,
        "history_totals",
        lambda: _aggregate_customer_totals(
            history_orders.withColumns(order_count_cols)
        ),
    )
    running_table = BatchTable(
        spark, folder, "running_totals", history_totals.schema, ["customer_id"]
    )
    output_table = BatchTable(
        spark, folder, "customer_totals", _CUSTOMER_TOTALS_SCHEMA, ["customer_id"]
    )

    lines = filter_identified_customers(clean_transactions(feed))
    records = lines.select("record_id", "customer_id", "invoice_date", "total_price")
    line_events = deduplicate_stream(records, ["record_id"]).select(
        "customer_id",
        col("invoice_date").alias("first_purchase"),
        col("invoice_date").alias("last_purchase"),
        to_subtotal("total_price").alias("spend"),
        lit(1).alias("stream_rows"),
    )

    def write_batch(events: DataFrame, batch_id: int) -> None:
        with cached(events):
            orders = events.where("invoice_no IS NOT NULL")
            existing_orders = prefilter_by_keys(history_orders, orders, order_key)
            new_orders = orders.join(existing_orders, order_key, "left_anti")
            increments = _union_by_name(
                events.where("invoice_no IS NULL"),
                new_orders.withColumns(order_count_cols),
            )
            with cached(_aggregate_customer_totals(increments)) as deltas:
                running_totals = filter_by_batch_keys(
                    running_table.read(before=batch_id), deltas, ["customer_id"]
                )
                baseline = filter_by_batch_keys(history_totals, deltas, ["customer_id"])
                prior_totals = _union_by_name(
                    running_totals,
                    baseline.join(running_totals, "customer_id", "left_anti"),
                )
                with cached(
                    _aggregate_customer_totals(_union_by_name(prior_totals, deltas))
                ) as totals:
                    running_table.upsert(totals, batch_id)
                    output_table.upsert(totals, batch_id)

    order_events = deduplicate_stream(lines.select(*order_key), order_key)
    return StreamJob(
        _union_by_name(line_events, order_events), "append", write_batch, output_table
    )


def _union_by_name(left: DataFrame, right: DataFrame) -> DataFrame:
    return left.unionByName(right, allowMissingColumns=True)
