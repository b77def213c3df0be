"""Streaming jobs that detect customer churn and win-backs."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, sort_array
from pyspark.sql.types import ArrayType

from tillmark.assumptions import DEFAULT_ASSUMPTIONS, Assumptions
from tillmark.functions.dates import days_between
from tillmark.operators.cleaning import clean_transactions, dated_lines
from tillmark.operators.joins import lookup_join, with_summary
from tillmark.operators.master import (
    IS_CHURNED,
    with_clv_and_churn_status,
    filter_identified_customers,
)
from tillmark.operators.orders import order_facts
from tillmark.operators.rfm import segmented_customers
from tillmark.schemas import DATE, INT, struct
from tillmark.session import run_concurrently
from tillmark.sources.batch_table import BatchTable
from tillmark.sources.tables import get_or_create_table
from tillmark.streaming.feed import deduplicate_stream
from tillmark.streaming.job import StreamJob
from tillmark.workspace import cached

_PURCHASE_CALENDAR_SCHEMA = struct(customer_id=INT, days=ArrayType(DATE), last_day=DATE)
_CHURN_EVENTS_SCHEMA = struct(
    customer_id=INT, churned_on=DATE, last_purchase_day=DATE, returned_on=DATE
)


def winback_job(
    feed: DataFrame,
    history: DataFrame,
    folder: str,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> StreamJob:
    """Upsert a row into `winback_alerts` for each customer who churned in `history` and buys again.

    The churned customers are snapshotted on the first run. The snapshot is joined to each batch's
    updated totals rather than to the lines, so the join has at most one row per customer.
    """
    spark = feed.sparkSession

    def build_churned_customers() -> DataFrame:
        segmented = segmented_customers(order_facts(history), assumptions.segment_rules)
        customers = with_clv_and_churn_status(segmented, assumptions)
        return customers.where(IS_CHURNED).select(
            "customer_id", "segment", "predicted_clv", "last_purchase", "reference_day"
        )

    churned = get_or_create_table(
        spark, folder, "churned_customers", build_churned_customers
    )
    history_end = churned.selectExpr("max(reference_day) AS history_end")
    post_history_lines = (
        with_summary(
            filter_identified_customers(dated_lines(clean_transactions(feed))),
            history_end,
        )
        .where("invoice_day > history_end")
        .select("record_id", "customer_id", "invoice_date", "total_price")
    )
    customer_totals = (
        deduplicate_stream(post_history_lines, ["record_id"])
        .groupBy("customer_id")
        .agg(
            F.min("invoice_date").alias("returned_at"),
            F.sum("total_price").alias("revenue_won_back"),
        )
    )

    def build_alerts(joined: DataFrame) -> DataFrame:
        days_away = days_between("last_purchase", "returned_at").alias("days_away")
        return joined.select(
            "customer_id",
            "segment",
            "predicted_clv",
            "returned_at",
            days_away,
            "revenue_won_back",
        )

    schema = build_alerts(customer_totals.join(churned, "customer_id")).schema
    table = BatchTable(spark, folder, "winback_alerts", schema, ["customer_id"])

    def write_batch(updates: DataFrame, batch_id: int) -> None:
        with cached(updates):
            table.upsert(
                build_alerts(lookup_join(churned, updates, ["customer_id"], "inner")),
                batch_id,
            )

    return StreamJob(customer_totals, "update", write_batch, table)


class _ChurnEventProcessor:
    """Derives churn events from updated purchase calendars, using event time.

    The current day is the latest invoice day seen. Each batch rewrites the events of the customers
    it updates. The stored calendars are scanned for inactive customers who have reached the churn
    threshold only when a batch also advances the current day.
    """

    def __init__(self, spark: SparkSession, folder: str, inactive_days: int) -> None:
        self._spark = spark
        self._silent_days = inactive_days
        make_table = partial(BatchTable, spark, folder)
        self._clock = make_table("churn_clock", struct(last_day=DATE))
        self._calendars = make_table(
            "purchase_calendars", _PURCHASE_CALENDAR_SCHEMA, ["customer_id"]
        )
        self.events = make_table("churn_events", _CHURN_EVENTS_SCHEMA, ["customer_id"])

    def write_batch(self, updates: DataFrame, batch_id: int) -> None:
        """Upsert the updated calendars, advance the event-time clock and refresh the churn events."""
        with cached(updates):
            clock = self._clock.read(before=batch_id)
            [(previous_day,)] = clock.selectExpr("max(last_day)").collect()
            new_clock = clock.union(updates.select("last_day")).selectExpr(
                "max(last_day) AS last_day"
            )
            [(current_day,)] = new_clock.collect()
            affected = updates
            if previous_day is not None and current_day > previous_day:
                churn_day = col("last_day") + self._silent_days
                calendars = self._calendars.read(before=batch_id)
                newly_churned = calendars.where(
                    (churn_day > previous_day) & (churn_day <= current_day)
                )
                affected = updates.unionByName(
                    newly_churned.join(updates, "customer_id", "left_anti")
                )
            run_concurrently(
                self._spark,
                lambda: self._clock.replace(new_clock, batch_id),
                lambda: self._calendars.upsert(updates, batch_id),
                lambda: self.events.upsert(
                    self._events(affected, current_day), batch_id, clear=updates
                ),
            )

    def _events(self, calendars: DataFrame, current_day: date | None) -> DataFrame:
        """Return one event per purchase gap that exceeds the churn threshold as of `current_day`."""
        return (
            filter_identified_customers(calendars)
            .selectExpr(
                "customer_id", "days", "posexplode(days) AS (place, last_purchase_day)"
            )
            .selectExpr(
                "customer_id",
                f"last_purchase_day + {self._silent_days} AS churned_on",
                "last_purchase_day",
                "get(days, place + 1) AS returned_on",
            )
            .where("returned_on IS NULL OR returned_on > churned_on")
            .where(col("churned_on") <= lit(current_day))
        )


def churn_events_job(
    feed: DataFrame,
    history: DataFrame,
    folder: str,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> StreamJob:
    """Maintain `churn_events`, which records the days after `history` on which customers churned.

    Each customer's state is a set of purchase days, so it is bounded by the date range and unaffected
    by duplicates. A late-arriving line that fills a gap retracts the event. Only each customer's last
    purchase day is needed from the history, since all earlier gaps ended before the feed began.
    """
    spark = feed.sparkSession
    inactive_days = assumptions.churn_days + 1

    def build_last_purchase_days() -> DataFrame:
        by_customer = dated_lines(history).groupBy("customer_id")
        return by_customer.agg(F.max("invoice_day").alias("invoice_day"))

    last_purchase_days = get_or_create_table(
        spark, folder, "history_last_days", build_last_purchase_days
    )
    history_stream = spark.readStream.schema(last_purchase_days.schema).parquet(
        f"{folder}/history_last_days"
    )
    purchase_days = (
        dated_lines(clean_transactions(feed))
        .select(*history_stream.columns)
        .union(history_stream)
    )
    calendars = (
        with_summary(
            purchase_days,
            last_purchase_days.selectExpr("max(invoice_day) AS history_end"),
        )
        .where(f"history_end IS NULL OR invoice_day + {inactive_days} > history_end")
        .groupBy("customer_id")
        .agg(
            sort_array(collect_set("invoice_day")).alias("days"),
            F.max("invoice_day").alias("last_day"),
        )
    )
    processor = _ChurnEventProcessor(spark, folder, inactive_days)
    return StreamJob(calendars, "update", processor.write_batch, processor.events)
