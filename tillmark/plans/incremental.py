"""Incremental updates to the customer table from batches of new lines, without reprocessing history."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tillmark.assumptions import DEFAULT_ASSUMPTIONS, Assumptions
from tillmark.functions.dates import truncate_to_month
from tillmark.functions.money import SUBTOTAL_TYPE, merge_subtotals, subtotal_to_double
from tillmark.operators.cleaning import clean_transactions
from tillmark.operators.joins import null_safe_join, prefilter_by_keys
from tillmark.operators.master import customer_master
from tillmark.operators.orders import order_facts
from tillmark.operators.rfm import with_recency, with_scores, with_tenure
from tillmark.operators.segments import with_segment
from tillmark.schemas import (
    BIGINT,
    CLEAN_TRANSACTIONS,
    CUSTOMER_MASTER,
    DOUBLE,
    INT,
    TEXT,
    TIMESTAMP,
    struct,
)
from tillmark.session import run_concurrently
from tillmark.sources.batch_table import BatchTable
from tillmark.sources.tables import write_table
from tillmark.workspace import materialize, materialize_table, new_folder

logger = logging.getLogger(__name__)

_LINES_SCHEMA = StructType([*struct(record_id=BIGINT), *CLEAN_TRANSACTIONS])
_ORDER_KEYS_SCHEMA = struct(customer_id=INT, invoice_no=TEXT)
_TOTALS_SCHEMA = struct(
    customer_id=INT,
    first_purchase=TIMESTAMP,
    last_purchase=TIMESTAMP,
    frequency=BIGINT,
    spend=SUBTOTAL_TYPE,
    monetary=DOUBLE,
)


class CustomerStore:
    """Clean lines, running customer totals and the customer table in `folder`, updated atomically.

    The customer table is written last and acts as the batch's commit marker. Data left in the other
    tables by an interrupted batch is ignored on read and overwritten when its batch ID is reused.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
    ) -> None:
        self._spark = spark
        self._assumptions = assumptions
        self._lines = BatchTable(spark, folder, "clean_transactions", _LINES_SCHEMA)
        self._orders = BatchTable(spark, folder, "known_orders", _ORDER_KEYS_SCHEMA)
        self._totals = BatchTable(spark, folder, "customer_totals", _TOTALS_SCHEMA)
        self._master = BatchTable(spark, folder, "customer_master", CUSTOMER_MASTER)

    def batches_done(self) -> int:
        """Return the number of committed batches, including the initial load."""
        last_batch_id = self._master.last_batch()
        return 0 if last_batch_id is None else last_batch_id + 1

    def master(self) -> DataFrame:
        """Return the customer table as of the last committed batch."""
        return self._master.read()

    def lines(self) -> DataFrame:
        """Return the clean lines of all committed batches. `record_id` is null for the initial load."""
        return self._lines.read(before=self.batches_done())

    def load_history(self, raw_lines: DataFrame) -> None:
        """Load `raw_lines` as the first batch. If one is already committed, the input is not read."""
        if self.batches_done() == 0:
            self._commit(
                clean_transactions(raw_lines).withColumn(
                    "record_id", lit(None).cast(BIGINT)
                )
            )

    def apply_feed(self, feed: DataFrame) -> None:
        """Merge new records into the store, one batch per month of `sent_at`, oldest first.

        Stored `record_id`s are skipped, so replaying all or part of a feed is idempotent.
        """
        if self.batches_done() == 0:
            raise RuntimeError("load the history before applying a feed")
        records = materialize_table(clean_transactions(feed).distinct())
        ingested_ids = self.lines().select("record_id").where("record_id IS NOT NULL")
        prefiltered_ids = prefilter_by_keys(ingested_ids, records, ["record_id"])
        new_records = records.join(prefiltered_ids, "record_id", "left_anti")
        pending = write_table(
            new_records.withColumn("sent_month", truncate_to_month("sent_at")),
            new_folder(self._spark, "feed"),
            "pending",
            ["sent_month"],
        )
        for (month,) in sorted(pending.select("sent_month").distinct().collect()):
            self._commit(pending.where(col("sent_month") == month))
            logger.info("merged the records sent in %s", f"{month:%Y-%m}")

    def _commit(self, lines: DataFrame) -> None:
        batch_id = self.batches_done()
        changes = self._order_changes(self._lines.append(lines, batch_id), batch_id)
        run_concurrently(
            self._spark,
            lambda: self._orders.append(changes.where("frequency = 1"), batch_id),
            lambda: self._totals.replace(
                self._merged_totals(changes, batch_id), batch_id
            ),
        )
        # Rescore all customers: the reference date and quintiles also shift for those with no new orders.
        scored = with_scores(
            with_tenure(with_recency(self._totals.read(before=batch_id + 1)))
        )
        segmented = with_segment(scored, self._assumptions.segment_rules)
        self._master.replace(customer_master(segmented, self._assumptions), batch_id)

    def _order_changes(self, lines: DataFrame, batch_id: int) -> DataFrame:
        """Return the orders in `lines` with a `frequency` increment: 1 if new, 0 if already stored."""
        orders = materialize_table(order_facts(lines))
        join_keys = _ORDER_KEYS_SCHEMA.names
        if batch_id == 0:
            return orders.withColumn("frequency", lit(1))
        existing_orders = prefilter_by_keys(
            self._orders.read(before=batch_id), orders, join_keys
        )
        joined = null_safe_join(
            orders, existing_orders.withColumn("frequency", lit(0)), join_keys, "left"
        )
        return materialize(joined.fillna(1, "frequency"))

    def _merged_totals(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Return the previous totals with existing customers updated and new ones inserted."""
        return (
            self._totals.read(before=batch_id)
            .unionByName(changes, allowMissingColumns=True)
            .groupBy("customer_id")
            .agg(
                F.min("first_purchase").alias("first_purchase"),
                F.max("last_purchase").alias("last_purchase"),
                F.sum("frequency").alias("frequency"),
                merge_subtotals("spend").alias("spend"),
            )
            .withColumn("monetary", subtotal_to_double("spend"))
        )
