"""Write a stream to a `BatchTable` with exactly-once semantics across restarts."""

import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillmark.session import is_local, session_defaults
from tillmark.sources.batch_table import BatchTable

# State grows with the data because there is no watermark to drop late records. RocksDB keeps the
# state on disk and uploads only each batch's changes.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame, its micro-batch writer and its output tables.

    On restart, Spark replays the unfinished micro-batch with the same rows and batch ID, and the
    table overwrites that batch idempotently. The checkpoint is stored inside the table's folder so
    that the two are always moved or dropped together.
    """

    updates: DataFrame
    output_mode: str
    write_batch: Callable[[DataFrame, int], Any]
    table: BatchTable
    side_tables: Sequence[BatchTable] = ()

    def read(self, name: str | None = None) -> DataFrame:
        """Return the current rows of the job's main table, or of the side table `name`."""
        tables = {table.name: table for table in (self.table, *self.side_tables)}
        return tables[name or self.table.name].read()

    def start(self, **trigger: Any) -> StreamingQuery:
        """Start or resume the query, passing `trigger` to `DataStreamWriter.trigger`.

        A query copies the session config at startup, so its settings are applied only while it starts.
        """
        spark = self.table.spark
        writer = (
            self.updates.writeStream.outputMode(self.output_mode)
            .option(
                "checkpointLocation",
                f"{self.table.folder}/{self.table.name}/_checkpoint",
            )
            .foreachBatch(self.write_batch)
        )
        if trigger:
            writer = writer.trigger(**trigger)
        settings = dict(_STATE_STORE_SETTINGS)
        if is_local(spark):
            # Streams don't coalesce small partitions, so one machine would maintain 200 state stores.
            settings["spark.sql.shuffle.partitions"] = str(
                spark.sparkContext.defaultParallelism
            )
        with _QUERY_START_LOCK, session_defaults(spark, settings):
            return writer.start()

    def run(self, **trigger: Any) -> None:
        """Start the query and block until it terminates."""
        self.start(**trigger).awaitTermination()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the table."""
        self.run(availableNow=True)
        return self.read()
