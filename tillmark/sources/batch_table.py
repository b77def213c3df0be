"""A Parquet table written in numbered batches, for jobs that must be safe to interrupt.

Plain Parquet does not support updates or transactions. Each batch is written to its own directory
and is committed only once Spark writes the `_SUCCESS` marker. An interrupted write leaves the table
unchanged, a retried batch overwrites its previous output, and the cost of an update is proportional
to the number of changed rows. Superseded directories are left to the storage retention policy.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tillmark.operators.joins import fits_broadcast, lookup_join
from tillmark.schemas import BIGINT, BOOLEAN, struct
from tillmark.sources import files
from tillmark.sources.tables import SUCCESS_MARKER_OPTIONS
from tillmark.workspace import materialize

_FULL, _DELTA = "full", "delta"
_METADATA_SCHEMA = struct(_batch=BIGINT, _removed=BOOLEAN)


class _Batch(NamedTuple):
    number: int
    kind: str
    path: str


@dataclass(frozen=True)
class BatchTable:
    """A merge-on-read Parquet table stored at `folder/name`.

    Attributes:
        key: the columns that `upsert` matches on. Keys need not be unique, and matching is
            null-safe.
        max_deltas: the number of delta batches after which the next upsert compacts the table
            into a full snapshot, which bounds read cost.
    """

    spark: SparkSession
    folder: str
    name: str
    schema: StructType
    key: Sequence[str] = ()
    max_deltas: int = 50

    def last_batch(self) -> int | None:
        """Return the ID of the latest committed batch, or None if there is none."""
        batches = self._in_force()
        return batches[-1].number if batches else None

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table state, or its state prior to batch ID `before`."""
        batches = self._in_force(before)
        df = self._scan(batches)
        if self.key and len(batches) > 1:
            df = lookup_join(df, materialize(self._changed_keys(batches)), self.key)
            df = df.where("_latest IS NULL OR _batch = _latest")
        return df.where("NOT _removed").select(*self.schema.names)

    def reads_without_shuffle(self) -> bool:
        """Return whether the keys upserted since the last full snapshot fit in a broadcast join."""
        return not self.key or fits_broadcast(self._changed_keys(self._in_force()))

    def append(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Append `rows` to an unkeyed table and read them back from storage."""
        if self.key:
            raise ValueError(f"{self.name} has a key; use upsert")
        return self._scan([self._write(rows, batch_id, _DELTA)]).select(
            *self.schema.names
        )

    def replace(self, rows: DataFrame, batch_id: int) -> None:
        """Replace the table contents by writing `rows` as a full snapshot."""
        self._write(rows, batch_id, _FULL)

    def upsert(
        self, rows: DataFrame, batch_id: int, clear: DataFrame | None = None
    ) -> None:
        """Delete all existing rows whose key is in `rows` or `clear`, and insert `rows`."""
        if not self.key:
            raise ValueError(f"{self.name} has no key; use append")
        prior_batch_count = len(self._in_force(batch_id))
        if prior_batch_count == 0:
            self.replace(rows, batch_id)
        elif prior_batch_count <= self.max_deltas:
            self._write(rows, batch_id, _DELTA, clear)
        else:
            rows = materialize(rows.select(*self.schema.names))
            keys_df = rows.select(*self.key)
            if clear is not None:
                keys_df = keys_df.union(clear.select(*self.key))
            unchanged_df = lookup_join(
                self.read(batch_id), keys_df.distinct(), self.key, "left_anti"
            )
            self.replace(unchanged_df.union(rows), batch_id)

    def _write(
        self, rows: DataFrame, batch_id: int, kind: str, clear: DataFrame | None = None
    ) -> _Batch:
        path = f"{self.folder}/{self.name}/{batch_id:010d}.{kind}"
        df = rows.select(*self.schema.names).withColumn("_removed", lit(False))
        if clear is not None:
            tombstones_df = clear.select(*self.key, lit(True).alias("_removed"))
            df = df.unionByName(tombstones_df, allowMissingColumns=True)
        writer = df.withColumn("_batch", lit(batch_id).cast(BIGINT)).write.mode(
            "overwrite"
        )
        writer.options(**SUCCESS_MARKER_OPTIONS).parquet(path)
        return _Batch(batch_id, kind, path)

    def _in_force(self, before: int | None = None) -> list[_Batch]:
        """Return the committed batches from the latest full snapshot onward, oldest first.

        Searches newest first to avoid accessing superseded directories.
        """
        batches: list[_Batch] = []
        for path in reversed(
            files.glob_paths(self.spark, f"{self.folder}/{self.name}/[0-9]*")
        ):
            batch_id, kind = path.rpartition("/")[2].split(".")
            is_in_range = before is None or int(batch_id) < before
            if is_in_range and files.is_file(self.spark, f"{path}/_SUCCESS"):
                batches.append(_Batch(int(batch_id), kind, path))
                if kind == _FULL:
                    break
        return batches[::-1]

    def _changed_keys(self, batches: Sequence[_Batch]) -> DataFrame:
        """Return each key changed after the first batch, with its latest batch ID as `_latest`."""
        return (
            self._scan(batches[1:])
            .groupBy(*self.key)
            .agg(F.max("_batch").alias("_latest"))
        )

    def _scan(self, batches: Sequence[_Batch]) -> DataFrame:
        storage_schema = StructType([*self.schema, *_METADATA_SCHEMA])
        return self.spark.read.schema(storage_schema).parquet(
            *[batch.path for batch in batches]
        )
