"""Streaming source for the invoice line feed. Delivery is at-least-once and unordered."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillmark.schemas import TRANSACTION_FEED
from tillmark.sources import files


def stream_feed(
    spark: SparkSession, path: str, bytes_per_batch: int = 64 * 2**30
) -> DataFrame:
    """Stream Parquet data from `path`, which is either a folder to watch or a single file."""
    files.require_exists(spark, path)
    if files.is_file(spark, path):
        # The file source requires a folder or a glob, so build a glob that matches only this file.
        folder, _, file_name = files.qualify_path(spark, path).rpartition("/")
        path = f"{folder}/{{{file_name}}}"
    reader = spark.readStream.schema(TRANSACTION_FEED).options(
        **files.MAX_FILE_AGE_OPTIONS
    )
    return reader.option("maxBytesPerTrigger", bytes_per_batch).parquet(path)


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row for each key, no matter how late its duplicates arrive.

    Unlike an aggregation, Spark's streaming deduplication has no map-side combine, so all rows of a
    skewed key would be shuffled to one task. Each task therefore deduplicates its own Arrow batches
    first. Select the required columns beforehand, since that step blocks column pruning.
    """
    keys = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "row", [np.arange(len(batch))]
            )
            first_rows = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_rows["row_min"].to_numpy())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(keys)
