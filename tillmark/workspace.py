"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillmark.session import is_local
from tillmark.sources.files import create_temp_folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder.

    It may be unset only in local mode, which falls back to a temporary folder that is deleted when
    the application exits.
    """
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        folder = create_temp_folder(spark, tempfile.gettempdir())
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint folder."""
    return f"{get_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint `frame` to avoid recomputing results that are read several times."""
    get_checkpoint_folder(frame.sparkSession)
    return frame.checkpoint()


def materialize_table(frame: DataFrame, **options: str | int) -> DataFrame:
    """Like `materialize`, but write Parquet for compression and column pruning.

    This suits large intermediate results. The files are kept until the application exits. `options`
    are passed to the Parquet writer.
    """
    spark = frame.sparkSession
    path = f"{create_temp_folder(spark, get_checkpoint_folder(spark))}/rows"
    frame.write.options(**options).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache `frame` on the executors for the duration of the block. Lost partitions are recomputed.

    Prefer this for micro-batches, since a long-running stream would accumulate checkpoints.
    """
    try:
        yield frame.persist()
    finally:
        frame.unpersist()
