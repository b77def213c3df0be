"""Run corpus pipeline stages with checkpoints so that an interrupted run can resume.

Each stage attempt writes to its own directory and is used only once complete. Output is never
overwritten or deleted, so zombie tasks from a failed run cannot corrupt later results.
"""

import hashlib
import logging
import uuid
from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from tillmark.llm.workers import trigger_executor_gc, release_memory
from tillmark.sources import files
from tillmark.sources.tables import (
    SUCCESS_MARKER_OPTIONS,
    is_table_complete,
    read_table,
)

logger = logging.getLogger(__name__)

# Takes a Spark session, the previous stage's output documents, and the data directory.
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def with_memory_release(stage: Stage) -> Stage:
    """Wrap `stage` to release unused memory from earlier work before it runs.

    Join-heavy stages fill the JVM heap, while other stages need that memory for Python workers.
    """

    @wraps(stage)
    def wrapper(spark: SparkSession, *args: object, **kwargs: object) -> DataFrame:
        release_memory()
        trigger_executor_gc(spark)
        return stage(spark, *args, **kwargs)

    return wrapper


def run_checkpointed_stages(
    documents: DataFrame,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    checkpoint_dir: str,
    signature: str,
) -> dict[str, DataFrame]:
    """Run `stages` in order, write Parquet under `checkpoint_dir`, and return results by name.

    A stage is skipped if an earlier run completed it with the same `signature` and the same
    upstream stages. The signature must therefore change whenever the input or a setting changes.
    """
    spark, results = documents.sparkSession, {}
    for name, stage in stages:
        signature = hashlib.sha256(f"{signature} {name}".encode()).hexdigest()
        stage_dir = f"{checkpoint_dir}/{name}/{signature[:16]}"
        attempt_id = files.read_text(spark, f"{stage_dir}/_LATEST")
        if attempt_id and is_table_complete(spark, stage_dir, attempt_id):
            logger.info("kept %s from an earlier run", name)
        else:
            attempt_id = uuid.uuid4().hex
            output = stage(spark, documents, data_dir)
            output.write.options(**SUCCESS_MARKER_OPTIONS).parquet(
                f"{stage_dir}/{attempt_id}"
            )
            files.write_text(spark, f"{stage_dir}/_LATEST", attempt_id)
        documents = results[name] = read_table(spark, stage_dir, attempt_id)
        logger.info(
            "%s has %d rows in %s/%s", name, documents.count(), stage_dir, attempt_id
        )
    return results
