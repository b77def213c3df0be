"""Helpers to release Python worker memory between tasks and executor memory between stages.

Spark reuses Python workers, whose allocators retain freed memory just as the JVM retains its heap.
Without cleanup, an executor in a long job would hold the peak memory of all of them at once.
"""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import SparkSession

Task = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def release_memory() -> None:
    """Release unused memory held by Arrow and by the C allocator that NumPy uses."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def with_memory_cleanup(task: Task) -> Task:
    """Wrap a `mapInArrow` function so that it calls `release_memory` after its last batch."""

    def wrapper(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        release_memory()

    return wrapper


def trigger_executor_gc(spark: SparkSession) -> None:
    """Request a full garbage collection on the executors so that their JVMs release unused heap.

    This is best effort: it runs one task per core, so a busy executor may be missed.
    """
    num_cores = spark.sparkContext.defaultParallelism
    tasks_df = spark.range(num_cores, numPartitions=num_cores)
    tasks_df.selectExpr("reflect('java.lang.System', 'gc')").collect()
