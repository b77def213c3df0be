"""Partition sizing for high-cardinality aggregations, with nearly as many groups as rows.

Spark sizes partitions by compressed bytes, but each task holds its groups in a hash table that can
be many times larger. Sizing by row count instead means more data gives more tasks, not larger ones.
"""

import math
from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, spark_partition_id, when

from tillmark import limits
from tillmark.operators.joins import count_keys
from tillmark.session import session_settings

# The column added by `repartition_with_salt`.
SALT_COLUMN = "_piece"

# Salt buckets are smaller than a task's share of rows, as several may hash to the same partition.
_SALTS_PER_TASK = 2


class SaltedRows(NamedTuple):
    """A salted DataFrame repartitioned for aggregation, and its partition count."""

    rows: DataFrame
    tasks: int


def estimate_partition_count(df: DataFrame, num_groups: int) -> int:
    """Return a partition count that respects the groups-per-task limit and uses all cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return max(math.ceil(num_groups / limits.MAX_GROUPS_PER_TASK.of(df)), parallelism)


def sized_shuffle_partitions(df: DataFrame) -> AbstractContextManager:
    """Return a context manager that sizes shuffle partitions for one group per row of `df`.

    Unlike `repartition_with_salt`, this allows map-side aggregation and also applies to joins. It
    triggers a count of `df` and overrides the session config until the block exits.
    """
    row_count = df.count()
    if row_count <= limits.MAX_GROUPS_PER_TASK.of(df):
        return nullcontext()
    settings = {
        "spark.sql.shuffle.partitions": str(estimate_partition_count(df, row_count)),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return session_settings(df.sparkSession, settings)


def repartition_with_salt(
    df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str] = (),
    groups_per_row: int = 1,
) -> SaltedRows:
    """Repartition `df` to keep tasks small when grouping by at least `keys` and `SALT_COLUMN`.

    `SALT_COLUMN` is null for unsalted keys, which stay in one partition. Skewed keys are salted by
    a hash of `spread_by` and the source partition id, and the caller must merge their partial
    aggregates. `df` is read twice.
    """
    key_counts = count_keys(df, keys)
    num_partitions = estimate_partition_count(df, key_counts.rows * groups_per_row)
    if not key_counts.heavy(num_partitions * _SALTS_PER_TASK):
        # A constant among the partitioning keys would cause an extra shuffle in the aggregation.
        unsalted = df.repartition(num_partitions, *keys)
        return SaltedRows(
            unsalted.withColumn(SALT_COLUMN, lit(None).cast("int")), num_partitions
        )
    num_salts = key_counts.parts_filled(num_partitions * _SALTS_PER_TASK)
    salt = when(
        num_salts > 1, pmod(F.hash(spark_partition_id(), *spread_by), num_salts)
    )
    return SaltedRows(
        df.withColumn(SALT_COLUMN, salt).repartition(
            num_partitions, *keys, SALT_COLUMN
        ),
        num_partitions,
    )
