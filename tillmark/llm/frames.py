"""DataFrame transformations shared by the corpus operators."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    min_by,
    spark_partition_id,
    struct,
    xxhash64,
)

from tillmark.limits import Limit
from tillmark.llm.expressions import nested_literal
from tillmark.operators.joins import split_by_bloom_filter
from tillmark.workspace import materialize

# Maximum rows of ids and counts to broadcast in order to avoid shuffling document text.
MAX_BROADCAST_IDS = Limit("spark.tillmark.maxBroadcastIds", 1_000_000)


def select_with_doc_id(documents: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `doc_id` as a long plus the given columns, dropping rows with a null id."""
    valid_df = documents.where(col("doc_id").isNotNull())
    return valid_df.select(col("doc_id").cast("long"), *columns)


def join_on_doc_id(
    rows: DataFrame, ids_df: DataFrame, how: Literal["inner", "semi", "anti"]
) -> DataFrame:
    """Join on `doc_id` to a numeric lookup table, which is counted and broadcast if small enough.

    For larger tables, a Bloom filter sized to the broadcast limit selects the rows to shuffle.
    """
    ids_df, broadcast_limit = materialize(ids_df), MAX_BROADCAST_IDS.of(ids_df)
    if ids_df.count() <= broadcast_limit:
        return rows.join(broadcast(ids_df), "doc_id", how)
    candidates_df, unmatched_df = split_by_bloom_filter(
        rows, ids_df.select("doc_id"), broadcast_limit
    )
    joined_df = candidates_df.join(ids_df, "doc_id", how)
    return joined_df.unionByName(unmatched_df) if how == "anti" else joined_df


def quoted_columns(rows: DataFrame) -> list[str]:
    """Return the column names of `rows`, backtick-quoted so they are safe to pass to `select`."""
    return ["`" + name.replace("`", "``") + "`" for name in rows.columns]


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column of `rows`."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def filter_kept_documents(documents: DataFrame, flags_df: DataFrame) -> DataFrame:
    """Return one row of `documents` for each id marked `kept` in `flags_df`.

    `flags_df` must have one row per input row. Rows with a null id are dropped, and rows that share
    an id are deduplicated by keeping the one with the smallest hash.
    """
    id_stats_df = flags_df.groupBy("doc_id").agg(
        bool_or("kept").alias("kept"), count("*").alias("n")
    )
    dropped_or_duplicate_df = materialize(
        id_stats_df.where(~col("kept") | (col("n") > 1))
    )
    columns = quoted_columns(documents)
    valid_df = documents.where(col("doc_id").isNotNull())
    unique_df = join_on_doc_id(
        valid_df, dropped_or_duplicate_df.select("doc_id"), "anti"
    ).select(*columns)
    duplicate_ids_df = dropped_or_duplicate_df.where("kept").select("doc_id")
    if duplicate_ids_df.isEmpty():
        return unique_df
    min_hash_row = min_by(struct(*columns), xxhash64(struct(*columns).cast("string")))
    deduped_df = (
        join_on_doc_id(valid_df, duplicate_ids_df, "semi")
        .groupBy("doc_id")
        .agg(min_hash_row.alias("row"))
    )
    return unique_df.union(deduped_df.select("row.*"))


def with_exclusive_prefix_sums(
    rows: DataFrame, order_by: Sequence[Column | str], /, **value_cols: Column
) -> DataFrame:
    """Add a column for each named integer expression in `value_cols`, summed over preceding rows.

    Rows are range-partitioned by `order_by` and materialized so that task retries see the same
    partitions. Each partition is summed in its own task, and one total per partition is collected
    to the driver. Rows that tie on `order_by` may span multiple partitions.
    """
    order_by = [*order_by, "_origin"]
    repartitioned_df = rows.withColumn(
        "_origin", spark_partition_id()
    ).repartitionByRange(*order_by)
    materialized_df = materialize(
        repartitioned_df.withColumn("_range", spark_partition_id())
    )
    sum_exprs = [F.sum(value).alias(name) for name, value in value_cols.items()]
    totals = {
        row["_range"]: row
        for row in materialized_df.groupBy("_range").agg(*sum_exprs).collect()
    }
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def build_prefix_sum(name: str, value: Column) -> Column:
        offsets = [0]
        for partition_id in range(max(totals, default=0)):
            offsets.append(
                offsets[-1]
                + (totals[partition_id][name] if partition_id in totals else 0)
            )
        local_prefix_sum = F.sum(value).over(running_window) - value
        return nested_literal(offsets, "array<long>")[col("_range")] + local_prefix_sum

    prefix_sums = {
        name: build_prefix_sum(name, value) for name, value in value_cols.items()
    }
    return materialized_df.withColumns(prefix_sums).drop("_origin", "_range")
