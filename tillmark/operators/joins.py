"""Skew-resistant joins, for data where one key holds a large share of the rows.

Every DataFrame is size-checked before it is broadcast, with a fallback to a shuffle join if it
exceeds the limit.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from tillmark import limits
from tillmark.workspace import materialize

_BYTES_PER_FIELD = 16

# Maximum number of keys to salt. Any other key holds under 1% of the rows and is left to the skew
# handling of adaptive query execution (AQE).
_MAX_SKEWED_KEYS = 100

# Each key sets this many bits in one Bloom filter word, for a false positive rate of about 1%.
_BITS_PER_KEY = 3
_KEYS_PER_WORD = 4


def fits_broadcast(df: DataFrame) -> bool:
    """Check if `df`, including variable-length fields, fits the broadcast limit. Triggers a job."""
    size_exprs = [f"{_BYTES_PER_FIELD * len(df.columns)}L"]
    for field in df.schema:
        if isinstance(field.dataType, StringType | ArrayType | MapType | StructType):
            size_exprs.append(f"coalesce(octet_length(string({field.name})), 0)")
    [(size_bytes,)] = df.selectExpr(f"sum({' + '.join(size_exprs)})").collect()
    return (size_bytes or 0) <= limits.MAX_BROADCAST_BYTES.of(df)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left, semi or anti join in which null keys match each other."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    joined = left.join(right.withColumnsRenamed(key_aliases), expr(condition), how)
    return joined.drop(*key_aliases.values())


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    line_counts: DataFrame | None = None,
) -> DataFrame:
    """Join `facts`, which may be skewed on `keys`, to a `lookup` with few rows per key.

    Broadcasts a small lookup and otherwise falls back to `salted_join`. Nulls match as in
    `null_safe_join`. The lookup is read twice, so it should be materialized or cheap to compute.
    """
    if fits_broadcast(lookup):
        return null_safe_join(facts, broadcast(lookup), keys, how)
    return salted_join(facts, lookup, keys, how, line_counts)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    line_counts: DataFrame | None = None,
    spread_by: str | None = None,
) -> DataFrame:
    """Perform a shuffle join, salting each skewed key of `facts` in proportion to its row count.

    Lookup rows are replicated only for skewed keys. The salt is derived from the `spread_by` column
    if given, otherwise from the source partition id.

    Detecting skewed keys takes an extra pass over `facts`, unless `line_counts` is given: a
    materialized table with the `line_count` for every value of `keys`.
    """
    num_salts = _partitions_per_key(facts, keys, line_counts)
    # The partition id distinguishes identical rows and, unlike a random salt, is deterministic when
    # a lost task is recomputed.
    salt_source = F.hash(spread_by) if spread_by else spark_partition_id()
    salted_facts = facts.withColumn("_salt", pmod(salt_source, num_salts))
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return null_safe_join(salted_facts, replicated_lookup, [*keys, "_salt"], how).drop(
        "_salt"
    )


def _partitions_per_key(
    facts: DataFrame, keys: Sequence[str], line_counts: DataFrame | None
) -> Column:
    """Return a column with the number of shuffle partitions that each row's key needs."""
    num_partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return count_keys(facts, keys, line_counts).parts_filled(num_partitions)


@dataclass(frozen=True)
class KeyCounts:
    """A table's total row count, and the `key_hash` value and count of its most frequent keys."""

    key_hash: str
    rows: int
    heaviest: Sequence[tuple[int, int]]

    def heavy(self, num_partitions: int) -> dict[int, int]:
        """Map the hash of each key that exceeds one even partition to the partitions it needs."""
        partitions_by_key = {
            key: math.ceil(count * num_partitions / self.rows)
            for key, count in self.heaviest
        }
        return {key: count for key, count in partitions_by_key.items() if count > 1}

    def parts_filled(self, num_partitions: int) -> Column:
        """Return a column with how many of `num_partitions` even partitions a row's key needs."""
        cases = " ".join(
            f"WHEN {key}L THEN {count}"
            for key, count in self.heavy(num_partitions).items()
        )
        return expr(f"CASE {self.key_hash} {cases} ELSE 1 END" if cases else "1")


def count_keys(
    facts: DataFrame, keys: Sequence[str], line_counts: DataFrame | None = None
) -> KeyCounts:
    """Count `facts` and estimate its top keys in one pass, or read both from `line_counts`."""
    key_hash = f"xxhash64({', '.join(keys)})"
    if line_counts is None:
        sketch = f"approx_top_k({key_hash}, {_MAX_SKEWED_KEYS})"
        [(row_count, top_keys)] = facts.selectExpr("count(*)", sketch).collect()
    else:
        counts = line_counts.selectExpr(key_hash, "line_count")
        [(row_count,)] = counts.selectExpr("sum(line_count)").collect()
        top_keys = counts.orderBy(desc("line_count")).take(_MAX_SKEWED_KEYS)
    return KeyCounts(key_hash, row_count, top_keys)


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, max_words: int
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows that may match `keys_df` and rows that can't.

    Builds and broadcasts a Bloom filter of at most `max_words` words. The false positive rate rises
    as the number of keys exceeds its capacity. `keys_df` is read twice.
    """
    num_words = max(min(keys_df.count() // _KEYS_PER_WORD, max_words), 1)
    key_hash = f"xxhash64({', '.join(f'try_cast({key} AS {dtype})' for key, dtype in keys_df.dtypes)})"
    word_index = expr(f"({key_hash} >>> {6 * _BITS_PER_KEY}) % {num_words}")
    bit_exprs = [
        f"(1L << int(({key_hash} >> {6 * n}) & 63))" for n in range(_BITS_PER_KEY)
    ]
    bitmask = expr(" | ".join(bit_exprs))
    bloom_filter = broadcast(
        keys_df.groupBy(word_index.alias("_word")).agg(bit_or(bitmask).alias("_bits"))
    )
    might_contain = (bloom_filter["_word"] == word_index) & (
        bloom_filter["_bits"].bitwiseAND(bitmask) == bitmask
    )
    return df.join(bloom_filter, might_contain, "left_semi"), df.join(
        bloom_filter, might_contain, "left_anti"
    )


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter `df` to the keys in `keys_df` without shuffling it. May keep false positives."""
    keys_df = keys_df.select(*keys)
    if fits_broadcast(keys_df):
        return null_safe_join(df, broadcast(keys_df), keys, "left_semi")
    max_words = limits.MAX_FILTER_WORDS.of(df)
    return split_by_bloom_filter(df, keys_df, max_words)[0] if max_words else df


def filter_by_batch_keys(
    df: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi-join a large table to the keys in `batch`, prefiltering to minimize the shuffle."""
    batch_keys = batch.select(*keys)
    if fits_broadcast(batch_keys):
        return null_safe_join(df, broadcast(batch_keys), keys, "left_semi")
    return null_safe_join(
        prefilter_by_keys(df, batch_keys, keys),
        batch_keys.distinct(),
        keys,
        "left_semi",
    )


def materialize_summary(summary: DataFrame) -> DataFrame:
    """Materialize a summary as a local relation if it is small, otherwise in shared storage."""
    max_rows = limits.MAX_SUMMARY_ROWS.of(summary)
    arrow_table = summary.limit(max_rows + 1).toArrow()
    if (
        arrow_table.num_rows > max_rows
        or arrow_table.nbytes > limits.MAX_BROADCAST_BYTES.of(summary)
    ):
        return materialize(summary)
    return summary.sparkSession.createDataFrame(arrow_table, summary.schema)


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join `df` to a result of `materialize_summary`, whose size is already known."""
    if summary.isLocal():
        return null_safe_join(df, broadcast(summary), keys, how)
    return lookup_join(df, summary, keys, how)


def with_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Add group aggregates to each row, without shuffling a whole group into one partition.

    `summary` has one row per value of `keys`. With no `keys`, it must have exactly one row, whose
    values are added as literals.
    """
    if keys:
        return join_summary(df, materialize_summary(summary), keys, "left")
    [summary_row] = summary.collect()
    return df.withColumns(
        {
            field.name: lit(summary_row[field.name]).cast(field.dataType)
            for field in summary.schema
        }
    )
