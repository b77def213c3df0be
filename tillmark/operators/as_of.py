"""As-of join: match each row to the latest row of another table at or before its timestamp.

A range join would pair every row with all earlier rows for its key. Instead, both sides are unioned
into one timeline of distinct timestamps per key, and the latest match is forward-filled. A
distributed sort splits the timeline into even partitions, so a skewed key spans many tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bool_or,
    col,
    isnotnull,
    lit,
    struct,
    when,
)

from tillmark.operators.joins import lookup_join
from tillmark.operators.ranking import sort_into_partitions
from tillmark.workspace import materialize


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
) -> DataFrame:
    """Join each left row to the latest right row with equal `keys` at or before its timestamp.

    Ties are broken by the greatest values of the right side's other columns. Null keys and
    timestamps never match. `left` should be the smaller side, as it is materialized and its keys
    are used to filter `right`.
    """
    left = materialize(left)
    left_events = left.select(
        *keys, col(left_time).alias("_at"), lit(True).alias("_asked")
    ).dropna()
    value_columns = [name for name in right.columns if name not in (*keys, right_time)]
    # The timestamp is the struct's first field, so max() returns the latest match.
    match = when(isnotnull(right_time), struct(right_time, *value_columns))
    right_events = lookup_join(
        right, left_events.select(*keys).distinct(), keys, "left_semi"
    ).select(*keys, col(right_time).alias("_at"), match.alias("_match"))
    timeline = (
        right_events.unionByName(left_events, allowMissingColumns=True)
        .groupBy(*keys, "_at")
        .agg(F.max("_match").alias("_match"), bool_or("_asked").alias("_asked"))
    )
    matches = (
        _forward_fill(timeline, keys)
        .where("_asked AND _match IS NOT NULL")
        .select(*keys, col("_at").alias(left_time), "_match.*")
    )
    return lookup_join(left, materialize(matches), [*keys, left_time])


def _forward_fill(timeline: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Forward-fill the latest match for each key along the timeline.

    Only one key can span each partition boundary. Each partition is therefore seeded with one extra
    row, the last match from the preceding partitions, and then processed independently.
    """
    sorted_timeline = sort_into_partitions(timeline, [*keys, "_at"])
    keyed_match = when(isnotnull("_match"), struct(*keys, "_match"))
    preceding_partitions = Window.orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    seed_rows = (
        sorted_timeline.groupBy("_part")
        .agg(F.max(keyed_match).alias("last"))
        .withColumn("opening", F.max("last").over(preceding_partitions))
        .select("_part", "opening.*")
    )
    fill_window = Window.partitionBy(*keys, "_part").orderBy(asc_nulls_first("_at"))
    seeded_timeline = sorted_timeline.unionByName(seed_rows, allowMissingColumns=True)
    return seeded_timeline.withColumn("_match", F.max("_match").over(fill_window))
