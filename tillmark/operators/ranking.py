"""Exact ranks and ntiles without sorting a whole table or large group in a single partition.

A window such as `ntile(5) OVER (ORDER BY x)` shuffles every row to one partition. Tiles depend
only on their boundary rows, which `order_statistics` finds with histograms; scoring is then a
comparison against constants. When every row needs its own rank, `with_position` combines a
distributed sort with per-partition offsets.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, row_number, zeroifnull

from tillmark import limits
from tillmark.operators.joins import join_summary, materialize_summary, with_summary
from tillmark.workspace import materialize

# Both expressions assign rows to bands (histogram bins) that preserve sort order. The first is
# logarithmic, needs no data statistics and yields fewer than 100,000 bands; no finite double has a
# logarithm above 710, so infinity and NaN each get their own band. The second splits one band into
# equal-width bands: by value, or by the tie-breaker once the band holds a single value.
_MAGNITUDE_BAND = (
    "floor(64 * nanvl(signum(sort_value) * least(log1p(abs(sort_value)), 711), 712))"
)
_FINER_BAND = """floor(4096 * if(
    low < high,
    try_divide(sort_value - low, high - low),
    try_divide(sort_tie - low_tie, high_tie - low_tie)
))"""
_INSIDE_BAND = (
    "sort_value BETWEEN low AND high AND sort_tie BETWEEN low_tie AND high_tie"
)


def order_statistics(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    tie_breaker: str,
    positions: Sequence[str],
) -> DataFrame:
    """Find the sort keys at given positions in each group, ascending by `value`, `tie_breaker`.

    Rows are counted per value band, and only bands containing a target position are refined, until
    they are small enough to sort. Each pass is a scan with a map-side count and narrows a band by
    a factor of a few thousand. `df` should be materialized or cheap to compute.

    Args:
        by: at least one grouping column.
        value, tie_breaker: non-null SQL expressions for a number and an integer; `tie_breaker`
            must be unique within a group.
        positions: 1-based positions, as SQL expressions of the group size `n`.

    Returns:
        `by`, `target` (index into `positions`), `sort_value` and `sort_tie`. Positions outside
        1 to n produce no row.
    """
    sort_keys = df.selectExpr(
        *by, f"double({value}) AS sort_value", f"bigint({tie_breaker}) AS sort_tie"
    )
    bands = _count_bands(sort_keys, by, _MAGNITUDE_BAND).selectExpr(
        "*", f"posexplode(array({', '.join(positions)})) AS (target, position)"
    )
    needs_split = f"band_rows > {limits.MAX_SORT_ROWS.of(df)} AND (low < high OR low_tie < high_tie)"
    while True:
        target_bands = materialize_summary(_band_at_position(bands))
        candidates = join_summary(sort_keys, target_bands, by, "inner").where(
            _INSIDE_BAND
        )
        if target_bands.where(needs_split).isEmpty():
            break
        bands = _count_bands(candidates, [*by, "target", "position"], _FINER_BAND)

    band_window = Window.partitionBy(*by, "target").orderBy("sort_value", "sort_tie")
    return (
        candidates.withColumn("place", row_number().over(band_window))
        .where("place = position")
        .select(*by, "target", "sort_value", "sort_tie")
    )


def _count_bands(sort_keys: DataFrame, by: Sequence[str], band_expr: str) -> DataFrame:
    """Compute each band's row count, bounds, offset (`rows_before`) and group size (`n`)."""
    partition_clause = f"PARTITION BY {', '.join(by)}"
    return (
        sort_keys.groupBy(*by, expr(f"{band_expr} AS band"))
        .agg(
            expr("count(*) AS band_rows"),
            expr("min(sort_value) AS low"),
            expr("max(sort_value) AS high"),
            expr("min(sort_tie) AS low_tie"),
            expr("max(sort_tie) AS high_tie"),
        )
        .selectExpr(
            "*",
            f"sum(band_rows) OVER ({partition_clause} ORDER BY band) - band_rows AS rows_before",
            f"sum(band_rows) OVER ({partition_clause}) AS n",
        )
    )


def _band_at_position(bands: DataFrame) -> DataFrame:
    """Select the band containing each target's `position` and make `position` relative to it."""
    return (
        bands.where("position > rows_before AND position <= rows_before + band_rows")
        .withColumn("position", expr("position - rows_before"))
        .drop("band", "rows_before", "n")
    )


def with_tiles(
    df: DataFrame,
    sort_exprs: Mapping[str, str],
    tie_breaker: str,
    num_tiles: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add columns equal to `ntile(num_tiles) OVER (PARTITION BY by ORDER BY value, tie_breaker)`.

    Nulls sort last. `df` is never shuffled but is scanned several times, so it should be
    materialized or cheap to compute.

    Args:
        sort_exprs: maps each output column to the numeric SQL expression to rank by, ascending.
        tie_breaker: a 32-bit integer column that is unique within each group.
    """
    if num_tiles < 2:
        raise ValueError("tiles must be at least 2")
    # Replace nulls with keys that sort last. In Spark, NaN sorts above infinity and equals itself.
    values = [
        f"coalesce(double({value}), double('NaN'))" for value in sort_exprs.values()
    ]
    tie_key = f"coalesce(bigint({tie_breaker}), {2**31})"

    def build_tile_column(sort_index: int) -> Column:
        """Return one plus the number of tile boundaries that sort before the row."""
        boundary_indices = range(
            sort_index * (num_tiles - 1), (sort_index + 1) * (num_tiles - 1)
        )
        indicators = [
            f"int({_is_after_boundary(index, values[sort_index], tie_key)})"
            for index in boundary_indices
        ]
        return expr(" + ".join(["1", *indicators]))

    return (
        with_summary(
            df, _compute_tile_boundaries(df, values, tie_key, num_tiles, by), by
        )
        .withColumns(
            {
                name: build_tile_column(sort_index)
                for sort_index, name in enumerate(sort_exprs)
            }
        )
        .drop("_edge_values", "_edge_ties")
    )


def _compute_tile_boundaries(
    df: DataFrame,
    values: Sequence[str],
    tie_breaker: str,
    num_tiles: int,
    by: Sequence[str],
) -> DataFrame:
    """Collect per group the upper bounds of all but the last tile, by sort expression then tile."""
    stacked = df.selectExpr(
        *by,
        f"{tie_breaker} AS tie",
        f"posexplode(array({', '.join(values)})) AS (order_no, value)",
    )
    # When the rows don't divide evenly, the first tiles each get one extra row.
    tile_ends = [
        f"{tile} * (n DIV {num_tiles}) + least({tile}, n % {num_tiles})"
        for tile in range(1, num_tiles)
    ]
    return (
        order_statistics(stacked, [*by, "order_no"], "value", "tie", tile_ends)
        .groupBy(*by)
        .agg(
            expr(
                "sort_array(collect_list((order_no, target, sort_value, sort_tie))) AS edges"
            )
        )
        .selectExpr(
            *by, "edges.sort_value AS _edge_values", "edges.sort_tie AS _edge_ties"
        )
    )


def _is_after_boundary(index: int, value: str, tie_breaker: str) -> str:
    """Return a SQL predicate for rows that sort after a boundary from `_compute_tile_boundaries`."""
    boundary_value = f"get(_edge_values, {index})"
    boundary_tie = f"get(_edge_ties, {index})"
    return f"if({value} = {boundary_value}, {tie_breaker} > {boundary_tie}, {value} > {boundary_value})"


def sort_into_partitions(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Run a distributed sort, adding the partition id `_part` and per-partition sequence `_serial`.

    The result is materialized because recomputing the sort may change the partition boundaries.
    """
    return materialize(
        df.orderBy(*order_by).selectExpr(
            "*",
            "spark_partition_id() AS _part",
            "monotonically_increasing_id() AS _serial",
        )
    )


def with_position(
    df: DataFrame,
    order_by: Sequence[Column],
    by: Sequence[str] = (),
    running: Sequence[str] = (),
) -> DataFrame:
    """Add each row's 1-based `position` within its group, and the group size as `group_rows`.

    For each column `x` in `running`, also add the inclusive running total `x_so_far` and the group
    total `x_total`. `order_by` must not produce ties.
    """
    sorted_df = sort_into_partitions(df, [*by, *order_by])
    partition_window = Window.partitionBy(*by, "_part").orderBy("_serial")
    return with_summary(
        sorted_df, _partition_offsets(sorted_df, by, running), [*by, "_part"]
    ).select(
        *df.columns,
        expr("_rows_before + _serial - _first_serial + 1 AS position"),
        col("_rows_total").alias("group_rows"),
        *[
            (col(f"{x}_before") + F.sum(x).over(partition_window)).alias(f"{x}_so_far")
            for x in running
        ],
        *[f"{x}_total" for x in running],
    )


def _partition_offsets(
    sorted_df: DataFrame, by: Sequence[str], running: Sequence[str]
) -> DataFrame:
    """Compute row count and running sum offsets per group and partition, plus the group totals."""
    partition_totals = sorted_df.groupBy(*by, "_part").agg(
        F.min("_serial").alias("_first_serial"),
        F.count("*").alias("_rows"),
        *[F.sum(name).alias(name) for name in running],
    )
    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    sum_cols = ["_rows", *running]
    return partition_totals.select(
        *by,
        "_part",
        "_first_serial",
        *[
            zeroifnull(F.sum(name).over(preceding_window)).alias(f"{name}_before")
            for name in sum_cols
        ],
        *[F.sum(name).over(group_window).alias(f"{name}_total") for name in sum_cols],
    )


def top_n_per_group(
    df: DataFrame,
    order_by: Sequence[Column],
    count: int,
    rank_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the top `count` rows of each group, with their row number in `rank_col`.

    Spark applies the limit per partition before the shuffle, so only candidate rows are shuffled.
    """
    if not by:
        df = df.orderBy(*order_by).limit(count)
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    return ranked.where(col(rank_col) <= count)
