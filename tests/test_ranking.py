"""Check that distributed ranking operators match the results of a single-partition sort."""

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    count,
    desc,
    desc_nulls_last,
    expr,
    row_number,
)

from tests.support import assert_results_equal, collect_sorted_rows, tuples_to_df
from tillmark.operators.ranking import (
    order_statistics,
    top_n_per_group,
    with_position,
    with_tiles,
)

INPUT_SCHEMA = "market STRING, id INT, x DOUBLE"


@pytest.fixture
def markets(spark):
    """Return groups with identical, nearly equal, wide-ranging, mostly null or very few values."""
    rng = random.Random(0)
    values_by_market = {
        "equal": [7.0] * 203,
        "close": [1 + rng.randrange(40) * 2**-50 for _ in range(151)],
        "wide": [
            rng.choice([-1, 0, 1]) * 10 ** rng.uniform(-300, 300) for _ in range(102)
        ],
        None: [rng.choice([None, None, 1.0, -math.inf]) for _ in range(99)],
        "three": [3.0, 1.0, 2.0],
        "one": [None],
    }
    rows = [
        (market, row_id, value)
        for market, values in values_by_market.items()
        for row_id, value in zip(
            [None, 2**31 - 1, -(2**31), *rng.sample(range(500), 300)], values
        )
    ]
    return tuples_to_df(spark, rows, INPUT_SCHEMA)


@pytest.mark.parametrize("tiles", [2, 5])
def test_tiles_match_ntile(markets, either_size, tiles):
    def ntile(order_by):
        window = Window.partitionBy("market").orderBy(order_by, asc_nulls_last("id"))
        return F.ntile(tiles).over(window)

    expected = {"up": ntile(asc_nulls_last("x")), "down": ntile(desc_nulls_last("x"))}
    result = with_tiles(markets, {"up": "x", "down": "-x"}, "id", tiles, ["market"])
    assert_results_equal(result, markets.withColumns(expected))


def test_remainder_rows_are_assigned_to_first_tiles(spark):
    df = tuples_to_df(spark, [("", row_id, 1.0) for row_id in range(7)], INPUT_SCHEMA)
    result = with_tiles(df, {"tile": "x"}, "id", 5)
    assert [tile for _, tile in collect_sorted_rows(result, "id", "tile")] == [
        1,
        1,
        2,
        2,
        3,
        4,
        5,
    ]


def test_order_statistics_skip_out_of_range_positions(spark, either_size):
    df = tuples_to_df(
        spark,
        [("", row_id, float(100 - row_id)) for row_id in range(100)],
        INPUT_SCHEMA,
    )
    result = order_statistics(df, ["market"], "x", "id", ["0", "1", "n", "n + 1"])
    assert collect_sorted_rows(result, "target", "sort_value", "sort_tie") == [
        (1, 1.0, 99),
        (2, 100.0, 0),
    ]


def test_positions_and_running_sums_match_window_functions(markets, either_size):
    df = markets.withColumn("weight", expr("coalesce(id % 7, 0)"))
    order_by = [desc("x"), asc("id")]
    window = Window.partitionBy("market")
    expected = df.withColumns(
        {
            "position": row_number().over(window.orderBy(*order_by)).cast("bigint"),
            "group_rows": count("*").over(window),
            "weight_so_far": F.sum("weight").over(window.orderBy(*order_by)),
            "weight_total": F.sum("weight").over(window),
        }
    )
    result = with_position(df, order_by, ["market"], ["weight"])
    assert_results_equal(result.select(expected.columns), expected)


def test_top_n_per_group_handles_small_groups(markets):
    top_df = top_n_per_group(markets, [desc("x"), asc("id")], 2, "rank", ["market"])
    small_groups_df = top_df.where("market IN ('one', 'three')")
    assert collect_sorted_rows(small_groups_df, "market", "rank", "x") == [
        ("one", 1, None),
        ("three", 1, 3.0),
        ("three", 2, 2.0),
    ]
