"""Check that sketch estimates are within their stated error bounds of exact brute-force results."""

from datetime import timedelta

import numpy as np
import pytest

from tests.support import run_reference_sql, collect_sorted_rows
from tillmark.operators import sketches
from tillmark.queries import estimates
from tillmark.queries.inputs import read_lines
from tillmark.rules import SCORE_CELLS, STANDARD_RULES, cell_labels


@pytest.fixture
def lines(data_folder):
    table = run_reference_sql("clean_transactions", data_folder)
    days = [
        timestamp and timestamp.date()
        for timestamp in table["invoice_date"].to_pylist()
    ]
    months = [day and day.replace(day=1) for day in days]
    return table.append_column("day", [days]).append_column("month", [months])


def assert_close_counts(estimated, exact):
    error = np.abs(np.subtract(estimated, exact))
    exact = np.array(exact)
    assert np.mean(error <= 0.05 * exact + 2) >= 0.95
    assert np.all(error <= 0.15 * exact + 2)


def test_approx_rfm_scores_match_quintiles(spark, data_folder):
    result = estimates.approx_rfm_scores(spark, data_folder).toPandas()
    sort_keys = {
        "r_score": -result.recency,
        "f_score": result.frequency,
        "m_score": result.monetary,
    }
    tolerance = 0.01 + 1 / len(result)
    for name, values in sort_keys.items():
        values = values.fillna(np.inf)
        scores = result[name]
        assert scores.groupby(values).nunique().max() == 1
        assert scores[values.sort_values().index].is_monotonic_increasing
        assert all(
            (scores - 1) / 5 <= values.rank(method="max") / len(result) + tolerance
        )
        assert all(
            scores / 5 >= (values.rank(method="min") - 1) / len(result) - tolerance
        )
    labels = dict(zip(SCORE_CELLS, cell_labels(STANDARD_RULES)))
    cells = zip(result.r_score, result.f_score, result.m_score)
    assert list(result.segment) == [labels[cell] for cell in cells]


def test_approx_distinct_counts_for_every_grouping_set(spark, data_folder, lines):
    groups = {}
    columns = ["month", "country", "total_price", "customer_id", "invoice_no"]
    for month, country, *values in collect_sorted_rows(lines, *columns):
        for key in (
            (True, True, month, country),
            (True, False, month, None),
            (False, True, None, country),
            (False, False, None, None),
        ):
            groups.setdefault(key, []).append(values)
    result = collect_sorted_rows(estimates.approx_distinct_measures(spark, data_folder))
    assert len(result) == len(groups)
    prices, customers, orders = zip(*[zip(*groups[row[:4]]) for row in result])
    assert [row[4] for row in result] == pytest.approx([sum(x) for x in prices])
    assert_close_counts(
        [row[5] for row in result], [len(set(x) - {None}) for x in customers]
    )
    assert_close_counts([row[6] for row in result], [len(set(x)) for x in orders])


def test_duplicate_rows_do_not_change_distinct_counts(spark, sample_folder):
    def collect_distinct_counts(df):
        result = sketches.approx_distinct_measures(sketches.market_summaries(df))
        return collect_sorted_rows(result.drop("revenue"))

    df = read_lines(spark, sample_folder)
    assert collect_distinct_counts(
        df.union(df).repartition(5)
    ) == collect_distinct_counts(df)


def test_approx_order_value_percentiles(spark, data_folder, lines):
    segments = run_reference_sql("customer_master", data_folder).select(
        ["customer_id", "segment"]
    )
    segmented_lines = lines.to_pandas().merge(segments.to_pandas())
    order_values = (
        segmented_lines.groupby(["segment", "customer_id", "invoice_no"])
        .total_price.sum()
        .round(6)
    )
    result = collect_sorted_rows(
        estimates.approx_order_value_percentiles(spark, data_folder)
    )
    assert len(result) == 5 * segmented_lines.segment.nunique()
    for segment, percentile, count, value in result:
        assert count == len(order_values[segment])
        assert (
            sum(order_values[segment] < value) <= (percentile / 100 + 0.005) * count + 1
        )
        assert (
            sum(order_values[segment] <= value)
            >= (percentile / 100 - 0.005) * count - 1
        )


def test_approx_active_customers_on_every_day_with_sales(spark, data_folder, lines):
    customers_by_day = {}
    for day, customer in collect_sorted_rows(lines, "day", "customer_id"):
        customers_by_day.setdefault(day, set()).add(customer)

    def count_active_customers(day):
        window = [
            customers_by_day.get(day - timedelta(offset), ()) for offset in range(91)
        ]
        return len(set().union(*window) - {None})

    days, estimated = zip(
        *collect_sorted_rows(estimates.approx_active_customers(spark, data_folder))
    )
    assert list(days) == sorted(customers_by_day.keys() - {None})
    assert_close_counts(estimated, [count_active_customers(day) for day in days])


def test_approx_top_products_per_month(spark, data_folder, lines):
    exact_counts = lines.to_pandas().groupby(["month", "stock_code"]).size()
    totals = exact_counts.groupby("month").sum()
    result = collect_sorted_rows(estimates.approx_top_products(spark, data_folder))
    shares = exact_counts / totals
    result_keys = {row[:2] for row in result}
    assert (
        set(shares[shares >= 0.005].index)
        <= result_keys
        <= set(shares[shares >= 0.004].index)
    )
    for month, product, month_rows, approx_rows in result:
        assert month_rows == totals[month]
        assert abs(approx_rows - exact_counts[month, product]) <= 0.001 * month_rows


def test_finds_frequent_products_when_cardinality_exceeds_sketch_size(spark):
    stock_code_expr = "CASE WHEN id % 200 = 0 THEN 'in' WHEN id % 260 = 1 THEN 'out' ELSE string(id) END"
    df = spark.range(400_000, numPartitions=5).selectExpr(
        f"{stock_code_expr} AS stock_code", "TIMESTAMP_NTZ '2024-01-05' AS invoice_date"
    )
    [(product, count)] = collect_sorted_rows(
        sketches.approx_top_products(df), "stock_code", "approx_rows"
    )
    assert (product, count) == ("in", pytest.approx(2000, abs=400))
