"""Test cleaning, segmentation, CLV, churn and measures against hand-computed results for synthetic rows."""

from collections import Counter

import pytest

from tests import plain_python
from tests.support import (
    assert_results_equal,
    make_clean_df,
    run_reference_sql,
    records_to_df,
    make_raw_line,
    collect_sorted_rows,
)
from tillmark import Assumptions
from tillmark.operators.cleaning import clean_transactions, rejected_lines
from tillmark.operators.customer_reports import clv_histogram
from tillmark.operators.master import master_from_orders
from tillmark.operators.measures import measures, valued_orders
from tillmark.operators.orders import order_facts
from tillmark.operators.quality import quality_profile
from tillmark.queries.cleaning import stage_schemas
from tillmark.queries.customers import rfm_scored
from tillmark.queries.inputs import read_lines, read_raw_lines
from tillmark.rules import SCORE_CELLS, STANDARD_RULES, cell_labels


def make_customer_master(spark, rows, **assumptions):
    return master_from_orders(
        order_facts(make_clean_df(spark, rows)), Assumptions(**assumptions)
    )


def test_each_line_is_valid_or_rejected_with_all_reasons(spark):
    cases = [
        ({"customer_id": " "}, None),
        ({"invoice_no": "c1"}, None),
        ({"invoice_no": ""}, None),
        ({"invoice_date": "########"}, None),
        ({"quantity": "0.5"}, None),
        ({"customer_id": ""}, "missing_customer"),
        ({"invoice_no": None}, "missing_invoice"),
        ({"invoice_no": "C1", "quantity": "-1"}, "cancelled,non_positive_quantity"),
        (
            {"quantity": "0.4", "unit_price": "2,5"},
            "non_positive_quantity,unreadable_price",
        ),
        (
            {"quantity": "3e9", "unit_price": "0"},
            "unreadable_quantity,non_positive_price",
        ),
    ]
    raw_df = records_to_df(
        spark,
        [
            make_raw_line(stock_code=str(i), **overrides)
            for i, (overrides, _) in enumerate(cases)
        ],
    )
    valid_rows = [
        (code, None)
        for (code,) in collect_sorted_rows(clean_transactions(raw_df), "stock_code")
    ]
    rejected_rows = collect_sorted_rows(rejected_lines(raw_df), "stock_code", "reasons")
    assert valid_rows + rejected_rows == [
        (str(i), reasons) for i, (_, reasons) in enumerate(cases)
    ]


def test_quality_profile_counts_overlapping_issues_and_ignores_unparseable_values(
    spark,
):
    rows = [
        make_raw_line(),
        make_raw_line(quantity="many"),
        make_raw_line("", "C1", quantity="-1"),
        make_raw_line(unit_price="0"),
    ]
    assert collect_sorted_rows(quality_profile(records_to_df(spark, rows))) == [
        (4, 1, 1, 2, 2, 25.0, 25.0, 50.0)
    ]


def test_first_matching_rule_labels_each_score_cell():
    labels = dict(zip(SCORE_CELLS, cell_labels(STANDARD_RULES)))
    assert Counter(labels.values()) == {
        "Champions": 8,
        "Loyal Customers": 19,
        "New Customers": 20,
        "Potential Loyalist": 4,
        "At Risk": 8,
        "Cant Lose Them": 22,
        "Hibernating": 8,
        "Lost": 3,
        "Others": 33,
    }
    assert [cell for cell in labels if labels[cell] == "Lost"] == [
        (1, 1, 3),
        (1, 1, 4),
        (1, 1, 5),
    ]


def test_customer_master_matches_expected_rows(spark):
    rows = [
        make_raw_line("7", 1, "2024-01-01 23:59", unit_price="10.1"),
        make_raw_line(" 7.0", 2, "2024-03-01 00:01", unit_price="20.2"),
        make_raw_line(8, 3, "2024-03-02"),
        make_raw_line(8, 3, "2024-03-02"),
        make_raw_line(9, 4, invoice_date=None),
        # Excluded from the output, but still sets the reference date and counts in each RFM ranking.
        make_raw_line("walk-in", 5, "2024-05-31", unit_price="1"),
    ]
    assert collect_sorted_rows(make_customer_master(spark, rows)) == [
        (7, 91, 2, 30.3, 1, 4, 4, "144", "At Risk", 15.15, 1.0, 181.8, 60, "Churned"),
        (8, 90, 1, 20.0, 2, 1, 3, "213", "Others", 20.0, 1.0, 240.0, 0, "Active"),
        (
            9,
            None,
            1,
            10.0,
            4,
            2,
            2,
            "422",
            "New Customers",
            10.0,
            1.0,
            120.0,
            None,
            "Active",
        ),
    ]


def test_rfm_scores_match_python_reference(spark, data_folder):
    raw_records = read_raw_lines(spark, data_folder).toArrow().to_pylist()
    actual_df = rfm_scored(spark, data_folder)
    assert_results_equal(
        actual_df,
        records_to_df(
            spark, plain_python.compute_rfm_scores(raw_records), actual_df.schema
        ),
    )


def test_custom_assumptions_change_clv_and_churn_status(spark):
    rows = [make_raw_line(1, 1, "2024-01-01"), make_raw_line(2, 2, "2024-01-12")]
    master_df = make_customer_master(
        spark, rows, churn_days=10, lifespan_months=6, floor_days=60
    )
    assert collect_sorted_rows(master_df, "predicted_clv", "churn_status") == [
        (30.0, "Active"),
        (30.0, "Churned"),
    ]


@pytest.mark.parametrize(
    "wrong", [{"churn_days": -1}, {"lifespan_months": 0}, {"floor_days": 0}]
)
def test_rejects_invalid_assumptions(wrong):
    with pytest.raises(ValueError):
        Assumptions(**wrong)


def test_customer_master_is_independent_of_input_partitioning(spark, sample_folder):
    repartitioned_df = read_lines(spark, sample_folder).repartition(7, "stock_code")
    expected = run_reference_sql("customer_master", sample_folder)
    assert_results_equal(master_from_orders(order_facts(repartitioned_df)), expected)


def test_measures_count_customer_in_full_for_each_purchase_country(spark):
    rows = [
        make_raw_line(1, 1),
        make_raw_line(1, 1, country="North"),
        make_raw_line(2, 2),
        make_raw_line("walk-in", 3, country=None),
    ]
    actual_df = measures(
        valued_orders(make_clean_df(spark, rows), ["country"]), ["country"]
    )
    columns = [
        "country",
        "total_revenue",
        "total_orders",
        "total_customers",
        "total_predicted_clv",
    ]
    assert collect_sorted_rows(actual_df, *columns) == [
        ("Home", 20.0, 2, 2, 360.0),
        ("North", 10.0, 1, 1, 240.0),
        (None, 10.0, 1, 0, None),
    ]


def test_measures_reject_grouping_by_churn_flag(spark):
    with pytest.raises(ValueError, match="churn"):
        measures(valued_orders(make_clean_df(spark, [make_raw_line()])), ["churned"])


def test_clv_histogram_assigns_boundary_value_to_upper_bin(spark):
    master_df = make_customer_master(spark, [make_raw_line()])
    assert collect_sorted_rows(
        clv_histogram(master_df, [0, 120]), "clv_from", "customers"
    ) == [(0, 0), (120, 1)]
    with pytest.raises(ValueError, match="edges"):
        clv_histogram(master_df, [100, 200])


def test_stage_schemas_report_column_types_and_null_counts(spark, odd_folder):
    tables = {
        "raw_transactions": read_raw_lines(spark, odd_folder).toArrow(),
        "clean_transactions": run_reference_sql("clean_transactions", odd_folder),
        "customer_master": run_reference_sql("customer_master", odd_folder),
    }
    arrow_to_spark_types = {
        "string": "string",
        "int32": "int",
        "int64": "bigint",
        "double": "double",
        "timestamp[us]": "timestamp_ntz",
    }
    assert collect_sorted_rows(stage_schemas(spark, odd_folder)) == sorted(
        (
            name,
            field.name,
            position,
            arrow_to_spark_types[str(field.type)],
            table[field.name].null_count,
        )
        for name, table in tables.items()
        for position, field in enumerate(table.schema, start=1)
    )
