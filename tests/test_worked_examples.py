"""Tests of query results against hand-calculated values for a synthetic five-customer shop."""

from datetime import date

import pytest
from pytest import approx

from tests.support import (
    make_clean_df,
    make_raw_line,
    make_revision,
    collect_sorted_rows,
    write_data_folder,
)
from tillmark.operators.campaigns import win_back_offers
from tillmark.operators.growth import revenue_bridge
from tillmark.queries.registry import all_queries

# Ten orders as (customer, date, product, price). The latest order date is 2024-12-31.
ORDERS = [
    (1, "2023-10-02", "A", 10),
    (1, "2023-12-01", "A", 10),
    (1, "2024-12-31", "B", 40),
    (2, "2023-12-01", "A", 8),
    (3, "2024-02-01", "A", 10),
    (3, "2024-02-21", "A", 10),
    (4, "2024-06-01", "A", 10),
    (4, "2024-11-01", "B", 40),
    (4, "2024-12-01", "B", 30),
    (5, "2024-12-01", "C", 32),
]
# Final metrics:  customer  recency  frequency  monetary  tenure  scores  segment          CLV
#                 1         0        3          60        456     544     Champions        47.37
#                 2         396      1          8         0       111     Hibernating      96
#                 3         314      2          20        20      232     Cant Lose Them   240
#                 4         30       3          80        183     355     Loyal Customers  157.38
#                 5         30       1          32        0       423     New Customers    384


@pytest.fixture(scope="module")
def query(spark, tmp_path_factory):
    lines = [
        make_raw_line(
            customer_id,
            invoice_no,
            invoice_date,
            stock_code=product,
            unit_price=str(price),
        )
        for invoice_no, (customer_id, invoice_date, product, price) in enumerate(ORDERS)
    ]
    tables = {
        "raw_transactions": [
            *lines,
            make_raw_line(3, "C4", "2024-03-01", quantity="-1"),
        ],
        "invoice_revisions": [make_revision(1, "void", 5, None)],
        "report_filters": [
            {"filter_id": 1, "stock_codes": ["B"], "date_to": date(2024, 12, 1)},
            {"filter_id": 2, "segments": ["Hibernating", "Champions"]},
            {"filter_id": 3, "countries": ["Abroad"]},
        ],
    }
    data_dir = write_data_folder(tmp_path_factory.mktemp("shop"), tables)
    return lambda name: all_queries()[name](spark, data_dir)


@pytest.mark.parametrize(
    ("name", "initials"),
    [
        ("segment_report", "Lo Ch Ne Ca Hi"),
        ("clv_by_segment", "Ne Ca Lo Hi Ch"),
        ("churn_by_segment", "Ca Hi Ch Lo Ne"),
    ],
)
def test_reports_have_expected_sort_order(query, name, initials):
    assert [row.segment[:2] for row in query(name).collect()] == initials.split()


def test_survival_curve_drops_only_at_churn_events(query):
    assert collect_sorted_rows(query("survival_curve")) == [
        (0, 5, 1, 0, approx(0.8)),
        (20, 4, 1, 0, approx(0.6)),
        (30, 3, 0, 1, approx(0.6)),
        (213, 2, 0, 1, approx(0.6)),
        (456, 1, 0, 1, approx(0.6)),
    ]
    expected_months = (20 * 0.8 + 700 * 0.6) / 30
    result_df = query("survival_adjusted_clv").where("customer_id = 2")
    assert collect_sorted_rows(result_df, "lifespan_months", "adjusted_clv") == [
        approx((expected_months, 8 * expected_months))
    ]


def test_cohorts_count_months_from_first_purchase(query):
    result_df = query("cohort_retention").where("cohort_month = '2023-10-01'")
    assert collect_sorted_rows(result_df, "months_since", "revenue") == [
        (0, 10),
        (2, 10),
        (14, 40),
    ]


def test_pareto_top_80_includes_customer_crossing_threshold(query):
    columns = ["spend_rank", "customer_id", "cumulative_revenue_pct", "in_top_80"]
    assert collect_sorted_rows(query("customer_pareto"), *columns) == [
        (1, 4, 40, True),
        (2, 1, 70, True),
        (3, 5, 86, True),
        (4, 3, 96, False),
        (5, 2, 100, False),
    ]


def test_churn_flow_changes_when_reference_date_advances(query):
    changed_df = query("monthly_churn_flow").where(
        "new_customers + reactivated + newly_churned > 0"
    )
    assert collect_sorted_rows(changed_df) == [
        (date(2024, 2, 1), 2, 1, 0, 0, 3, 0),
        (date(2024, 6, 1), 3, 1, 0, 3, 1, 100),
        (date(2024, 12, 1), 1, 1, 1, 0, 3, 0),
    ]


def test_segment_transitions_follow_rank_changes(query):
    # Customer 1 scores 122 until May, 133 while customer 4 has one order, 122 again, then 544.
    assert collect_sorted_rows(
        query("segment_history").where("customer_id = 1").drop("customer_id")
    ) == [
        (date(2024, 1, 1), date(2024, 6, 1), "Hibernating", "Active", False),
        (date(2024, 6, 1), date(2024, 11, 1), "Cant Lose Them", "Churned", False),
        (date(2024, 11, 1), date(2024, 12, 1), "Hibernating", "Churned", False),
        (date(2024, 12, 1), None, "Champions", "Active", True),
    ]
    december_df = query("segment_migration").where("snapshot_month = '2024-12-01'")
    assert collect_sorted_rows(
        december_df, "from_segment", "to_segment", "share_pct"
    ) == [
        ("Champions", "Loyal Customers", 100),
        ("Hibernating", "Champions", 50),
        ("Hibernating", "Hibernating", 50),
        ("Loyal Customers", "Cant Lose Them", 100),
        (None, "New Customers", 100),
    ]


def test_segment_forecast_applies_transition_rates_and_preserves_customer_count(query):
    forecast = collect_sorted_rows(query("segment_mix_forecast"))
    # 'Hibernating' (stay rate 15/17) and 'Cant Lose Them' (exit rate 1/5) each have one customer.
    hibernating_counts = [
        count for _, segment, count in forecast if segment == "Hibernating"
    ]
    assert hibernating_counts[:2] == approx([1, 15 / 17 + 1 / 5])
    assert sum(count for *_, count in forecast) == approx(5 * 13)


def test_threshold_backtest_evaluates_against_actual_churn(query):
    # On 2024-07-04 customers 1-4 were inactive 216, 216, 134 and 33 days; 2 and 3 never returned.
    columns = ["threshold_days", "flagged", "flagged_and_gone", "recall_pct"]
    rows = collect_sorted_rows(query("churn_threshold_backtest"), *columns)
    assert rows[:2] == [(30, 4, 2, 100), (60, 3, 2, 100)]
    assert rows[4:] == [(180, 2, 1, 50), (365, 0, 0, 0)]


def test_clv_backtest_compares_prior_year_predictions_with_actual_spend(query):
    assert collect_sorted_rows(query("clv_backtest")) == [
        ("Hibernating", 2, 120 + 96, 40, (80 + 96) / 2)
    ]
    assert collect_sorted_rows(query("clv_gains")) == [
        (1, 1, 120, 40, 100),
        (2, 1, 96, 0, 100),
    ]


def test_full_customer_clv_is_counted_in_each_matching_slice(query):
    columns = [
        "total_revenue",
        "total_orders",
        "total_customers",
        "total_predicted_clv",
    ]
    monthly_df = query("measures_with_subtotals").where(
        "NOT by_country AND NOT by_segment"
    )
    assert collect_sorted_rows(
        monthly_df.where("NOT by_month OR invoice_month >= '2024-11-01'"), *columns
    ) == [
        (40, 1, 1, 157.38),
        (102, 3, 3, 588.75),
        (200, 10, 5, 924.75),
    ]
    assert collect_sorted_rows(
        query("measures_by_saved_filter"), "filter_id", *columns, "revenue_at_risk"
    ) == [
        (1, 70, 2, 1, 157.38, None),
        (2, 68, 4, 2, 143.37, 8),
        (3, None, 0, 0, None, None),
    ]


def test_voided_invoice_also_changes_another_customers_segment(query):
    columns = ["customer_id", "old_segment", "new_segment", "new_predicted_clv"]
    assert collect_sorted_rows(query("master_changes"), *columns) == [
        (3, "Cant Lose Them", "Hibernating", 120),
        (5, "New Customers", "Loyal Customers", 384),
    ]


def test_refund_appears_in_cleaning_funnel_and_returned_units(query):
    failed_checks_df = query("cleaning_funnel").where("failing_rows > 0")
    assert collect_sorted_rows(failed_checks_df) == [
        (3, "cancelled", 1, 1, 10),
        (5, "non_positive_quantity", 1, 0, 10),
    ]
    units = collect_sorted_rows(
        query("product_net_revenue"), "stock_code", "units_sold", "units_returned"
    )
    assert units == [("A", 6, 1), ("B", 3, 0), ("C", 1, 0)]


def test_tied_frequencies_span_score_boundaries(query):
    result_df = query("score_boundaries").where("measure = 'frequency'")
    assert collect_sorted_rows(result_df, "score", "lowest", "tied_customers") == [
        *[(1, 1, 1), (2, 1, 1), (3, 2, 0), (4, 3, 1), (5, 3, 1)]
    ]


def test_second_purchase_rates_include_only_complete_windows(query):
    result_df = query("second_purchase_rates").where(
        "cohort_month >= '2024-06-01' OR repeat_pct > 0"
    )
    assert [
        (row[0].month, row[1], row[-1]) for row in collect_sorted_rows(result_df)
    ] == [
        *[(10, days, 100) for days in (60, 90, 180)],
        *[(2, days, 100) for days in (30, 60, 90, 180)],
        *[(6, days, 0) for days in (30, 60, 90)],
        (6, 180, 100),
        (12, 30, 0),
    ]


def test_customer_acquisition_and_retention_by_product(query):
    entry_products = collect_sorted_rows(query("entry_product_value"))
    assert entry_products == [("A", 4, 75, 50, 135.1875), ("C", 1, 0, 0, 384)]
    assert collect_sorted_rows(query("product_retention")) == [
        ("A", 4, 3, 2, approx(200 / 3), 40),
        ("B", 2, 1, 1, 100, 30),
        ("C", 1, 0, 0, None, None),
    ]


def test_win_back_offer_requires_recently_sold_product(query):
    # Product A was last sold 213 days before the latest order date.
    assert collect_sorted_rows(query("win_back_offers")) == [
        (3, "Cant Lose Them", None, None, None)
    ]
    offers_df = win_back_offers(
        query("clean_transactions"), query("customer_master"), 213
    )
    assert collect_sorted_rows(offers_df) == [
        (3, "Cant Lose Them", "A", 20, date(2024, 2, 21))
    ]


def test_discounts_are_relative_to_modal_price(query):
    result_df = query("discount_dependence").where("discounted_revenue > 0")
    assert collect_sorted_rows(
        result_df, "customer_id", "discount_given", "discounted_pct"
    ) == [
        (2, 2, 100),
        (4, 10, 37.5),
    ]


def test_revenue_bridge_reports_lapsed_revenue_for_month_without_sales(spark):
    purchases = [(1, 1, 100), (1, 3, 50), (1, 4, 70), (2, 4, 5), (1, 5, 60)]
    lines = [
        make_raw_line(customer_id, on=f"2024-0{month}-10", unit_price=str(price))
        for customer_id, month, price in purchases
    ]
    assert [
        (row[0].month, *row[1:])
        for row in collect_sorted_rows(revenue_bridge(make_clean_df(spark, lines)))
    ] == [
        (1, 0, 100, 0, 0, 0, 0, 100),
        (2, 100, 0, 0, 0, 0, 100, 0),
        (3, 0, 0, 50, 0, 0, 0, 50),
        (4, 50, 5, 0, 20, 0, 0, 75),
        (5, 75, 0, 0, 0, 10, 5, 60),
    ]
