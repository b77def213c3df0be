"""Tests for incremental loads and revision merges, including replays and failure recovery."""

from contextlib import contextmanager

import pytest

from tests.support import (
    assert_results_equal,
    make_clean_df,
    records_to_df,
    make_raw_line,
    make_revision,
    collect_sorted_rows,
    make_feed_record,
)
from tillmark.operators.master import master_from_orders
from tillmark.operators.orders import order_facts
from tillmark.plans.incremental import CustomerStore
from tillmark.plans.revisions import RevisableLines
from tillmark.schemas import INVOICE_REVISIONS, TRANSACTION_FEED
from tillmark.sources.batch_table import BatchTable

HISTORY = [
    make_raw_line(1, 1, "2024-10-15"),
    make_raw_line(1, 1, "2024-10-15"),
    make_raw_line(2, 2, "2024-11-01"),
]
FEED = [
    make_feed_record(1, "2025-01-05", make_raw_line(1, 1, "2024-10-15")),
    make_feed_record(2, "2025-01-06", make_raw_line(3, 3, "2025-01-06")),
    make_feed_record(3, "2025-02-20", make_raw_line(3, 3, "2025-02-20")),
]


class SimulatedFailure(Exception):
    """A stop, made up for the tests."""


@contextmanager
def fail_before_write(method, table_name, batch_no):
    """Inject a failure before the given table batch is written and assert the block raises it."""
    original_write = getattr(BatchTable, method)

    def write_or_fail(table, df, batch, **options):
        if (table.name, batch) == (table_name, batch_no):
            raise SimulatedFailure
        return original_write(table, df, batch, **options)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(BatchTable, method, write_or_fail)
        yield


def test_store_resumes_after_failure_and_ignores_replays(spark, tmp_path):
    feed_df = records_to_df(spark, FEED + FEED, TRANSACTION_FEED)
    store = CustomerStore(spark, str(tmp_path))
    store.load_history(records_to_df(spark, HISTORY))
    with fail_before_write("replace", "customer_master", 2):
        store.apply_feed(feed_df)
    assert (store.batches_done(), store.lines().count()) == (2, 5)

    store = CustomerStore(spark, str(tmp_path))
    store.load_history(records_to_df(spark, [make_raw_line(99)]))
    for _ in range(2):
        store.apply_feed(feed_df)
        assert (store.batches_done(), store.lines().count()) == (3, 6)
    assert_results_equal(
        store.master(),
        master_from_orders(order_facts(make_clean_df(spark, HISTORY + FEED))),
    )
    assert collect_sorted_rows(
        store.master(), "customer_id", "frequency", "churn_status"
    ) == [
        (1, 1, "Churned"),
        (2, 1, "Churned"),
        (3, 1, "Active"),
    ]


def test_updates_require_initial_history_load(spark, tmp_path):
    with pytest.raises(RuntimeError, match="load"):
        CustomerStore(spark, str(tmp_path)).apply_feed(
            records_to_df(spark, FEED, TRANSACTION_FEED)
        )
    with pytest.raises(RuntimeError, match="load"):
        RevisableLines(spark, str(tmp_path)).merge(
            records_to_df(spark, [], INVOICE_REVISIONS)
        )


@pytest.fixture
def revisable(spark, tmp_path):
    table = RevisableLines(spark, str(tmp_path))
    table.load(records_to_df(spark, HISTORY))
    return table


def collect_prices(table):
    return collect_sorted_rows(table.lines(), "invoice_no", "unit_price")


def test_merge_ignores_duplicate_and_stale_revisions(spark, either_size, revisable):
    current_revisions = [
        make_revision(1, "restate", 1, "2025-02-01", ["5", "0"]),
        make_revision(2, "void", 2, "2025-02-01"),
        make_revision(3, "restate", 3, None, ["6", "6"]),
        make_revision(4, "draft", 3, "2025-03-01"),
    ]
    stale_revisions = [
        make_revision(5, "restate", 2, "2025-01-01", ["7"]),
        make_revision(6, "void", 1, None),
    ]
    for revisions in (current_revisions, current_revisions, stale_revisions):
        revisable.merge(records_to_df(spark, revisions, INVOICE_REVISIONS))
        assert collect_prices(revisable) == [("1", 5.0), ("3", 6.0), ("3", 6.0)]
        assert collect_sorted_rows(revisable.set_aside(), "revision_id") == [(4,)]


def test_read_after_large_merge_requires_no_exchange(
    spark, as_if_huge, revisable, capsys
):
    revisable.merge(
        records_to_df(spark, [make_revision(1, "void", 1, None)], INVOICE_REVISIONS)
    )
    revisable.lines().explain()
    assert "Exchange" not in capsys.readouterr().out
    assert collect_prices(revisable) == [("2", 10.0)]


def test_failed_merge_leaves_invoices_intact(spark, revisable):
    revisions_df = records_to_df(
        spark, [make_revision(1, "restate", 1, None, ["5"])], INVOICE_REVISIONS
    )
    with fail_before_write("upsert", "clean_transactions", 1):
        revisable.merge(revisions_df)
    assert collect_prices(revisable) == [("1", 10.0), ("1", 10.0), ("2", 10.0)]
    revisable.merge(revisions_df)
    assert collect_prices(revisable) == [("1", 5.0), ("2", 10.0)]
