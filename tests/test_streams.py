"""Tests that streaming results are independent of arrival order, batching and restarts."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.odd_data import generate_edge_case_tables
from tests.support import (
    records_to_arrow,
    assert_results_equal,
    make_clean_df,
    run_reference_sql,
    make_raw_line,
    collect_sorted_rows,
    make_feed_record,
)
from tillmark.queries.inputs import read_lines
from tillmark.schemas import TRANSACTION_FEED
from tillmark.streaming import churn, ingest, totals
from tillmark.streaming.feed import stream_feed

FEED_JOBS = {
    "stream_clean_transactions": ingest.clean_lines_job,
    "stream_quality_monitor": ingest.quality_monitor_job,
    "stream_daily_revenue": totals.daily_revenue_job,
}
HISTORY_JOBS = {
    "stream_customer_totals": totals.customer_totals_job,
    "stream_winback_alerts": churn.winback_job,
    "stream_churn_events": churn.churn_events_job,
}


@pytest.fixture
def inbox(tmp_path):
    (inbox_dir := tmp_path / "inbox").mkdir()
    return inbox_dir


def write_feed_file(directory, records):
    path = directory / f"{len(list(directory.iterdir()))}.parquet"
    pq.write_table(records_to_arrow(records, TRANSACTION_FEED), path)
    return path


def crash_before_commit(job):
    """Write the next micro-batch, then fail before Spark commits it to the checkpoint."""

    def write_and_fail(batch_df, batch_id):
        job.write_batch(batch_df, batch_id)
        raise RuntimeError("a stop, made up for the test")

    with pytest.raises(StreamingQueryException, match="made up"):
        replace(job, write_batch=write_and_fail).catch_up()


@pytest.mark.parametrize("name", [*FEED_JOBS, *HISTORY_JOBS])
def test_batching_and_crash_recovery_do_not_change_results(
    spark, odd_folder, tmp_path, inbox, name
):
    def create_job():
        feed_df = stream_feed(spark, str(inbox))
        tables_dir = str(tmp_path / "tables")
        if name in FEED_JOBS:
            return FEED_JOBS[name](feed_df, tables_dir)
        return HISTORY_JOBS[name](feed_df, read_lines(spark, odd_folder), tables_dir)

    records = generate_edge_case_tables()["transaction_feed"]
    write_feed_file(inbox, records[:60])
    create_job().catch_up()
    write_feed_file(inbox, records[60:300])
    crash_before_commit(create_job())
    # Backdate the modification time by decades to simulate a file restored from an archive.
    os.utime(write_feed_file(inbox, records[300:]), (1, 1))
    assert_results_equal(create_job().catch_up(), run_reference_sql(name, odd_folder))


def test_single_run_processes_multiple_micro_batches(
    spark, odd_folder, tmp_path, inbox
):
    records = generate_edge_case_tables()["transaction_feed"]
    for file_index in range(3):
        write_feed_file(inbox, records[file_index::3])
    job = totals.daily_revenue_job(
        stream_feed(spark, str(inbox), bytes_per_batch=1), str(tmp_path)
    )
    assert_results_equal(
        job.catch_up(), run_reference_sql("stream_daily_revenue", odd_folder)
    )
    assert job.table.last_batch() == 2


def test_running_stream_processes_new_files_until_stopped(spark, tmp_path, inbox):
    job = totals.daily_revenue_job(
        stream_feed(spark, str(inbox)), str(tmp_path / "tables")
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job.run, processingTime="1 second")
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            for file_no in (1, 2):
                staged_file = write_feed_file(
                    tmp_path, [make_feed_record(file_no, "2025-01-01", make_raw_line())]
                )
                staged_file.rename(inbox / f"{file_no}.parquet")
                while job.table.last_batch() != file_no - 1:
                    query.processAllAvailable()
                assert collect_sorted_rows(job.read(), "revenue", "total_orders") == [
                    (10.0 * file_no, 1)
                ]
        finally:
            query.stop()
        future.result()


def test_each_landing_file_is_loaded_exactly_once(spark, odd_folder, tmp_path, inbox):
    def write_landing_files(files):
        for file in files:
            csv_text = file["csv_text"] or ""
            (inbox / f"{file['file_id']}.csv").write_bytes(csv_text.encode())

    def create_job():
        return ingest.landing_job(spark, str(inbox), str(tmp_path / "tables"))

    landing_files = generate_edge_case_tables()["landing_files"]
    write_landing_files(landing_files[::2])
    crash_before_commit(create_job())
    write_landing_files(landing_files[1::2])
    assert_results_equal(
        create_job().catch_up(), run_reference_sql("stream_landing_load", odd_folder)
    )
    assert_results_equal(
        create_job().read("raw_transactions"),
        run_reference_sql("landing_load", odd_folder),
    )
    malformed_df = create_job().read("refused_records").where("outcome = 'malformed'")
    expected_audit = run_reference_sql("landing_file_audit", odd_folder)
    assert malformed_df.count() == sum(expected_audit["malformed_records"].to_pylist())
    rejected_df = create_job().read("refused_records").where("outcome != 'malformed'")
    file_statuses = collect_sorted_rows(expected_audit, "file_id", "file_status")
    assert collect_sorted_rows(
        rejected_df.where("nvl(record_no, 0) = 0"), "file_id", "outcome"
    ) == [row for row in file_statuses if row[1] != "accepted"]


def test_empty_file_in_its_own_batch_is_quarantined(spark, tmp_path, inbox):
    job = ingest.landing_job(spark, str(inbox), str(tmp_path / "tables"))
    for file_id in (1, 2):
        (inbox / f"{file_id}.csv").touch()
        job.catch_up()
    rejected_rows = collect_sorted_rows(
        job.read("refused_records"), "file_id", "outcome"
    )
    assert rejected_rows == [(1, "empty"), (2, "empty")]


def test_state_store_excludes_history_and_session_config_is_unchanged(spark, inbox):
    history_df = make_clean_df(spark, [make_raw_line(i % 50, i) for i in range(1000)])
    write_feed_file(
        inbox,
        [
            make_feed_record(1, "2025-01-01", make_raw_line(1, 1)),
            make_feed_record(2, "2025-01-01", make_raw_line(1, "new")),
        ],
    )
    job = totals.customer_totals_job(
        stream_feed(spark, str(inbox)), history_df, str(inbox.parent)
    )
    original_conf = spark.conf.getAll
    query = job.start(availableNow=True)
    assert spark.conf.getAll == original_conf
    query.awaitTermination()
    assert [state.numRowsTotal for state in query.lastProgress.stateOperators] == [2, 2]
    assert collect_sorted_rows(job.read(), "customer_id", "frequency", "monetary") == [
        (1, 21, 220.0)
    ]


def test_rejected_records_are_deduplicated_and_quarantined(spark, tmp_path, inbox):
    write_feed_file(
        inbox,
        [
            make_feed_record(1, "2025-01-01", make_raw_line()),
            *[make_feed_record(2, "2025-01-01", make_raw_line(""))] * 2,
        ],
    )
    job = ingest.clean_lines_job(stream_feed(spark, str(inbox)), str(tmp_path))
    job.catch_up()
    assert collect_sorted_rows(job.read("rejected_lines"), "record_id", "reasons") == [
        (2, "missing_customer")
    ]


def test_churn_event_is_emitted_on_inactivity_and_corrected_by_late_data(
    spark, tmp_path, inbox
):
    history_df = make_clean_df(
        spark, [make_raw_line(1, 1, "2024-11-01"), make_raw_line(2, 2, "2024-12-31")]
    )

    def ingest_and_collect_events(record_id, customer_id, invoice_date):
        write_feed_file(
            inbox,
            [
                make_feed_record(
                    record_id, "2025-03-01", make_raw_line(customer_id, 9, invoice_date)
                )
            ],
        )
        job = churn.churn_events_job(
            stream_feed(spark, str(inbox)), history_df, str(tmp_path)
        )
        return collect_sorted_rows(
            job.catch_up(), "customer_id", "churned_on", "returned_on"
        )

    assert ingest_and_collect_events(1, 2, "2025-01-30") == []
    assert ingest_and_collect_events(2, 2, "2025-01-31") == [
        (1, date(2025, 1, 31), None)
    ]
    assert ingest_and_collect_events(3, 1, "2025-02-10") == [
        (1, date(2025, 1, 31), date(2025, 2, 10))
    ]
    assert ingest_and_collect_events(4, 1, "2025-01-31") == []
