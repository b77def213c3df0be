"""Smoke tests that run each CLI command on a small synthetic dataset."""

from pathlib import Path

import pytest

from tests.support import (
    CSV_HEADER,
    make_raw_line,
    make_revision,
    collect_sorted_rows,
    make_feed_record,
    write_data_folder,
)
from tillmark.cli import main
from tillmark.plans.incremental import CustomerStore
from tillmark.plans.revisions import RevisableLines
from tillmark.queries.registry import all_queries
from tillmark.sources.csv_exports import read_export
from tillmark.sources.tables import input_path, read_table


def tillmark(*words, **options):
    flags = [f"--{name.replace('_', '-')}={value}" for name, value in options.items()]
    return main([*words, *flags])


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    tables = {
        "raw_transactions": [
            make_raw_line(1, 1, "2024-01-01"),
            make_raw_line(2, 2, "2024-06-01"),
        ],
        "transaction_feed": [
            make_feed_record(1, "2024-07-01", make_raw_line(1, 3, "2024-07-01"))
        ],
        "invoice_revisions": [make_revision(1, "void", 1, None)],
    }
    return write_data_folder(tmp_path_factory.mktemp("data"), tables)


@pytest.fixture(scope="module")
def raw(data):
    return input_path(data, "raw_transactions")


@pytest.fixture(scope="module")
def place(spark, raw, tmp_path_factory):
    """Return the directory holding the tables and exports of a run with a 200-day churn threshold."""
    output_dir = tmp_path_factory.mktemp("place")
    outputs = {"tables": output_dir / "tables", "exports": output_dir / "exports"}
    assert tillmark("run", input=raw, **outputs, churn_days=200) == 0
    return output_dir


def test_run_applies_assumption_options(spark, place):
    master_df = read_export(spark, str(place / "exports"), "customer_master")
    assert collect_sorted_rows(master_df, "recency", "churn_status") == [
        (0, "Active"),
        (152, "Active"),
    ]


def test_run_applies_tuned_rules_to_export(spark, sample_data, tmp_path):
    data = sample_data / "sf0.01"
    rules_path = tmp_path / "segment_rule_tuning"
    paths = {
        "input": input_path(data, "raw_transactions"),
        "tables": tmp_path / "tables",
    }
    assert tillmark("query", "segment_rule_tuning", data=data, output=tmp_path) == 0
    assert (
        tillmark("run", **paths, exports=tmp_path, rules=rules_path, rule_set="mailing")
        == 1
    )
    assert tillmark("run", **paths, exports=tmp_path, rules=rules_path) == 0
    segment_counts_df = (
        read_export(spark, str(tmp_path), "customer_master").groupBy("segment").count()
    )
    tuned_rules_df = spark.read.parquet(str(rules_path))
    assert collect_sorted_rows(segment_counts_df) == collect_sorted_rows(
        tuned_rules_df, "segment", "customers_after"
    )


def test_run_logs_malformed_record_count(spark, tmp_path, caplog):
    (csv_path := tmp_path / "lines.csv").write_text(
        f"{CSV_HEADER}\n1,A,TIN,2,45000,2,50,7,Home\n"
    )
    outputs = {"tables": tmp_path / "tables", "exports": tmp_path / "exports"}
    assert tillmark("run", input=csv_path, format="csv", **outputs) == 0
    assert (
        "malformed_records: records=1" in caplog.text and "clean_rows=0" in caplog.text
    )


def test_missing_input_prints_error_and_exits_nonzero(spark, tmp_path, capsys):
    assert (
        tillmark("run", input=tmp_path / "absent", tables=tmp_path, exports=tmp_path)
        == 1
    )
    assert "input not found" in capsys.readouterr().err


def test_run_files(spark, tmp_path):
    (landing_dir := tmp_path / "landing").mkdir()
    (landing_dir / "desk.csv").write_text(f"{CSV_HEADER}\n1,A,TIN,2,45000,10,7,Home\n")
    assert tillmark("run-files", landing=landing_dir, exports=tmp_path / "out") == 0
    master_df = read_export(spark, str(tmp_path / "out"), "customer_master")
    assert collect_sorted_rows(master_df, "customer_id", "monetary") == [(7, 20.0)]


def test_catalog(spark, raw, tmp_path):
    for exit_code in (0, 1):
        assert (
            tillmark("catalog", input=raw, exports=tmp_path, namespace="shop")
            == exit_code
        )
        assert spark.table("shop.customer_master").count() == 2
    assert (
        tillmark("catalog", "--replace", input=raw, exports=tmp_path, namespace="shop")
        == 0
    )


def test_validate_and_dashboard(place, tmp_path, capsys):
    date_range = {"first_day": "2024-01-01", "last_day": "2024-12-31"}
    assert tillmark("validate", tables=place / "tables", **date_range) == 0
    assert tillmark("dashboard", exports=place / "exports", output=tmp_path) == 0
    assert tillmark("reconcile", tables=place / "tables", datasets=tmp_path) == 0
    stdout = capsys.readouterr().out
    assert (
        "stage_customers" in stdout
        and "false" not in stdout
        and "clv_histogram" in stdout
    )
    assert "dashboard_value" in stdout


def test_backfill(spark, place):
    assert tillmark("backfill", tables=place / "tables", months=2) == 0
    assert read_table(spark, str(place / "tables"), "monthly_snapshots").count() == 3


def test_update(spark, data, raw, tmp_path):
    feed_path = input_path(data, "transaction_feed")
    assert tillmark("update", input=raw, feed=feed_path, output=tmp_path) == 0
    assert collect_sorted_rows(
        CustomerStore(spark, str(tmp_path)).master(), "frequency"
    ) == [(1,), (2,)]


def test_revise(spark, data, raw, tmp_path):
    revisions_path = input_path(data, "invoice_revisions")
    assert tillmark("revise", input=raw, revisions=revisions_path, output=tmp_path) == 0
    assert collect_sorted_rows(
        RevisableLines(spark, str(tmp_path)).lines(), "invoice_no"
    ) == [("2",)]


def test_train_and_score(spark, place, tmp_path):
    paths = {"tables": place / "tables", "models": tmp_path}
    assert [tillmark(command, **paths) for command in ("score", "train", "score")] == [
        1,
        0,
        0,
    ]
    assert read_table(spark, str(place / "tables"), "next_quarter_outlook").count() == 2


def test_stream(spark, data, place, tmp_path):
    paths = {"source": input_path(data, "transaction_feed"), "output": tmp_path}
    assert tillmark("stream", "winback", **paths) == 1
    assert tillmark("stream", "winback", **paths, tables=place / "tables") == 0
    alerts_df = spark.read.parquet(f"{tmp_path}/winback_alerts/0*")
    assert collect_sorted_rows(alerts_df, "customer_id", "days_away") == [(1, 182)]


def test_query(spark, data, tmp_path):
    assert tillmark("query", "rfm_base", data=data, output=tmp_path) == 0
    assert read_table(spark, str(tmp_path), "rfm_base").count() == 2


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in all_queries() if f"| `{name}` |" not in query_docs] == []
