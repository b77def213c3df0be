"""Check that jobs avoid redundant scans and recomputation without changing their results."""

from pathlib import Path

import pytest

from tests.support import (
    assert_results_equal,
    run_reference_sql,
    make_raw_line,
    collect_sorted_rows,
    write_data_folder,
)
from tillmark import Assumptions
from tillmark.functions.money import exact_sum_if
from tillmark.operators import rfm
from tillmark.plans.catalog import build_namespace
from tillmark.plans.customer_value import read_stages, run_customer_value
from tillmark.plans.stages import STAGE_NAMES, Run
from tillmark.rules import SegmentRule
from tillmark.sources.csv_exports import EXPORT_SCHEMAS, read_export
from tillmark.sources.tables import input_path

# Synthetic line items, some deliberately corrupted.
EDGE_CASE_LINES = [
    *[make_raw_line(1, 1, "2024-01-01", unit_price="10.1")] * 2,
    make_raw_line(2, 1, "2024-03-01", unit_price="20.2"),
    make_raw_line(3, 3, invoice_date=None, description=None, unit_price="0.004"),
    make_raw_line("walk-in", 4, country=None),
    make_raw_line(customer_id=None),
    make_raw_line(invoice_no=None),
    make_raw_line(1, "C5"),
    {},
]


@pytest.fixture(
    params=[EDGE_CASE_LINES, [{}], []], ids=["awkward", "nothing clean", "empty"]
)
def folder(request, tmp_path):
    return write_data_folder(tmp_path / "data", {"raw_transactions": request.param})


def run_job(spark, folder, output_dir, **options):
    paths = (
        input_path(folder, "raw_transactions"),
        str(output_dir / "exports"),
        str(output_dir / "tables"),
    )
    return run_customer_value(spark, *paths, **options)


def scanned_tables(df):
    return {Path(file).parent.name for file in df.inputFiles()}


def test_totals_match_catalog_tables_without_rescanning_transactions(
    spark, folder, tmp_path
):
    source = input_path(folder, "raw_transactions")
    namespace = tmp_path.name
    export_dir = str(tmp_path / "exports")
    location = str(tmp_path / "tables")
    totals = build_namespace(
        spark, source, export_dir, namespace, location=location
    ).table_totals()

    def compute_table_totals(stage):
        table = spark.table(f"{namespace}.{stage}")
        amount_columns = {"total_price", "monetary", "historical_clv"} & set(
            table.columns
        )
        revenue = (
            table.agg(exact_sum_if("true", *amount_columns)).first()[0]
            if amount_columns
            else None
        )
        return stage, table.count(), revenue

    assert collect_sorted_rows(totals) == sorted(map(compute_table_totals, STAGE_NAMES))
    assert scanned_tables(totals).isdisjoint({"raw_transactions", "clean_transactions"})


def test_customer_master_is_built_without_joins(spark, folder, tmp_path, capsys):
    run = run_job(spark, folder, tmp_path, stop_after="rfm_segmented")
    run.build(["customer_master"], lambda df, stage: df)
    run.tables["customer_master"].explain()
    assert "Join" not in capsys.readouterr().out
    assert_results_equal(
        run.tables["customer_master"], run_reference_sql("customer_master", folder)
    )


def test_rerun_overwrites_all_outputs_without_rescoring(
    spark, folder, tmp_path, monkeypatch
):
    custom_assumptions = Assumptions(
        churn_days=30, segment_rules=(SegmentRule("Recent", r_min=3),)
    )
    expected = run_job(
        spark, folder, tmp_path / "fresh", assumptions=custom_assumptions
    ).tables
    default_run = run_job(spark, folder, output_dir := tmp_path / "rerun")
    original_files = set(output_dir.rglob("part-*"))

    for name in ("customer_facts", "with_scores"):
        monkeypatch.setattr(
            rfm, name, lambda df: pytest.fail("customers are computed again")
        )
    rerun = run_job(
        spark, folder, output_dir, assumptions=custom_assumptions, earlier=default_run
    )
    assert original_files.isdisjoint(output_dir.rglob("part-*"))
    for stage in STAGE_NAMES:
        assert_results_equal(rerun.tables[stage], expected[stage])
    for name in EXPORT_SCHEMAS:
        assert_results_equal(
            read_export(spark, str(output_dir / "exports"), name), expected[name]
        )


def test_rerun_recomputes_customers_when_input_changes(spark, tmp_path):
    folder = write_data_folder(tmp_path / "data", {"raw_transactions": EDGE_CASE_LINES})
    previous_run = run_job(spark, folder, tmp_path, stop_after="rfm_base")
    write_data_folder(tmp_path / "data", {"raw_transactions": [make_raw_line(7)]})
    master = run_job(spark, folder, tmp_path, earlier=previous_run).tables[
        "customer_master"
    ]
    assert collect_sorted_rows(master, "customer_id") == [(7,)]


@pytest.mark.parametrize("stop", [None, "rfm_scored"])
def test_size_report_scans_only_reused_stages(
    spark, folder, tmp_path, monkeypatch, stop
):
    reused_stages = (
        set(run_job(spark, folder, tmp_path, stop_after=stop).tables) if stop else set()
    )
    captured_reports, original_report = {}, Run.report

    def capture_reports(run, reports):
        captured_reports.update(reports)
        original_report(run, reports)

    monkeypatch.setattr(Run, "report", capture_reports)
    sizes = run_job(spark, folder, tmp_path).reports["table_sizes"]
    assert sizes == [
        {
            "table_name": name,
            "stage_no": stage_no,
            "row_count": df.count(),
            "column_count": len(df.columns),
        }
        for stage_no, (name, df) in enumerate(
            read_stages(spark, str(tmp_path / "tables")).items(), 1
        )
    ]
    assert scanned_tables(captured_reports["table_sizes"]) == reused_stages
