"""Test batch job outputs, reruns, restarts and invalid input handling."""

from datetime import date

import pytest

from tests.support import (
    assert_results_equal,
    make_clean_df,
    run_reference_sql,
    records_to_df,
    make_raw_line,
    collect_sorted_rows,
    write_data_folder,
)
from tillmark import Assumptions
from tillmark.operators.master import master_from_orders
from tillmark.operators.orders import order_facts
from tillmark.operators.validation import validation_report
from tillmark.plans.backfill import backfill_snapshots
from tillmark.plans.catalog import TablesExistError, build_namespace
from tillmark.plans.customer_value import read_stages, run_customer_value
from tillmark.plans.dashboard import (
    BrokenRelationshipError,
    reconcile_dashboard,
    refresh_dashboard,
)
from tillmark.plans.stages import STAGE_NAMES, export_for_dashboard
from tillmark.rules import SegmentRule
from tillmark.sources.csv_exports import EXPORT_SCHEMAS, read_export
from tillmark.sources.tables import input_path, read_input, read_table

TWO_CUSTOMERS = [make_raw_line(1, 1, "2024-01-01"), make_raw_line(2, 2, "2024-03-01")]


def raw_path(data_folder):
    return input_path(data_folder, "raw_transactions")


def run_job(spark, data_folder, output_dir, **options):
    exports_dir = str(output_dir / "exports")
    tables_dir = str(output_dir / "tables")
    return run_customer_value(
        spark, raw_path(data_folder), exports_dir, tables_dir, **options
    )


def assert_outputs_complete(spark, data_folder, tables, output_dir):
    """Assert that all nine tables and both exports match their reference results."""
    assert_results_equal(
        tables["raw_transactions"], read_input(spark, data_folder, "raw_transactions")
    )
    for stage in STAGE_NAMES[1:]:
        expected = run_reference_sql(stage, data_folder)
        assert_results_equal(tables[stage], expected)
        if stage in EXPORT_SCHEMAS:
            assert_results_equal(
                read_export(spark, str(output_dir / "exports"), stage), expected
            )


def read_stored_stages(spark, output_dir):
    return read_stages(spark, str(output_dir / "tables"))


@pytest.fixture
def small_folder(tmp_path):
    return write_data_folder(tmp_path / "small", {"raw_transactions": TWO_CUSTOMERS})


@pytest.fixture(scope="module")
def finished(spark, odd_folder, tmp_path_factory):
    """Return the output directory of an uninterrupted run on the edge-case dataset."""
    run_job(spark, odd_folder, output_dir := tmp_path_factory.mktemp("finished"))
    return output_dir


def test_run_writes_all_stages_and_exports(spark, odd_folder, finished):
    assert_outputs_complete(
        spark, odd_folder, read_stored_stages(spark, finished), finished
    )


def test_rerun_overwrites_previous_outputs(spark, odd_folder, small_folder, tmp_path):
    run_job(spark, odd_folder, tmp_path)
    run = run_job(spark, small_folder, tmp_path)
    assert_outputs_complete(
        spark, small_folder, read_stored_stages(spark, tmp_path), tmp_path
    )
    assert run.reports["quality_profile"][0]["total_rows"] == 2
    assert run.reports["date_range"][0]["reference_day"] == date(2024, 3, 1)
    assert run.reports["churn_summary"][0]["customers"] == 2


@pytest.mark.parametrize("stop", ["raw_transactions", "rfm_scored", "customer_master"])
def test_restart_reuses_completed_stages(spark, odd_folder, tmp_path, stop):
    run_job(spark, odd_folder, tmp_path, stop_after=stop)
    assert not (tmp_path / "exports").exists()
    existing_files = set(tmp_path.glob("tables/*/*.parquet"))
    run_job(spark, odd_folder, tmp_path)
    assert existing_files <= set(tmp_path.glob("tables/*/*.parquet"))
    assert_outputs_complete(
        spark, odd_folder, read_stored_stages(spark, tmp_path), tmp_path
    )


def test_restart_rebuilds_partially_written_stage(spark, odd_folder, tmp_path):
    run_job(spark, odd_folder, tmp_path, stop_after="rfm_scored")
    stage_dir = tmp_path / "tables" / "rfm_scored"
    (stage_dir / "_SUCCESS").unlink()
    next(stage_dir.glob("*.parquet")).write_bytes(b"cut short, made up for the test")
    run_job(spark, odd_folder, tmp_path)
    assert_outputs_complete(
        spark, odd_folder, read_stored_stages(spark, tmp_path), tmp_path
    )


def test_restart_invalidates_stages_when_input_changes(spark, small_folder, tmp_path):
    run_job(spark, small_folder, tmp_path, stop_after="rfm_scored")
    write_data_folder(tmp_path / "small", {"raw_transactions": [make_raw_line(3)]})
    master_df = run_job(spark, small_folder, tmp_path).tables["customer_master"]
    assert collect_sorted_rows(master_df, "customer_id") == [(3,)]


def test_restart_invalidates_stages_when_assumptions_change(
    spark, small_folder, tmp_path
):
    run_job(spark, small_folder, tmp_path, stop_after="customer_master")
    run = run_job(spark, small_folder, tmp_path, assumptions=Assumptions(churn_days=30))
    assert collect_sorted_rows(run.tables["customer_master"], "churn_status") == [
        ("Active",),
        ("Churned",),
    ]


def test_custom_segment_rules_propagate_to_stages_export_and_dashboard(
    spark, small_folder, tmp_path
):
    run_job(spark, small_folder, tmp_path, stop_after="churn_analysis")
    assumptions = Assumptions(segment_rules=(SegmentRule('Fresh, "new"', r_min=2),))
    run = run_job(spark, small_folder, tmp_path, assumptions=assumptions)
    exports_dir = str(tmp_path / "exports")
    datasets_dir = str(tmp_path / "datasets")
    refresh_dashboard(spark, exports_dir, datasets_dir, only=["segment_shares"])
    segmented_dfs = [df for df in run.tables.values() if "segment" in df.columns]
    segmented_dfs += [read_export(spark, exports_dir, "customer_master")]
    for df in [*segmented_dfs, read_table(spark, datasets_dir, "segment_shares")]:
        assert collect_sorted_rows(df, "segment") == [('Fresh, "new"',), ("Others",)]


def test_cleaning_metrics_match_reference_sql(spark, odd_folder, tmp_path):
    reports = run_job(
        spark, odd_folder, tmp_path, stop_after="clean_transactions"
    ).reports
    assert (
        reports["quality_profile"]
        == run_reference_sql("quality_profile", odd_folder).to_pylist()
    )
    expected_date_range = run_reference_sql(
        "clean_date_range", odd_folder
    ).drop_columns("kept_pct")
    assert reports["date_range"] == expected_date_range.to_pylist()


def test_missing_input_fails_before_writing_output(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        run_job(spark, str(tmp_path / "absent"), tmp_path)
    assert not list(tmp_path.iterdir())


def test_run_rejects_overwriting_its_input(spark, finished):
    tables_dir = str(finished / "tables")
    with pytest.raises(ValueError, match="replaces"):
        run_customer_value(
            spark,
            f"{tables_dir}/raw_transactions",
            str(finished / "exports"),
            tables_dir,
        )


def test_validation_identifies_inconsistent_stage(spark, finished):
    def get_failed_checks(**overrides):
        stages = read_stored_stages(spark, finished) | overrides
        report_df = validation_report(stages, date(2001, 1, 1), date(2024, 12, 31))
        return [
            name
            for (name,) in collect_sorted_rows(report_df.where("NOT ok"), "check_name")
        ]

    master_df = read_stored_stages(spark, finished)["customer_master"]
    assert get_failed_checks() == ["null_id_lines"]
    with_duplicate_df = master_df.union(master_df.where("customer_id = 1"))
    assert get_failed_checks(customer_master=with_duplicate_df) == [
        "churn_customers",
        "master_rows",
        "null_id_lines",
    ]
    assert get_failed_checks(churn_analysis=master_df.where("customer_id != 1")) == [
        "churn_customers",
        "null_id_lines",
        "revenue",
        "stage_customers",
    ]


def test_build_namespace_does_not_overwrite_tables_by_default(
    spark, odd_folder, small_folder, tmp_path
):
    paths = {
        "output_folder": str(tmp_path / "exports"),
        "location": str(tmp_path / "tables"),
    }
    run = build_namespace(spark, raw_path(odd_folder), namespace="analyst", **paths)
    assert len(run.reports["top_customers_by_clv"]) == 10
    assert {column["data_type"] for column in run.reports["raw_schema"]} == {"string"}
    with pytest.raises(TablesExistError):
        build_namespace(spark, raw_path(small_folder), namespace="analyst", **paths)
    tables = {
        stage: spark.sql(f"SELECT * FROM analyst.{stage}") for stage in STAGE_NAMES
    }
    assert_outputs_complete(spark, odd_folder, tables, tmp_path)


def test_namespace_rebuild_replaces_only_stage_tables(
    spark, odd_folder, small_folder, tmp_path
):
    def rebuild(source_path):
        exports_dir = str(tmp_path / "exports")
        tables_dir = str(tmp_path / "tables")
        return build_namespace(
            spark,
            source_path,
            exports_dir,
            "nightly",
            location=tables_dir,
            replace=True,
        )

    rebuild(raw_path(odd_folder))
    spark.range(3).write.saveAsTable("nightly.notes")
    rebuild(raw_path(small_folder))
    with pytest.raises(FileNotFoundError):
        rebuild(str(tmp_path / "absent"))
    with pytest.raises(ValueError, match="replaces"):
        rebuild(str(tmp_path / "tables" / "raw_transactions"))
    tables = {stage: spark.table(f"nightly.{stage}") for stage in STAGE_NAMES}
    assert_outputs_complete(spark, small_folder, tables, tmp_path)
    assert spark.table("nightly.notes").count() == 3


def test_reconciliation_detects_missing_transaction_export_file(spark, tmp_path):
    records_to_df(spark, TWO_CUSTOMERS).write.option("maxRecordsPerFile", 1).parquet(
        raw_path(tmp_path)
    )
    run_job(spark, str(tmp_path), tmp_path)

    def refresh_and_get_mismatches():
        refresh_dashboard(
            spark, str(tmp_path / "exports"), str(tmp_path), only=["measures_total"]
        )
        report_rows = collect_sorted_rows(
            reconcile_dashboard(spark, str(tmp_path / "tables"), str(tmp_path))
        )
        assert len(report_rows) == 10
        return [row[:3] for row in report_rows if not row[3]]

    assert refresh_and_get_mismatches() == []
    next(tmp_path.glob("exports/clean_transactions/*.csv")).unlink()
    assert refresh_and_get_mismatches() == [
        ("total_orders", 2, 1),
        ("total_revenue", 20, 10),
    ]


def test_dashboard_datasets_match_reference_sql_after_two_refreshes(
    spark, odd_folder, finished
):
    exports_dir = str(finished / "exports")
    datasets_dir = str(finished / "datasets")
    refresh_dashboard(spark, exports_dir, datasets_dir)
    dataset_rows = collect_sorted_rows(
        refresh_dashboard(spark, exports_dir, datasets_dir), "dataset"
    )
    assert len(dataset_rows) == 12
    for (name,) in dataset_rows:
        assert_results_equal(
            read_table(spark, datasets_dir, name), run_reference_sql(name, odd_folder)
        )


@pytest.mark.parametrize(
    "kept", [[1], [1, 1, 2]], ids=["missing customer", "doubled customer"]
)
def test_dashboard_publishes_nothing_when_exports_violate_key_constraints(
    spark, tmp_path, kept
):
    lines_df = make_clean_df(spark, TWO_CUSTOMERS)
    ids_df = spark.createDataFrame(
        [(customer_id,) for customer_id in kept], "customer_id INT"
    )
    master_df = master_from_orders(order_facts(lines_df)).join(ids_df, "customer_id")
    export_for_dashboard(
        {"customer_master": master_df, "clean_transactions": lines_df}, str(tmp_path)
    )
    with pytest.raises(BrokenRelationshipError):
        refresh_dashboard(spark, str(tmp_path), str(tmp_path / "datasets"))
    assert not (tmp_path / "datasets").exists()


def test_backfill_overwrites_only_target_month(spark, tmp_path):
    backfill_snapshots(make_clean_df(spark, TWO_CUSTOMERS), str(tmp_path))
    corrected_df = make_clean_df(
        spark, [make_raw_line(1, 1, "2024-01-01", unit_price="99")]
    )
    snapshots_df = backfill_snapshots(
        corrected_df, str(tmp_path), months=1, last_month=date(2024, 2, 15)
    )
    assert collect_sorted_rows(
        snapshots_df, "snapshot_month", "customer_id", "monetary"
    ) == [
        (date(2024, 1, 1), 1, 10.0),
        (date(2024, 2, 1), 1, 99.0),
        (date(2024, 3, 1), 1, 10.0),
        (date(2024, 3, 1), 2, 10.0),
    ]


def test_backfill_removes_stale_rows_when_month_becomes_empty(spark, tmp_path):
    backfill_snapshots(make_clean_df(spark, TWO_CUSTOMERS), str(tmp_path))
    corrected_df = make_clean_df(spark, TWO_CUSTOMERS[1:])
    backfill_snapshots(
        corrected_df, str(tmp_path), months=1, last_month=date(2024, 1, 31)
    )
    months = collect_sorted_rows(
        read_table(spark, str(tmp_path), "monthly_snapshots"), "snapshot_month"
    )
    assert [month.month for (month,) in months] == [2, 3, 3]
