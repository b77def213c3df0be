"""End-to-end batch jobs, each returning its persisted output."""

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillmark.assumptions import DEFAULT_ASSUMPTIONS, Assumptions
from tillmark.operators import validation
from tillmark.operators.joins import materialize_summary
from tillmark.operators.segments import rules_from_table
from tillmark.plans.catalog import build_namespace
from tillmark.plans.customer_value import run_customer_value
from tillmark.plans.dashboard import refresh_dashboard
from tillmark.plans.stages import STEPS, Run
from tillmark.queries.inputs import (
    TRADING_PERIOD,
    build_master,
    read_lines,
    read_raw_lines,
)
from tillmark.schemas import RAW_COLUMNS
from tillmark.session import run_concurrently
from tillmark.sources.csv_exports import read_export, write_export
from tillmark.sources.tables import input_path, read_input, write_table
from tillmark.workspace import materialize_table, new_folder

# Columns of the cleaned lines required by downstream stages and validation checks.
_CHECKED_COLUMNS = ("customer_id", "invoice_no", "invoice_date", "total_price")


def _job_paths(spark: SparkSession, data_dir: str) -> tuple[str, str, str]:
    job_dir = new_folder(spark, "customer-value")
    return (
        input_path(data_dir, "raw_transactions"),
        f"{job_dir}/exports",
        f"{job_dir}/tables",
    )


def customer_value_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all nine stages and both exports, and return the persisted customer master."""
    return run_customer_value(spark, *_job_paths(spark, data_dir)).tables[
        "customer_master"
    ]


def customer_value_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the job after the RFM scoring stage, then resume it and run to completion."""
    paths = _job_paths(spark, data_dir)
    run_customer_value(spark, *paths, stop_after="rfm_scored")
    return run_customer_value(spark, *paths).tables["customer_master"]


def customer_value_run_with_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job, rerun it with the 'mailing' rule set, and return the new customer export."""
    source, export_dir, table_dir = _job_paths(spark, data_dir)
    run_job = partial(
        run_customer_value, spark, source, export_dir, table_dir, compression="gzip"
    )
    baseline_run = run_job()
    rules = rules_from_table(read_input(spark, data_dir, "segment_rules"), "mailing")
    run_job(assumptions=Assumptions(segment_rules=rules), earlier=baseline_run)
    refresh_dashboard(spark, export_dir, new_folder(spark, "datasets"))
    return read_export(spark, export_dir, "customer_master")


def customer_value_sql_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the stages as catalog tables in a new namespace, and return the table sizes."""
    source, export_dir, table_dir = _job_paths(spark, data_dir)
    namespace = f"customer_value_{uuid.uuid4().hex}"
    return build_namespace(
        spark, source, export_dir, namespace, location=table_dir
    ).table_sizes()


def named_tables_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the catalog tables, rebuild them with the feed added, and return both runs' totals."""
    source, export_dir, table_dir = _job_paths(spark, data_dir)
    namespace = f"customer_value_{uuid.uuid4().hex}"
    staging_dir = new_folder(spark, "newer-input")

    def build_and_summarize(run_no: int, path: str) -> DataFrame:
        run = build_namespace(
            spark,
            path,
            export_dir,
            namespace,
            location=table_dir,
            replace=True,
            compression="gzip",
        )
        return materialize_summary(run.table_totals()).selectExpr(
            f"{run_no} AS run_no", "*"
        )

    feed_df = (
        read_input(spark, data_dir, "transaction_feed").distinct().select(*RAW_COLUMNS)
    )
    write_table(read_raw_lines(spark, data_dir).union(feed_df), staging_dir, "lines")
    return build_and_summarize(1, source).union(
        build_and_summarize(2, f"{staging_dir}/lines")
    )


def _round_trip_export(rows: DataFrame, name: str) -> DataFrame:
    export_dir = new_folder(rows.sparkSession, "exports")
    write_export(rows, export_dir, name)
    return read_export(rows.sparkSession, export_dir, name)


def export_master_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the customer master to CSV and read it back as a dashboard would."""
    return _round_trip_export(build_master(spark, data_dir), "customer_master")


def export_clean_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cleaned lines to CSV and read them back as a dashboard would."""
    return _round_trip_export(read_lines(spark, data_dir), "clean_transactions")


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both exports, publish the dashboard datasets from them, and list the datasets."""
    dashboard_dir = new_folder(spark, "dashboard")
    export_dir = f"{dashboard_dir}/exports"
    run_concurrently(
        spark,
        lambda: write_export(
            read_lines(spark, data_dir), export_dir, "clean_transactions"
        ),
        lambda: write_export(
            build_master(spark, data_dir), export_dir, "customer_master"
        ),
    )
    return refresh_dashboard(spark, export_dir, f"{dashboard_dir}/datasets")


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the batch job's stages and reconcile their counts, dates and revenue."""

    def save_stage(rows: DataFrame, stage: str) -> DataFrame:
        is_clean_stage = stage == "clean_transactions"
        return (
            materialize_table(rows.select(*_CHECKED_COLUMNS))
            if is_clean_stage
            else rows
        )

    run = Run(read_raw_lines(spark, data_dir), DEFAULT_ASSUMPTIONS)
    for step in STEPS:
        run.build(step, save_stage)
    return validation.validation_report(run.tables, *TRADING_PERIOD)
