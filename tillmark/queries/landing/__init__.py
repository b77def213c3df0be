"""Queries over delivered CSV files, extracted from the `landing_files` archive table."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.plans.landing import audit_deliveries, load_landing, run_from_files
from tillmark.sources.csv_exports import read_export
from tillmark.sources.landing import get_loaded_lines, unpack_deliveries
from tillmark.sources.tables import read_input
from tillmark.streaming.ingest import landing_job
from tillmark.workspace import new_folder


def _landing_folder(spark: SparkSession, data_dir: str) -> str:
    landing_dir = new_folder(spark, "landing")
    unpack_deliveries(read_input(spark, data_dir, "landing_files"), landing_dir)
    return landing_dir


def landing_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the files into the string-typed raw table, quarantining invalid data."""
    landing_dir = _landing_folder(spark, data_dir)
    return get_loaded_lines(
        load_landing(spark, landing_dir, new_folder(spark, "landed"))
    )


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's acceptance status, loaded and rejected counts, and duplicate flag."""
    return audit_deliveries(read_input(spark, data_dir, "landing_files"))


def customer_value_run_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full job using only the landing files, and return the customer export."""
    output_dir = new_folder(spark, "customer-value")
    run_from_files(spark, _landing_folder(spark, data_dir), output_dir)
    return read_export(spark, output_dir, "customer_master")


def stream_landing_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the files as a stream, and return raw and cleaned line counts and revenue per file."""
    landing_dir = _landing_folder(spark, data_dir)
    return landing_job(spark, landing_dir, new_folder(spark, "landed")).catch_up()
