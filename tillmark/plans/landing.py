"""Jobs that ingest CSV files from a landing folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tillmark.assumptions import DEFAULT_ASSUMPTIONS, Assumptions
from tillmark.operators.cleaning import clean_transactions
from tillmark.operators.joins import lookup_join
from tillmark.operators.master import master_from_orders
from tillmark.operators.orders import order_facts
from tillmark.plans.stages import export_for_dashboard
from tillmark.session import session_defaults
from tillmark.sources import files
from tillmark.sources.csv_exports import EXPORT_SCHEMAS
from tillmark.sources.landing import get_loaded_lines, read_deliveries, split_records
from tillmark.sources.tables import write_table
from tillmark.workspace import materialize

RECORDS_TABLE = "landed_records"


def load_landing(
    spark: SparkSession, landing_folder: str, table_folder: str
) -> DataFrame:
    """Ingest all files in `landing_folder` into one table partitioned by outcome.

    The table is written in a single pass. The 'loaded' partition is the raw table, and the others
    quarantine rejected records. Select them from the result with `get_loaded_lines` and
    `refused_records`, each of which scans only its own partitions.
    """
    records = split_records(read_deliveries(spark, landing_folder))
    files.require_source_outside_targets(
        spark, landing_folder, f"{table_folder}/{RECORDS_TABLE}"
    )
    with session_defaults(spark, files.small_file_settings(spark)):
        return write_table(
            records.where("outcome != 'header'"),
            table_folder,
            RECORDS_TABLE,
            ["outcome"],
        )


def run_from_files(
    spark: SparkSession,
    landing_folder: str,
    output_folder: str,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> None:
    """Ingest the landing files and write the two dashboard exports to `output_folder`.

    The ingested records, including rejected ones, and the clean lines are stored under `tables`.
    """
    table_folder = f"{output_folder}/tables"
    target_paths = [
        table_folder,
        *[f"{output_folder}/{export}" for export in EXPORT_SCHEMAS],
    ]
    files.require_source_outside_targets(spark, landing_folder, *target_paths)
    raw_lines = get_loaded_lines(
        load_landing(spark, landing_folder, table_folder)
    ).drop("file_id")
    lines = write_table(
        clean_transactions(raw_lines), table_folder, "clean_transactions"
    )
    master = master_from_orders(order_facts(lines), assumptions)
    export_for_dashboard(
        {"customer_master": master, "clean_transactions": lines}, output_folder
    )


def audit_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return each delivered file's status, record counts and the earlier file it duplicates, if any.

    Files are compared by SHA-256 digest to avoid shuffling their contents.
    """
    hashed = deliveries.selectExpr(
        "file_id", "file_name", "csv_text", "sha2(nullif(csv_text, ''), 256) AS digest"
    )
    status_sql = """CASE
        WHEN any(outcome = 'empty') THEN 'empty'
        WHEN any(outcome = 'bad_header') THEN 'bad_header'
        ELSE 'accepted'
    END"""
    file_stats = materialize(
        split_records(hashed)
        .groupBy("file_id", "file_name", "digest")
        .agg(
            expr(f"{status_sql} AS file_status"),
            expr("count_if(outcome = 'loaded') AS loaded_records"),
            expr("count_if(outcome = 'malformed') AS malformed_records"),
        )
    )
    duplicate_groups = (
        file_stats.where("digest IS NOT NULL")
        .groupBy("digest")
        .agg(F.min("file_id").alias("first_id"), count("*").alias("copies"))
        .where("copies > 1")
    )
    return (
        lookup_join(file_stats, duplicate_groups, ["digest"])
        .selectExpr("*", "nullif(first_id, file_id) AS repeat_of")
        .drop("digest", "first_id", "copies")
    )
