"""Entry point for analysts: saves every stage as a catalog table that can be queried with SQL."""

from collections.abc import Callable
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tillmark.assumptions import DEFAULT_ASSUMPTIONS, Assumptions
from tillmark.operators import customer_reports, quality
from tillmark.plans.stages import STAGE_NAMES, STEPS, Run
from tillmark.sources import files
from tillmark.sources.csv_exports import EXPORT_SCHEMAS
from tillmark.sources.tables import (
    COMPACT_PARQUET_OPTIONS,
    read_raw,
    quarantine_malformed_records,
)

# Reports to run after each stage, in addition to the metrics emitted by the cleaning step.
_REPORTS: dict[str, dict[str, Callable[[DataFrame], DataFrame]]] = {
    "raw_transactions": {"raw_schema": quality.describe_schema},
    "clean_transactions": {"clean_schema": quality.describe_schema},
    "rfm_segmented": {"segment_report": customer_reports.segment_report},
    "customer_tenure": {"average_tenure": customer_reports.average_tenure},
    "clv_analysis": {
        "clv_by_segment": customer_reports.clv_by_segment,
        "top_customers_by_clv": partial(
            customer_reports.top_customers_by_clv, count=10
        ),
    },
    "churn_analysis": {
        "churn_summary": customer_reports.churn_summary,
        "churn_by_segment": customer_reports.churn_by_segment,
    },
}


class TablesExistError(RuntimeError):
    """Raised when the namespace already contains a stage table, which may be in use downstream."""


def build_namespace(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    namespace: str,
    *,
    location: str | None = None,
    file_format: str = "parquet",
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
    replace: bool = False,
    compression: str = "none",
) -> Run:
    """Create the nine stage tables in `namespace`, run their reports and write dashboard exports.

    If a stage table already exists, the job fails before writing unless `replace` is set. Other
    tables are never modified. A new namespace is created at `location`, which defaults to the
    session's warehouse. Malformed records are quarantined alongside the exports. See
    `write_export` for the `compression` options.
    """
    run = Run(read_raw(spark, input_path, file_format), assumptions)
    files.require_source_outside_targets(
        spark, input_path, *[f"{output_folder}/{export}" for export in EXPORT_SCHEMAS]
    )
    existing_tables = [
        name for name in STAGE_NAMES if spark.catalog.tableExists(f"{namespace}.{name}")
    ]
    if existing_tables and not replace:
        raise TablesExistError(
            f"{namespace} already has the tables {', '.join(existing_tables)}"
        )
    if existing_tables:
        namespace_path = unquote(spark.catalog.getDatabase(namespace).locationUri)
        files.require_source_outside_targets(
            spark, input_path, *[f"{namespace_path}/{name}" for name in existing_tables]
        )
    create_sql = "CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:namespace)"
    if location is None:
        spark.sql(create_sql, {"namespace": namespace})
    else:
        qualified_location = files.qualify_path(spark, location)
        spark.sql(
            f"{create_sql} LOCATION :place",
            {"namespace": namespace, "place": qualified_location},
        )

    def create_table(df: DataFrame, stage: str) -> DataFrame:
        mode = "overwrite" if replace else "errorifexists"
        df.write.saveAsTable(
            f"{namespace}.{stage}", "parquet", mode, **COMPACT_PARQUET_OPTIONS
        )
        return spark.table(f"{namespace}.{stage}")

    for step in STEPS:
        run.build(step, create_table)
        run.report(
            {
                name: build_report(run.tables[stage])
                for stage in step
                for name, build_report in _REPORTS.get(stage, {}).items()
            }
        )
    malformed_count = quarantine_malformed_records(
        spark, input_path, file_format, output_folder
    )
    run.note("malformed_records", [{"records": malformed_count}])
    run.export(output_folder, compression)
    return run
