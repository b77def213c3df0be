"""End-to-end batch job that builds nine stage tables and two CSV exports from raw invoice lines."""

import json
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from tillmark.assumptions import DEFAULT_ASSUMPTIONS, Assumptions
from tillmark.operators.customer_reports import churn_summary
from tillmark.operators.quality import date_range, quality_profile
from tillmark.plans.stages import STAGE_NAMES, STEPS, Run, export_for_dashboard
from tillmark.session import run_concurrently
from tillmark.sources import files
from tillmark.sources.csv_exports import EXPORT_SCHEMAS
from tillmark.sources.tables import (
    is_table_complete,
    read_raw,
    read_table,
    quarantine_malformed_records,
    write_table,
)

logger = logging.getLogger(__name__)


class _StageCheckpoint:
    """Tracks the completed stages of an unfinished run in a file alongside the tables.

    Only a run with the same signature resumes from the checkpoint. Any other run resets it before
    modifying a table. A truncated checkpoint file is treated as empty.
    """

    def __init__(self, spark: SparkSession, table_folder: str, signature: str) -> None:
        self._spark = spark
        self._path = f"{table_folder}/_PROGRESS"
        self._signature = signature
        try:
            recorded_stages = json.loads(
                files.read_text(spark, self._path) or "{}"
            ).get(signature, [])
        except json.JSONDecodeError:
            recorded_stages = []
        self.record(
            [
                stage
                for stage in recorded_stages
                if is_table_complete(spark, table_folder, stage)
            ]
        )

    def record(self, completed_stages: list[str]) -> None:
        """Overwrite the checkpoint with `completed_stages`."""
        self.completed = completed_stages
        files.write_text(
            self._spark, self._path, json.dumps({self._signature: completed_stages})
        )


def run_customer_value(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    table_folder: str,
    *,
    file_format: str = "parquet",
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
    stop_after: str | None = None,
    compression: str = "none",
    earlier: Run | None = None,
) -> Run:
    """Build every stage under `table_folder`, run the reports and export to `output_folder`.

    Existing tables and exports are overwritten. Data quality issues are reported without failing
    the job, and malformed records are quarantined. A missing input fails before anything is
    written. If a run fails or stops at the `stop_after` stage, the next run resumes from the last
    completed stage, provided that the input files and assumptions (including segment rules) are
    unchanged. See `write_export` for the `compression` options.

    To try different assumptions, pass an `earlier` run from the same session. If the input files
    are unchanged, its scored customers are reused to skip aggregation and ranking. Every table and
    export is still overwritten, and all labels are recomputed.
    """
    if stop_after not in (None, *STAGE_NAMES):
        raise ValueError(f"unknown stage: {stop_after}")
    run = Run(read_raw(spark, input_path, file_format), assumptions)
    files.require_source_outside_targets(
        spark,
        input_path,
        *[f"{table_folder}/{stage}" for stage in STAGE_NAMES],
        *[f"{output_folder}/{export}" for export in EXPORT_SCHEMAS],
    )
    run.source_version = f"{files.fingerprint(spark, input_path)} {file_format}"
    if earlier is not None and earlier.source_version == run.source_version:
        run.customers = earlier.customers
    checkpoint = _StageCheckpoint(
        spark, table_folder, f"{run.source_version} {assumptions}"
    )
    row_counts: dict[str, int] = {}

    def write_and_count(df: DataFrame, stage: str) -> DataFrame:
        observation = Observation()
        table = write_table(
            df.observe(observation, count("*").alias("rows")), table_folder, stage
        )
        row_counts[stage] = observation.get["rows"]
        return table

    for stage in checkpoint.completed:
        run.tables[stage] = read_table(spark, table_folder, stage)
        logger.info("kept %s from the unfinished run", stage)
    for step in STEPS:
        pending_stages = [stage for stage in step if stage not in run.tables]
        run.build(pending_stages, write_and_count)
        checkpoint.record(list(run.tables))
        if stop_after in step:
            return run

    malformed_count = quarantine_malformed_records(
        spark, input_path, file_format, table_folder
    )
    run.note("malformed_records", [{"records": malformed_count}])
    reports = {
        "quality_profile": quality_profile(run.tables["raw_transactions"]),
        "date_range": date_range(run.tables["clean_transactions"]),
        "table_sizes": run.table_sizes(row_counts),
        "churn_summary": churn_summary(run.tables["churn_analysis"]),
    }
    run_concurrently(
        spark,
        lambda: run.report(reports),
        lambda: export_for_dashboard(run.tables, output_folder, compression),
    )
    checkpoint.record([])
    return run


def read_stages(spark: SparkSession, table_folder: str) -> dict[str, DataFrame]:
    """Read the nine stage tables written by `run_customer_value`, keyed by name."""
    return {stage: read_table(spark, table_folder, stage) for stage in STAGE_NAMES}
