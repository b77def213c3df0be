"""Streaming jobs that ingest invoice lines and monitor data quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, expr

from tillmark.operators.cleaning import (
    IS_CLEAN,
    clean_transactions,
    rejected_lines,
    with_parsed_columns,
)
from tillmark.operators.quality import ISSUES
from tillmark.session import session_with_defaults
from tillmark.sources.batch_table import BatchTable
from tillmark.sources.files import small_file_settings
from tillmark.sources.landing import (
    list_empty_deliveries,
    get_loaded_lines,
    refused_records,
    split_records,
    stream_deliveries,
)
from tillmark.streaming.feed import deduplicate_stream
from tillmark.streaming.job import StreamJob
from tillmark.workspace import cached


def clean_lines_job(feed: DataFrame, folder: str) -> StreamJob:
    """Append each distinct record to `clean_transactions`, or to `rejected_lines` with its reasons."""
    spark = feed.sparkSession
    clean_table = BatchTable(
        spark, folder, "clean_transactions", clean_transactions(feed).schema
    )
    rejected_table = BatchTable(
        spark, folder, "rejected_lines", rejected_lines(feed).schema
    )

    def write_batch(records: DataFrame, batch_id: int) -> None:
        with cached(records):
            clean_table.append(clean_transactions(records), batch_id)
            rejected_table.append(rejected_lines(records), batch_id)

    return StreamJob(
        deduplicate_stream(feed, ["record_id"]),
        "append",
        write_batch,
        clean_table,
        [rejected_table],
    )


def _aggregate_file_totals(raw_lines: DataFrame) -> DataFrame:
    return (
        with_parsed_columns(raw_lines)
        .groupBy("file_id")
        .agg(
            expr("count(*) AS raw_rows"),
            expr(f"count_if({IS_CLEAN}) AS clean_rows"),
            expr(
                f"sum(if({IS_CLEAN}, parsed_quantity * parsed_unit_price, 0)) AS revenue"
            ),
        )
    )


def landing_job(spark: SparkSession, landing_folder: str, folder: str) -> StreamJob:
    """Load each new file once into `raw_transactions` and `refused_records`, and maintain `file_totals`.

    A file never spans micro-batches, so its totals are final immediately and need no state. A
    zero-byte file triggers a micro-batch but produces no row, so each batch lists those separately.
    """
    spark = session_with_defaults(spark, small_file_settings(spark))
    stream = split_records(stream_deliveries(spark, landing_folder))
    raw_table = BatchTable(
        spark, folder, "raw_transactions", get_loaded_lines(stream).schema
    )
    rejected_table = BatchTable(
        spark, folder, "refused_records", refused_records(stream).schema
    )
    totals_table = BatchTable(
        spark,
        folder,
        "file_totals",
        _aggregate_file_totals(get_loaded_lines(stream)).schema,
    )

    def write_batch(records: DataFrame, batch_id: int) -> None:
        known_empty_files = rejected_table.read(before=batch_id).where(
            "outcome = 'empty'"
        )
        new_empty_files = list_empty_deliveries(spark, landing_folder).join(
            known_empty_files, "file_id", "left_anti"
        )
        with cached(records):
            lines = raw_table.append(get_loaded_lines(records), batch_id)
            rejected_table.append(
                refused_records(records.union(split_records(new_empty_files))), batch_id
            )
        totals_table.append(_aggregate_file_totals(lines), batch_id)

    return StreamJob(
        stream, "append", write_batch, totals_table, [raw_table, rejected_table]
    )


def quality_monitor_job(
    feed: DataFrame, folder: str, late_hours: int = 24
) -> StreamJob:
    """Maintain `feed_quality`: counts of deliveries and of issues in distinct records, by day sent."""
    checks = {
        "distinct_records": "true",
        **ISSUES,
        "clean_rows": IS_CLEAN,
        "late_records": f"parsed_invoice_date < sent_at - INTERVAL {late_hours} HOURS",
    }
    check_results = with_parsed_columns(feed).selectExpr(
        "record_id",
        "date(sent_at) AS sent_day",
        *[f"{condition} AS {name}" for name, condition in checks.items()],
    )
    daily_metrics = (
        feed.selectExpr("date(sent_at) AS sent_day", "true AS deliveries")
        .unionByName(
            deduplicate_stream(check_results, ["record_id"]), allowMissingColumns=True
        )
        .groupBy("sent_day")
        .agg(*[count_if(name).alias(name) for name in ["deliveries", *checks]])
    )
    table = BatchTable(
        feed.sparkSession, folder, "feed_quality", daily_metrics.schema, ["sent_day"]
    )
    return StreamJob(daily_metrics, "update", table.upsert, table)
