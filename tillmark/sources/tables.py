"""Read input tables and write results as Parquet."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, lit
from pyspark.sql.types import StructType

from tillmark import schemas
from tillmark.sources import files
from tillmark.sources.csv_exports import CSV_DIALECT

logger = logging.getLogger(__name__)

INPUT_SCHEMAS = {
    "raw_transactions": schemas.RAW_TRANSACTIONS,
    "transaction_feed": schemas.TRANSACTION_FEED,
    "invoice_revisions": schemas.INVOICE_REVISIONS,
    "landing_files": schemas.LANDING_FILES,
    "segment_rules": schemas.SEGMENT_RULES,
    "report_filters": schemas.REPORT_FILTERS,
    "campaign_contacts": schemas.CAMPAIGN_CONTACTS,
}

# Raw input formats, each mapped to a Spark format and its options. Quoted line breaks prevent Spark
# from splitting a file, so prefer 'line-csv' for large exports that have none. Column pruning is
# disabled because Spark validates a record's field count only when it parses every field.
_CORRUPT_RECORD_COLUMN = "malformed_record"
_PERMISSIVE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_PERMISSIVE_CSV_OPTIONS = {
    **CSV_DIALECT,
    **_PERMISSIVE_OPTIONS,
    "enforceSchema": False,
    "columnPruning": False,
}
RAW_FORMATS = {
    "parquet": ("parquet", {}),
    "orc": ("orc", {}),
    "json": ("json", {**_PERMISSIVE_OPTIONS, "primitivesAsString": True}),
    "csv": ("csv", {**_PERMISSIVE_CSV_OPTIONS, "multiLine": True}),
    "line-csv": ("csv", _PERMISSIVE_CSV_OPTIONS),
}

# Some clusters disable the _SUCCESS marker, which distinguishes complete writes from partial ones.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}

# Once a column's dictionary is full, Parquet falls back to plain encoding for the rest of the row
# group. Small row groups with large dictionaries keep bytes per row from growing with rows per task.
COMPACT_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 << 20,
    "parquet.dictionary.page.size": 8 << 20,
}


def input_path(data_dir: str, name: str) -> str:
    """Return the path of the input table `name`, either a Parquet file or a folder of them."""
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with the schema declared in `INPUT_SCHEMAS`."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(input_path(data_dir, name))


def read_raw(spark: SparkSession, path: str, file_format: str = "parquet") -> DataFrame:
    """Read invoice lines with all eight columns as strings, preserving codes like 'C536379' and '007'.

    Columns are matched by name, ignoring case and underscores: 'InvoiceNo' maps to `invoice_no`.
    `file_format` is one of `RAW_FORMATS`. CSV files must all have the same header. Records with the
    wrong field count or invalid JSON are excluded; see `quarantine_malformed_records`.
    """
    # Spark disallows scanning only the corrupt record column (e.g. for a count), so reference another.
    is_valid = expr(
        f"{_CORRUPT_RECORD_COLUMN} IS NULL AND nvl(length(invoice_no), 0) >= 0"
    )
    return (
        _read_raw_records(spark, path, file_format)
        .where(is_valid)
        .drop(_CORRUPT_RECORD_COLUMN)
    )


def quarantine_malformed_records(
    spark: SparkSession, path: str, file_format: str, folder: str
) -> int:
    """Write the records `read_raw` excludes to `malformed_records` in `folder`, and return their count.

    Formats with an embedded schema have no malformed records, so they only truncate an existing table.
    """
    table_name = "malformed_records"
    if not (
        _is_text_format(file_format) or is_table_complete(spark, folder, table_name)
    ):
        return 0
    files.require_source_outside_targets(spark, path, f"{folder}/{table_name}")
    malformed = _read_raw_records(spark, path, file_format).where(
        isnotnull(_CORRUPT_RECORD_COLUMN)
    )
    if count := write_table(malformed, folder, table_name).count():
        logger.warning(
            "set aside %d malformed records in %s/%s", count, folder, table_name
        )
    return count


def _is_text_format(file_format: str) -> bool:
    return "columnNameOfCorruptRecord" in RAW_FORMATS[file_format][1]


def _read_raw_records(spark: SparkSession, path: str, file_format: str) -> DataFrame:
    """Read the eight raw columns of every record, plus the full text of malformed records."""
    files.require_exists(spark, path)
    source_format, options = RAW_FORMATS[file_format]
    df = spark.read.load(path, source_format, **options).drop(_CORRUPT_RECORD_COLUMN)
    if _is_text_format(file_format):
        schema = StructType([*df.schema]).add(_CORRUPT_RECORD_COLUMN, schemas.TEXT)
        df = spark.read.load(path, source_format, schema, **options)
    else:
        df = df.withColumn(_CORRUPT_RECORD_COLUMN, lit(None).cast(schemas.TEXT))

    cols_by_normalized_name = {
        name.replace("_", "").lower(): name for name in df.columns
    }
    source_cols = {
        name: cols_by_normalized_name.get(name.replace("_", ""))
        for name in schemas.RAW_COLUMNS
    }
    if missing := [name for name, source in source_cols.items() if source is None]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    columns = [
        col(source).cast("string").alias(name) for name, source in source_cols.items()
    ]
    return df.select(*columns, _CORRUPT_RECORD_COLUMN)


def write_table(
    df: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `df` as the table `name` in `folder`, overwriting any existing table, and read it back."""
    path = f"{folder}/{name}"
    writer = df.write.mode("overwrite").options(
        **SUCCESS_MARKER_OPTIONS, partitionOverwriteMode="static"
    )
    writer.options(**COMPACT_PARQUET_OPTIONS).parquet(
        path, partitionBy=list(partition_by) or None
    )
    written_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return written_df.select(*df.columns) if partition_by else written_df


def overwrite_partitions(
    df: DataFrame,
    folder: str,
    name: str,
    partition_col: str,
    partitions_to_clear: Sequence[object],
) -> DataFrame:
    """Overwrite the partitions present in `df`, truncate `partitions_to_clear`, and keep the rest.

    Returns the whole table.
    """
    spark, path = df.sparkSession, f"{folder}/{name}"
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.parquet(path, partitionBy=partition_col)
    for value in partitions_to_clear:
        write_table(df.drop(partition_col).limit(0), path, f"{partition_col}={value}")
    files.write_text(spark, f"{path}/_SUCCESS", "")
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def is_table_complete(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether the table's latest `write_table` completed, based on its _SUCCESS marker."""
    return files.is_file(spark, f"{folder}/{name}/_SUCCESS")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table written by `write_table`. Raise `FileNotFoundError` if it is missing or incomplete."""
    if not is_table_complete(spark, folder, name):
        raise FileNotFoundError(f"{folder} has no complete table {name}")
    return spark.read.parquet(f"{folder}/{name}")


def get_or_create_table(
    spark: SparkSession, folder: str, name: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Return the table `name` in `folder`, building it only if no previous run has completed it."""
    if is_table_complete(spark, folder, name):
        return read_table(spark, folder, name)
    return write_table(build(), folder, name)
