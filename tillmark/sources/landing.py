"""Ingest the many small, unvalidated CSV files that sales desks deliver.

Each file's header and each record's field count must be validated. Spark's CSV reader can do neither
per file, and it infers a single line ending for files that mix them. Files are therefore read whole
and parsed with regular expressions inside the JVM. This suits files of up to a few hundred
megabytes; `tables.read_raw` streams larger, well-formed ones.
"""

import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tillmark.functions.evaluation import pushdown_barrier
from tillmark.schemas import RAW_COLUMNS
from tillmark.sources import files

_FILE_SCHEMA = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"

_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
# A quote is special only at the start of a field, and a lone carriage return does not end a record.
_RECORD_PATTERN = rf'(?:(?<![^,\n]){_QUOTED_FIELD_PATTERN}|[^"\r\n]++|"|\r(?!\n))++'
_FIELD_AND_COMMA_PATTERN = rf"({_QUOTED_FIELD_PATTERN}(?=,)|[^,]*+),"


def _fields(record_expr: str) -> str:
    unquote_expr = f"""if(
        x RLIKE r'\\A{_QUOTED_FIELD_PATTERN}\\z', replace(substring(x, 2, length(x) - 2), '""', '"'), x
    )"""
    return f"""if(
        contains({record_expr}, '"'),
        transform(regexp_extract_all({record_expr} || ',', r'{_FIELD_AND_COMMA_PATTERN}', 1), x -> {unquote_expr}),
        split({record_expr}, ',')
    )"""


def _to_deliveries(binary_files: DataFrame) -> DataFrame:
    numeric_id_expr = r"try_cast(regexp_extract(path, r'/(-?\d+)\.csv$') AS BIGINT)"
    return binary_files.selectExpr(
        f"coalesce({numeric_id_expr}, xxhash64(path)) AS file_id",
        "substring_index(path, '/', -1) AS file_name",
        "string(content) AS csv_text",
    )


def read_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file in `folder` as one row with `file_id`, `file_name` and `csv_text`.

    A file named like '1042.csv' uses that number as its ID. Other files use a hash of their path.
    """
    files.require_exists(spark, folder)
    binary_files = spark.read.format("binaryFile").load(folder)
    return _to_deliveries(binary_files).union(_find_empty_files(binary_files))


def list_empty_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `read_deliveries` rows for zero-byte files, without opening any file."""
    return _find_empty_files(spark.read.format("binaryFile").load(folder))


def _find_empty_files(binary_files: DataFrame) -> DataFrame:
    """Return a row for each zero-byte file, which Spark lists but produces no row for."""
    empty_paths = files.get_input_paths(binary_files).join(
        binary_files.select("path"), "path", "left_anti"
    )
    return _to_deliveries(empty_paths.withColumn("content", lit("")))


def stream_deliveries(
    spark: SparkSession, folder: str, files_per_batch: int = 50_000
) -> DataFrame:
    """Stream the `read_deliveries` rows as files arrive, excluding zero-byte files."""
    files.require_exists(spark, folder)
    reader = spark.readStream.options(
        **files.MAX_FILE_AGE_OPTIONS, maxFilesPerTrigger=files_per_batch
    )
    return _to_deliveries(reader.load(folder, "binaryFile", _FILE_SCHEMA))


def split_records(deliveries: DataFrame) -> DataFrame:
    """Parse each file into one row per record, with `record_no`, the eight raw columns and `outcome`.

    In a file with a valid header, the outcome is 'header' or 'loaded' for valid records and
    'malformed' otherwise. All records of a file with an invalid header are 'bad_header', and a file
    without records yields a single 'empty' row. Rejected records keep their raw text in `record`.
    """
    passthrough_cols = [name for name in deliveries.columns if name != "csv_text"]
    text_expr = r"regexp_replace(csv_text, r'\A\x{FEFF}', '')"
    expected_header = ", ".join(f"'{name}'" for name in RAW_COLUMNS)
    outcome_expr = f"""CASE
        WHEN record IS NULL THEN 'empty'
        WHEN NOT accepted THEN 'bad_header'
        WHEN record_no = 0 THEN 'header'
        WHEN size(fields) = {len(RAW_COLUMNS)} THEN 'loaded'
        ELSE 'malformed'
    END"""
    return (
        deliveries.selectExpr(
            *passthrough_cols,
            f"regexp_extract_all({text_expr}, r'{_RECORD_PATTERN}', 0) AS records",
        )
        .selectExpr(
            "*", f"{_fields('get(records, 0)')} = array({expected_header}) AS accepted"
        )
        .selectExpr(
            *passthrough_cols,
            "accepted",
            "posexplode_outer(records) AS (record_no, record)",
        )
        .select("*", pushdown_barrier(expr(_fields("record")).alias("fields")))
        .selectExpr("*", f"{outcome_expr} AS outcome")
        .selectExpr(
            *passthrough_cols,
            "record_no",
            "outcome",
            "if(outcome = 'loaded', NULL, record) AS record",
            *[
                f"if(outcome = 'loaded', nullif(get(fields, {index}), ''), NULL) AS {name}"
                for index, name in enumerate(RAW_COLUMNS)
            ],
        )
    )


def get_loaded_lines(records: DataFrame) -> DataFrame:
    """Return the raw lines that `split_records` marked as 'loaded', each with its `file_id`."""
    return records.where("outcome = 'loaded'").select("file_id", *RAW_COLUMNS)


def refused_records(records: DataFrame) -> DataFrame:
    """Return the records that `split_records` rejected, with their source file and rejection reason."""
    rejected = records.where("outcome NOT IN ('loaded', 'header')")
    return rejected.select("file_id", "file_name", "record_no", "outcome", "record")


def unpack_deliveries(archive: DataFrame, folder: str) -> None:
    """Write each archived delivery to `folder/<file_id>.csv`, byte for byte, from the executors.

    Each file is written to a temporary path and then renamed, so a retried task or a stream watching
    the folder never sees a partial file. This uses Arrow's file systems because Spark's writers can
    neither set a file name nor omit the trailing newline.
    """
    target_uri = files.qualify_path(archive.sparkSession, folder).replace(
        "s3a://", "s3://", 1
    )

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = pyarrow.fs.FileSystem.from_uri(
            target_uri.removeprefix("file:")
        )
        for batch in batches:
            for delivery in batch.to_pylist():
                temp_path = f"{root}/.{uuid.uuid4().hex}"
                with filesystem.open_output_stream(temp_path) as stream:
                    stream.write((delivery["csv_text"] or "").encode())
                filesystem.move(temp_path, f"{root}/{delivery['file_id']}.csv")
            yield batch.select(["file_id"])

    files.write_text(archive.sparkSession, f"{folder}/_UNPACKED", "")
    written_ids = archive.select("file_id", "csv_text").mapInArrow(
        write_files, "file_id BIGINT"
    )
    written_ids.write.format("noop").mode("append").save()
