"""CSV exports for dashboards, with lossless write/read round trips."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillmark import schemas

# Schemas of the tables imported by dashboards.
EXPORT_SCHEMAS = {
    "customer_master": schemas.CUSTOMER_MASTER,
    "clean_transactions": schemas.CLEAN_TRANSACTIONS,
}

# Comma-separated UTF-8 with a header. Quotes are escaped by doubling, so backslashes are literal.
CSV_DIALECT = {
    "header": True,
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
}

_EXPORT_OPTIONS = {
    **CSV_DIALECT,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Multiline CSV files are not splittable across tasks, so limit the rows per file.
_ROWS_PER_FILE = 1_000_000

# Writer options per compression codec. Higher gzip levels are much slower and save little space.
COMPRESSION_OPTIONS = {
    "none": {},
    "gzip": {"compression": "gzip", "zlib.compress.level": "FOUR"},
}


def write_export(
    rows: DataFrame, folder: str, name: str, compression: str = "none"
) -> None:
    """Write `rows` as CSV files under `folder/name`, overwriting any existing export.

    Nulls are written as empty fields and empty strings as quoted empty fields. `compression` is a
    key of `COMPRESSION_OPTIONS`; 'gzip' writes `.csv.gz` files, which `read_export` also supports.
    """
    writer = rows.write.mode("overwrite").option("maxRecordsPerFile", _ROWS_PER_FILE)
    writer = writer.options(**COMPRESSION_OPTIONS[compression])
    writer.options(**_EXPORT_OPTIONS, nullValue="", emptyValue='""').csv(
        f"{folder}/{name}"
    )


def read_export(
    spark: SparkSession, folder: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read an export, failing on malformed files. `schema` defaults to `EXPORT_SCHEMAS[name]`."""
    # Spark reads fields matching `nullValue` as null; the default also matches quoted empty strings.
    null_sentinel = uuid.uuid4().hex
    reader = spark.read.schema(schema or EXPORT_SCHEMAS[name]).options(
        **_EXPORT_OPTIONS,
        nullValue=null_sentinel,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
    )
    return reader.csv(f"{folder}/{name}")
