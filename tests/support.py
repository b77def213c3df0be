"""Helpers for building small test inputs and comparing results. All rows built here are synthetic."""

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillmark import limits
from tillmark.operators.cleaning import clean_transactions
from tillmark.queries.definitions import definition_sql
from tillmark.schemas import RAW_COLUMNS, RAW_TRANSACTIONS
from tillmark.sources.tables import INPUT_SCHEMAS, input_path

Record = dict[str, Any]

CSV_HEADER = ",".join(RAW_COLUMNS)

# Force the large-data code paths on small inputs: no broadcast, and many partitions and passes.
LARGE_DATA_CONF = {
    limits.MAX_BROADCAST_BYTES.setting: "0",
    limits.MAX_SUMMARY_ROWS.setting: "0",
    limits.MAX_SORT_ROWS.setting: "20",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# Double columns that must match exactly. Other sums may vary with summation order.
_EXACT_COLUMNS = {
    "monetary",
    "historical_clv",
    "aov",
    "predicted_clv",
    "unit_price",
    "total_price",
}


def to_serial_date(timestamp: str) -> str:
    """Convert an ISO date or timestamp to a spreadsheet serial date string."""
    return repr(
        (datetime.fromisoformat(timestamp) - datetime(1899, 12, 30)) / timedelta(days=1)
    )


def make_raw_line(
    customer: Any = 1, invoice: Any = 1, on: str = "2024-06-01", **overrides: Any
) -> Record:
    """Build a valid raw line with quantity 1 and unit price 10, then apply any `overrides`."""
    return {
        "invoice_no": str(invoice),
        "stock_code": "A",
        "description": "TIN",
        "quantity": "1",
        "invoice_date": to_serial_date(on),
        "unit_price": "10",
        "customer_id": str(customer),
        "country": "Home",
        **overrides,
    }


def make_feed_record(record_id: int, sent_at: str, raw_line: Record) -> Record:
    """Build a transaction feed record from a raw line."""
    return {
        "record_id": record_id,
        "sent_at": datetime.fromisoformat(sent_at),
        **raw_line,
    }


def make_revision(
    revision_id: int,
    kind: str | None,
    invoice: Any,
    revised_at: str | None,
    prices: Sequence[str] = (),
) -> Record:
    """Build an invoice revision for customer 1, with one new line per price."""
    return {
        **make_raw_line(invoice=invoice),
        "revision_id": revision_id,
        "revised_at": revised_at and datetime.fromisoformat(revised_at),
        "revision_kind": kind,
        "new_lines": [make_raw_line(unit_price=price) for price in prices],
    }


def records_to_arrow(rows: Iterable[Record], schema: StructType) -> pa.Table:
    """Convert records to an Arrow table, filling missing columns with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def records_to_df(
    spark: SparkSession, rows: Iterable[Record], schema: StructType = RAW_TRANSACTIONS
) -> DataFrame:
    """Convert records to a DataFrame, filling missing columns with null."""
    return spark.createDataFrame(records_to_arrow(rows, schema), schema)


def make_clean_df(spark: SparkSession, rows: Iterable[Record]) -> DataFrame:
    """Build a DataFrame of cleaned transactions from raw records."""
    return clean_transactions(records_to_df(spark, rows))


def tuples_to_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema_ddl: str
) -> DataFrame:
    """Convert tuples to a DataFrame using a DDL schema string."""
    schema = StructType.fromDDL(schema_ddl)
    return records_to_df(spark, [dict(zip(schema.names, row)) for row in rows], schema)


def write_data_folder(folder: Path, tables: Mapping[str, Iterable[Record]]) -> str:
    """Write all input tables as Parquet; any missing from `tables` are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            records_to_arrow(tables.get(name, ()), schema),
            input_path(str(folder), name),
        )
    return str(folder)


def run_reference_sql(name: str, data_dir: str | Path) -> pa.Table:
    """Run the SQL definition `name` in DuckDB against the input tables in `data_dir`."""
    with duckdb.connect() as conn:
        for table in INPUT_SCHEMAS:
            conn.read_parquet(input_path(str(data_dir), table)).create_view(table)
        return conn.sql(definition_sql(name)).to_arrow_table()


def _sort_key(row: Sequence[Any]) -> list[tuple[bool, Any]]:
    return [(value is None, value) for value in row]


def collect_sorted_rows(
    result: DataFrame | pa.Table, *columns: str
) -> list[tuple[Any, ...]]:
    """Collect the given columns (all by default) as sorted tuples, with nulls last."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = [table[name].to_pylist() for name in columns or table.column_names]
    return sorted(zip(*values), key=_sort_key)


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both results have the same columns, types and rows, ignoring row order."""
    left, right = (
        x.toArrow() if isinstance(x, DataFrame) else x for x in (actual, expected)
    )
    assert left.column_names == right.column_names
    assert left.schema.types == right.schema.types
    assert left.num_rows == right.num_rows
    approx_columns = {
        x.name for x in left.schema if pa.types.is_floating(x.type)
    } - _EXACT_COLUMNS
    names = sorted(left.column_names, key=lambda name: name in approx_columns)
    for actual_row, expected_row in zip(
        collect_sorted_rows(left, *names), collect_sorted_rows(right, *names)
    ):
        for name, a, b in zip(names, actual_row, expected_row):
            is_close = (
                name in approx_columns
                and None not in (a, b)
                and math.isclose(a, b, abs_tol=1e-9)
            )
            assert (
                a == b or is_close
            ), f"{name}: {dict(zip(names, actual_row))} != {dict(zip(names, expected_row))}"
