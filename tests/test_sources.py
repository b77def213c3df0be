"""Test file readers and writers. The malformed files and edge-case strings are synthetic."""

import csv
import json

import pytest
from pyspark.sql.types import StructType

from tests import plain_python
from tests.support import (
    CSV_HEADER,
    assert_results_equal,
    make_clean_df,
    records_to_df,
    make_raw_line,
    collect_sorted_rows,
    tuples_to_df,
)
from tillmark.plans.landing import load_landing
from tillmark.queries.landing import landing_load
from tillmark.session import session_settings
from tillmark.sources.batch_table import BatchTable
from tillmark.sources.csv_exports import read_export, write_export
from tillmark.sources.landing import get_loaded_lines, refused_records
from tillmark.sources.tables import (
    read_input,
    read_raw,
    read_table,
    quarantine_malformed_records,
    write_table,
)

EDGE_CASE_STRINGS = [
    None,
    "",
    " a ",
    '"',
    '""',
    "a,b",
    "a\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "\r",
    "#a",
    "é\t",
]
KEYED_SCHEMA = "k STRING, x INT"


def test_raw_csv_is_read_as_strings_using_normalized_column_names(spark, tmp_path):
    header = "Country,InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID"
    (tmp_path / "lines.csv").write_text(
        f'{header}\nHome,007,1e3,"a ""b""\nc",6.0,45000.5,2.50,\n'
    )
    assert collect_sorted_rows(read_raw(spark, str(tmp_path), "csv")) == [
        ("007", "1e3", 'a "b"\nc', "6.0", "45000.5", "2.50", None, "Home")
    ]


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json"])
def test_typed_raw_columns_are_cast_to_string(spark, tmp_path, file_format):
    raw_df = records_to_df(spark, [make_raw_line()])
    typed_df = raw_df.withColumn("quantity", raw_df.quantity.cast("int"))
    typed_df.write.save(str(tmp_path / "lines"), file_format)
    assert_results_equal(read_raw(spark, str(tmp_path / "lines"), file_format), raw_df)


def test_csv_without_multiline_fields_is_split_across_partitions(spark, tmp_path):
    records = [f'{invoice_no},A,"a,b",1,45000,10,1,Home' for invoice_no in range(1000)]
    (tmp_path / "lines.csv").write_text("\n".join([CSV_HEADER, *records]))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "10k"}):
        raw_df = read_raw(spark, str(tmp_path), "line-csv")
        counts = raw_df.selectExpr("count(DISTINCT invoice_no)", "count(*)")
        assert collect_sorted_rows(counts) == [(1000, 1000)]
        assert raw_df.selectExpr("spark_partition_id()").distinct().count() > 1


@pytest.mark.parametrize("file_format", ["csv", "line-csv", "json"])
def test_malformed_raw_records_are_excluded_and_quarantined(
    spark, tmp_path, file_format
):
    if file_format == "json":
        valid = [json.dumps(make_raw_line(7))]
        malformed = ['{"invoice_no": "1", "quantity": 2,5}', "{"]
    else:
        valid = [CSV_HEADER, "1,A,TIN,2,45000,10,7,Home"]
        malformed = ["1,A,TIN,2,45000,2,50,7,Home", "1,A,2,45000,10,7,Home"]
    (path := tmp_path / "lines").write_text("\n".join([*valid, *malformed]))
    raw_df = read_raw(spark, str(path), file_format)
    assert (raw_df.count(), collect_sorted_rows(raw_df.select("customer_id"))) == (
        1,
        [("7",)],
    )
    assert (
        quarantine_malformed_records(spark, str(path), file_format, str(tmp_path)) == 2
    )
    quarantined = collect_sorted_rows(
        read_table(spark, str(tmp_path), "malformed_records"), "malformed_record"
    )
    assert [record.strip() for (record,) in quarantined] == sorted(malformed)


def test_raw_input_must_have_all_columns(spark, tmp_path):
    (tmp_path / "lines.csv").write_text(CSV_HEADER.replace(",country", "") + "\n")
    with pytest.raises(ValueError, match="country"):
        read_raw(spark, str(tmp_path), "csv")


def test_export_round_trips_and_overwrites_previous_export(spark, tmp_path):
    lines = make_clean_df(
        spark,
        [make_raw_line(invoice=text, description=text) for text in EDGE_CASE_STRINGS],
    )
    for df in (make_clean_df(spark, [make_raw_line()]), lines):
        write_export(df, str(tmp_path / "new"), "clean_transactions")
    assert_results_equal(
        read_export(spark, str(tmp_path / "new"), "clean_transactions"), lines
    )


def test_export_is_readable_by_standard_csv_parser(spark, tmp_path):
    lines = make_clean_df(
        spark, [make_raw_line(description=text) for text in EDGE_CASE_STRINGS]
    )
    write_export(lines, str(tmp_path), "lines")
    descriptions = []
    for part_path in (tmp_path / "lines").glob("*.csv"):
        with part_path.open(encoding="utf-8", newline="") as csv_file:
            descriptions += [
                row["description"] for row in csv.DictReader(csv_file, strict=True)
            ]
    assert sorted(descriptions) == sorted(text or "" for text in EDGE_CASE_STRINGS)


def test_read_table_requires_success_marker(spark, tmp_path):
    write_table(spark.range(3), str(tmp_path), "numbers")
    (tmp_path / "numbers" / "_SUCCESS").unlink()
    with pytest.raises(FileNotFoundError, match="numbers"):
        read_table(spark, str(tmp_path), "numbers")


def test_landing_quarantines_invalid_records_per_file(spark, tmp_path):
    file_contents = {
        1: f'\ufeff{CSV_HEADER}\r\n\r\n1,A,"a,""b""\r\nc",1,2,3,"", x\n'
        "short,record\n2,B,\\,,,,,",
        2: "3,A,TIN,1,2,3,4,Home\n",
        3: "\n",
        4: f'{CSV_HEADER}\n4,A,"never closed,1,2,3,4,Home\n',
        5: "",
    }
    (landing_dir := tmp_path / "landing 100% é").mkdir()
    for file_id, text in file_contents.items():
        (landing_dir / f"{file_id}.csv").write_bytes(text.encode())
    records = load_landing(spark, str(landing_dir), str(tmp_path / "tables")).where(
        "file_id != 4"
    )
    assert collect_sorted_rows(get_loaded_lines(records)) == [
        (1, "1", "A", 'a,"b"\r\nc', "1", "2", "3", None, " x"),
        (1, "2", "B", "\\", None, None, None, None, None),
    ]
    assert collect_sorted_rows(
        refused_records(records), "file_id", "outcome", "record"
    ) == [
        (1, "malformed", "short,record"),
        (2, "bad_header", "3,A,TIN,1,2,3,4,Home"),
        (3, "empty", None),
        (5, "empty", None),
    ]


def test_landing_load_matches_python_csv_parser(spark, data_folder):
    landing_files = (
        read_input(spark, data_folder, "landing_files").toArrow().to_pylist()
    )
    expected = [
        row for file in landing_files for row in plain_python.parse_valid_records(file)
    ]
    result = landing_load(spark, data_folder)
    assert_results_equal(result, records_to_df(spark, expected, result.schema))


def test_landing_does_not_truncate_long_fields(spark, tmp_path):
    description = 'a "b",\n' * 50_000
    (landing_dir := tmp_path / "landing").mkdir()
    with (landing_dir / "desk.csv").open("w", newline="") as csv_file:
        csv.writer(csv_file).writerows(
            [make_raw_line().keys(), make_raw_line(description=description).values()]
        )
    records = load_landing(spark, str(landing_dir), str(tmp_path / "tables"))
    assert collect_sorted_rows(get_loaded_lines(records), "description") == [
        (description,)
    ]


def test_missing_landing_folder_raises_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_landing(spark, str(tmp_path / "absent"), str(tmp_path / "tables"))
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("max_deltas", [0, 1, 50])
def test_upsert_replaces_or_deletes_all_rows_for_key(spark, tmp_path, max_deltas):
    table = BatchTable(
        spark, str(tmp_path), "t", StructType.fromDDL(KEYED_SCHEMA), ["k"], max_deltas
    )
    table.upsert(
        tuples_to_df(
            spark, [("a", 1), ("a", 2), ("b", 3), (None, 4), ("c", 5)], KEYED_SCHEMA
        ),
        0,
    )
    table.upsert(
        tuples_to_df(spark, [("a", 6)], KEYED_SCHEMA),
        1,
        clear=tuples_to_df(spark, [("b", 0)], KEYED_SCHEMA),
    )
    table.upsert(tuples_to_df(spark, [(None, 7), ("d", 8)], KEYED_SCHEMA), 2)
    assert collect_sorted_rows(table.read()) == [
        ("a", 6),
        ("c", 5),
        ("d", 8),
        (None, 7),
    ]
    assert collect_sorted_rows(table.read(before=2)) == [("a", 6), ("c", 5), (None, 4)]


def test_append_is_idempotent_and_uncommitted_batches_are_ignored(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "t", StructType.fromDDL(KEYED_SCHEMA))
    assert (table.last_batch(), collect_sorted_rows(table.read())) == (None, [])
    for batch_id in (0, 0, 1):
        table.append(tuples_to_df(spark, [("a", batch_id)], KEYED_SCHEMA), batch_id)
    assert collect_sorted_rows(table.read()) == [("a", 0), ("a", 1)]
    max(tmp_path.glob("t/*/_SUCCESS")).unlink()
    assert (table.last_batch(), collect_sorted_rows(table.read())) == (0, [("a", 0)])
