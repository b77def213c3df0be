"""Tests that jobs keep storage size per row small without losing data."""

import csv
import gzip

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_results_equal,
    make_clean_df,
    run_reference_sql,
    make_raw_line,
    collect_sorted_rows,
)
from tillmark.operators.master import master_from_orders
from tillmark.operators.orders import order_facts
from tillmark.plans import dashboard
from tillmark.plans.stages import export_for_dashboard
from tillmark.queries import jobs
from tillmark.sources.csv_exports import EXPORT_SCHEMAS, read_export
from tillmark.sources.tables import read_table, write_table
from tillmark.workspace import materialize_table


@pytest.fixture
def place(tmp_path, monkeypatch):
    """Redirect the built-in jobs' output to a temporary directory and return its path."""
    monkeypatch.setattr(
        jobs, "new_folder", lambda spark, purpose: str(tmp_path / purpose)
    )
    return tmp_path


@pytest.fixture
def export_folder(spark, tmp_path):
    """Export two orders with five lines each and return the export directory."""
    lines_df = make_clean_df(
        spark,
        [make_raw_line(1, 1, "2024-01-01"), make_raw_line(2, 2, "2024-03-01")] * 5,
    )
    master_df = master_from_orders(order_facts(lines_df))
    export_dir = tmp_path / "exports"
    export_for_dashboard(
        {"customer_master": master_df, "clean_transactions": lines_df}, str(export_dir)
    )
    return export_dir


def read_gzipped_records(directory):
    records = []
    for part_file in directory.glob("part-*"):
        with gzip.open(part_file, "rt", encoding="utf-8", newline="") as csv_file:
            records += csv.DictReader(csv_file, strict=True)
    return records


def test_large_product_catalogue_is_dictionary_encoded(spark, tmp_path):
    lines_df = spark.range(400_000, numPartitions=1).selectExpr(
        "sha2(string(pmod(hash(id), if(id % 2 = 0, 100, 30000))), 256) AS description"
    )
    write_table(lines_df, str(tmp_path), "lines")
    [part_file] = tmp_path.glob("lines/*.parquet")
    assert pq.read_metadata(part_file).num_rows == 400_000
    assert part_file.stat().st_size < 6 * 400_000


def test_rebuild_leaves_one_compressed_copy_of_each_export(spark, odd_folder, place):
    totals = jobs.named_tables_rebuild(spark, odd_folder).where("run_no = 2").collect()
    row_counts = {row.table_name: row.row_count for row in totals}
    for name, schema in EXPORT_SCHEMAS.items():
        records = read_gzipped_records(place / "customer-value" / "exports" / name)
        assert len(records) == row_counts[name]
        assert list(records[0]) == schema.names


def test_rerun_with_custom_rules_compresses_exports_losslessly(
    spark, odd_folder, place
):
    customers_df = jobs.customer_value_run_with_rules(spark, odd_folder)
    export_dir = place / "customer-value" / "exports"
    expected_lines = run_reference_sql("clean_transactions", odd_folder)
    assert (
        len(read_gzipped_records(export_dir / "customer_master"))
        == customers_df.count()
    )
    assert (
        len(read_gzipped_records(export_dir / "clean_transactions"))
        == expected_lines.num_rows
    )
    assert_results_equal(
        read_export(spark, str(export_dir), "clean_transactions"), expected_lines
    )


def test_totals_are_published_without_materializing_lines(
    spark, export_folder, tmp_path, monkeypatch
):
    materialized_dfs = []

    def materialize_spy(df, **options):
        materialized_dfs.append(materialize_table(df, **options))
        return materialized_dfs[-1]

    monkeypatch.setattr(dashboard, "materialize_table", materialize_spy)
    dashboard.refresh_dashboard(
        spark, str(export_folder), str(tmp_path), only=["measures_total"]
    )
    published_df = read_table(spark, str(tmp_path), "measures_total")
    assert collect_sorted_rows(
        published_df, "total_revenue", "total_orders", "total_customers"
    ) == [(100, 2, 2)]
    assert [df.count() for df in materialized_dfs] == [2, 2]
    assert not any("first_purchase" in df.columns for df in materialized_dfs)


def test_malformed_value_in_unused_column_prevents_publishing(
    spark, export_folder, tmp_path
):
    # Synthetic record with a deliberately malformed quantity.
    malformed_line = "1,A,MUG,many,2024-01-01 00:00:00.000000,10.0,1,Home,10.0"
    header = ",".join(EXPORT_SCHEMAS["clean_transactions"].names)
    (export_folder / "clean_transactions" / "part-extra.csv").write_text(
        f"{header}\n{malformed_line}\n"
    )
    datasets_dir = tmp_path / "datasets"
    with pytest.raises(Exception, match="MALFORMED_RECORD_IN_PARSING"):
        dashboard.refresh_dashboard(
            spark, str(export_folder), str(datasets_dir), ["measures_total"]
        )
    assert not datasets_dir.exists()
