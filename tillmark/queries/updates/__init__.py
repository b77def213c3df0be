"""Incremental table updates from new invoice lines and invoice revisions."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.operators import revisions
from tillmark.plans.incremental import CustomerStore
from tillmark.plans.revisions import RevisableLines
from tillmark.queries.inputs import read_lines, read_raw_lines
from tillmark.sources.tables import read_input
from tillmark.workspace import new_folder


def incremental_master_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history, upsert the feed in monthly batches, and return the customer master."""
    store = CustomerStore(spark, new_folder(spark, "customer-store"))
    store.load_history(read_raw_lines(spark, data_dir))
    store.apply_feed(read_input(spark, data_dir, "transaction_feed"))
    return store.master()


def invoice_revisions_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned lines, merge in restated and voided invoices, and return the result."""
    table = RevisableLines(spark, new_folder(spark, "revised-lines"))
    table.load(read_raw_lines(spark, data_dir))
    table.merge(read_input(spark, data_dir, "invoice_revisions"))
    return table.lines()


def master_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose segment, churn status or value is changed by invoice revisions."""
    revisions_df = read_input(spark, data_dir, "invoice_revisions")
    return revisions.revision_impact(read_lines(spark, data_dir), revisions_df)
