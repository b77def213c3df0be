"""A persisted table of clean lines that supports restating or voiding whole invoices."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillmark.operators.cleaning import clean_transactions
from tillmark.operators.revisions import (
    invalid_revisions,
    restated_lines,
    get_latest_revisions,
)
from tillmark.schemas import CLEAN_TRANSACTIONS, INVOICE_REVISIONS
from tillmark.session import run_concurrently
from tillmark.sources.batch_table import BatchTable


class RevisableLines:
    """Clean lines stored in `folder`, along with their applied and quarantined revisions.

    A merge writes only the revised invoices, as one atomic batch, so an interruption never leaves
    an invoice partially replaced. Once so many invoices are revised that every read would need to
    shuffle the lines, the merge compacts the table with a single full rewrite.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        make_table = partial(BatchTable, spark, folder)
        self._lines = make_table(
            "clean_transactions", CLEAN_TRANSACTIONS, ["invoice_no"]
        )
        self._applied = make_table("applied_revisions", INVOICE_REVISIONS)
        self._invalid = make_table(
            "invalid_revisions", INVOICE_REVISIONS, ["revision_id"]
        )

    def lines(self) -> DataFrame:
        """Return the clean lines with all merged revisions applied."""
        return self._lines.read()

    def set_aside(self) -> DataFrame:
        """Return the revisions that were quarantined as invalid."""
        return self._invalid.read()

    def load(self, raw_lines: DataFrame) -> None:
        """Clean and write `raw_lines`, unless a previous run has already loaded the table."""
        if self._lines.last_batch() is None:
            self._lines.replace(clean_transactions(raw_lines), 0)

    def merge(self, revisions: DataFrame) -> None:
        """Apply `revisions` by replacing, deleting and inserting invoices.

        The latest revision is chosen across this and all previous merges, so replayed revisions and
        stale, late-arriving ones have no effect.
        """
        last_batch_id = self._lines.last_batch()
        if last_batch_id is None:
            raise RuntimeError("load the lines before merging revisions")
        batch_id = last_batch_id + 1
        previous = self._applied.read(before=batch_id)
        latest = get_latest_revisions(revisions.unionByName(previous))
        new_revisions = latest.join(
            previous.select("revision_id"), "revision_id", "left_anti"
        )
        applied, _ = run_concurrently(
            self._spark,
            lambda: self._applied.append(new_revisions, batch_id),
            lambda: self._invalid.upsert(invalid_revisions(revisions), batch_id),
        )
        self._lines.upsert(restated_lines(applied), batch_id, clear=applied)
        if not self._lines.reads_without_shuffle():
            self._lines.replace(self._lines.read(), batch_id + 1)
