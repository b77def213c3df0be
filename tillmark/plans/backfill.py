"""Backfill job for the month-end customer snapshot table."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.assumptions import DEFAULT_ASSUMPTIONS, Assumptions
from tillmark.operators.snapshots import month_end_facts, monthly_snapshots
from tillmark.sources.tables import overwrite_partitions


def backfill_snapshots(
    lines: DataFrame,
    table_folder: str,
    months: int = 12,
    last_month: date | None = None,
    assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
) -> DataFrame:
    """Write snapshots to a table partitioned by month, and return the full table.

    Only the requested partitions are overwritten, so `months=1` rebuilds just `last_month`. A
    requested month that no longer has any customers is cleared.
    """
    facts = month_end_facts(lines, months, last_month)
    customer_counts = dict(
        facts.groupBy("snapshot_month").agg(F.count("customer_id")).collect()
    )
    end_month = last_month or max(customer_counts, default=None)
    empty_months = [
        month
        for month in _months_ending_at(end_month, months)
        if not customer_counts.get(month)
    ]
    snapshots = monthly_snapshots(facts, assumptions)
    return overwrite_partitions(
        snapshots, table_folder, "monthly_snapshots", "snapshot_month", empty_months
    )


def _months_ending_at(end_month: date | None, count: int) -> list[date]:
    end_index = 12 * end_month.year + end_month.month if end_month else 0
    return [
        date(index // 12, index % 12 + 1, 1)
        for index in range(max(end_index - count, 12), end_index)
    ]
