"""Calendar arithmetic on dates and timezone-naive timestamps (TIMESTAMP_NTZ)."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def days_between(start: str, end: str) -> Column:
    """Count calendar days from `start` to `end`; 23:59 to 00:01 counts as one day."""
    return expr(f"bigint(datediff(date({end}), date({start})))")


def truncate_to_day(timestamp: str) -> Column:
    """Return the date part of `timestamp`."""
    return expr(f"date({timestamp})")


def truncate_to_month(timestamp: str) -> Column:
    """Return the first day of the month. Avoids `date_trunc`, which uses the session time zone."""
    return expr(f"trunc(date({timestamp}), 'MONTH')")


def calendar_months_between(start: str, end: str) -> Column:
    """Count calendar months from `start` to `end`; 0 if both are in the same month."""
    return expr(f"(year({end}) - year({start})) * 12 + month({end}) - month({start})")
