"""Test that the daily volume check detects missing and duplicated exports in any date range."""

from datetime import date, timedelta

from tests.support import make_clean_df, make_raw_line, collect_sorted_rows
from tillmark.operators.quality import daily_volume_check
from tillmark.queries.inputs import read_lines


def get_volume_flags(lines_df):
    daily_flags = collect_sorted_rows(
        daily_volume_check(lines_df), "invoice_day", "volume"
    )
    return len(daily_flags), {
        str(day): flag for day, flag in daily_flags if flag != "usual"
    }


def test_flags_each_volume_anomaly_type(spark):
    days = [date(2025, 1, 1) + timedelta(offset) for offset in range(91)]
    daily_counts = {str(day): 20 + day.day % 3 for day in days if day.weekday() < 6}
    daily_counts |= {
        "2025-01-15": 0,
        "2025-02-04": 9,
        "2025-02-20": 42,
        "2001-01-01": 2,
    }
    lines = [
        make_raw_line(invoice=i, on=day)
        for day, count in daily_counts.items()
        for i in range(count)
    ]
    duplicate_lines = [make_raw_line(invoice=i, on="2025-03-10") for i in range(21)]
    assert get_volume_flags(make_clean_df(spark, lines + duplicate_lines)) == (
        len(daily_counts),
        {
            "2001-01-01": "stray",
            "2025-01-15": "missing",
            "2025-02-04": "low",
            "2025-02-20": "high",
            "2025-03-10": "repeated",
        },
    )


def test_flags_missing_and_duplicated_days_with_few_false_positives(
    spark, sample_folder
):
    lines_df = read_lines(spark, sample_folder)
    day_count, baseline_flags = get_volume_flags(lines_df)
    assert len(baseline_flags) < 0.05 * day_count
    incomplete_df = lines_df.where("date(invoice_date) != '2024-03-05'")
    _, flags = get_volume_flags(
        incomplete_df.union(lines_df.where("date(invoice_date) = '2024-05-15'"))
    )
    assert (flags["2024-03-05"], flags["2024-05-15"]) == ("missing", "repeated")
