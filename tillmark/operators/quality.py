"""Data quality profiles and checks for raw and clean line items."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    expr,
    isnull,
    lit,
    percentile,
    unix_date,
    weekday,
    when,
    xxhash64,
)

from tillmark.functions.money import percent
from tillmark.functions.parsing import serial_to_timestamp, to_integer, to_number
from tillmark.operators.cleaning import (
    CANCELLED,
    MISSING_CUSTOMER,
    NON_POSITIVE,
    REJECTION_REASONS,
    dated_lines,
    with_parsed_columns,
)
from tillmark.operators.grouping import SALT_COLUMN, repartition_with_salt
from tillmark.schemas import RAW_COLUMNS

# Known data quality issues in raw rows. A row can have more than one.
ISSUES = {
    "missing_customer": MISSING_CUSTOMER,
    "cancelled_lines": CANCELLED,
    "non_positive": NON_POSITIVE,
}

# Each day is compared with the same weekday up to this many weeks before and after it.
_WEEKS_AROUND = 4


def quality_aggregates() -> list[Column]:
    """Return count and percentage aggregates for each issue, for `with_parsed_columns` output."""
    counts = {issue: f"count_if({condition})" for issue, condition in ISSUES.items()}
    return [
        expr("count(*) AS total_rows"),
        *[expr(f"{count} AS {issue}") for issue, count in counts.items()],
        expr(f"count_if({' OR '.join(ISSUES.values())}) AS any_issue"),
        *[
            percent(count, "count(*)").alias(f"{issue.removesuffix('_lines')}_pct")
            for issue, count in counts.items()
        ],
    ]


def quality_profile(raw: DataFrame) -> DataFrame:
    """Compute `quality_aggregates` over the raw rows in a single pass."""
    return with_parsed_columns(raw).agg(*quality_aggregates())


def cleaning_funnel(raw: DataFrame) -> DataFrame:
    """Count the failing, dropped and remaining rows for each cleaning rule, in order.

    A row can fail several rules but is dropped by the first, so only `dropped_rows` sums to the
    difference between the raw and clean row counts.
    """
    steps = dict(enumerate(REJECTION_REASONS, start=1))
    first_failure_cases = " ".join(
        f"WHEN {reason} THEN {step_no}" for step_no, reason in steps.items()
    )
    counts = [
        f"{step_no}, '{reason}', count_if({reason}), count_if(step = {step_no}), count_if(step > {step_no})"
        for step_no, reason in steps.items()
    ]
    return (
        with_parsed_columns(raw)
        .selectExpr(
            *[
                f"{condition} AS {reason}"
                for reason, condition in REJECTION_REASONS.items()
            ]
        )
        .selectExpr(
            "*", f"CASE {first_failure_cases} ELSE {len(steps) + 1} END AS step"
        )
        .selectExpr(
            f"stack({len(steps)}, {', '.join(counts)})"
            " AS (step_no, reason, failing_rows, dropped_rows, remaining_rows)"
        )
    )


def date_aggregates() -> list[Column]:
    """Return aggregates for the row counts, date range and recency reference day of clean rows."""
    return [
        expr("count(*) AS clean_rows"),
        expr("count(*) - count(invoice_date) AS undated_rows"),
        expr("min(invoice_date) AS first_invoice_date"),
        expr("max(invoice_date) AS last_invoice_date"),
        expr("date(max(invoice_date)) AS reference_day"),
    ]


def date_range(lines: DataFrame) -> DataFrame:
    """Compute `date_aggregates` over the clean line items."""
    return lines.agg(*date_aggregates())


def cleaning_summary(raw: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the `date_range` of the clean line items with the percentage of raw rows retained."""
    summary = date_range(lines)
    retained_pct = percent("clean_rows", str(raw.count())).alias("kept_pct")
    return summary.select("clean_rows", retained_pct, *summary.columns[1:])


def daily_volume_check(
    lines: DataFrame, factor: float = 1.5, max_repeated_pct: float = 30
) -> DataFrame:
    """Detect missing and duplicated exports, which distort churn and CLV but pass other checks.

    Each day that has rows, or is expected to, is compared with the median and quartiles of the
    same weekday in the surrounding weeks. Its `volume` is 'missing' if it has no rows, 'stray' if
    that weekday has no rows in those weeks, and 'repeated' if duplicates exceed `max_repeated_pct`.
    It is 'low' or 'high' if it deviates from the median by more than `factor` and also lies more
    than three interquartile ranges outside the quartiles.
    """
    row_hash = xxhash64(*lines.columns, *[isnull(name) for name in lines.columns])
    daily_counts = (
        dated_lines(lines)
        .groupBy("invoice_day")
        .agg(
            F.count("*").alias("all_rows"),
            count_distinct(row_hash).alias("distinct_rows"),
        )
    )
    gap_days = "datediff(lead(invoice_day) OVER (ORDER BY invoice_day), invoice_day)"
    gap_filled_days = (
        daily_counts.selectExpr(
            "*", f"least(nvl({gap_days}, 1) - 1, {7 * _WEEKS_AROUND}) AS idle_days"
        )
        .selectExpr("*", "explode(sequence(0, idle_days)) AS later")
        .selectExpr(
            "invoice_day + later AS invoice_day",
            "if(later = 0, all_rows, 0) AS clean_rows",
            "if(later = 0, 100D * (all_rows - distinct_rows) / all_rows, NULL) AS repeated_pct",
        )
    )

    weekday_window = Window.partitionBy(weekday("invoice_day")).orderBy(
        unix_date("invoice_day")
    )
    baseline_window = weekday_window.rangeBetween(-7 * _WEEKS_AROUND, 7 * _WEEKS_AROUND)
    baseline_stats = {
        "usual_rows": percentile("clean_rows", 0.5),
        "q1": percentile("clean_rows", 0.25),
        "q3": percentile("clean_rows", 0.75),
        "nearby_rows": F.sum("clean_rows"),
    }
    volume = f"""CASE
        WHEN clean_rows = 0 THEN 'missing'
        WHEN clean_rows = nearby_rows THEN 'stray'
        WHEN repeated_pct > {max_repeated_pct}D THEN 'repeated'
        WHEN clean_rows < least(usual_rows / {factor}D, q1 - 3 * (q3 - q1)) THEN 'low'
        WHEN clean_rows > greatest(usual_rows * {factor}D, q3 + 3 * (q3 - q1)) THEN 'high'
        ELSE 'usual'
    END AS volume"""
    return (
        gap_filled_days.withColumns(
            {name: stat.over(baseline_window) for name, stat in baseline_stats.items()}
        )
        .where("clean_rows > 0 OR q3 > 0")
        .selectExpr("invoice_day", "clean_rows", "usual_rows", "repeated_pct", volume)
    )


def describe_schema(table: DataFrame) -> DataFrame:
    """Return the name, position and type of each column without reading any data."""
    columns = [
        f"('{field.name}', {position}, '{field.dataType.simpleString()}')"
        for position, field in enumerate(table.schema, start=1)
    ]
    return table.sparkSession.sql(
        f"VALUES {', '.join(columns)} AS columns(column_name, column_no, data_type)"
    )


def describe_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the name, position, type and null count of every column, in one pass per table."""

    def describe(name: str, table: DataFrame) -> DataFrame:
        null_counts = table.selectExpr(
            *[f"count(*) - count({x}) AS {x}" for x in table.columns]
        )
        columns = [
            f"'{name}', '{field.name}', {position}, '{field.dataType.simpleString()}', {field.name}"
            for position, field in enumerate(table.schema, start=1)
        ]
        return null_counts.selectExpr(
            f"stack({len(columns)}, {', '.join(columns)})"
            " AS (table_name, column_name, column_no, data_type, null_rows)"
        )

    return reduce(
        DataFrame.union, [describe(name, table) for name, table in tables.items()]
    )


def column_profile(raw: DataFrame) -> DataFrame:
    """Return null, empty, distinct and unparseable counts and the maximum length per raw column.

    Values are pre-aggregated, so each distinct string is shuffled and parsed only once.
    """
    unpivoted = raw.unpivot([], list(RAW_COLUMNS), "column_name", "text")
    value_counts = unpivoted.groupBy("column_name", "text").agg(
        F.count("*").alias("copies")
    )
    all_columns = raw.sparkSession.range(1).select(
        explode(lit(list(RAW_COLUMNS))).alias("column_name"), lit(0).alias("copies")
    )
    column_name = col("column_name")
    is_unparseable = (
        when(column_name.isin("quantity", "customer_id"), to_integer("text").isNull())
        .when(column_name == "unit_price", isnull("number"))
        .when(column_name == "invoice_date", serial_to_timestamp("number").isNull())
    )
    return (
        value_counts.unionByName(all_columns, allowMissingColumns=True)
        .withColumn("number", to_number("text"))
        .withColumn("unreadable", is_unparseable.cast("int"))
        .groupBy("column_name")
        .agg(
            expr("sum(if(text IS NULL, copies, 0)) AS null_rows"),
            expr("sum(if(text = '', copies, 0)) AS empty_rows"),
            expr("count(text) AS distinct_values"),
            expr("max(length(text)) AS max_length"),
            expr("sum(unreadable * if(text != '', copies, 0)) AS unreadable_rows"),
        )
    )


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Find duplicate clean line items and the extra revenue that the duplicates add.

    Most rows are unique, so they are first counted in partitions of bounded size. Only duplicates
    and salted rows, whose duplicates may span partitions, reach the final aggregation.
    """
    salted = repartition_with_salt(lines, ["invoice_no", "stock_code"])
    return (
        salted.rows.groupBy(*lines.columns, SALT_COLUMN)
        .agg(F.count("*").alias("copies"))
        .where(f"copies > 1 OR {SALT_COLUMN} IS NOT NULL")
        .groupBy(*lines.columns)
        .agg(F.sum("copies").alias("copies"))
        .where("copies > 1")
        .selectExpr("*", "(copies - 1) * total_price AS extra_revenue")
    )
