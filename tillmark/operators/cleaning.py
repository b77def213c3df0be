"""Parse raw invoice lines and separate valid purchases from rejected lines.

All transformations are row-level, so they work on both batch and streaming DataFrames. Columns
beyond the eight raw ones are passed through.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillmark.functions.dates import truncate_to_day
from tillmark.functions.evaluation import pushdown_barrier
from tillmark.functions.parsing import serial_to_timestamp, to_integer, to_number

# Predicates on the output of `with_parsed_columns`. The customer check uses the raw string: a line
# whose id is present but unparseable is still a sale, and gets a null id.
MISSING_CUSTOMER = "(customer_id IS NULL OR customer_id = '')"
CANCELLED = "startswith(invoice_no, 'C')"
NON_POSITIVE = "(parsed_quantity <= 0 OR parsed_unit_price <= 0)"
IS_SALE = f"(NOT {CANCELLED} AND parsed_quantity > 0 AND parsed_unit_price > 0)"
IS_CLEAN = f"(NOT {MISSING_CUSTOMER} AND {IS_SALE})"

# Rejection reasons and their predicates, in reporting order.
REJECTION_REASONS = {
    "missing_customer": MISSING_CUSTOMER,
    "missing_invoice": "invoice_no IS NULL",
    "cancelled": CANCELLED,
    "unreadable_quantity": "parsed_quantity IS NULL",
    "non_positive_quantity": "parsed_quantity <= 0",
    "unreadable_price": "parsed_unit_price IS NULL",
    "non_positive_price": "parsed_unit_price <= 0",
}

# Maps raw columns to the typed columns added by `with_parsed_columns`.
PARSED_COLUMNS = {
    name: f"parsed_{name}"
    for name in ("quantity", "invoice_date", "unit_price", "customer_id")
}


def with_parsed_columns(raw: DataFrame) -> DataFrame:
    """Add a typed `parsed_*` column for each numeric or date column, keeping the raw strings."""
    return (
        raw.select(
            "*",
            to_number("invoice_date").alias("_serial"),
            to_integer("customer_id").alias("parsed_customer_id"),
            pushdown_barrier(
                to_integer("quantity").alias("parsed_quantity"),
                to_number("unit_price").alias("parsed_unit_price"),
            ),
        )
        .withColumn("parsed_invoice_date", serial_to_timestamp("_serial"))
        .drop("_serial")
    )


def typed_lines(raw: DataFrame, condition: str) -> DataFrame:
    """Return typed lines that match a predicate from this module, with `total_price` added."""
    return to_typed_lines(with_parsed_columns(raw).where(condition))


def to_typed_lines(parsed: DataFrame) -> DataFrame:
    """Replace raw strings with their values from `with_parsed_columns` and add `total_price`."""
    column_names = [
        name for name in parsed.columns if name not in PARSED_COLUMNS.values()
    ]
    select_exprs = [
        f"`{PARSED_COLUMNS.get(name, name)}` AS `{name}`" for name in column_names
    ]
    return parsed.selectExpr(
        *select_exprs, "parsed_quantity * parsed_unit_price AS total_price"
    )


def clean_transactions(raw: DataFrame) -> DataFrame:
    """Return typed, non-cancelled purchases with a customer and a positive quantity and price.

    Duplicate lines and lines with an unparseable date are kept.
    """
    return typed_lines(raw, IS_CLEAN)


def rejected_lines(raw: DataFrame) -> DataFrame:
    """Return the raw lines that `clean_transactions` drops, with all their rejection `reasons`."""
    reason_exprs = [
        f"if({condition}, '{reason}', NULL)"
        for reason, condition in REJECTION_REASONS.items()
    ]
    return (
        with_parsed_columns(raw)
        .where(f"{IS_CLEAN} IS NOT TRUE")
        .select(
            *raw.columns,
            expr(f"concat_ws(',', {', '.join(reason_exprs)})").alias("reasons"),
        )
    )


def dated_lines(lines: DataFrame) -> DataFrame:
    """Add the calendar day to typed lines as `invoice_day`, dropping lines without a date."""
    day = truncate_to_day("invoice_date").alias("invoice_day")
    return lines.select("*", pushdown_barrier(day)).where("invoice_day IS NOT NULL")
