"""Pure-Python reference implementation of the core rules.

Uses exact arithmetic and shares no logic with the Spark or SQL implementations.
"""

import csv
import io
import math
import re
from collections.abc import Iterable, Iterator
from datetime import datetime, timedelta
from fractions import Fraction

from tests.support import Record
from tillmark.schemas import RAW_COLUMNS

_NUMBER_PATTERN = re.compile(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", re.ASCII)


def _round_half_away_from_zero(value: Fraction) -> int:
    return int(value + Fraction(1 if value > 0 else -1, 2))


def number(text: str | None) -> float | None:
    """Parse a decimal string as a double, returning None if it is invalid or not finite."""
    return (
        float(text)
        if _NUMBER_PATTERN.fullmatch(text or "") and math.isfinite(float(text))
        else None
    )


def parse_integer(text: str | None) -> int | None:
    """Parse a decimal string as an int32, rounding half away from zero, or return None."""
    if (value := number(text)) is None:
        return None
    rounded = _round_half_away_from_zero(Fraction(value))
    return rounded if -(2**31) <= rounded < 2**31 else None


def _parse_day_ordinal(text: str | None) -> int | None:
    if (serial := number(text)) is None:
        return None
    try:
        return (datetime(1899, 12, 30) + timedelta(serial)).toordinal()
    except OverflowError:
        return None


def parse_valid_records(landing_file: Record) -> Iterator[Record]:
    """Yield the well-formed CSV records of a landing file if its header matches the raw schema."""
    text = (landing_file["csv_text"] or "").removeprefix("\ufeff")
    records = filter(None, csv.reader(io.StringIO(text, newline="")))
    if next(records, None) == list(RAW_COLUMNS):
        for fields in records:
            if len(fields) == len(RAW_COLUMNS):
                values = {
                    name: field or None for name, field in zip(RAW_COLUMNS, fields)
                }
                yield {"file_id": landing_file["file_id"], **values}


def _group_purchases_by_customer(
    raw_lines: Iterable[Record],
) -> dict[int | None, list[tuple[str, int | None, int]]]:
    """Group clean lines by customer as (invoice, day ordinal, line total in micros) tuples."""
    purchases = {}
    for line in raw_lines:
        invoice = line["invoice_no"]
        quantity = parse_integer(line["quantity"]) or 0
        price = number(line["unit_price"]) or 0
        is_sale = (
            invoice is not None
            and not invoice.startswith("C")
            and quantity > 0
            and price > 0
        )
        if is_sale and line["customer_id"]:
            entry = (
                invoice,
                _parse_day_ordinal(line["invoice_date"]),
                _round_half_away_from_zero(Fraction(quantity * price) * 10**6),
            )
            purchases.setdefault(parse_integer(line["customer_id"]), []).append(entry)
    return purchases


def compute_rfm_scores(raw_lines: Iterable[Record]) -> list[Record]:
    """Compute RFM values and quintile scores for each customer."""
    purchases = _group_purchases_by_customer(raw_lines)
    latest_day = max(day for lines in purchases.values() for _, day, _ in lines if day)
    customers = [
        {
            "customer_id": customer_id,
            "recency": min(
                (latest_day - day for _, day, _ in lines if day), default=None
            ),
            "frequency": len({invoice for invoice, _, _ in lines}),
            "monetary": sum(micros for _, _, micros in lines) / 10**6,
        }
        for customer_id, lines in purchases.items()
    ]

    def make_sort_key(column: str, sign: int = 1):
        return lambda row: math.inf if row[column] is None else sign * row[column]

    customers.sort(key=make_sort_key("customer_id"))
    scores = sorted(i % 5 + 1 for i in range(len(customers)))
    sort_keys = {
        "r_score": make_sort_key("recency", -1),
        "f_score": make_sort_key("frequency"),
        "m_score": make_sort_key("monetary"),
    }
    for column, sort_key in sort_keys.items():
        for customer, score in zip(sorted(customers, key=sort_key), scores):
            customer[column] = score
    return customers
