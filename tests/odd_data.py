"""Generators for a small test dataset of edge-case values. All data is synthetic."""

import csv
import io
import random
from datetime import date, datetime, timedelta

from tests.support import CSV_HEADER, Record, to_serial_date
from tillmark.rules import SEGMENTS

_NULL_OR_EMPTY = [None, ""]

# Deliberately malformed or unusual strings for each raw column.
_EDGE_CASE_STRINGS = {
    "invoice_no": [*_NULL_OR_EMPTY, "c7", " C7", "007", "7 ", "J7"],
    "stock_code": [*_NULL_OR_EMPTY, "p1", "P1 ", "é", "\U0001f600", "\uffee"],
    "description": [
        *_NULL_OR_EMPTY,
        " ",
        'a "b", c',
        "a\\",
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\ttab ",
        "é" * 3000,
    ],
    "quantity": [
        *_NULL_OR_EMPTY,
        "0",
        "0.4",
        "0.5",
        "6.5",
        "1e1",
        "+3",
        " 2 ",
        "NaN",
        "6 pcs",
        "3e9",
        "-1",
    ],
    "invoice_date": [
        *_NULL_OR_EMPTY,
        "########",
        "45000,5",
        " 45300.25 ",
        "36892.5",
        "1e9",
        "45361.1",
    ],
    "unit_price": [
        *_NULL_OR_EMPTY,
        "0",
        "-1",
        "0.004",
        ".85",
        "7E-2",
        "2,5",
        "5d",
        "1e999",
        "0x1p3",
    ],
    "customer_id": [
        *_NULL_OR_EMPTY,
        " ",
        "walk-in",
        "3.0",
        " 3",
        "03",
        "-5",
        "9100000000",
    ],
    "country": [*_NULL_OR_EMPTY, "HOME", "Home ", "Te\u0301l", "Tél", "A, B"],
}
_COUNTRIES = ["Home", "Home", "Home", "North", "South"]


def _lines(
    rng: random.Random, start_date: date, num_days: int, invoices: range
) -> list[Record]:
    """Generate invoice lines with cancellations, duplicates and malformed values.

    The data is skewed: one customer has about a third of the invoices.
    """
    lines = []
    for invoice in invoices:
        day_offset = rng.randrange(num_days)
        customer_id = (
            1 if rng.random() < 1 / 3 else rng.randrange(2, 40) + day_offset // 20
        )
        timestamp = f"{start_date + timedelta(day_offset)} {rng.choice(['00:00', '09:30', '09:45', '23:59'])}"
        cancelled = rng.random() < 0.1
        country = rng.choice(_COUNTRIES)
        for _ in range(rng.randint(1, 4)):
            line = {
                "invoice_no": f"C{invoice}" if cancelled else str(invoice),
                "stock_code": f"P{rng.randrange(14)}",
                "description": rng.choice(["TIN", "JAR"]),
                "quantity": str(rng.randint(1, 3) * (-1 if cancelled else 1)),
                "invoice_date": to_serial_date(timestamp),
                "unit_price": rng.choice(["10.1", "20.2", "1.005", "250"]),
                "customer_id": str(customer_id),
                "country": country,
            }
            for column, edge_cases in _EDGE_CASE_STRINGS.items():
                if rng.random() < 0.08:
                    line[column] = rng.choice(edge_cases)
            lines += [line] * rng.choice([1, 1, 1, 1, 2, 3])
    return lines


def _generate_feed(rng: random.Random) -> list[Record]:
    lines = _lines(rng, date(2024, 10, 1), 210, range(380, 520))
    start = datetime(2025, 1, 1)
    records = [
        {
            "record_id": record_id,
            "sent_at": start + timedelta(hours=rng.randrange(1400)),
            **line,
        }
        for record_id, line in enumerate(lines)
    ]
    records += rng.choices(records, k=40) + [records[3]] * 150
    return rng.sample(records, len(records))


def _generate_revisions(rng: random.Random) -> list[Record]:
    lines = _lines(rng, date(2024, 1, 1), 380, range(360, 420))
    return [
        {
            **rng.choice(lines),
            "revision_id": revision_id,
            "revised_at": rng.choice(
                [None, datetime(2025, 1, 1), datetime(2025, 2, 1)]
            ),
            "revision_kind": rng.choice(
                ["restate", "restate", "void", "VOID", "draft", None]
            ),
            "new_lines": rng.choice([None, [], [None], *[rng.sample(lines, 2)] * 4]),
        }
        for revision_id in rng.sample(range(1000), 90)
    ]


def _generate_csv_text(rng: random.Random, lines: list[Record]) -> str:
    buffer = io.StringIO()
    buffer.write(
        rng.choice(["", "\ufeff", "\n"]) + CSV_HEADER + rng.choice(["\n", "\r\n"])
    )
    for line in lines:
        fields = [*line.values(), "extra"][: rng.choice([8] * 12 + [1, 7, 9])]
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        line_ending = rng.choice(["\n", "\r\n", "\n\r\n"])
        csv.writer(buffer, quoting=quoting, lineterminator=line_ending).writerow(fields)
    return buffer.getvalue().rstrip("\r\n") if rng.random() < 0.3 else buffer.getvalue()


def _generate_landing_files(rng: random.Random) -> list[Record]:
    lines = _lines(rng, date(2024, 1, 1), 300, range(100))
    texts = [
        _generate_csv_text(rng, lines[start : start + 30])
        for start in range(0, len(lines), 30)
    ]
    body = "1,A,TIN,1,45000,10,1,Home\n"
    reversed_header = ",".join(reversed(CSV_HEADER.split(",")))
    texts += [
        None,
        None,
        "",
        "",
        "\n",
        "\n",
        "\ufeff",
        CSV_HEADER,
        body,
        f"{reversed_header}\n{body}",
    ]
    texts += [f'{CSV_HEADER}\n \n""\n,,,,,,,\n{CSV_HEADER}\n', texts[0], texts[0]]
    file_metadata = {"file_name": "desk.csv", "landed_at": datetime(2025, 1, 1)}
    return [
        {**file_metadata, "file_id": file_id, "csv_text": text}
        for file_id, text in zip(rng.sample(range(-5, 100), len(texts)), texts)
    ]


def _generate_segment_rules(rng: random.Random) -> list[Record]:
    bounds = [f"{score}_{suffix}" for score in "rfm" for suffix in ("min", "max")]
    return [
        {
            "rule_id": rule_id,
            "rule_set": rng.choice(["mail", "Mail", ""]),
            "rule_rank": rng.randrange(3),
            "segment_label": f"label {rule_id}",
            **{bound: rng.choice([*[None] * 8, *range(7)]) for bound in bounds},
        }
        for rule_id in rng.sample(range(100), 15)
    ]


def _generate_report_filters(rng: random.Random) -> list[Record]:
    def sample_values(values: list[str]) -> list[str | None] | None:
        return rng.choice(
            [None, None, [], rng.choices([*values, None, "nothing"], k=4)]
        )

    def sample_date() -> date | None:
        return rng.choice(
            [None, None, date(2023, 1, 1) + timedelta(rng.randrange(730))]
        )

    random_filters = [
        {
            "filter_id": filter_id,
            "countries": sample_values([*_COUNTRIES, ""]),
            "stock_codes": sample_values(["P1", "P2", "p1", ""]),
            "segments": sample_values(list(SEGMENTS)),
            "date_from": sample_date(),
            "date_to": sample_date(),
        }
        for filter_id in range(30)
    ]
    return [*random_filters, {"filter_id": 30}, {"filter_id": 31, "segments": [None]}]


def _generate_campaign_contacts(
    rng: random.Random, customer_ids: list[int]
) -> list[Record]:
    timestamps = [
        None,
        *(datetime(2025, 1, 6) + timedelta(weeks=week) for week in range(8)),
    ]
    return [
        {
            "contact_id": contact_id,
            "customer_id": rng.choice([None, 2**40, *customer_ids]),
            "campaign": rng.choice(
                [None, "", "spring", "SPRING", "spring ", "loyalty"]
            ),
            "contacted_at": rng.choice(timestamps),
            "in_control": rng.choice([None, True, False, False, False]),
        }
        for contact_id in range(120)
    ]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[Record]]:
    """Generate records for all seven input tables, keyed by table name."""
    rng = random.Random(seed)
    history = _lines(rng, date(2023, 1, 1), 731, range(400))
    valid_fields = {"invoice_no": "1", "quantity": "1", "unit_price": "5"}
    invalid_date_line = {
        **history[0],
        **valid_fields,
        "customer_id": "999",
        "invoice_date": "n/a",
    }
    return {
        "raw_transactions": [*history, invalid_date_line],
        "transaction_feed": _generate_feed(rng),
        "invoice_revisions": _generate_revisions(rng),
        "landing_files": _generate_landing_files(rng),
        "segment_rules": _generate_segment_rules(rng),
        "report_filters": _generate_report_filters(rng),
        "campaign_contacts": _generate_campaign_contacts(rng, list(range(1, 60))),
    }
