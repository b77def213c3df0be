"""Features for the span classifier: small integers describing a candidate's format and context."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract,
    when,
)

from tillmark.llm.pii.generators import (
    KINDS,
    LOOSE_GENERATORS,
    extract_digits,
    passes_luhn,
)

_MAX_COUNT = 48

# Cue words that typically precede each kind of PII.
_PII_CUES = {
    "account_number": "card|visa|mastercard|amex|account|acct|konto|compte|cuenta|tarjeta",
    "local_phone": "phone|telephone|tel|call|mobile|cell|fax|telefon|téléphone|teléfono",
    "national_id": "ssn|social security|passport|national insurance|tax id|licen[cs]e number",
    "iban": "iban|transfer|bank",
    "birth_date": "born|birth|birthday|dob|geboren|naissance|nacimiento",
    "street_address": "lives?|address|home|ship to|resides?",
    "device_address": "ip|ipv6|mac|host|client|device",
    "access_key": "key|token|secret|bearer|credentials?",
    "password": "password|passwd|pwd|passphrase|passwort|secret|token|api.?key",
    "spelled_email": "e-?mail|write to|contact|reach",
    "name": "dear|mrs?|ms|miss|dr|prof|herr|frau|madame|monsieur|patient|signed|name is|name:",
}
# Cue words that precede a non-PII code or number, and units that follow one.
_NON_PII_CUES = (
    "order|invoice|isbn|sku|serial|tracking|version|build|commit|checksum|sha|md5|uuid|ticket|"
    "pages|total|population|published|released|updated|part|model|timestamp"
)
_UNITS_PATTERN = (
    r"%|(?:km|kg|mb|gb|bytes|people|units|dollars|euros|usd|eur|am|pm|utc)\b"
)

# Character classes to count in a span, and formats to match it against.
_CHAR_COUNT_PATTERNS = (
    "(?s).",
    "[0-9]",
    r"\p{Lu}",
    r"\p{Ll}",
    " ",
    "-",
    r"\.",
    "/",
    ":",
    "[()]",
)
_FORMAT_PATTERNS = (
    "^0",
    "^(?:19|20)[0-9]{2}(?![0-9])",
    "^[0-9a-fA-F-]++$",
    "^(?:AKIA|ASIA|gh[pos]_|sk[-_]|xox)",
)


def span_features(span: Column) -> Column:
    """Build the integer feature array for a span returned by `with_context`."""
    value = span["value"]
    before = span["before"]
    after = span["after"]
    is_kind = {
        generator.kind: span["kind"] == KINDS.index(generator.kind)
        for generator in LOOSE_GENERATORS
    }
    counts = [regexp_count(value, lit(pattern)) for pattern in _CHAR_COUNT_PATTERNS]
    counts.append(length(regexp_extract(value, "[0-9]++", 0)))

    def has_cue_for_kind(gap_pattern: str) -> Column:
        cue_matches = [
            when(is_kind[kind], _ends_with(before, cue, gap_pattern))
            for kind, cue in _PII_CUES.items()
        ]
        return coalesce(*cue_matches)

    flags = [
        *is_kind.values(),
        *(value.rlike(pattern) for pattern in _FORMAT_PATTERNS),
        is_kind["account_number"] & passes_luhn(extract_digits(value)),
        has_cue_for_kind(r"\W{0,4}"),
        has_cue_for_kind(r"[^.\n]{0,16}"),
        _ends_with(before, _NON_PII_CUES, r"[^.\n]{0,12}"),
        before.rlike(r"(?:[$€£#]|[0-9][.,])\z"),
        after.rlike(f"(?i)^ ?(?:{_UNITS_PATTERN})"),
        after.rlike("^[.,:/-][0-9A-Za-z]"),
    ]
    capped_counts = [least(count, lit(_MAX_COUNT)) for count in counts]
    return array(*capped_counts, *(flag.cast("int") for flag in flags))


def _ends_with(text: Column, cue_pattern: str, gap_pattern: str) -> Column:
    return text.rlike(rf"(?iu)(?<!\p{{L}})(?:{cue_pattern})(?!\p{{L}}){gap_pattern}\z")
