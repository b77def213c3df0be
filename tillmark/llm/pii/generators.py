"""Regex patterns that generate candidate PII spans.

Quantifiers are possessive and matches can only begin at the start of a character run. This keeps
Java's regex engine at linear time and constant stack depth, even on a megabyte of digits or letters.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    forall,
    greatest,
    least,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    substr,
    transform,
    translate,
    when,
    zip_with,
)

from tillmark.llm.expressions import extract_spans, let, exclusive_scan

_CONTEXT_CHARS = 40
_CANDIDATES_TYPE = "array<struct<start:int,end:int,kind:int,value:string>>"


def extract_digits(value: Column) -> Column:
    """Remove all non-digit characters from `value`."""
    return regexp_replace(value, "[^0-9]+", "")


def passes_luhn(digits: Column) -> Column:
    """Check whether a digit string passes the Luhn checksum used by payment cards."""

    def get_luhn_value(digit: Column, index: Column) -> Column:
        doubled = when(index % 2 == 1, translate(digit, "0123456789", "0246813579"))
        return F.ascii(doubled.otherwise(digit)) - ord("0")

    luhn_values = transform(split(reverse(digits), ""), get_luhn_value)
    return aggregate(luhn_values, lit(0), lambda acc, x: acc + x) % 10 == 0


def _is_ipv4_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card(value: Column) -> Column:
    return length(extract_digits(value)).between(12, 19) & passes_luhn(
        extract_digits(value)
    )


def _is_phone(value: Column) -> Column:
    return length(extract_digits(value)).between(9, 15)


class CandidateGenerator(NamedTuple):
    """A regex for one `kind` of PII, with an optional `check` that validates its matches.

    `hint` is a prefilter: texts that don't match it are skipped. `lead` is a required prefix, which
    is treated as context and excluded from the span.
    """

    kind: str
    hint: str
    pattern: str
    check: Callable[[Column], Column] | None = None
    lead: str = ""


_DIGIT = "[0-9]"
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_AT = r"(?: ?[\[({]at[\])}] ?| at | @ )"
_DOT = r"(?: ?[\[({]dot[\])}] ?| dot |\.)"
_MONTH = "(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[a-z]{0,6}+"
_STREET = "(?:Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Blvd|Court|Way)"
_TITLE = "(?:Dear|Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Madame|Monsieur|Patient|Signed)"
_NAME_PART = rf"(?!{_TITLE}\b)\p{{Lu}}\p{{Ll}}++"

# Formats strict enough to be redacted without scoring.
STRICT_GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    CandidateGenerator(
        "ip", _DIGIT, r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ipv4_address
    ),
    CandidateGenerator("card", _DIGIT, r"[0-9](?:[ -]?[0-9])++", _is_card),
    CandidateGenerator("phone", _DIGIT, r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
)

# Ambiguous formats, whose matches are scored by the model.
LOOSE_GENERATORS = (
    CandidateGenerator(
        "account_number",
        _DIGIT,
        r"(?<![0-9A-Za-z])(?:[0-9]{8,23}+|[0-9](?:[ -]?[0-9]){7,22})(?![0-9A-Za-z])",
    ),
    CandidateGenerator(
        "local_phone",
        _DIGIT,
        r"(?<![0-9A-Za-z])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])"
        r"(?:[0-9]{2,4}[ .-]){0,3}[0-9]{2,8}\b",
    ),
    CandidateGenerator(
        "national_id",
        _DIGIT,
        r"\b(?:[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}|[A-Z]{1,2}[0-9]{6,9}[A-Z]?)\b",
    ),
    CandidateGenerator(
        "iban",
        _DIGIT,
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    ),
    CandidateGenerator(
        "birth_date",
        _DIGIT,
        r"\b(?:[0-9]{1,4}[./-][0-9]{1,2}[./-][0-9]{2,4}"
        rf"|(?:[0-9]{{1,2}} {_MONTH}|{_MONTH} [0-9]{{1,2}},) [0-9]{{4}})\b",
    ),
    CandidateGenerator(
        "street_address", _DIGIT, rf"\b[0-9]{{1,5}} (?:[A-Z][a-z]++ ){{1,3}}{_STREET}\b"
    ),
    CandidateGenerator(
        "device_address",
        ":",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])",
    ),
    CandidateGenerator(
        "access_key", _DIGIT, r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])[\w-]{20,}+"
    ),
    CandidateGenerator(
        "password",
        "[:=]",
        r"""[^\s"',;]{6,}+""",
        lead=r"""(?<=[A-Za-z"']) ?[:=] ?["']?+""",
    ),
    CandidateGenerator(
        "spelled_email",
        r"(?i)[\[({@]| dot ",
        rf"(?i)(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++{_AT}[a-z0-9-]++(?:{_DOT}[a-z0-9-]{{2,}}+)++",
    ),
    CandidateGenerator(
        "name", r"\p{Lu}", rf"(?=\p{{Lu}})(?<!\p{{L}}){_NAME_PART}(?: {_NAME_PART})++"
    ),
)

KINDS = [generator.kind for generator in STRICT_GENERATORS + LOOSE_GENERATORS]


def find_candidate_spans(
    text: Column, generators: Sequence[CandidateGenerator]
) -> Column:
    """Find each generator's leftmost matches. Matches from the same generator never overlap.

    Each span has `start` and `end` in code points, `kind` as an index into `KINDS`, and `value`.
    """
    candidates = []
    for hint in dict.fromkeys(generator.hint for generator in generators):
        matches = [
            _find_matches(text, generator)
            for generator in generators
            if generator.hint == hint
        ]
        candidates.append(_candidates_if(text.rlike(hint), concat(*matches)))
    return concat(*candidates)


def with_context(text: Column, candidates: Column) -> Column:
    """Add the surrounding text to each candidate as `before` and `after` fields."""

    def get_context_bounds(span: Column) -> Column:
        start = greatest(span["start"] - _CONTEXT_CHARS, lit(0))
        return struct(start.alias("start"), (span["end"] + _CONTEXT_CHARS).alias("end"))

    def add_context_fields(span: Column, context: Column) -> Column:
        before_length = least(span["start"], lit(_CONTEXT_CHARS))
        after = substr(context, before_length + span["end"] - span["start"] + 1)
        return span.withField("before", left(context, before_length)).withField(
            "after", after
        )

    def add_context(spans: Column) -> Column:
        source_text = when(size(spans) > 0, text).otherwise("")
        return zip_with(
            spans,
            extract_spans(source_text, transform(spans, get_context_bounds)),
            add_context_fields,
        )

    return let(candidates, add_context)


def _candidates_if(condition: Column, candidates: Column) -> Column:
    return when(condition, candidates).otherwise(array().cast(_CANDIDATES_TYPE))


def _find_matches(text: Column, generator: CandidateGenerator) -> Column:
    """Find the candidate spans for one generator.

    Spark doesn't return match offsets, so they are computed by summing match and gap lengths.
    """
    pattern = generator.lead + generator.pattern

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_candidate(offset: Column, index: Column) -> Column:
            value = matches[index]
            end = offset + length(gaps[index]) + length(value)
            if generator.lead:
                # Prepend a dummy letter to satisfy the lookbehind in `lead`.
                value = regexp_replace(
                    concat(lit("a"), value), f"^a{generator.lead}", ""
                )
            return struct(
                (end - length(value)).alias("start"),
                end.alias("end"),
                lit(KINDS.index(generator.kind)).alias("kind"),
                value.alias("value"),
            )

        segment_lengths = transform(
            matches, lambda match, index: length(gaps[index]) + length(match)
        )
        return transform(
            exclusive_scan(segment_lengths, lambda a, b: a + b), build_candidate
        )

    candidates = let(
        regexp_extract_all(text, lit(pattern), 0),
        lambda matches: _candidates_if(
            size(matches) > 0,
            let(split(text, pattern), lambda gaps: locate_matches(matches, gaps)),
        ),
    )
    if generator.check:
        return F.filter(
            candidates, lambda candidate: generator.check(candidate["value"])
        )
    return candidates
