"""Selection and redaction of candidate PII spans."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    substr,
    transform,
    upper,
    when,
    zip_with,
)

from tillmark.llm.expressions import extract_spans, let, exclusive_scan
from tillmark.llm.pii.generators import (
    KINDS,
    LOOSE_GENERATORS,
    STRICT_GENERATORS,
    find_candidate_spans,
    with_context,
)
from tillmark.llm.pii.model import SpanModel


def find_personal_data(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Detect and redact PII in the full text of `documents` (doc_id, text).

    Returns `doc_id`, `spans` and `redacted` for each row. A span has `kind`, `start` and `end` (in
    code points, end exclusive), `probability` and `strict`. Spans are sorted by start, then kind.
    Strict spans are always kept. A span accepted by the model is dropped if another contains it;
    for identical ranges, the more probable span is kept. In `redacted`, spans are replaced with
    placeholders such as '<EMAIL>'.

    Null text is treated as empty. Null and duplicate ids are preserved, other columns are ignored,
    and empty input gives empty output.
    """
    texts = documents.select("doc_id", coalesce("text", lit("")).alias("text"))
    with_spans = texts.withColumn("spans", _detect_spans(col("text"), model))
    return with_spans.select(
        "doc_id", "spans", redact(col("text"), col("spans")).alias("redacted")
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each span in `text` with a placeholder. `spans` must be sorted by start.

    A span that starts inside an earlier span is merged into that span's placeholder.
    """

    def get_preceding_gap(span: Column, prev_max_end: Column) -> Column:
        placeholder = when(
            span["start"] >= prev_max_end, format_string("<%s>", upper(span["kind"]))
        )
        return struct(
            prev_max_end.alias("start"),
            span["start"].alias("end"),
            placeholder.alias("mark"),
        )

    redacted_parts = let(
        zip_with(spans, exclusive_scan(spans["end"], greatest), get_preceding_gap),
        lambda gaps: zip_with(
            extract_spans(text, gaps),
            gaps["mark"],
            lambda gap_text, placeholder: concat_ws("", gap_text, placeholder),
        ),
    )
    suffix = substr(text, array_max(spans["end"]) + 1)
    return when(size(spans) > 0, concat_ws("", redacted_parts, suffix)).otherwise(text)


def _detect_spans(text: Column, model: SpanModel) -> Column:
    def to_sort_key(span: Column, probability: Column) -> Column:
        """Build a struct that sorts a span before any spans it contains."""
        values = [
            span["start"],
            -span["end"],
            1 - probability,
            span["kind"],
            span["end"],
        ]
        names = ["start", "shortness", "doubt", "kind", "end"]
        return struct(*(value.alias(name) for value, name in zip(values, names)))

    def drop_nested_spans(spans: Column) -> Column:
        def keep_if_strict_or_outermost(span: Column, prev_max_end: Column) -> Column:
            projected = struct(
                *(span[x].alias(x) for x in ("start", "kind", "end", "doubt"))
            )
            return when(
                (span["kind"] < len(STRICT_GENERATORS)) | (span["end"] > prev_max_end),
                projected,
            )

        return array_compact(
            zip_with(
                spans,
                exclusive_scan(spans["end"], greatest),
                keep_if_strict_or_outermost,
            )
        )

    def to_output_span(span: Column) -> Column:
        return struct(
            lit(KINDS)[span["kind"]].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
            (1 - span["doubt"]).alias("probability"),
            (span["kind"] < len(STRICT_GENERATORS)).alias("strict"),
        )

    thresholds = lit([float(model.thresholds.get(kind, 0)) for kind in KINDS])
    strict = transform(
        find_candidate_spans(text, STRICT_GENERATORS),
        lambda span: to_sort_key(span, lit(1.0)),
    )
    loose = with_context(text, find_candidate_spans(text, LOOSE_GENERATORS))
    scored = transform(loose, lambda span: to_sort_key(span, model.probability(span)))
    accepted = F.filter(
        scored, lambda span: 1 - span["doubt"] >= thresholds[span["kind"]]
    )
    selected = let(sort_array(concat(strict, accepted)), drop_nested_spans)
    return transform(sort_array(selected), to_output_span)
