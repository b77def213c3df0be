"""Tests for PII detection. All names, numbers and credentials here are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col, inline, size

from tests.llm.corpus import (
    documents,
    get_physical_plan,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, tuples_to_df
from tillmark.llm.boosting import fit_boosted_trees, fit_calibration
from tillmark.llm.pii import (
    SpanModel,
    find_personal_data,
    fit_span_model,
    synthetic_examples,
)
from tillmark.llm.pii.model import find_min_cost_threshold
from tillmark.llm.queries import personal_data_spans
from tillmark.llm.queries.digests import span_digests


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_card(value):
    checksum = sum(
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(extract_digits(value)[::-1])
    )
    return 12 <= len(extract_digits(value)) <= 19 and checksum % 10 == 0


SYNTHETIC_SECRETS_PATTERN = r'\b\d{16}\b|AKIA\w{16}|(?<=password=)\w+|(?<=token = ")\w+'
REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def expected_strict_digest(doc_id, text):
    spans = sorted(
        (match.start(), pattern_index, kind, match.end())
        for pattern_index, (kind, (pattern, is_valid)) in enumerate(
            REFERENCE_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    serialized = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
    counts = [sum(span[2] == kind for span in spans) for kind in REFERENCE_PATTERNS]
    return doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest()


@pytest.fixture(scope="module")
def model(spark):
    return SpanModel.from_json(fit_span_model(synthetic_examples(spark)).to_json())


def redacted(spark, model, texts):
    result_df = find_personal_data(documents(spark, enumerate(texts)), model)
    return [
        text for _, text in collect_sorted_rows(result_df.select("doc_id", "redacted"))
    ]


def test_boosted_trees_learn_interaction_and_spark_scores_match_numpy(spark):
    features = np.random.default_rng(0).integers(0, 6, (600, 4))
    labels = (features[:, 0] > 2) ^ (features[:, 3] == 1)
    trees = fit_boosted_trees(features[:400], labels[:400], rounds=15, depth=3)
    assert np.mean((trees.margins(features[400:]) > 0) == labels[400:]) > 0.98
    features_df = tuples_to_df(
        spark, enumerate(features.tolist()), "id long, features array<int>"
    )
    scored = collect_sorted_rows(
        features_df.select("id", trees.margin(col("features")).alias("margin"))
    )
    assert [margin for _, margin in scored] == pytest.approx(trees.margins(features))


def test_calibration_and_thresholds_correct_miscalibrated_scores():
    rng = np.random.default_rng(1)
    logits = rng.normal(0, 2, 20_000)
    labels = logits > rng.logistic(size=len(logits))
    assert fit_calibration(4 * logits - 2, labels) == pytest.approx(
        (0.25, 0.5), abs=0.04
    )
    probabilities = np.array([0.6, 0.7, 0.9])
    is_positive = np.array([False, False, True])
    assert 0.7 < find_min_cost_threshold(probabilities, is_positive, miss_cost=2) < 0.9


def test_sample_corpus_spans_match_reference_and_clean_texts_have_none(
    spark, sample_folder
):
    texts = sorted(read_sample_rows(sample_folder, "documents", "doc_id", "text"))
    result_df = personal_data_spans(spark, sample_folder)
    assert not re.search("Exchange|Python|Pandas|Arrow", get_physical_plan(result_df))
    for row, (doc_id, text) in zip(collect_sorted_rows(result_df), texts, strict=True):
        assert row[:6] == expected_strict_digest(doc_id, text)
        spans = [
            tuple(map(int, span.split(":")[1:])) for span in row[6].split(",") if span
        ]
        secrets = list(re.finditer(SYNTHETIC_SECRETS_PATTERN, text))
        for secret in secrets:
            assert any(
                start <= secret.start() and secret.end() <= end for start, end in spans
            )
        assert (
            not spans
            or secrets
            or any(row[1:5])
            or re.search("(?i)password|token", text)
        )


def test_strict_spans_match_reference_patterns_on_random_text(spark, model):
    rng = random.Random(2)
    fragments = [
        *"@.-+ ()_é😀\n07",
        "a",
        "a@b.c",
        "25",
        "256.",
        "1.2.3.",
        "+49",
        "4111 1111 ",
        "1111",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(800)] + [
        "a@b.co+x@y.z",
        "0" * 12,
    ]
    digests_df = span_digests(
        find_personal_data(documents(spark, enumerate(texts)), model)
    )
    assert [row[:6] for row in collect_sorted_rows(digests_df)] == [
        expected_strict_digest(*row) for row in enumerate(texts)
    ]


def test_high_precision_and_recall_on_unseen_examples(spark, model):
    examples = synthetic_examples(spark, per_case=30, seed=99).collect()
    true_spans = {
        (n, *span[1:]) for n, row in enumerate(examples) for span in row.spans
    }
    corpus = documents(spark, [(n, row.text) for n, row in enumerate(examples)])
    spans = (
        find_personal_data(corpus, model).select("doc_id", inline("spans")).collect()
    )
    assert len(
        true_spans & {(span.doc_id, span.start, span.end) for span in spans}
    ) > 0.95 * len(true_spans)
    assert (
        np.mean(
            [(s.doc_id, s.start, s.end) in true_spans for s in spans if not s.strict]
        )
        > 0.95
    )


def test_context_distinguishes_pii_from_non_pii(spark, model):
    expected = {
        "Ask Dr. Ada Quill about it": "Ask Dr. <NAME> about it",
        "She was born 14/03/1982 in town": "She was born <BIRTH_DATE> in town",
        "Her phone is 415-555-0132 now": "Her phone is <LOCAL_PHONE> now",
        "é😀 mail x.y@a.example, +1 (415) 555-0132!": "é😀 mail <EMAIL>, <PHONE>!",
        "export API_KEY=hunter2hunter2 first": "export API_KEY=<PASSWORD> first",
        "or ada [at] quill [dot] org today": "or <SPELLED_EMAIL> today",
        "Send it to 221 Quill Street please": "Send it to <STREET_ADDRESS> please",
    }
    non_pii_texts = [
        "The Quill Museum opened on 14/03/1982 at 10:30:00.",
        "Your order 415-555-0132 has shipped, see pages 120-135.",
        "Fixed in commit 9fceb02d0ae598e95dc970b74767f19372d61af8. Status: resolved",
    ]
    assert redacted(spark, model, [*expected, *non_pii_texts]) == [
        *expected.values(),
        *non_pii_texts,
    ]


def test_redacts_long_texts_and_thousands_of_spans_without_truncation(spark, model):
    prefixes = ["7" * 200_000, "a" * 200_000 + "@", "1 " * 20_000, "a@" + "b." * 50_000]
    prefixes.append(generate_text(1, 50_000))
    actual = redacted(
        spark,
        model,
        [*(f"{prefix}; z@y.example" for prefix in prefixes), "é a@b.cd " * 5000],
    )
    assert all(text.endswith("; <EMAIL>") for text in actual[:-1])
    assert actual[-1] == "é <EMAIL> " * 5000


def test_preserves_null_empty_and_duplicate_rows(spark, model):
    rows = [(1, None), (2, ""), (3, "a@b.cd"), (3, "a@b.cd"), (None, "plain")]
    result_df = find_personal_data(
        with_conflicting_columns(documents(spark, rows), "spans", "redacted"), model
    )
    assert collect_sorted_rows(
        result_df.select("doc_id", size("spans").alias("spans"), "redacted")
    ) == [
        *[
            (1, 0, ""),
            (2, 0, ""),
            (3, 1, "<EMAIL>"),
            (3, 1, "<EMAIL>"),
            (None, 0, "plain"),
        ]
    ]
    assert find_personal_data(documents(spark, []), model).count() == 0


def test_rejects_single_class_training_data(spark):
    with pytest.raises(ValueError, match="right and wrong"):
        fit_span_model(synthetic_examples(spark, per_case=1).where("size(spans) = 0"))
