"""Tests for license detection: winnowing, sequence alignment and corpus scanning."""

import re
import textwrap

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    documents,
    get_physical_plan,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tillmark.llm.licenses import LicenseTemplate, scan_licenses, standard_templates
from tillmark.llm.licenses.alignment import GAP, MATCH, MISMATCH, align
from tillmark.llm.licenses.scanning import TemplateIndex, winnow
from tillmark.llm.queries import license_matches

SEQUENCES = st.lists(st.integers(0, 3), min_size=1, max_size=12).map(np.array)
INDEX = TemplateIndex(standard_templates(), min_coverage=0.6)
MIT_TERMS = standard_templates()[0].text


def matches(text):
    return [match for _, match in INDEX.matches([text.encode()])]


@given(SEQUENCES, SEQUENCES, st.integers(-12, 12), st.integers(0, 24))
def test_banded_alignment_matches_reference_dp(
    template, words, min_diagonal, band_width
):
    dp = {}
    for i, j in np.ndindex(len(template), len(words)):
        if min_diagonal <= j - i <= min_diagonal + band_width:
            match_score = dp.get((i - 1, j - 1), 0) + (
                MATCH if template[i] == words[j] else MISMATCH
            )
            gap_score = max(dp.get((i - 1, j), 0), dp.get((i, j - 1), 0)) + GAP
            dp[i, j] = max(0, match_score, gap_score)
    score, pairs = align(template, words, min_diagonal, min_diagonal + band_width)
    assert score == max(dp.values(), default=0)
    assert (template[pairs[:, 0]] == words[pairs[:, 1]]).all()
    assert (np.diff(pairs, axis=0) > 0).all()


@given(SEQUENCES, st.integers(1, 5))
def test_winnow_selects_min_hash_of_every_window(hashes, window_size):
    positions = winnow(hashes, window_size)
    for start in range(max(len(hashes) - window_size + 1, 1)):
        window_positions = positions[
            (positions >= start) & (positions < start + window_size)
        ]
        assert (
            hashes[window_positions].min() == hashes[start : start + window_size].min()
        )


def test_distinguishes_similar_license_templates():
    for template in standard_templates():
        [match] = matches(
            f"{generate_text(1, 30)}\n{re.sub('[{}]', '', template.text)}\n{generate_text(2, 30)}"
        )
        assert (match["license"], match["coverage"]) == (template.license, 1)


def test_reports_coverage_and_spans_for_edited_license_in_comment():
    edited = MIT_TERMS.replace("free of charge, ", "").replace(
        "AUTHORS", "WRITERS AT ACMÉ"
    )
    comment = textwrap.indent(
        textwrap.fill(edited.replace('"AS IS"', "“AS IS”"), 60), " * "
    )
    text = f"é😀 {generate_text(3, 50)}\n/*\n{comment}\n */"
    [match] = matches(text)
    num_words = len(re.findall(r"\w+", MIT_TERMS))
    assert (match["license"], match["coverage"]) == ("MIT", (num_words - 4) / num_words)
    first, second = (text[span["start"] : span["end"]] for span in match["spans"])
    assert first.startswith("Permission") and first.endswith("THE")
    assert second.startswith("OR") and second.endswith("SOFTWARE")


@pytest.mark.parametrize(
    "text",
    [
        "Released under the Acme License.",
        "licensed under the Apache helicopter",
        MIT_TERMS[:200],
    ],
)
def test_similar_phrases_and_fragments_do_not_match(text):
    assert not matches(text)


def test_matches_do_not_cross_document_boundaries():
    assert not list(INDEX.matches([b"all rights", b"reserved"]))


def test_sample_corpus_matches_expected_notices(spark, sample_folder):
    license_by_notice = {
        "GNU General Public License, version 3": "GPL-3.0",
        "All rights reserved": "All-Rights-Reserved",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "the MIT License": "MIT",
        "Apache License, Version 2.0": "Apache-2.0",
    }
    expected = [
        (doc_id, license_id)
        for doc_id, text in read_sample_rows(
            sample_folder, "documents", "doc_id", "text"
        )
        for notice, license_id in license_by_notice.items()
        for _ in re.finditer(r"(?i)" + re.sub(r"\W+", r"\\W+", notice), text)
    ]
    matches_df = license_matches(spark, sample_folder)
    assert "Exchange" not in get_physical_plan(matches_df)
    assert collect_sorted_rows(matches_df, "doc_id", "license") == sorted(expected)


def test_handles_edge_case_rows_and_repeated_notices(spark):
    notice = "All rights reserved. "
    long_text = generate_text(4, 300_000)
    rows = [
        (1, None),
        (2, ""),
        (3, notice * 2),
        (4, notice),
        (4, notice),
        (5, f"{long_text} {notice}"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, (None, notice)]), "license", "start"
    )
    assert collect_sorted_rows(
        scan_licenses(docs_df, standard_templates()), "doc_id", "start"
    ) == [*[(3, 0), (3, 21), (4, 0), (4, 0), (5, len(long_text) + 1), (None, 0)]]
    assert scan_licenses(documents(spark, []), standard_templates()).count() == 0
    assert scan_licenses(docs_df, []).count() == 0


def test_rejects_template_too_short_to_fingerprint():
    with pytest.raises(ValueError, match="under 3 words"):
        TemplateIndex([LicenseTemplate("X", "permissive", "two words")], 0.6)
