"""Tests for source mixing: per-source targets and systematic sampling."""

from collections import defaultdict

import pytest

from tests.llm.corpus import (
    documents,
    read_sample_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_sorted_rows
from tillmark.llm.mixing import apply_mix, named_weights, plan_mix, cyclic_weights
from tillmark.llm.queries import source_mix


def test_sample_mix_is_within_one_document_of_each_target(spark, sample_folder):
    texts = dict(read_sample_rows(sample_folder, "documents", "doc_id", "text"))
    rows_by_source = defaultdict(list)
    for row in source_mix(spark, sample_folder).collect():
        assert row.size == len(split_words(texts.pop(row.doc_id)))
        assert row.taken == row.copies * row.size <= 3 * row.size
        rows_by_source[row.source].append(row)
    assert not texts
    for rows in rows_by_source.values():
        assert rows[0].source_size == sum(row.size for row in rows)
        assert abs(sum(row.taken for row in rows) - rows[0].target) < max(
            row.size for row in rows
        )
    first_rows = [rows[0] for rows in rows_by_source.values()]
    assert sum(row.target for row in first_rows) == pytest.approx(
        sum(r.source_size for r in first_rows)
    )


def test_redistributes_excess_above_upsampling_cap(spark, either_size):
    sizes = {"B": 10, "a": 60, "é": 500, None: 430}
    rows = [
        (doc_id, "w " * size, source)
        for doc_id, (source, size) in enumerate(sizes.items())
    ]
    plan_df = plan_mix(documents(spark, rows), cyclic_weights((5, 2, 1)))
    targets = dict(collect_sorted_rows(plan_df, "source", "target"))
    assert targets == pytest.approx(
        {"B": 30, "a": 180, "é": 790 / 6, None: 790 * 5 / 6}
    )


def test_copies_are_evenly_spaced_and_independent_of_partitioning(spark, as_if_huge):
    rows = [(n, "w " * (1 + n), "big" if n < 200 else "small") for n in range(240)]
    weights = named_weights({"big": 1, "small": 3})
    plans = [
        collect_sorted_rows(plan_mix(documents(spark, rows, num_partitions), weights))
        for num_partitions in (1, 5)
    ]
    assert plans[0] == plans[1]
    assert plans[0] != collect_sorted_rows(
        plan_mix(documents(spark, rows), weights, seed=5)
    )
    cumulative_copies = 0
    for doc_id, _, source_size, target, _, copies, _ in plans[0][:200]:
        cumulative_copies += copies
        assert abs(cumulative_copies - (doc_id + 1) * target / source_size) < 1


def test_plan_and_apply_mix_handle_edge_case_rows(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (2, None, "x"),
        (3, "", "y"),
        (None, "a", "x"),
    ]
    rows.append((4, "a b c d", "z"))
    docs_df = with_conflicting_columns(
        documents(spark, rows), "copies", "size", "target"
    )
    plan_df = plan_mix(docs_df, named_weights({"x": 1, "y": 1}))
    assert collect_sorted_rows(plan_df, "doc_id", "size", "target", "copies") == [
        *[
            (1, 2, 8.0, 2),
            (1, 2, 8.0, 2),
            (2, 0, 8.0, 2),
            (3, 0, 0.0, 0),
            (4, 4, 0.0, 0),
        ]
    ]
    mixed_df = apply_mix(docs_df, plan_df)
    assert mixed_df.columns == docs_df.columns
    assert (
        collect_sorted_rows(mixed_df, "doc_id", "copies")
        == [(1, "own")] * 4 + [(2, "own")] * 2
    )


def test_empty_input_returns_no_rows(spark):
    assert plan_mix(documents(spark, []), cyclic_weights([1])).count() == 0
