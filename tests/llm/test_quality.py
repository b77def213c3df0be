"""Tests for the ordinal quality model: parameter recovery and grading of held-out documents."""

import numpy as np
import pytest

from tests.llm.corpus import (
    documents,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, tuples_to_df
from tillmark.llm.ordinal import SparseRows, fit_cumulative_link
from tillmark.llm.quality import (
    QualityModel,
    drop_low_quality,
    fit_quality_model,
    grade_documents,
)
from tillmark.llm.queries import quality_grades
from tillmark.llm.queries.inputs import CLEAN, JUNK, TOXIC, read_ratings, read_table

RATINGS_SCHEMA = "doc_id long, grade int"


def test_fit_recovers_weights_and_thresholds():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 3))
    weights = [1.5, -1, 0]
    thresholds = [-2, 0.5, 1]
    levels = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    rows, columns = np.indices(features.shape).reshape(2, -1)
    sparse = SparseRows(len(features), rows, columns, features.ravel())
    fitted_weights, fitted_thresholds, converged = fit_cumulative_link(
        sparse, levels, 3, penalty=0.01
    )
    assert converged
    assert [*fitted_weights, *fitted_thresholds] == pytest.approx(
        [*weights, *thresholds], abs=0.06
    )


def test_grades_held_out_documents_accurately(spark, sample_folder, tmp_path):
    corpus = read_table(spark, sample_folder, "documents")
    ratings = read_ratings(spark, sample_folder)
    fit_quality_model(corpus, ratings.where("doc_id % 3 != 0")).save(
        spark, f"{tmp_path}/model"
    )
    model = QualityModel.load(spark, f"{tmp_path}/model")
    graded_df = grade_documents(corpus, model, TOXIC)
    assert "Exchange" not in get_physical_plan(graded_df)
    labels_df = ratings.where("doc_id % 3 = 0").toDF("doc_id", "truth")
    held_out = graded_df.join(labels_df, "doc_id").collect()
    assert all(row.kept for row in held_out if row.truth == CLEAN)
    assert np.mean([row.kept == (row.truth != JUNK) for row in held_out]) > 0.98
    junk_mean, toxic_mean, clean_mean = (
        np.mean([row.expected_grade for row in held_out if row.truth == grade])
        for grade in (JUNK, TOXIC, CLEAN)
    )
    assert junk_mean < 0.3 < toxic_mean < clean_mean


def test_query_grades_every_document(spark, sample_folder):
    verdicts = collect_sorted_rows(
        quality_grades(spark, sample_folder), "doc_id", "kept"
    )
    assert len(verdicts) == read_table(spark, sample_folder, "documents").count()
    assert 0.8 < np.mean([kept for _, kept in verdicts]) < 0.95


def test_handles_edge_case_rows_and_non_consecutive_grades(spark):
    def generate_junk_text(seed):
        return generate_text(seed, 60).upper().replace(" ", "!! ")

    rows = [
        (seed, generate_junk_text(seed) if seed % 2 else generate_text(seed, 60))
        for seed in range(40)
    ]
    ratings = [(seed, 10 if seed % 2 else 50) for seed in range(40)]
    ratings += [(1, 50), (2, None), (None, 30), (100, 30), (999, 30)]
    rows += [
        (100, None),
        (101, " "),
        (102, generate_junk_text(102)),
        (103, generate_text(103, 100_000)),
    ]
    rows += [(None, generate_text(7, 30)), rows[0]]
    corpus = with_conflicting_columns(
        documents(spark, rows), "grade", "score", "kept", "draw"
    )
    model = fit_quality_model(corpus, tuples_to_df(spark, ratings, RATINGS_SCHEMA))
    assert model.grades == [10, 50]
    graded_rows = collect_sorted_rows(
        grade_documents(corpus, model, 50), "doc_id", "grade", "kept"
    )
    assert graded_rows[-5:] == [
        *[(100, None, False), (101, None, False)],
        *[(102, 10, False), (103, 50, True), (None, 50, True)],
    ]
    filtered_df = drop_low_quality(corpus, model, 50)
    assert filtered_df.columns == corpus.columns
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        (doc_id,) for doc_id, _, is_kept in graded_rows if is_kept
    ]


@pytest.mark.parametrize(
    "grades, bounds, kept",
    [
        ([], {}, True),
        ([2], {}, True),
        ([0], {}, False),
        ([0, 2], {"max_features": 1}, True),
    ],
)
def test_model_with_fewer_than_two_grades_predicts_constant(
    spark, grades, bounds, kept
):
    corpus = documents(spark, [(0, "some words"), (1, "more words"), (2, None)])
    model = fit_quality_model(
        corpus, tuples_to_df(spark, enumerate(grades), RATINGS_SCHEMA), **bounds
    )
    verdicts = collect_sorted_rows(grade_documents(corpus, model, 1), "doc_id", "kept")
    assert verdicts == [(0, kept), (1, kept), (2, False)]


def test_empty_corpus_returns_no_rows(spark):
    model = fit_quality_model(
        documents(spark, []), tuples_to_df(spark, [(1, 1)], RATINGS_SCHEMA)
    )
    assert grade_documents(documents(spark, []), model, 1).count() == 0
