"""Tests for collision-counting approximate nearest neighbour search against exact search."""

import math

import numpy as np
import pytest

from tests.llm.corpus import read_sample_rows, with_conflicting_columns
from tests.support import collect_sorted_rows, tuples_to_df
from tillmark.llm.neighbours import CollisionIndex, Shard, nearest_neighbours
from tillmark.llm.queries import embedding_neighbours

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def recall(actual, rows, k):
    ids = np.array([row[0] for row in rows])
    matrix = np.array([row[1] for row in rows], float)
    index_by_id = {vec_id: index for index, vec_id in enumerate(ids.tolist())}
    expected = set()
    for query_id in ids[ids % 20 == 0].tolist():
        ranked_ids = ids[
            np.lexsort((ids, -(matrix * matrix[index_by_id[query_id]]).sum(axis=1)))
        ]
        expected |= {
            (query_id, vec_id)
            for vec_id in ranked_ids[ranked_ids != query_id][:k].tolist()
        }
    assert len(actual) == len(expected)
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    for query_id, _, vec_id, score in actual:
        assert score == pytest.approx(
            matrix[index_by_id[query_id]] @ matrix[index_by_id[vec_id]], rel=1e-12
        )
    return len(expected & {(row[0], row[2]) for row in actual}) / len(expected)


def test_recall_on_sample_embeddings(spark, sample_folder):
    rows = read_sample_rows(sample_folder, "embeddings", "vec_id", "embedding")
    assert (
        recall(
            collect_sorted_rows(embedding_neighbours(spark, sample_folder)), rows, 20
        )
        >= 0.95
    )


def test_recall_across_shards_with_skewed_norms_and_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    matrix = (rng.normal(size=(1500, 24)) * rng.lognormal(size=(1500, 1))).astype(
        np.float32
    )
    matrix[::3] = 4 * matrix[0]
    rows = list(enumerate(matrix.tolist()))
    vectors_df = tuples_to_df(spark, rows, VECTORS_SCHEMA)
    index = CollisionIndex(shard_size=256, query_block=30)
    neighbours_df = nearest_neighbours(
        vectors_df.where("vec_id % 20 = 0"), vectors_df, 10, index
    )
    assert recall(collect_sorted_rows(neighbours_df), rows, 10) >= 0.95


def test_verifies_few_candidates_on_clustered_data():
    rng = np.random.default_rng(2)
    matrix = np.repeat(rng.normal(size=(100, 64)), 40, axis=0) + 0.3 * rng.normal(
        size=(4000, 64)
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    shard = Shard(np.arange(4000), matrix, CollisionIndex())
    for query_id in range(0, 4000, 80):
        assert set(shard.search(matrix[query_id], 10, query_id)[0] // 40) == {
            query_id // 40
        }
    assert shard.verified < 0.02 * 50 * 4000


def test_skips_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (9, [2.0, 5.0]),
        (8, [2.0]),
        (8, [2.0]),
        (7, [-1.0, 0.0, 3.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [*valid_rows, *enumerate(invalid_vectors, start=1), (None, [5.0, 5.0])]
    vectors_df = with_conflicting_columns(
        tuples_to_df(spark, rows, VECTORS_SCHEMA), "shard", "block", "score", "rank"
    )
    neighbours_df = nearest_neighbours(vectors_df.where("vec_id < 7"), vectors_df, 20)
    assert collect_sorted_rows(neighbours_df) == [
        (0, 1, 8, 2.0),
        (0, 2, 9, 2.0),
        (0, 3, 7, -1.0),
    ]
    assert neighbours_df.dtypes[1] == ("rank", "int")


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_vector_input_returns_no_rows(spark, rows):
    vectors_df = tuples_to_df(spark, rows, VECTORS_SCHEMA)
    assert nearest_neighbours(vectors_df, vectors_df, 5).count() == 0
