"""Maximum inner product search using collision-counting LSH (QALSH, Huang et al. 2015).

Vectors are sharded by norm. Within a shard, an extra coordinate maps them onto the unit sphere,
where maximising the inner product is equivalent to minimising the distance. Each random projection
of the shard is a sorted array. A query defines a window around its own projection in each array,
and vectors that fall in enough windows are scored exactly. The windows grow with the search radius
(virtual rehashing) until enough of the scored candidates lie within that radius.

Each task searches one shard for one block of queries, which bounds its memory use and run time.
Shards are searched in waves of increasing size, largest norms first. A query's results so far set
its radius for the next wave and prune shards whose norms are too small to improve on them.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    expr,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from tillmark.llm.frames import with_exclusive_prefix_sums
from tillmark.workspace import materialize, materialize_table

_SEARCH_RESULTS_SCHEMA = "query_id long, ids array<long>, scores array<double>"
_DIAMETER = 2.0
_WAVE_GROWTH = 8
# Maximum number of pages per sorted projection, chosen so that a page index fits in one byte.
_PAGES = 255


@dataclass(frozen=True)
class CollisionIndex:
    """Configuration of the LSH index.

    A window's half-width is `reach` times the search radius. The radius starts at `first_radius`,
    on a sphere of diameter 2, and at most doubles per iteration. `miss_rate` bounds the probability
    of missing a true neighbour, regardless of the data. More `projections` mean fewer candidates
    to score.
    """

    projections: int = 128
    reach: float = 1.3
    first_radius: float = 0.5
    miss_rate: float = 0.05
    shard_size: int = 8192
    query_block: int = 1024
    seed: int = 0

    @cached_property
    def collision_threshold(self) -> int:
        """The highest collision threshold that meets `miss_rate` for a vector at the radius."""
        p = math.erf(self.reach / math.sqrt(2))
        n = self.projections
        miss_prob = 0.0
        for count in range(n):
            miss_prob += math.comb(n, count) * p**count * (1 - p) ** (n - count)
            if miss_prob > self.miss_rate:
                return count
        return n


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    index: CollisionIndex = CollisionIndex(),
) -> DataFrame:
    """Find the approximate `k` nearest `vectors` for each of `queries` (both: vec_id, embedding).

    Returns `query_id`, a 1-based `rank`, `vec_id` and `score`, the exact inner product in double
    precision. Ties go to the smaller id, and the vector with the query's own id is excluded.

    Rows with a null id are dropped, as are vectors that are null, zero or have a null or non-finite
    component. Vectors with fewer dimensions are zero-padded. Rows are deduplicated by id, keeping
    the lexicographically smallest vector. Other columns are ignored, and empty input gives empty
    output.
    """
    queries = materialize(_prepare_vectors(queries))
    vectors = materialize(_prepare_vectors(vectors))
    num_blocks = max(math.ceil(queries.count() / index.query_block), 1)
    num_vectors = max(vectors.count(), 1)
    num_shards = math.ceil(num_vectors / index.shard_size)
    ranked = with_exclusive_prefix_sums(
        vectors, [desc("squared_length"), "vec_id"], place=lit(1)
    )
    shard_id = expr(f"place DIV {math.ceil(num_vectors / num_shards)} AS shard")
    sharded_vectors = materialize_table(ranked.select("vec_id", "embedding", shard_id))
    query_blocks = queries.withColumn(
        "block", pmod(xxhash64("vec_id"), lit(num_blocks))
    )

    def search_shards(
        wave_queries: DataFrame, first_shard: int, last_shard: int
    ) -> DataFrame:
        task_queries = wave_queries.selectExpr(
            "*", f"explode(sequence({first_shard}L, {last_shard}L)) AS shard"
        )
        task_vectors = sharded_vectors.where(
            col("shard").between(first_shard, last_shard)
        )
        task_vectors = task_vectors.selectExpr(
            "*", f"explode(sequence(0L, {num_blocks - 1}L)) AS block"
        )
        cogrouped = task_queries.groupBy("block", "shard").cogroup(
            task_vectors.groupBy("block", "shard")
        )
        results = cogrouped.applyInArrow(
            lambda block, shard: _search(block, shard, k, index), _SEARCH_RESULTS_SCHEMA
        )
        return results.selectExpr(
            "query_id", "inline(arrays_zip(ids, scores)) AS (vec_id, score)"
        )

    top_k = _select_top_k(
        search_shards(query_blocks.withColumn("floor", lit(-math.inf)), 0, 0), k
    )
    next_shard = 1
    while next_shard < num_shards:
        top_k = materialize(top_k)
        wave_end = min(_WAVE_GROWTH * next_shard, num_shards)
        min_scores = top_k.where(col("rank") == k).selectExpr(
            "query_id AS vec_id", "score AS floor"
        )
        wave_queries = query_blocks.join(min_scores, "vec_id", "left").fillna(
            -math.inf, "floor"
        )
        top_k = _select_top_k(
            top_k.drop("rank").union(
                search_shards(wave_queries, next_shard, wave_end - 1)
            ),
            k,
        )
        next_shard = wave_end
    return top_k


def _select_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    squared_norm = aggregate(
        "embedding", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid_vectors = vectors.where(
        col("vec_id").isNotNull() & (squared_norm > 0) & (squared_norm < math.inf)
    )
    by_id = valid_vectors.groupBy(col("vec_id").cast("long").alias("vec_id"))
    return by_id.agg(F.min("embedding").alias("embedding")).withColumn(
        "squared_length", squared_norm
    )


def _search(
    block: pa.Table, vectors: pa.Table, k: int, index: CollisionIndex
) -> pa.Table:
    query_ids, results = [], []
    if len(block) and len(vectors):
        dim = max(
            pc.max(pc.list_value_length(x["embedding"])).as_py()
            for x in (block, vectors)
        )
        shard = Shard(
            vectors["vec_id"].to_numpy(), _to_matrix(vectors["embedding"], dim), index
        )
        query_ids = block["vec_id"].to_pylist()
        min_scores = block["floor"].to_pylist()
        queries = zip(_to_matrix(block["embedding"], dim), query_ids, min_scores)
        results = [
            shard.search(query, k, query_id, min_score)
            for query, query_id, min_score in queries
        ]
    return pa.table(
        {
            "query_id": pa.array(query_ids, pa.int64()),
            "ids": pa.array([ids for ids, _ in results], pa.list_(pa.int64())),
            "scores": pa.array(
                [scores for _, scores in results], pa.list_(pa.float64())
            ),
        }
    )


def _to_matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), dim))
    matrix[np.arange(dim) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    return matrix


class Shard:
    """An in-memory LSH index of one shard. `verified` counts the exact inner products computed."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, index: CollisionIndex):
        self._ids = ids
        self._vectors = vectors
        self._index = index
        self.verified = 0
        norms = np.linalg.norm(vectors, axis=1)
        self._longest = norms.max()
        extra_coord = np.sqrt(np.maximum(1 - (norms / self._longest) ** 2, 0))
        unit_vectors = np.column_stack([extra_coord, vectors / self._longest])
        shape = (unit_vectors.shape[1], index.projections)
        self._directions = np.random.default_rng(index.seed).standard_normal(shape)
        projected = self._directions.T @ unit_vectors.T
        order = np.argsort(projected, axis=1)
        page_size = math.ceil(len(ids) / _PAGES)
        self._pages = np.empty(order.shape, np.uint8)
        np.put_along_axis(self._pages, order, np.arange(len(ids)) // page_size, axis=1)
        self._inside = np.empty_like(self._pages)
        # Offset each projection's page starts into a disjoint range so one search covers them all.
        page_starts = np.take_along_axis(projected, order[:, ::page_size], axis=1)
        gap = 2 * (
            np.linalg.norm(self._directions, axis=0).max() + index.reach * _DIAMETER
        )
        self._shifts = gap * np.arange(index.projections)
        self._firsts = (page_starts + self._shifts[:, None]).ravel()
        self._pages_before = page_starts.shape[1] * np.arange(index.projections)

    def search(
        self, query: np.ndarray, k: int, query_id: int, min_score: float = -math.inf
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ids and scores of the top `k` matches scoring at least `min_score`, best first."""
        query_norm = np.linalg.norm(query)
        ids = self._ids[:0]
        scores = np.zeros(0)
        max_score = query_norm * self._longest
        if min_score > max_score and not math.isclose(min_score, max_score):
            return ids, scores

        def score_to_distance(score: float) -> float:
            return math.sqrt(min(max(2 - 2 * score / max_score, 1e-12), _DIAMETER**2))

        centres = (query / query_norm) @ self._directions[1:] + self._shifts
        unverified = self._ids != query_id
        radius = (
            self._index.first_radius
            if min_score == -math.inf
            else score_to_distance(min_score)
        )
        while True:
            candidates = np.flatnonzero(unverified & self._collide(centres, radius))
            unverified[candidates] = False
            self.verified += len(candidates)
            products = np.einsum("ij,j->i", self._vectors[candidates], query)
            ids = np.append(ids, self._ids[candidates[products >= min_score]])
            scores = np.append(scores, products[products >= min_score])
            top_k = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top_k], scores[top_k]
            required_radius = score_to_distance(
                scores[-1] if len(ids) == k else min_score
            )
            if required_radius <= radius:
                return ids, scores
            radius = min(2 * radius, required_radius)

    def _collide(self, centres: np.ndarray, radius: float) -> np.ndarray:
        """Return a mask of vectors meeting the collision threshold at `radius`, using whole pages."""
        if radius >= _DIAMETER:
            return np.ones(len(self._ids), bool)
        half_width = self._index.reach * radius
        in_window = self._inside
        edges = (
            np.searchsorted(self._firsts, [centres - half_width, centres + half_width])
            - self._pages_before
        )
        low, high = np.maximum(edges - [[1], [0]], 0).astype(np.uint8)[..., None]
        # Page indices are unsigned, so those below the window wrap around and fail the range check.
        np.subtract(self._pages, low, out=in_window)
        np.less(in_window, high - low, out=in_window.view(bool))
        counts = in_window.sum(axis=0, dtype=np.min_scalar_type(len(centres)))
        return counts >= self._index.collision_threshold
