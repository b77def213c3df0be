"""Distributed connected components over document ids, with no limit on component size."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, expr, posexplode

from tillmark.limits import Limit
from tillmark.operators.joins import salted_join
from tillmark.workspace import materialize

# Approximate maximum number of edges a task holds in memory at once.
MAX_LINKS_PER_TASK = Limit("spark.tillmark.maxLinksPerTask", 1_000_000)

_STAR_EDGES_SCHEMA = "doc_id long, component_id long"


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each `doc_id` to its `component_id`, the smallest id in its connected component.

    `pairs_df` is an edge list with two id columns. The smallest id of a component gets no output
    row. Each iteration contracts blocks of edges into stars within tasks, then runs one small-star
    and one large-star step across tasks. The number of iterations is logarithmic in component size,
    and no component has to be collected into a single task.
    """
    max_edges = MAX_LINKS_PER_TASK.of(pairs_df)
    edges_df = materialize(pairs_df.toDF("doc_id", "component_id"))
    while True:
        num_partitions = max(math.ceil(edges_df.count() / max_edges), 1)
        stars_df = edges_df.coalesce(num_partitions).mapInArrow(
            lambda batches: _contract_edges(batches, max_edges), _STAR_EDGES_SCHEMA
        )
        stars_df = materialize(stars_df)
        if num_partitions == 1 or _has_converged(stars_df):
            return stars_df
        edges_df = _compress_paths(_link_to_min_parent(stars_df))


def with_component(
    df: DataFrame, components_df: DataFrame, id_col: str, output_col: str
) -> DataFrame:
    """Add `output_col` with the component id of `id_col`, defaulting to the id itself."""
    joined_df = df.join(components_df.toDF(id_col, output_col), id_col, "left")
    return joined_df.withColumn(output_col, coalesce(output_col, id_col))


def _contract_edges(
    batches: Iterable[pa.RecordBatch], max_edges: int
) -> Iterator[pa.RecordBatch]:
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        num_edges += len(batch)
        if num_edges >= max_edges:
            yield _build_star_edges(np.hstack(buffer))
            buffer, num_edges = [], 0
    if num_edges:
        yield _build_star_edges(np.hstack(buffer))


def _build_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Link each non-root id to the smallest id reachable from it within `edges`."""
    ids, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    parent = np.arange(len(ids))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
    is_child = ids[parent] != ids
    return pa.record_batch(
        {"doc_id": ids[is_child], "component_id": ids[parent][is_child]}
    )


def _has_converged(stars_df: DataFrame) -> bool:
    """Check whether every id that has a parent appears in exactly one edge."""
    endpoints_df = stars_df.select(
        posexplode(array("component_id", "doc_id")).alias("is_child", "id")
    )
    degrees_df = endpoints_df.groupBy("id").agg(
        F.max("is_child").alias("is_child"), count("*").alias("links")
    )
    return degrees_df.where("is_child = 1 AND links > 1").isEmpty()


def _get_min_parents(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("doc_id").agg(F.min("component_id").alias("least"))


def _link_to_min_parent(edges_df: DataFrame) -> DataFrame:
    """Link each id and its other parents to its minimum parent (the small-star step)."""
    joined_df = salted_join(
        edges_df, _get_min_parents(edges_df), ["doc_id"], spread_by="component_id"
    )
    child = expr("IF(component_id = least, doc_id, component_id)")
    return materialize(
        joined_df.select(child, "least").toDF(*edges_df.columns).distinct()
    )


def _compress_paths(edges_df: DataFrame) -> DataFrame:
    """Replace each parent with its own minimum parent, if it has one (the large-star step)."""
    grandparents_df = _get_min_parents(edges_df).withColumnRenamed(
        "doc_id", "component_id"
    )
    joined_df = salted_join(
        edges_df, grandparents_df, ["component_id"], spread_by="doc_id"
    )
    parent = coalesce("least", "component_id").alias("component_id")
    return materialize(joined_df.select("doc_id", parent).distinct())
