"""Verify LSH candidate pairs and cluster near duplicates into connected components."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, greatest, struct

from tillmark.llm.components import connected_components, with_component
from tillmark.llm.expressions import text_bytes
from tillmark.llm.frames import (
    select_with_doc_id,
    join_on_doc_id,
    filter_kept_documents,
)
from tillmark.llm.near_dedup.crowds import PrefixIndex, find_unresolved_members
from tillmark.llm.near_dedup.forest import (
    Forest,
    find_candidate_pairs,
    build_forest_entries,
    compute_sketches,
)
from tillmark.llm.near_dedup.shingles import Similarity
from tillmark.llm.workers import with_memory_cleanup
from tillmark.operators.joins import salted_join
from tillmark.session import session_defaults
from tillmark.workspace import materialize, materialize_table

# Keep Arrow batches small: both the JVM and Python retain the buffers of the largest batch seen.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def near_duplicates(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    forest: Forest = Forest(),
) -> DataFrame:
    """Cluster `documents` (doc_id, text) into connected components of near duplicates.

    Returns, for each row, `doc_id`, `n_shingles`, `component_id` (the smallest id in its component)
    and `kept`. Documents with identical shingle sets are indexed once. Every other edge is verified
    on the exact shingle sets of the full texts. See `Forest` for the false negative rate, which
    also holds for oversized buckets.

    Texts that are null or have no words never match. Rows with a null id are dropped. Rows that
    share an id are all returned, and a match for one applies to all. Other columns are ignored,
    and empty input gives empty output.
    """
    texts = select_with_doc_id(documents, text_bytes())
    with session_defaults(texts.sparkSession, _SMALL_ARROW_BATCH_CONF):
        sketches = materialize_table(compute_sketches(texts, similarity, forest))
        non_empty_sketches = sketches.where("n_shingles > 0")
        distinct_sketches = materialize_table(
            non_empty_sketches.groupBy("digest", "n_shingles", "roots", "labels").agg(
                F.min("doc_id").alias("doc_id"), count("*").alias("rows")
            )
        )
        clusters = _cluster_entries(
            texts, build_forest_entries(distinct_sketches, forest), similarity, forest
        )

    canonical_docs = distinct_sketches.where("rows > 1").select(
        "digest", col("doc_id").alias("original")
    )
    exact_duplicates = salted_join(
        non_empty_sketches, canonical_docs, ["digest"], "inner", spread_by="doc_id"
    )
    components = connected_components(
        clusters.union(exact_duplicates.select("doc_id", "original"))
    )
    doc_components = with_component(sketches, components, "doc_id", "component_id")
    is_canonical = col("doc_id") == col("component_id")
    return doc_components.select(
        "doc_id", "n_shingles", "component_id", is_canonical.alias("kept")
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    forest: Forest = Forest(),
) -> DataFrame:
    """Return the `documents` kept by `near_duplicates`, one row per id, preserving all columns."""
    return filter_kept_documents(
        documents, near_duplicates(documents, similarity, forest)
    )


def _cluster_entries(
    texts: DataFrame, entries: DataFrame, similarity: Similarity, forest: Forest
) -> DataFrame:
    """Compute the connected components of near duplicates among the forest `entries`.

    Pairs are verified in rounds, most likely first, skipping those already in the same component.
    A near-duplicate cluster therefore costs about one comparison per member.
    """
    candidates = materialize_table(find_candidate_pairs(entries, similarity, forest))
    oversized_bucket_members = materialize(
        entries.where("crowded").select("root", "doc_id")
    )
    candidate_ids = (
        _explode_pair_ids(candidates)
        .union(oversized_bucket_members.select("doc_id"))
        .distinct()
    )
    texts = materialize_table(join_on_doc_id(texts, candidate_ids, "semi").distinct())
    tracker = _ComponentTracker(texts, similarity)

    top_pairs = materialize(_get_top_pair_per_key(candidates, col("right")))
    tracker.confirm(top_pairs)
    unconnected_pairs = materialize(
        tracker.apart(candidates.join(top_pairs, ["left", "right"], "anti"))
    )
    oversized_bucket_pairs = _get_top_pair_per_key(
        unconnected_pairs.where("crowded"), greatest("ours", "theirs")
    )
    tracker.confirm(
        unconnected_pairs.where("NOT crowded")
        .select("left", "right")
        .union(oversized_bucket_pairs)
    )

    unresolved_members = materialize(
        find_unresolved_members(oversized_bucket_members, tracker.components)
    )
    if not unresolved_members.isEmpty():
        index = PrefixIndex(
            join_on_doc_id(texts, unresolved_members, "inner"), similarity
        )
        if tracker.confirm(index.likeliest_pairs()):
            tracker.confirm(index.remaining_pairs(tracker.components))
    return tracker.components


def _explode_pair_ids(pairs: DataFrame) -> DataFrame:
    return pairs.select(explode(array("left", "right")).alias("doc_id"))


def _get_top_pair_per_key(pairs: DataFrame, key: Column) -> DataFrame:
    """Return the pair with the highest signature agreement for each value of `key`."""
    top_pairs = pairs.groupBy(key).agg(
        F.max(struct("agreement", "left", "right")).alias("pair")
    )
    return top_pairs.select("pair.left", "pair.right")


class _ComponentTracker:
    """Tracks the connected components of materialized texts as candidate pairs are verified."""

    def __init__(self, texts: DataFrame, similarity: Similarity):
        self._texts, self._similarity = texts, similarity
        self.components = texts.select(
            "doc_id", col("doc_id").alias("component_id")
        ).limit(0)

    def apart(self, pairs: DataFrame) -> DataFrame:
        """Return the `pairs` not yet connected, with their component ids as `ours` and `theirs`."""
        with_left_component = with_component(pairs, self.components, "left", "ours")
        return with_component(
            with_left_component, self.components, "right", "theirs"
        ).where("ours != theirs")

    def confirm(self, pairs: DataFrame) -> bool:
        """Verify `pairs` and merge the components of matches. Return False if `pairs` is empty."""
        pairs, similarity = materialize(pairs), self._similarity
        if pairs.isEmpty():
            return False

        @with_memory_cleanup
        def verify_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                text_pairs = zip(batch["left_text"], batch["right_text"])
                is_match = [
                    similarity.links(left.as_py(), right.as_py())
                    for left, right in text_pairs
                ]
                yield batch.select(["left", "right"]).filter(
                    pa.array(is_match, pa.bool_())
                )

        def with_text(df: DataFrame, side: str, other_side: str) -> DataFrame:
            key_counts = materialize(
                pairs.groupBy(side).agg(count("*").alias("line_count"))
            )
            texts = join_on_doc_id(
                self._texts, key_counts.select(col(side).alias("doc_id")), "semi"
            )
            return salted_join(
                df,
                texts.toDF(side, f"{side}_text"),
                [side],
                "inner",
                key_counts,
                other_side,
            )

        pairs_with_texts = with_text(with_text(pairs, "left", "right"), "right", "left")
        edges = pairs_with_texts.mapInArrow(verify_pairs, "left long, right long")
        self.components = connected_components(self.components.union(edges))
        return True
