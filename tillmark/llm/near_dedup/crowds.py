"""Exact similarity join for oversized LSH buckets, where the forest compares only close neighbours.

An oversized (`crowded`) bucket comes from a large near-duplicate cluster or from many documents
sharing a passage. If it still spans multiple components, prefix filtering finds every edge between
them without an all-pairs comparison. Only shingles that occur in more than one component can
produce such an edge. With those sorted rarest first in each document, the first shingle shared by
two near duplicates must leave both with enough shingles to reach the threshold. Documents that only
share a passage fail this check immediately.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    posexplode,
    size,
    sort_array,
    struct,
)

from tillmark.llm.components import with_component
from tillmark.llm.near_dedup.shingles import Similarity
from tillmark.llm.words import iter_text_batches
from tillmark.llm.workers import with_memory_cleanup
from tillmark.operators.joins import salted_join
from tillmark.workspace import materialize, materialize_table

_SHINGLE_SETS_SCHEMA = "doc_id long, component long, size long, shingles array<long>"
_CELL_KEY_COLUMNS = ["shingle", "target"]


def find_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return `doc_id` and `component` for `members` (root, doc_id) of multi-component buckets."""
    member_components = materialize(
        with_component(members, components, "doc_id", "component")
    )
    unresolved = salted_join(
        member_components,
        _find_cross_component_keys(member_components, "root"),
        ["root"],
        "inner",
        spread_by="doc_id",
    )
    return unresolved.select("doc_id", "component").distinct()


class PrefixIndex:
    """Prefix-filter index over texts (doc_id, component, text), grouped into cells.

    A cell is keyed by shingle and component. It holds the documents in which that shingle ranks
    early enough for them to be the smaller side of a matching pair. A probe is a document from
    another component that may match a cell member, so documents in the same component are never
    paired.
    """

    def __init__(self, texts: DataFrame, similarity: Similarity):
        self._percent = percent = similarity.percent
        prefixes = materialize_table(_extract_prefix_shingles(texts, similarity))
        index_prefixes = prefixes.where(
            (100 + percent) * col("rest") >= 2 * percent * col("size")
        )
        self._members = index_prefixes.selectExpr(
            "shingle",
            "component AS target",
            "doc_id AS left",
            "size AS least",
            "rest AS most",
        )
        representative = max_by("left", struct(col("most") / col("least"), "left"))
        cells = self._members.groupBy(*_CELL_KEY_COLUMNS).agg(
            F.min("least").alias("least"),
            F.max("most").alias("most"),
            representative.alias("left"),
        )
        candidates = salted_join(
            prefixes, cells, ["shingle"], "inner", spread_by="doc_id"
        )
        probes = candidates.where(
            (col("component") != col("target")) & self._within_reach()
        )
        probes = probes.withColumnRenamed("doc_id", "right")
        self._probes = materialize(probes.drop("least", "most"))

    def likeliest_pairs(self) -> DataFrame:
        """Pair each probe with the cell member that has the smallest fraction of unique text."""
        return self._probes.select("left", "right").distinct()

    def remaining_pairs(self, components: DataFrame) -> DataFrame:
        """Pair probes still outside their cell's component with all members they could match."""
        probe_components = with_component(self._probes, components, "right", "ours")
        probe_components = with_component(
            probe_components, components, "target", "theirs"
        )
        unresolved_probes = materialize(
            probe_components.where("ours != theirs").select(
                *_CELL_KEY_COLUMNS, "right", "size", "rest"
            )
        )
        candidates = salted_join(
            self._members,
            unresolved_probes,
            _CELL_KEY_COLUMNS,
            "inner",
            spread_by="left",
        )
        return candidates.where(self._within_reach()).select("left", "right").distinct()

    def _within_reach(self) -> Column:
        max_overlap = least("rest", "most")
        can_meet_threshold = (100 + self._percent) * max_overlap >= self._percent * (
            col("size") + col("least")
        )
        return can_meet_threshold & (col("least") <= col("size"))


def _find_cross_component_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the values of `key` that occur in more than one component, with their `frequency`."""
    spans_components = (F.min("component") != F.max("component")).alias("several")
    key_stats = df.groupBy(key).agg(count("*").alias("frequency"), spans_components)
    return key_stats.where("several").drop("several")


def _extract_prefix_shingles(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each document's prefix shingles, with the inclusive suffix length as `rest`."""

    @with_memory_cleanup
    def hash_shingle_sets(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, text_batch in iter_text_batches(batch["text"]):
                hashes, offsets = similarity.hashed_sets(text_batch)
                shingle_sets = pa.ListArray.from_arrays(
                    offsets.astype(np.int32), hashes.view(np.int64)
                )
                keys = batch.select(["doc_id", "component"])[row_slice]
                yield keys.append_column("size", np.diff(offsets)).append_column(
                    "shingles", shingle_sets
                )

    postings = texts.mapInArrow(hash_shingle_sets, _SHINGLE_SETS_SCHEMA).withColumn(
        "shingle", explode("shingles")
    )
    postings = materialize_table(postings.drop("shingles"))
    shared_postings = salted_join(
        postings,
        _find_cross_component_keys(postings, "shingle"),
        ["shingle"],
        "inner",
        spread_by="doc_id",
    )
    rarest_first = sort_array(collect_list(struct("frequency", "shingle")))["shingle"]
    doc_shingles = shared_postings.groupBy("doc_id", "component", "size").agg(
        rarest_first.alias("shingles")
    )
    doc_shingles = doc_shingles.withColumn("shared", size("shingles").cast("long"))
    min_overlap = ceil(col("size") * similarity.percent / 100)
    prefix_length = greatest(col("shared") - min_overlap + 1, lit(0)).cast("int")
    prefix = F.slice("shingles", 1, prefix_length)
    prefixes = doc_shingles.select("*", posexplode(prefix).alias("at", "shingle"))
    return prefixes.selectExpr(
        "doc_id", "component", "size", "shingle", "shared - at AS rest"
    )
