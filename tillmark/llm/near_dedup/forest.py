"""MinHash signatures and candidate pair generation with an LSH forest.

Each tree is a sort order over the signatures. Its sort key is a root (a hash of a few MinHash
values specific to that tree) followed by a path (a two-bit label per value, rotated per tree).
Documents with the same root form a bucket. Buckets are split by path prefix until at most
`leaf_size` documents share a prefix, so sparse buckets stay shallow and dense ones go deep. A
document's candidates are its longest-common-prefix neighbours: the documents in its leaf and the
two adjacent to it in sort order.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, concat, posexplode, substring, when

from tillmark.llm.near_dedup.shingles import Similarity
from tillmark.llm.words import (
    GOLDEN_RATIO_64,
    concat_ranges,
    splitmix64_mix,
    iter_text_batches,
)
from tillmark.llm.workers import with_memory_cleanup
from tillmark.operators.joins import lookup_join
from tillmark.workspace import materialize

_SKETCHES_SCHEMA = (
    "doc_id long, n_shingles long, digest binary, roots array<long>, labels binary"
)
_CANDIDATES_SCHEMA = "left long, right long, agreement long, crowded boolean"

# Lookup table indexed by the XOR of two path bytes, marking which of their four labels match.
_LABEL_MATCH_MASK = (np.arange(256)[:, None] >> np.array([6, 4, 2, 0])) & 3 == 0
_LABEL_MATCH_COUNTS = _LABEL_MATCH_MASK.sum(axis=1).astype(np.uint8)
_LEADING_LABEL_MATCH_COUNTS = _LABEL_MATCH_MASK.cumprod(axis=1).sum(axis=1)

# Prune pairs whose label agreement is more than this many standard deviations below the expected
# value at the similarity threshold.
_PRUNING_STDDEVS = 5


@dataclass(frozen=True)
class Forest:
    """LSH forest configuration: `trees` trees, with `root_depth` MinHash values per root.

    A pair of similarity s shares no root with probability (1 - s ** root_depth) ** trees: with the
    defaults, 1 in 20,000 at 0.8 and 1 in two million at 0.85. `leaf_size` only affects performance.
    """

    trees: int = 25
    root_depth: int = 5
    leaf_size: int = 16
    seed: int = 0

    @property
    def hashes(self) -> int:
        """The signature length, rounded up so that paths are whole 64-bit words."""
        return 32 * math.ceil(self.trees * self.root_depth / 32)


def compute_sketches(
    texts: DataFrame, similarity: Similarity, forest: Forest
) -> DataFrame:
    """Compute each text's shingle count, shingle set digest, root hashes and two-bit labels."""
    multipliers = np.random.default_rng(forest.seed).integers(
        0, 2**32, forest.hashes, np.uint32
    )
    multipliers |= 1

    @with_memory_cleanup
    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, text_batch in iter_text_batches(batch["text"]):
                hashes, offsets = similarity.hashed_sets(text_batch)
                shingle_sets = [
                    hashes[start:end] for start, end in pairwise(offsets.tolist())
                ]
                signatures = _compute_minhash_signatures(hashes, offsets, multipliers)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice],
                        "n_shingles": np.diff(offsets),
                        "digest": [
                            hashlib.sha256(shingles).digest()[:16]
                            for shingles in shingle_sets
                        ],
                        "roots": list(_compute_root_hashes(signatures, forest)),
                        "labels": [row.tobytes() for row in _pack_labels(signatures)],
                    }
                )

    return texts.mapInArrow(sketch_batches, _SKETCHES_SCHEMA)


def build_forest_entries(sketches: DataFrame, forest: Forest) -> DataFrame:
    """Build one entry per sketch and tree, flagged `crowded` if its bucket exceeds `leaf_size`."""
    rotation = col("tree") % (forest.hashes // 4)
    path = substring(concat("labels", "labels"), rotation + 1, forest.hashes // 4)
    entries = sketches.select("*", posexplode("roots").alias("tree", "root"))
    entries = entries.select("root", path.alias("path"), "doc_id", "n_shingles")
    oversized_buckets = (
        entries.groupBy("root").count().where(col("count") > forest.leaf_size)
    )
    entries_with_counts = lookup_join(entries, materialize(oversized_buckets), ["root"])
    return entries_with_counts.withColumn("crowded", col("count").isNotNull()).drop(
        "count"
    )


def find_candidate_pairs(
    entries: DataFrame, similarity: Similarity, forest: Forest
) -> DataFrame:
    """Return candidate pairs (`left` < `right`) with their label `agreement`.

    `crowded` is true if the pair was found only in oversized buckets.
    """
    # Only oversized buckets can be split across partitions. This avoids skew when a single bucket
    # holds much of the corpus.
    split_keys = [when(col("crowded"), col(name)) for name in ("path", "doc_id")]
    partitioned = entries.repartitionByRange("root", *split_keys)

    @with_memory_cleanup
    def generate_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        overlap = []
        for batch in batches:
            rows = pa.concat_batches([*overlap, batch])
            overlap = [rows[-forest.leaf_size :]]
            same_root = np.diff(rows["root"].to_numpy()) == 0
            if same_root.any():
                has_neighbour = np.append(same_root, False) | np.append(
                    False, same_root
                )
                yield _find_neighbour_pairs(
                    rows.filter(has_neighbour), similarity, forest
                )

    pairs = partitioned.sortWithinPartitions("root", "path", "doc_id").mapInArrow(
        generate_pairs, _CANDIDATES_SCHEMA
    )
    return pairs.groupBy("left", "right").agg(
        F.max("agreement").alias("agreement"), bool_and("crowded").alias("crowded")
    )


def assign_leaf_ids(prefix_lengths: np.ndarray, leaf_size: int) -> np.ndarray:
    """Assign a leaf id to each sorted key, given the common prefix lengths of adjacent keys.

    A length of -1 marks a bucket boundary. A leaf is a maximal run of keys with a common prefix
    shared by at most `leaf_size` keys.
    """
    padded = np.pad(prefix_lengths, leaf_size, constant_values=-1)
    overflow_depths = sliding_window_view(padded, leaf_size).min(axis=1)
    leaf_depths = sliding_window_view(overflow_depths, leaf_size + 1).max(axis=1) + 1
    return np.cumsum(np.append(False, prefix_lengths < leaf_depths[:-1]))


def _compute_minhash_signatures(
    hashes: np.ndarray, offsets: np.ndarray, multipliers: np.ndarray
) -> np.ndarray:
    """Return the minimum hash of each set under each permutation, or zeros for an empty set."""
    non_empty = np.flatnonzero(np.diff(offsets))
    values = (hashes >> np.uint64(32)).astype(np.uint32) | 1
    permuted = np.empty_like(values)
    signatures = np.zeros((len(offsets) - 1, len(multipliers)), np.uint64)
    for column, multiplier in enumerate(multipliers):
        np.multiply(values, multiplier, out=permuted)
        signatures[non_empty, column] = np.minimum.reduceat(
            permuted, offsets[non_empty]
        )
    return signatures


def _compute_root_hashes(signatures: np.ndarray, forest: Forest) -> np.ndarray:
    roots = np.arange(forest.trees, dtype=np.uint64)
    for level in range(forest.root_depth):
        values = signatures[:, level * forest.trees : (level + 1) * forest.trees]
        roots = splitmix64_mix(roots * GOLDEN_RATIO_64 + values)
    return roots.astype(np.int64)


def _pack_labels(signatures: np.ndarray) -> np.ndarray:
    labels = (splitmix64_mix(signatures) & np.uint64(3)).astype(np.uint8)
    return (
        labels[:, 0::4] << 6
        | labels[:, 1::4] << 4
        | labels[:, 2::4] << 2
        | labels[:, 3::4]
    )


def _common_prefix_lengths(roots: np.ndarray, paths: np.ndarray) -> np.ndarray:
    differences = np.pad(paths[1:] ^ paths[:-1], ((0, 0), (0, 1)), constant_values=255)
    mismatch_idx = (differences != 0).argmax(axis=1)
    prefix_lengths = (
        4 * mismatch_idx
        + _LEADING_LABEL_MATCH_COUNTS[
            differences[np.arange(len(mismatch_idx)), mismatch_idx]
        ]
    )
    return np.where(roots[1:] == roots[:-1], prefix_lengths, -1)


def _find_neighbour_pairs(
    entries: pa.RecordBatch, similarity: Similarity, forest: Forest
) -> pa.RecordBatch:
    """Return neighbour pairs in sorted `entries` that pass the size and label agreement filters."""
    paths = np.frombuffer(b"".join(entries["path"].to_pylist()), np.uint8).reshape(
        len(entries), -1
    )
    prefix_lengths = _common_prefix_lengths(entries["root"].to_numpy(), paths)
    leaf_ids = assign_leaf_ids(prefix_lengths, forest.leaf_size)
    positions = np.arange(len(entries))
    remaining_in_leaf = np.searchsorted(leaf_ids, leaf_ids, "right") - positions - 1
    neighbour_counts = np.maximum(
        remaining_in_leaf, np.append(prefix_lengths >= 0, False)
    )
    pairs = np.stack(
        [
            np.repeat(positions, neighbour_counts),
            concat_ranges(positions + 1, neighbour_counts),
        ]
    )

    # Two-bit labels of different MinHash values collide with probability 1/4.
    match_prob = 0.25 + 0.75 * similarity.percent / 100
    stddev = math.sqrt(forest.hashes * match_prob * (1 - match_prob))
    agreement = _LABEL_MATCH_COUNTS[paths[pairs[0]] ^ paths[pairs[1]]].sum(
        axis=1, dtype=np.int64
    )
    sizes = entries["n_shingles"].to_numpy()[pairs]
    is_candidate = agreement >= forest.hashes * match_prob - _PRUNING_STDDEVS * stddev
    is_candidate &= 100 * sizes.min(axis=0) >= similarity.percent * sizes.max(axis=0)
    doc_ids = entries["doc_id"].to_numpy()[pairs[:, is_candidate]]
    return pa.record_batch(
        {
            "left": doc_ids.min(axis=0),
            "right": doc_ids.max(axis=0),
            "agreement": agreement[is_candidate],
            "crowded": entries["crowded"].take(pairs[0, is_candidate]),
        }
    )
