"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

import random
import string
from itertools import combinations, pairwise
from os.path import commonprefix

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_sorted_rows
from tillmark.llm.near_dedup import Forest, Similarity, near_duplicates
from tillmark.llm.near_dedup.forest import (
    find_candidate_pairs,
    assign_leaf_ids,
    build_forest_entries,
    compute_sketches,
)
from tillmark.llm.queries import near_duplicate_groups

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_near_duplicates(rows, shingle_size):
    def get_shingles(text):
        words = [word.translate(LOWER) for word in split_words(text)]
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        return {" ".join(words[start : start + shingle_size]) for start in starts}

    shingles = {doc_id: get_shingles(text) for doc_id, text in rows}
    component_ids = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        min_size, max_size = sorted([len(shingles[a]), len(shingles[b])])
        if (
            min_size
            and 5 * min_size >= 4 * max_size
            and component_ids[a] != component_ids[b]
        ):
            overlap = len(shingles[a] & shingles[b])
            if 100 * overlap >= 80 * (min_size + max_size - overlap):
                root_id, merged_id = sorted([component_ids[a], component_ids[b]])
                component_ids = {
                    doc_id: root_id if old_id == merged_id else old_id
                    for doc_id, old_id in component_ids.items()
                }
    return sorted(
        (i, len(shingles[i]), component_ids[i], i == component_ids[i]) for i, _ in rows
    )


def apply_random_edits(text, seed, num_edits):
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def generate_unique_words(tag, count):
    return " ".join(f"own{tag}x{i}" for i in range(count))


@given(st.lists(st.text("aB é\n", max_size=30).map(str.encode), min_size=1, max_size=6))
def test_hashed_set_sizes_match_shingle_counts(texts):
    similarity = Similarity(words=3)
    _, offsets = similarity.hashed_sets(texts)
    assert np.diff(offsets).tolist() == [
        len(similarity.shingles(text)) for text in texts
    ]


@given(
    st.lists(st.text("ab", min_size=5, max_size=5), min_size=2, max_size=30),
    st.integers(1, 5),
)
def test_leaf_is_shortest_prefix_within_leaf_size(keys, leaf_size):
    keys.sort()

    def find_leaf(index):
        prefixes = (keys[index][:depth] for depth in range(1, 6))
        eligible_prefixes = (
            p for p in prefixes if sum(key.startswith(p) for key in keys) <= leaf_size
        )
        return next(eligible_prefixes, index)

    common_depths = np.array([len(commonprefix(pair)) - 1 for pair in pairwise(keys)])
    expected_same_leaf = [
        find_leaf(a) == find_leaf(b) for a, b in pairwise(range(len(keys)))
    ]
    assert (
        np.diff(assign_leaf_ids(common_depths, leaf_size)) == 0
    ).tolist() == expected_same_leaf


def test_sample_corpus_matches_brute_force(spark, sample_folder):
    rows = read_sample_rows(sample_folder, "documents", "doc_id", "text")
    assert collect_sorted_rows(
        near_duplicate_groups(spark, sample_folder)
    ) == brute_force_near_duplicates(rows, 4)


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    long_text = generate_text(1, 60_000)
    base = generate_unique_words("base", 84)
    rows = [
        *[
            (1, None),
            (2, ""),
            (3, " \n"),
            (4, "one Two"),
            (5, "ONE\ttwo"),
            (6, "É"),
            (7, "é"),
        ],
        *[
            (8, long_text),
            (-9, apply_random_edits(long_text, 1, 500)),
            (10, "again"),
            (10, "again"),
        ],
        *[
            (11, base),
            (12, f"{base} {generate_unique_words('a', 20)}"),
            (13, f"{base} {generate_unique_words('b', 21)}"),
        ],
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, (None, base)]), "root", "left", "component_id"
    )
    actual = collect_sorted_rows(near_duplicates(docs_df))
    assert actual == brute_force_near_duplicates(rows, 5)
    assert [(row[0], row[2]) for row in actual if not row[3]] == [
        (5, 4),
        (8, -9),
        (12, 11),
    ]


def test_finds_all_duplicates_in_dense_clusters(spark, as_if_huge):
    base = generate_text(2, 200)
    passage = generate_unique_words("passage", 104)
    rng = random.Random(3)
    variants = [
        base,
        *(apply_random_edits(base, seed, 1 + seed % 6) for seed in range(150)),
    ]
    below_threshold = [
        f"{passage} {generate_unique_words(tag, 14 + tag % 5)}" for tag in range(200)
    ]
    above_threshold = [
        f"{passage} {generate_unique_words(tag, size)}"
        for tag, size in (("x", 11), ("y", 12))
    ]
    texts = [*variants, *below_threshold, *above_threshold, *[variants[5]] * 100]
    rows = list(zip(rng.sample(range(10_000), len(texts)), texts))
    result_df = near_duplicates(documents(spark, rows), forest=Forest(leaf_size=2))
    assert collect_sorted_rows(result_df) == brute_force_near_duplicates(rows, 5)


def test_candidate_pairs_scale_linearly_with_cluster_size(spark):
    base = generate_text(4, 300)
    similarity = Similarity()
    forest = Forest(leaf_size=4)
    rows = [(seed, apply_random_edits(base, seed, 1)) for seed in range(2000)]
    texts_df = documents(spark, rows).selectExpr("doc_id", "binary(text) AS text")
    pairs_df = find_candidate_pairs(
        build_forest_entries(compute_sketches(texts_df, similarity, forest), forest),
        similarity,
        forest,
    )
    assert len(rows) <= pairs_df.count() < 40 * len(rows)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(documents(spark, [])).count() == 0
