"""Tests that sequence packing preserves every token and chooses minimum-cost splits."""

import os
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations, pairwise
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id
from tokenizers import AddedToken, Tokenizer

from tests.llm.corpus import (
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tillmark.llm import tokenizing
from tillmark.llm.packing import (
    PackingConfig,
    assemble_sequences,
    find_optimal_splits,
    pack_documents,
)
from tillmark.llm.queries import packed_pieces
from tillmark.llm.queries.inputs import get_tokenizer_path

EDGE_CASE_STRINGS = [*" \n  \x1céΣ7.~½\u0301", "'s", "'S", "<|endoftext|>"]
EDGE_CASE_STRINGS += [*"aIJ,\u0307\u030c", "Word", "<|Endoftext|>"]


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def sequence_lengths(pieces):
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def coders(request):
    path = Path(os.environ["TOKENIZER_DIR"], request.param)
    return Tokenizer.from_file(str(path)), tokenizing.load_encoder(
        path.read_text("utf-8")
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_STRINGS)).map("".join) | st.text(),
        min_size=1,
    )
)
def test_encoder_matches_tokenizer_under_cache_eviction(coders, texts):
    tokenizer, encoder = coders
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tokenizing, "_REMEMBERED_WORDS", 20)
        tokens = encoder([text.encode() for text in texts])
    expected = [encode_token_ids(tokenizer, text) for text in texts]
    assert tokens.ids.tolist() == [token for ids in expected for token in ids]
    assert tokens.counts.tolist() == [len(ids) for ids in expected]


@pytest.mark.parametrize("added", [None, "Word", "etc."])
def test_encoder_matches_case_and_punctuation_sensitive_tokenizer(added):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    if added:
        tokenizer.add_tokens([AddedToken(added, normalized=False)])
    else:
        tokenizer.normalizer = None
    text = "Word for word, Etc. etc."
    tokens = tokenizing.load_encoder(tokenizer.to_str())([text.encode()])
    assert tokens.ids.tolist() == encode_token_ids(tokenizer, text)


@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 12)), min_size=1, max_size=9)
)
def test_optimal_splits_match_brute_force_cost(steps):
    positions = [0, *accumulate(gap for gap, _ in steps)]
    penalties = dict(zip(positions, [0, *(penalty for _, penalty in steps)]))

    def compute_cost(splits):
        return sum(
            10 - (b - a) + penalties[b] if b - a <= 10 else np.inf
            for a, b in pairwise(splits)
        )

    interior_subsets = (
        subset
        for size in range(len(steps))
        for subset in combinations(positions[1:-1], size)
    )
    splits = find_optimal_splits(positions, list(penalties.values()), 10)
    assert (splits[0], splits[-1]) == (0, positions[-1])
    assert compute_cost(splits) == min(
        compute_cost([0, *subset, positions[-1]]) for subset in interior_subsets
    )


def test_packs_sample_corpus_losslessly_with_little_padding(spark, sample_folder):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    texts = read_sample_rows(sample_folder, "documents", "doc_id", "text")
    token_ids = {
        doc_id: np.array([*encode_token_ids(tokenizer, text), 1], "<u4")
        for doc_id, text in texts
    }
    pieces = packed_pieces(spark, sample_folder).collect()
    packed_counts = defaultdict(int)
    for piece in sorted(pieces):
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(tokens) for doc_id, tokens in token_ids.items()
    }
    lengths = sequence_lengths(pieces)
    assert max(lengths) <= 2048 and sum(lengths) > 0.985 * 2048 * len(lengths)


def test_preserves_edge_case_row_order_regardless_of_partitioning(spark):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    rows = [
        (-5, None),
        (-4, ""),
        (-3, "unbroken " * 3000),
        (2**62, generate_text(0, 5000)),
    ]
    rows += [(i**3, generate_text(i, 7 * i)) for i in range(40)]
    config = PackingConfig(end_id=1, length=64, shard_bytes=2000)
    input_dfs = (
        documents(spark, [*rows, (None, "no id")], num_partitions)
        for num_partitions in (1, 4)
    )
    first_df, second_df = (
        pack_documents(
            with_conflicting_columns(docs_df, "task", "size"),
            get_tokenizer_path(),
            config,
        )
        for docs_df in input_dfs
    )
    assert collect_sorted_rows(first_df) == collect_sorted_rows(second_df)
    assert max(sequence_lengths(first_df.collect())) <= 64
    token_stream = []
    for _, num_tokens, padded in collect_sorted_rows(
        assemble_sequences(first_df, 64, padding_id=9)
    ):
        ids = np.frombuffer(padded, "<u4").tolist()
        assert ids[num_tokens:] == [9] * (64 - num_tokens)
        token_stream += ids[:num_tokens]
    assert token_stream == [
        x for _, text in sorted(rows) for x in [*encode_token_ids(tokenizer, text), 1]
    ]


def test_splits_at_sentence_boundaries_and_interleaves_copies(spark):
    rows = [(1, "a b c. d e f. g h i."), (2, "a b"), (2, "a b"), (3, "c")]
    pieces_df = pack_documents(
        documents(spark, rows), get_tokenizer_path(), PackingConfig(end_id=1, length=9)
    )
    actual = collect_sorted_rows(
        pieces_df, "sequence_id", "offset", "doc_id", "copy", "start"
    )
    assert [row[2:4] for row in actual] == [(1, 0), (1, 0), (2, 0), (3, 0), (2, 1)]
    assert actual[1][4] in (4, 8)


def test_distributes_skewed_ids_across_tasks_without_losing_copies(spark):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    rows = [(i, generate_text(i, 20)) for i in range(60)]
    rows += [(7, generate_text(7, 20))] * 200 + [
        (40, generate_text(i % 3, 15)) for i in range(150)
    ]
    config = PackingConfig(end_id=1, length=64, shard_bytes=1000)
    first_df, second_df = (
        pack_documents(
            documents(spark, rows, num_partitions), get_tokenizer_path(), config
        )
        for num_partitions in (1, 4)
    )
    assert collect_sorted_rows(first_df) == collect_sorted_rows(second_df)

    pieces = sorted(second_df.withColumn("task", spark_partition_id()).collect())
    assert max(sequence_lengths(pieces)) <= 64
    docs_per_task = Counter(piece.task for piece in pieces if piece.start == 0)
    assert max(docs_per_task.values()) < len(rows) / 10

    tokens_by_copy = defaultdict(list)
    for piece in pieces:
        tokens_by_copy[piece.doc_id, piece.copy] += np.frombuffer(
            piece.ids, "<u4"
        ).tolist()
    copy_counts = Counter(doc_id for doc_id, _ in rows)
    assert set(tokens_by_copy) == {
        (doc_id, copy) for doc_id in copy_counts for copy in range(copy_counts[doc_id])
    }
    expected = [
        (doc_id, [*encode_token_ids(tokenizer, text), 1]) for doc_id, text in rows
    ]
    assert sorted(
        (doc_id, ids) for (doc_id, _), ids in tokens_by_copy.items()
    ) == sorted(expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_documents(
            documents(spark, []), get_tokenizer_path(), PackingConfig(end_id=1)
        ).count()
        == 0
    )
