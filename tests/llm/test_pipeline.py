"""Integration tests for the corpus pipeline, covering stage outputs and edge-case rows."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support import collect_sorted_rows, tuples_to_df
from tillmark.workspace import materialize_table

LABELS_SCHEMA = "doc_id long, quality int, toxic int"
CLEAN_DOCS = [
    (seed, generate_text(seed, 200), "a" if seed < 20 else None) for seed in range(56)
]
# Synthetic, deliberately corrupted text.
LOW_QUALITY_DOCS = [
    (seed, generate_text(seed, 80).upper().replace(" ", "!! "), "a")
    for seed in range(100, 120)
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    duplicates = [
        (200, CLEAN_DOCS[0][1].replace(" ", "\n "), "a"),
        (201, f"{CLEAN_DOCS[1][1]} Ka lo.", "a"),
    ]
    edge_cases = [
        (300, None, "a"),
        (301, "", None),
        (None, generate_text(302, 200), "a"),
        CLEAN_DOCS[2],
    ]
    corpus = documents(
        spark, [*CLEAN_DOCS, *LOW_QUALITY_DOCS, *duplicates, *edge_cases]
    )
    path = tmp_path_factory.mktemp("corpus")
    corpus = with_conflicting_columns(corpus, "kept", "copies", "size", "score")
    corpus.write.parquet(f"{path}/documents.parquet")
    labels = [
        *((row[0], 1, 0) for row in CLEAN_DOCS[::2]),
        *((row[0], 0, None) for row in LOW_QUALITY_DOCS[::2]),
    ]
    tuples_to_df(spark, [*labels, (1, None, None)], LABELS_SCHEMA).write.parquet(
        f"{path}/labels.parquet"
    )
    return str(path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, ids_by_stage = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize_table(stage(spark, docs, folder))
        ids_by_stage[name] = [
            doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")
        ]

    clean_ids = list(range(56))
    assert ids_by_stage["quality"] == [*sorted([*clean_ids, 2]), 200, 201, None]
    assert ids_by_stage["exact_dedup"] == [*clean_ids, 201]
    assert ids_by_stage["near_dedup"] == clean_ids
    assert Counter(doc_id < 20 for doc_id in ids_by_stage["mixing"]) == {
        True: 40,
        False: 16,
    }
    assert [
        doc_id for (doc_id,) in collect_sorted_rows(docs.where("start = 0"), "doc_id")
    ] == ids_by_stage["mixing"]


def test_cli_reuses_stage_checkpoints_on_rerun(spark, folder, tmp_path):
    checkpoint_dir = tmp_path / "stages"
    for output in ("first", "second"):
        corpus_pipeline.main(
            [folder, f"{tmp_path}/{output}", "--stages", str(checkpoint_dir)]
        )
    assert len(list(checkpoint_dir.rglob("_SUCCESS"))) == len(corpus_pipeline.STAGES)
    first, second = (
        collect_sorted_rows(spark.read.parquet(f"{tmp_path}/{x}"))
        for x in ("first", "second")
    )
    assert first and first == second


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    tuples_to_df(spark, [], LABELS_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_jvm_gc_runs_before_stage_accesses_input(spark, folder, name):
    class RaisesOnAccess:
        def __getattr__(self, attribute):
            raise LookupError(attribute)

    java = spark.sparkContext._jvm.java
    # The string is copied into the JVM, where nothing holds a strong reference to it.
    weak_ref = java.lang.ref.WeakReference("left over")
    with pytest.raises(LookupError):
        dict(corpus_pipeline.STAGES)[name](spark, RaisesOnAccess(), folder)
    assert weak_ref.get() is None
