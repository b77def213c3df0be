"""Tests that an interrupted run resumes from its checkpoints only if the input is unchanged."""

import pytest

from tests.llm.corpus import documents
from tests.support import collect_sorted_rows
from tillmark.llm.stages import run_checkpointed_stages


def test_reruns_only_stages_with_missing_or_stale_checkpoints(spark, tmp_path):
    corpus = documents(spark, [(doc_id, "text") for doc_id in range(6)])
    calls = []

    def run(signature, **conditions):
        def make_stage(name):
            return lambda _, docs, __: calls.append(name) or docs.where(
                conditions[name]
            )

        calls.clear()
        stages = [(name, make_stage(name)) for name in conditions]
        return run_checkpointed_stages(corpus, stages, "", str(tmp_path), signature)

    even_filter = "doc_id % 2 = 0"
    min_id_filter = "doc_id > 1"
    with pytest.raises(Exception, match="stopped"):
        run(
            "first", even=even_filter, late="assert_true(doc_id < 4, 'stopped') IS NULL"
        )
    assert collect_sorted_rows(
        run("first", even=even_filter, late=min_id_filter)["late"], "doc_id"
    ) == [(2,), (4,)]
    assert calls == ["late"]

    run("first", even=even_filter, late=min_id_filter)
    assert calls == []
    run("changed", even=even_filter, late=min_id_filter)
    assert calls == ["even", "late"]
    assert run("first", late=min_id_filter)["late"].count() == 4
