"""Fault-tolerance tests: results are unchanged by repeated loss of shuffle and cached data."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from tests.llm.corpus import documents, generate_text
from tests.support import collect_sorted_rows
from tillmark.llm.exact_dedup import find_exact_duplicates
from tillmark.llm.mixing import plan_mix, cyclic_weights
from tillmark.llm.near_dedup import near_duplicates
from tillmark.llm.packing import PackingConfig, pack_documents
from tillmark.llm.queries.inputs import get_tokenizer_path

SMALL_SHARDS = PackingConfig(end_id=1, length=64, shard_bytes=4000)
OPERATORS = {
    "exact_dedup": find_exact_duplicates,
    "near_dedup": near_duplicates,
    "mixing": lambda corpus: plan_mix(corpus, cyclic_weights((5, 2, 1))),
    "packing": lambda corpus: pack_documents(
        corpus, get_tokenizer_path(), SMALL_SHARDS
    ),
}


@contextmanager
def simulate_executor_data_loss(spark: SparkSession) -> Iterator[list[int]]:
    """Drop all shuffle output and cached blocks during every other job; yield the affected job IDs."""
    sc = spark.sparkContext
    stop_event = threading.Event()
    affected_jobs = []
    spark_env = sc._jsc.sc().env()

    def drop_executor_data() -> None:
        while not stop_event.wait(0.01):
            job_id = max(sc.statusTracker().getActiveJobsIds(), default=None)
            if job_id is not None and (
                not affected_jobs or job_id > affected_jobs[-1] + 1
            ):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                for rdd_id in sc._jsc.getPersistentRDDs():
                    spark_env.blockManager().master().removeRdd(rdd_id, False)
                affected_jobs.append(job_id)

    thread = threading.Thread(target=drop_executor_data)
    thread.start()
    try:
        yield affected_jobs
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize("name", OPERATORS)
def test_result_is_unchanged_after_shuffle_and_cache_loss(spark, name):
    rows = [
        (n, generate_text(n % 40, 100) + " ka" * (n % 3 == 0), f"source {n % 7}")
        for n in range(160)
    ]
    corpus = documents(spark, rows, 4)
    expected = collect_sorted_rows(OPERATORS[name](corpus))
    with simulate_executor_data_loss(spark) as affected_jobs:
        actual = collect_sorted_rows(OPERATORS[name](corpus))
    assert affected_jobs
    assert actual == expected
