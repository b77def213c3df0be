"""Test checkpoint and scratch locations, scoped session settings and concurrent actions."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tillmark.session import run_concurrently, session_defaults, session_settings
from tillmark.workspace import (
    CHECKPOINT_DIR_KEY,
    cached,
    materialize,
    new_folder,
    get_checkpoint_folder,
)


def mock_cluster_session(conf):
    """Return a mock SparkSession with a YARN master and the given configuration."""
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=lambda folder: None,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_folders_use_configured_checkpoint_dir():
    session = mock_cluster_session({CHECKPOINT_DIR_KEY: "hdfs:///scratch/"})
    first = new_folder(session, "models")
    second = new_folder(session, "models")
    assert first.startswith("hdfs:///scratch/models-") and first != second


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_folder(mock_cluster_session({}))


def test_materialize_writes_to_checkpoint_dir(spark):
    get_checkpoint_folder(spark)
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    existing_paths = set(checkpoint_dir.iterdir())
    df = materialize(spark.range(5))
    assert set(checkpoint_dir.iterdir()) - existing_paths and df.count() == 5


def test_context_managers_unpersist_and_restore_settings_on_error(spark):
    df = spark.range(5)
    original_timezone = spark.conf.get("spark.sql.session.timeZone")
    with pytest.raises(ZeroDivisionError):
        with cached(df), session_settings(spark, {"spark.sql.session.timeZone": "UTC"}):
            assert df.is_cached
            raise ZeroDivisionError
    assert (
        not df.is_cached
        and spark.conf.get("spark.sql.session.timeZone") == original_timezone
    )


def test_session_defaults_do_not_override_explicit_settings(spark):
    explicit_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.openCostInBytes"
    original_values = spark.conf.get(explicit_key), spark.conf.get(unset_key)
    with session_defaults(spark, {explicit_key: "77", unset_key: "77"}):
        assert (spark.conf.get(explicit_key), spark.conf.get(unset_key)) == (
            original_values[0],
            "77",
        )
    assert (spark.conf.get(explicit_key), spark.conf.get(unset_key)) == original_values


def test_run_concurrently_preserves_order_and_propagates_exceptions(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(2).count) == [3, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
