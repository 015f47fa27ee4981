"""Tests for scratch storage and the keyed merge table that streaming jobs update."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from reeltally.sources.merge_table import MergeTable
from reeltally.sources.scratch import (
    CHECKPOINT_DIR,
    Workspace,
    resolve_checkpoint_root,
    materialize,
)
from reeltally.sources.versions import VersionStore
from tests.support import to_multiset, create_df

COUNTS_SCHEMA = "key string, n bigint"


@pytest.fixture
def table(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    return MergeTable(spark, str(tmp_path), COUNTS_SCHEMA, sum_by_key, compact_every=2)


def test_compaction_and_replayed_batches_preserve_totals(spark, table):
    table.seed(create_df(spark, COUNTS_SCHEMA, [("a", 100)]))
    for batch_id in (0, 1, 1, 2, 2):
        table.merge_batch(
            create_df(spark, COUNTS_SCHEMA, [("a", 1), ("b", 1), ("b", 1)]), batch_id
        )
    assert to_multiset(table.read()) == to_multiset([("a", 103), ("b", 6)])
    input_dirs = {
        "/".join(file.split("/")[-3:-1]) for file in table.read().inputFiles()
    }
    assert input_dirs == {"snapshots/batch_id=1", "changes/batch_id=2"}


def test_read_ignores_uncommitted_batch(spark, table, tmp_path):
    table.merge_batch(create_df(spark, COUNTS_SCHEMA, [("a", 1)]), 0)
    (tmp_path / "changes" / "batch_id=0" / "_SUCCESS").unlink()
    assert table.read().isEmpty()


def test_finds_recent_versions_when_older_versions_are_missing(spark, tmp_path):
    version_store = VersionStore(spark, str(tmp_path), COUNTS_SCHEMA)
    for version in range(90_000, 90_020):
        assert version_store.run_from(90_000) == list(range(90_000, version))
        (tmp_path / f"version={version}").mkdir()
        (tmp_path / f"version={version}" / "_SUCCESS").touch()


def test_workspace_deletes_all_but_retained_tables(spark):
    def exists_on_disk(files):
        return Path(urlparse(files[0]).path).exists()

    with Workspace() as workspace:
        first_df = workspace.store(spark.range(3))
        second_df = workspace.supersede(first_df, first_df.where("id > 0"))
        retained_df = workspace.keep(workspace.store(second_df))
        assert not exists_on_disk(first_df.inputFiles()) and exists_on_disk(
            second_df.inputFiles()
        )
    assert not exists_on_disk(second_df.inputFiles()) and retained_df.count() == 2


def create_mock_session(master: str, settings: dict[str, str]) -> Mock:
    """Mock a SparkSession, since a running one's master and checkpoint directory can't be changed."""
    return Mock(
        conf=settings, sparkContext=Mock(master=master, getCheckpointDir=lambda: None)
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert to_multiset(materialized_df) == to_multiset(zip(range(3)))
    root = urlparse(resolve_checkpoint_root(spark)).path
    assert all(
        urlparse(file).path.startswith(root) for file in materialized_df.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local[2]"])
def test_uses_configured_checkpoint_dir(master):
    session = create_mock_session(master, {CHECKPOINT_DIR: "hdfs://cluster/shared"})
    assert resolve_checkpoint_root(session) == "hdfs://cluster/shared"
    session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs://cluster/shared"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_never_falls_back_to_local_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        resolve_checkpoint_root(create_mock_session(master, {}))
