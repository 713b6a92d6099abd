"""Tests for shared storage, caching, size-checked broadcasts and concurrent actions."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from footfall.runtime import filesystem, workspace
from footfall.runtime.parallel import (
    broadcast_if_small,
    run_concurrently,
    ensure_min_partitions,
)
from tests.support import physical_plan


def test_checkpoints_and_scratch_paths_use_configured_directory(
    spark, tmp_path_factory, configure
):
    shared_dir = tmp_path_factory.mktemp("shared")
    configure("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    configure(workspace.CHECKPOINT_SETTING, shared_dir)
    assert workspace.materialize(spark.range(5)).count() == 5
    assert list(shared_dir.glob("*/rdd-*/part-*"))
    assert workspace.materialize_to_parquet(spark.range(5)).count() == 5
    assert list(shared_dir.glob("*/rows-*/part-*"))
    first_path, second_path = (
        workspace.new_scratch_path(spark, "work") for _ in range(2)
    )
    assert first_path != second_path and first_path.startswith(f"file:{shared_dir}/")
    assert len(list(shared_dir.iterdir())) == 1


class UnconfiguredContext:
    """SparkContext stub with no checkpoint directory configured."""

    def __init__(self, master: str) -> None:
        self.master, self.folder = master, None

    def getCheckpointDir(self) -> str | None:
        return self.folder

    def setCheckpointDir(self, checkpoint_dir: str) -> None:
        self.folder = checkpoint_dir


def test_local_session_without_checkpoint_dir_reuses_one_temp_dir():
    session = SimpleNamespace(sparkContext=UnconfiguredContext("local[8]"), conf={})
    shared_dir = workspace.get_shared_dir(session)
    assert Path(shared_dir.removeprefix("file://")).is_dir()
    assert workspace.get_shared_dir(session) == shared_dir


def test_cluster_session_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(
            SimpleNamespace(sparkContext=UnconfiguredContext("yarn"), conf={})
        )


def test_cached_unpersists_on_exit_unless_already_cached(spark):
    df = spark.range(3)
    with workspace.cached(df):
        with workspace.cached(df):
            pass
        assert df.storageLevel.useMemory
    assert not df.storageLevel.useMemory


@pytest.mark.parametrize(
    ("max_bytes", "join"), [(10**6, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_below_size_threshold(spark, max_bytes, join):
    joined_df = spark.range(1_000).join(
        broadcast_if_small(spark.range(50), max_bytes), "id"
    )
    assert join in physical_plan(joined_df)
    assert joined_df.count() == 50


def test_repartitions_only_below_default_parallelism(spark):
    parallelism = spark.sparkContext.defaultParallelism
    assert (
        ensure_min_partitions(spark.range(0, 9, 1, 1)).rdd.getNumPartitions()
        == parallelism
    )
    assert "Exchange" not in physical_plan(
        ensure_min_partitions(spark.range(0, 9, 1, parallelism))
    )


def test_concurrent_actions_preserve_order_and_propagate_job_group_and_errors(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "reports")
    try:
        actions = [
            lambda: sc.getLocalProperty("spark.jobGroup.id"),
            spark.range(4).count,
        ]
        assert run_concurrently(spark, actions) == ["reports", 4]
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1 / 0])


def test_published_file_is_never_overwritten(spark, tmp_path):
    path = str(tmp_path / "new" / "note.json")
    filesystem.publish_text(spark, path, "café")
    with pytest.raises(FileExistsError):
        filesystem.publish_text(spark, path, "other")
    assert filesystem.read_text(spark, path) == "café"
    assert filesystem.list_names(spark, str(tmp_path / "new")) == ["note.json"]
