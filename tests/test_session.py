"""Test scratch directories on shared storage and concurrent Spark actions."""

from functools import partial
from threading import Barrier
from unittest.mock import Mock

import pytest

from emberline.session import run_concurrently, spark_setting
from emberline.sources.filesystem import OwnedFolder
from emberline.sources.scratch import scratch_path, scratch_scope, stage
from tests.support import SimulatedCrash


@pytest.fixture
def shared_folder(spark, tmp_path):
    with spark_setting(
        spark, "spark.sql.legacy.setCommandRejectsSparkCoreConfs", False
    ):
        with spark_setting(spark, "spark.checkpoint.dir", tmp_path):
            yield tmp_path


def test_stage_writes_to_configured_checkpoint_dir(spark, shared_folder):
    files = stage(spark.range(10)).inputFiles()
    assert files and all(path.startswith(shared_folder.as_uri()) for path in files)


def test_scratch_scope_cleans_up_only_its_own_staged_data(spark, shared_folder):
    staged_df = stage(spark.range(3))
    existing_paths = set(shared_folder.iterdir())
    with pytest.raises(SimulatedCrash), scratch_scope():
        run_concurrently(spark, partial(stage, staged_df))
        assert set(shared_folder.iterdir()) > existing_paths
        raise SimulatedCrash
    assert set(shared_folder.iterdir()) == existing_paths


def test_owned_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        OwnedFolder(spark, str(tmp_path))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    mock_spark = Mock()
    mock_spark.sparkContext.master = master
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(mock_spark, "rows")


def test_actions_run_concurrently_and_inherit_local_properties(spark):
    sc = spark.sparkContext
    barrier = Barrier(2, timeout=60)

    def action(prefix: str) -> str:
        barrier.wait()
        return prefix + sc.getLocalProperty("shift")

    sc.setLocalProperty("shift", "night")
    assert run_concurrently(
        spark, partial(action, "first "), partial(action, "second ")
    ) == ["first night", "second night"]


def test_exception_is_raised_after_other_actions_complete(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
