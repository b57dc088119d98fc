"""Shared fixtures for the Spark session and test archives."""

import os
import time
from pathlib import Path

import pytest

from emberline.session import TASK_ROWS_SETTING, build_session, spark_setting
from tests.archives import write_empty_archive, write_edge_case_archive


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # PySpark converts collected timestamps to the Python process's time zone.
    os.environ["TZ"] = "UTC"
    time.tzset()
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # The inputs are tiny, so file creation dominates test time. Lower parallelism writes fewer files.
        "spark.default.parallelism": "3",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.codegen.cache.maxEntries": "1000",
    }
    # Allow one retry per task to mimic a cluster.
    session = build_session("emberline-tests", "local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("scratch")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_archive(test_data) -> str:
    return str(test_data / "sf0.001")


@pytest.fixture(scope="session")
def medium_archive(test_data) -> str:
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def odd_archive(tmp_path_factory) -> str:
    return write_edge_case_archive(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_archive(tmp_path_factory) -> str:
    return write_empty_archive(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tiny_tasks(spark):
    """Lower the per-task row limit so that small inputs exercise the large-scale code paths."""
    with spark_setting(spark, TASK_ROWS_SETTING, 20):
        yield


@pytest.fixture
def few_partitions(spark):
    with spark_setting(spark, "spark.sql.shuffle.partitions", 3):
        yield
