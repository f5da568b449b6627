"""Shared pytest fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from tickloom.operators.slices import SLICE_ROWS_SETTING
from tickloom.session import build_session
from tickloom.sources.scratch import CHECKPOINT_SETTING, scratch_scope

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def shared_session(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        # Test inputs are too small to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # The test data spans this zone's DST transition on 10 March 2024, which must not affect any result.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tickloom-tests", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(CHECKPOINT_SETTING, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def spark(shared_session: SparkSession) -> Iterator[SparkSession]:
    """Yield the shared Spark session and clean up the test's scratch tables on teardown."""
    with scratch_scope(shared_session):
        yield shared_session


@pytest.fixture
def tiny_slices(spark: SparkSession) -> Iterator[None]:
    """Lower the slice size so that groups of a few dozen rows exercise the code path for oversized groups."""
    spark.conf.set(SLICE_ROWS_SETTING, "8")
    yield
    spark.conf.unset(SLICE_ROWS_SETTING)


@pytest.fixture(params=["whole", "sliced"])
def either_way(request: pytest.FixtureRequest) -> None:
    """Run a test once with regular windows and once with sliced windows."""
    if request.param == "sliced":
        request.getfixturevalue("tiny_slices")


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the data sets sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])
