"""Shared fixtures for the Spark session and test data folders."""

import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from rollmark.plans.models.layers import Layers
from rollmark.session import start_session
from rollmark.sources.scratch import SHARED_FOLDER_SETTING
from rollmark.sources.warehouse import Warehouse
from tests import samples


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "4g",
        # The inputs are tiny, so the optimizing JIT compiler would cost more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = start_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(SHARED_FOLDER_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Return a context manager that temporarily overrides Spark SQL settings."""

    @contextmanager
    def override_settings(overrides: dict):
        original_values = {key: spark.conf.get(key, None) for key in overrides}
        for key, value in overrides.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_values.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)

    return override_settings


@pytest.fixture
def many_partitions(settings):
    """Disable partition coalescing and automatic broadcast joins, so that small inputs shuffle like large ones."""
    with settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    ):
        yield


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture(scope="session")
def given_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return samples.write_tables(
        tmp_path_factory.mktemp("odd"), **samples.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return samples.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def worked_dir(tmp_path_factory):
    tables = {
        "raw_assessments": samples.EXAMPLE_RESULTS,
        "raw_enrollment": samples.EXAMPLE_ENROLLMENT,
    }
    return samples.write_tables(tmp_path_factory.mktemp("worked"), **tables)


@pytest.fixture(scope="session")
def worked(spark, worked_dir):
    """Return the model layers for the hand-calculated example."""
    return Layers.current(spark, worked_dir)
