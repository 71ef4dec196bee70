"""Fixtures shared by all tests."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from signalstate.folders import Folder
from signalstate.session import local_session
from tests.odd_dataset import write_odd_dataset

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Yield a local session in a DST time zone; results must not depend on the session zone."""
    session = local_session(
        overrides={
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.session.timeZone": "America/New_York",
            # Keep Arrow batches small so that groups span multiple batches.
            "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
            "spark.sql.execution.arrow.maxBytesPerBatch": "2048",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    """Return an empty temporary folder for each test."""
    return Folder(spark, str(tmp_path))


@pytest.fixture(scope="session")
def fleet_dir() -> str:
    """Return the path to a realistic sample dataset with a few dozen vehicles."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Write a dataset of ties, nulls, boundary values and malformed data, and return its path."""
    path = tmp_path_factory.mktemp("odd")
    write_odd_dataset(path)
    return str(path)


@pytest.fixture(scope="session", params=["fleet_dir", "odd_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)
