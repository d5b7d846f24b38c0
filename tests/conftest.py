"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from riskloom.session import build_session
from tests.support import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # With thousands of tiny jobs, fast JIT compilation matters more than fully optimised code.
            "spark.driver.extraJavaOptions": (
                "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g"
            ),
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Use a large UTC offset to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def many_slices(spark):
    """Disable AQE partition coalescing so small shuffles use all partitions, as large ones do."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_tables(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_tables(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def tables(request, data_root):
    """Return the path of the smallest dataset, then of a larger one with extra nulls and duplicates.

    Falls back to ``sf0.01`` if the directory does not exist.
    """
    folder = data_root / request.param
    return str(folder if folder.exists() else data_root / "sf0.01")
