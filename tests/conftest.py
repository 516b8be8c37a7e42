"""Shared fixtures: a Spark session, sample datasets and an empty warehouse."""

import os
import time
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from skyledger import Warehouse, build_session
from tests.support.awkward import write_edge_case_dataset
from tests.support.rows import NOW, write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    # Collected timestamps are converted to the process's time zone.
    os.environ["TZ"] = "UTC"
    time.tzset()
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path to the smallest generated dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session", params=["generated", "awkward", "empty"])
def delivery(
    request: pytest.FixtureRequest, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Return a folder of all tables, with realistic rows, handwritten edge cases or no rows."""
    if request.param == "generated":
        return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")
    folder = tmp_path_factory.mktemp(request.param)
    return (
        write_edge_case_dataset(folder)
        if request.param == "awkward"
        else write_dataset(folder)
    )


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"), NOW)
