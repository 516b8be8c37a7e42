"""Corpus fixture with generated, edge-case and empty variants."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.llm.support import EDGE_CASE_ROWS, write_corpus

EDGE_CASE_LABELS = [
    (0, 1),
    (0, 0),
    (1, 1),
    (2, None),
    (None, 1),
    (5, 0),
    (6, 0),
    (999, 1),
]
EDGE_CASE_VECTORS = [
    (0, [1.0, 2.0, 3.0]),
    (1, [2.0, 4.0, 6.0]),
    (2, [1.0, 2.0, 3.0]),
    (3, [1.0, 2.0, 3.3]),
    (4, [-1.0, -2.0, -3.0]),
    (5, None),
    (6, [0.0, 0.0, 0.0]),
    (7, [0.0, 0.0, 0.0]),
    (8, [1.0, None, 2.0, 3.0]),
    (9, [1.0, 2.0, float("nan")]),
    (10, [1.0, 2.0, float("inf")]),
    (11, []),
    (12, [1.0, 2.0, 3.0, 0.0]),
    (13, [1.0, 2.0, 3.0, 0.1]),
    (14, [1e38, 2e38, 3e38]),
    (15, [1e-38, 2e-38, 3e-38]),
]


@pytest.fixture(scope="session", params=["generated", "odd", "empty"])
def corpus(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    tmp_path_factory: pytest.TempPathFactory,
) -> str:
    if request.param == "generated":
        return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")
    tables = (
        (EDGE_CASE_ROWS, EDGE_CASE_LABELS, EDGE_CASE_VECTORS)
        if request.param == "odd"
        else ([],)
    )
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), *tables)
