"""Shared SparkSession and warehouse fixtures."""

import os
from pathlib import Path

import pytest

from tallyworks import build_session
from tests.awkward_warehouse import write_edge_case_warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "tallyworks-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "2g",
            "spark.buffer.pageSize": "2m",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(tmp_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a realistic warehouse of about 1,500 users."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write a small warehouse with nulls, duplicates, ties, boundary dates and heavy skew toward one user."""
    return write_edge_case_warehouse(
        tmp_path_factory.mktemp("awkward"), seed=7, size=40
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Write a warehouse of empty tables."""
    return write_edge_case_warehouse(tmp_path_factory.mktemp("empty"), seed=0, size=0)


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def warehouse_dir(request) -> str:
    return request.getfixturevalue(request.param)
