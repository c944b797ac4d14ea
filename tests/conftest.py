"""Shared fixtures: one local SparkSession, the delivered test tables, DuckDB views."""

from __future__ import annotations

import os
import tempfile

import pytest

from paddock.session import build_session

FEED_TABLES = ("circuits", "races", "constructors", "drivers", "results", "pit_stops", "lap_times", "qualifying")


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR; no default)."""
    return os.environ["TEST_DATA_DIR"]


def sf_dir(scale: str) -> str:
    return os.path.join(data_root(), f"sf{scale}")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        "paddock-tests",
        {"spark.sql.shuffle.partitions": "4", "spark.default.parallelism": "4"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="paddock-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sf_dir("0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return sf_dir("0.01")


@pytest.fixture
def workdir(tmp_path) -> str:
    return str(tmp_path)
