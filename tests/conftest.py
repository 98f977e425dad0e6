"""Shared fixtures: one local Spark session and the table folders.

``TEST_DATA_DIR`` names the folder holding the ``sf0.001``, ``sf0.01``,
``sf0.1`` and ``odd`` table folders; it has no default.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from clickguard.session import build_session

TABLES = ("subscribers", "activity_log", "subscriber_pages", "activity_pages")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="clickguard-tests-")
    session = build_session("local[4]", "clickguard-tests", {
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": work,
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def tiny() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd() -> str:
    path = f"{data_root()}/odd"
    if not os.path.isdir(path):
        pytest.skip("no odd-row tables next to the scale folders")
    return path


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with the input tables registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con
