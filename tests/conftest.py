"""Shared fixtures: a local Spark session, the test-data folders and DuckDB.

``TEST_DATA_DIR`` names the folder holding the ``sf0.001``, ``sf0.01`` and
``sf0.1`` table folders; it has no default.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["movies", "ratings", "movie_genres", "movie_lines", "rating_lines"]


@pytest.fixture(scope="session")
def spark():
    # A local session needs its own shared folder; a cluster names one.
    work = tempfile.mkdtemp(prefix="reelstat-tests-")
    s = (
        SparkSession.builder.master("local[4]")
        .appName("reelstat-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.checkpoint.dir", work)
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def test_data_dir() -> str:
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def small_dir(test_data_dir) -> str:
    return f"{test_data_dir}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir(test_data_dir) -> str:
    return f"{test_data_dir}/sf0.01"


@pytest.fixture()
def scratch(spark) -> str:
    """A fresh folder for one test's written output."""
    return tempfile.mkdtemp(prefix="run-", dir=spark.conf.get("spark.checkpoint.dir"))


def duck_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = f"{data_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalise(rows, places: int = 6):
    """Rows as comparable tuples: floats rounded, nested rows flattened."""

    def norm(v):
        if isinstance(v, float):
            return round(v, places)
        if isinstance(v, (list, tuple)) or hasattr(v, "asDict"):
            return tuple(norm(x) for x in v)
        return v

    out = [tuple(norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))
