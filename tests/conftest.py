"""Shared test fixtures: one local Spark session and the stored test tables."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from daybook.session import RECOMMENDED_CONF


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    """Folder of one test data set, e.g. ``sf0.001``, ``sf0.01`` or ``odd``."""
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[4]").appName("daybook-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", "8"))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="daybook-tests-"))
    # Jobs started by tests keep their tables apart from any other environment.
    session.conf.set("spark.daybook.namespace", f"tests-{os.getpid()}")
    yield session
    session.stop()


@pytest.fixture()
def scratch(spark):
    """A fresh folder for one test's job outputs, below the session's shared folder."""
    from daybook.session import shared_dir
    root = shared_dir(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    os.makedirs(root, exist_ok=True)
    return tempfile.mkdtemp(prefix="test-", dir=root)


def duck(base: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with every table of ``base`` registered as a view of its name."""
    con = duckdb.connect()
    for f in sorted(os.listdir(base)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(base, f)}')")
    return con
