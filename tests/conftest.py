"""Shared fixtures: one local Spark session, the test-table folders, a DuckDB connection."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

INPUT_TABLES = (
    "user_info",
    "loan_time",
    "overdue_labels",
    "bank_detail",
    "browse_history",
    "bill_detail",
    "listing_lines",
    "image_files",
    "pooled_bank_detail",
)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="riskweave-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("riskweave-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def table_dirs(root: str) -> list[str]:
    dirs = [os.path.join(root, "sf0.01")]
    odd = os.path.join(root, "odd")
    if os.path.isdir(odd):
        dirs.append(odd)
    return dirs


def duck_for(base: str):
    import duckdb

    con = duckdb.connect()
    for t in INPUT_TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
