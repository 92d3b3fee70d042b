"""Shared fixtures: one local Spark session, the test data folder and DuckDB views."""

from __future__ import annotations

import os

import duckdb
import pytest

from rnalake.session import build_session

INPUT_TABLES = ("manifest", "downloads", "count_lines", "sample_sheet", "clinical", "file_metadata")


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="rnalake-tests", shuffle_partitions=4)
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck_views(source_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{source_dir}/{t}.parquet'")
    return con
