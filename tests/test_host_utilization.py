"""Per-host utilization from raw samples, against an independent DuckDB statement."""

from __future__ import annotations

import os
from importlib import resources

import duckdb
import pytest

from hostlens import jobs
from hostlens.schemas import UTILIZATION_COLUMNS

from helpers import assert_same_rows


def _duckdb_rows(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW samples AS SELECT * FROM read_parquet('{os.path.join(root, 'samples.parquet')}')")
    sql = resources.files("hostlens.plans").joinpath("host_utilization.sql").read_text()
    return con.execute(sql).df()


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_host_utilization_matches_sql(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    got = jobs.host_utilization_job(spark, root).toPandas()
    want = _duckdb_rows(root)
    assert list(got.columns) == UTILIZATION_COLUMNS
    assert len(got) > 0
    assert_same_rows(got, want, UTILIZATION_COLUMNS)


def test_host_utilization_has_no_duplicates_or_gaps(spark, data_dir):
    rows = jobs.host_utilization_job(spark, os.path.join(data_dir, "sf0.01"))
    assert rows.count() == rows.distinct().count()
    assert rows.dropna().count() == rows.count()
