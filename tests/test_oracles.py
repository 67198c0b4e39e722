"""Every batch job equals its independent DuckDB statement, on two data sets."""

import glob
import os
from collections import Counter

import duckdb
import pytest

from logmill.plans import access_jobs, counter_jobs, event_jobs, report_jobs, site_jobs, sql_reports, user_jobs
from logmill.plans.duckdb_sql import ORACLES

JOBS = {
    name: fn
    for module in (access_jobs, event_jobs, report_jobs, sql_reports, site_jobs, user_jobs)
    for name, fn in vars(module).items()
    if name in ORACLES and callable(fn)
} | {"merge_launch_counters": counter_jobs.merge_launch_counters_job}


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, list):
        return tuple(v)
    return v


def _duck(folder):
    con = duckdb.connect()
    for path in glob.glob(f"{folder}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_dir.rstrip("/")), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_duckdb(spark, folder, name):
    df = JOBS[name](spark, folder)
    got = Counter(tuple(_norm(x) for x in r) for r in df.collect())
    res = _duck(folder).execute(ORACLES[name])
    assert [d[0] for d in res.description] == df.columns
    want = Counter(tuple(_norm(x) for x in r) for r in res.fetchall())
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])
