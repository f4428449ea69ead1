"""Every job with reference SQL returns exactly what its SQL states, on the sf0.01 tables and on
the copy with NULLs, repeated rows and repeated keys."""

import glob
import os

import duckdb
import pytest

from catalake.plans import jobs
from catalake.testing import multiset_diff


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in glob.glob(f"{folder}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM read_parquet('{f}')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.mark.parametrize("name", jobs.reference_sql_names())
def test_job_matches_reference_sql(spark, folder, name):
    expected = duck(folder).execute(jobs.reference_sql(name)).fetchall()
    got = getattr(jobs, name)(spark, folder).collect()
    only_job, only_sql = multiset_diff(got, expected)
    assert not only_job and not only_sql, (only_job[:3], only_sql[:3])
