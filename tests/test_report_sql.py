"""Every report with a SQL statement returns the same rows as DuckDB running it."""

import os

import duckdb
import pytest

from fundwise import jobs
from fundwise.plans import sql
from tests.compare import assert_same

TABLES = ("project_base", "pa_pages", "run_log", "etl_control")


def duck(data_dir, query):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    cur = con.execute(query)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()], cols


@pytest.mark.parametrize("name", sql.available())
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_matches_sql_statement(spark, data_root, name, scale):
    data_dir = os.path.join(data_root, scale)
    expected, cols = duck(data_dir, sql.load(name))
    got_df = getattr(jobs, name)(spark, data_dir)
    assert got_df.columns == cols
    got = [r.asDict() for r in got_df.collect()]
    assert_same(got, expected, cols)
