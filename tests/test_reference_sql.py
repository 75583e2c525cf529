"""Each query with reference SQL must agree with DuckDB over the same raw tables."""

from __future__ import annotations

import os

import pytest

from caregrid.operators.sql import all_sql
from caregrid.plans import jobs
from tests.compare import diff_rows, duckdb_rows

SQL = all_sql()


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, data_root, name, dataset):
    data_dir = os.path.join(data_root, dataset)
    if not os.path.isdir(data_dir):
        pytest.skip(f"{data_dir} is not present")
    result = getattr(jobs, name)(spark, data_dir)
    cols, want = duckdb_rows(data_dir, SQL[name])
    assert result.columns == cols
    got = [tuple(r) for r in result.collect()]
    problems = diff_rows(got, want)
    assert not problems, "\n".join(problems)


def test_reference_sql_does_not_depend_on_the_session_zone(data_root):
    import duckdb

    from tests.compare import TABLES

    data_dir = os.path.join(data_root, "sf0.01")
    results = {}
    for zone in ("UTC", "Asia/Kolkata"):
        con = duckdb.connect()
        con.execute(f"SET TimeZone = '{zone}'")
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
        results[zone] = {name: con.execute(sql).fetchall() for name, sql in SQL.items()}
    changed = [n for n in SQL if diff_rows(results["UTC"][n], results["Asia/Kolkata"][n])]
    assert not changed


def test_jobs_do_not_depend_on_the_callers_zone(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    utc = sorted(map(tuple, jobs.monthly_visit_report(spark, data_dir).collect()))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        other = sorted(map(tuple, jobs.monthly_visit_report(spark, data_dir).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc
