"""Each job with reference SQL gives the same rows as DuckDB over the tables."""

import math
import os

import duckdb
import pytest

from tickwise.plans import catalog
from tickwise.plans.reference_sql import REFERENCE_SQL

JOBS = {name: getattr(catalog, name) for name in REFERENCE_SQL}


def _key(row):
    """Sort key that ignores the last digits of floats (summation order varies)."""
    return tuple(
        (v is None, f"{v + 0.0:.6g}" if isinstance(v, float) else str(v)) for v in row
    )


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=_key)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _duckdb(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{folder}/{name}')")
    return con


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, data_dir, scale, name):
    folder = f"{data_dir}/{scale}"
    expected = _duckdb(folder).execute(REFERENCE_SQL[name]).fetchall()
    got = [tuple(r) for r in JOBS[name](spark, folder).collect()]
    assert len(got) == len(expected)
    for g, e in zip(_sorted(got), _sorted(expected)):
        assert len(g) == len(e) and all(_same(x, y) for x, y in zip(g, e)), (g, e)


def test_report_order_is_part_of_the_result(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    expected = _duckdb(folder).execute(REFERENCE_SQL["asset_corr_report"]).fetchall()
    got = catalog.asset_corr_report(spark, folder).collect()
    assert [r[0] for r in got] == [r[0] for r in expected]
