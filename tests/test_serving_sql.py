"""Dashboard and loader queries against their DuckDB statements on the same tables."""

import math
import os

import duckdb
import pytest

from barforge.operators import sql
from barforge.plans import jobs, tables

ORDERED = {"close_series", "volume_series", "symbols", "top_volumes", "top_movers"}
TABLES = ("served_bars_1m", "topic_records")


def _spark_query(name):
    if hasattr(jobs, name):
        return getattr(jobs, name)
    return getattr(tables, name)


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return [tuple(_norm(v) for v in r) for r in rows]


@pytest.fixture(scope="module", params=["sf_small", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con


@pytest.mark.parametrize("name", sql.names())
def test_query_matches_sql(spark, folder, duck, name):
    want = _rows(duck.execute(sql.load(name)).fetchall())
    df = _spark_query(name)(spark, folder)
    got = _rows(df.collect())
    assert len(got) == len(want)
    if name in ORDERED:
        if name in ("close_series", "volume_series"):
            key = lambda r: (r[0], r[1] if r[1] is not None else -1)  # equal times in any order
            assert sorted(got, key=key) == sorted(want, key=key)
            assert [r[0] for r in got] == [r[0] for r in want]
        else:
            assert got == want
    else:
        key = lambda r: tuple((x is None, str(x)) for x in r)
        assert sorted(got, key=key) == sorted(want, key=key)


def test_partitioned_table_gives_same_panels(spark, folder, scratch_dir):
    from barforge.operators import serving
    from barforge.plans import catalog
    stored = catalog.served_bars_1m(spark, folder)
    target = f"{scratch_dir}/served"
    serving.partition_by_day(stored, target)
    part = spark.read.parquet(target)
    cols = stored.columns
    for fn in (serving.top_volumes, serving.top_movers):
        assert [tuple(r) for r in fn(part).collect()] == [tuple(r) for r in fn(stored).collect()]
    for fn in (serving.top_volumes_by_day, serving.top_movers_by_day):
        assert sorted(map(tuple, fn(part).collect()), key=str) == sorted(map(tuple, fn(stored).collect()), key=str)
    got = serving.latest_day_bars(part).select(*cols)
    want = serving.latest_day_bars(stored)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    plan = serving.top_volumes(part)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan or "dynamicpruning" in plan.lower() or "bar_date" in plan
