"""Each job with a reference statement must return the same rows as DuckDB."""

import math
import os

import duckdb
import pytest

from gridrollup.plans import batch, facts, messages, series, streams
from gridrollup.plans.reference_sql import reference_sql

TABLES = ("grid_readings", "grid_messages", "fact_hourly_prior", "fact_minutely_prior", "refresh_runs")
# Jobs that replay many runs or run a stream are checked on the smallest scale only.
SLOW = {"refresh_hourly_runs", "refresh_minutely_runs", "stream_ingest_raw", "stream_rejects",
        "stream_minutely_summary", "stream_hourly_fact_live", "stream_minutely_fact_live"}
JOBS = {name: getattr(mod, name) for mod in (batch, facts, messages, series, streams)
        for name in reference_sql() if getattr(getattr(mod, name, None), "__module__", None) == mod.__name__}


def _cases():
    for name in sorted(reference_sql()):
        yield pytest.param(name, "sf0.001", id=f"{name}-sf0.001")
        if name not in SLOW:
            yield pytest.param(name, "odd", id=f"{name}-odd")


def _value(v):
    if v is None:
        return None
    if hasattr(v, "tzinfo") and hasattr(v, "timestamp"):
        return v.replace(tzinfo=None).isoformat()
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, round(v, 3)) if isinstance(v, float) else (1, str(v)) for v in row)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6) or (math.isnan(a) and math.isnan(b))
    return a == b


@pytest.mark.parametrize("name,scale", list(_cases()))
def test_job_matches_reference_sql(spark, data_root, name, scale):
    data_dir = os.path.join(data_root, scale)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {scale} tables")
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    result = JOBS[name](spark, data_dir)
    cols = result.columns
    ours = sorted((tuple(_value(v) for v in r) for r in result.collect()), key=_sort_key)
    rel = con.sql(reference_sql()[name])
    assert [c.lower() for c in rel.columns] == [c.lower() for c in cols]
    theirs = sorted((tuple(_value(v) for v in r) for r in rel.fetchall()), key=_sort_key)
    assert len(ours) == len(theirs)
    bad = [(o, t) for o, t in zip(ours, theirs) if not all(_same(x, y) for x, y in zip(o, t))]
    assert not bad, bad[:3]
