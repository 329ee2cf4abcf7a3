import bisect
import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridrollup.functions.buckets import month_key
from gridrollup.operators.asof import count_at_or_before
from gridrollup.operators.refresh import since_cutoff
from gridrollup.operators.rollups import regional_rollup


@settings(max_examples=15, deadline=None)
@given(bounds=st.lists(st.integers(0, 10_000), max_size=40).map(sorted),
       probes=st.lists(st.integers(-5, 10_005), min_size=1, max_size=30))
def test_count_at_or_before_matches_bisect(spark, bounds, probes):
    df = spark.createDataFrame([(p,) for p in probes], "us long")
    got = [r.n for r in df.select(count_at_or_before(F.timestamp_micros("us"), bounds).alias("n")).collect()]
    assert got == [bisect.bisect_right(bounds, p) for p in probes]


def test_refresh_delta_plan_prunes_months_and_pushes_time_filter(spark, scratch):
    rows = [("2024-01-31 23:59:00", "NORTH", 1.0), ("2024-02-01 00:10:00", "NORTH", 2.0)]
    df = spark.createDataFrame(rows, "t string, region_id string, mw double").select(
        F.to_timestamp("t").alias("recorded_at"), "region_id", F.lit("GAS").alias("asset_type"),
        F.col("mw").cast("float").alias("megawatts"), F.lit(1.0).cast("float").alias("pool_price_cad"),
        month_key(F.to_timestamp("t")).alias("yyyymm"))
    df.write.partitionBy("yyyymm").parquet(f"{scratch}/raw")
    raw = spark.read.parquet(f"{scratch}/raw")
    cutoff = (dt.datetime(2024, 2, 1) - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
    delta = regional_rollup(since_cutoff(raw, cutoff), "hour")
    plan = delta._jdf.queryExecution().executedPlan().toString()
    assert "yyyymm#" in plan and ">= 202402" in plan          # month folders pruned
    assert "GreaterThanOrEqual(recorded_at" in plan           # time filter pushed to the scan
    assert "asset_type" not in plan.split("ReadSchema:")[1].split("\n")[0]   # unused column not read
    assert [r.total_samples for r in delta.collect()] == [1]
