from pyspark.sql import functions as F

from gridrollup.plans.batch import (
    LoadTables, backfill_summary_partials, conform_readings, load_audit, load_batch,
    merged_hourly_summary, read_summary_partials,
)
from gridrollup.schemas import READINGS_INPUT

# Made-up readings: repeats, nulls, padded and lower-case regions, a missing time.
ROWS = [
    (1, "2024-01-31 23:10:00.1234", "NORTH", "GAS", 100.0, 20.0, 60.01),
    (1, "2024-01-31 23:10:00.1234", "NORTH", "GAS", 100.0, 20.0, 60.01),
    (1, "2024-01-31 23:40:00", "north", None, None, 30.0, None),
    (1, None, "SOUTH", "WIND", 5.0, 5.0, 60.0),
    (2, "2024-01-31 23:20:00", "NORTH", "SOLAR", 300.0, 999.99, 59.98),
    (2, "2024-02-01 00:05:00", " SOUTH", "HYDRO", -4.5, 40.0, None),
    (3, "2024-01-31 23:30:00", "NORTH", "GAS", 500.0, 60.0, 60.0),
]


def readings(spark, rows=ROWS):
    df = spark.createDataFrame(rows, "load_id long, t string, region_id string, asset_type string, "
                                     "mw double, price double, hz double")
    return df.select(F.col("load_id"), F.to_timestamp("t").alias("recorded_at"), "region_id", "asset_type",
                     F.col("mw").cast("float").alias("megawatts"), F.col("price").cast("float").alias("pool_price_cad"),
                     F.col("hz").cast("float").alias("grid_frequency_hz")).select(*READINGS_INPUT.fieldNames())


def summary(df):
    return {(r.window_start.strftime("%d %H"), r.region_id): (round(r.avg_mw, 3), r.max_mw, round(r.avg_price, 3),
                                                              r.total_records) for r in df.collect()}


def test_conform_applies_defaults_and_quarantines(spark):
    stored = conform_readings(readings(spark)).orderBy("load_id", "recorded_at").collect()
    assert len(stored) == 6
    lower = [r for r in stored if r.region_id == "north"][0]
    assert (lower.asset_type, lower.megawatts, lower.grid_frequency_hz) == ("", 0.0, 60.0)
    assert stored[0].recorded_at.microsecond == 123000
    assert {r.yyyymm for r in stored} == {202401, 202402}


def test_summary_merges_means_across_loads(spark, scratch):
    tables = LoadTables.under(scratch)
    df = readings(spark)
    for load in (1, 2, 3):
        load_batch(spark, df.filter(F.col("load_id") == load), tables)
    merged = summary(merged_hourly_summary(read_summary_partials(spark, tables)))
    one_shot = conform_readings(df).groupBy(F.date_trunc("hour", "recorded_at").alias("window_start"), "region_id") \
        .agg(F.avg("megawatts").cast("float").alias("avg_mw"), F.max("megawatts").alias("max_mw"),
             F.avg("pool_price_cad").cast("float").alias("avg_price"), F.count(F.lit(1)).alias("total_records"))
    assert merged == summary(one_shot)
    assert merged[("31 23", "NORTH")] == (250.0, 500.0, 274.997, 4)
    audit = {r.table_name: r.row_count for r in load_audit(spark, tables).collect()}
    assert audit == {"grid_telemetry": 6, "hourly_regional_summary": 3}
    rejects = spark.read.parquet(tables.rejects).collect()
    assert [(r.load_id, r.reject_reason) for r in rejects] == [(1, "missing_time")]


def test_storing_a_load_twice_counts_twice_and_backfill_matches(spark, scratch):
    tables = LoadTables.under(scratch)
    df = readings(spark).filter(F.col("load_id") == 3)
    load_batch(spark, df, tables)
    load_batch(spark, df, tables)
    merged = summary(merged_hourly_summary(read_summary_partials(spark, tables)))
    assert merged[("31 23", "NORTH")][3] == 2
    raw = spark.read.parquet(tables.raw)
    backfilled = summary(merged_hourly_summary(backfill_summary_partials(raw, -1)))
    assert backfilled == merged


def test_raw_table_layout(spark, scratch):
    tables = LoadTables.under(scratch)
    load_batch(spark, readings(spark), tables)
    import os
    months = sorted(d for d in os.listdir(tables.raw) if d.startswith("yyyymm="))
    assert months == ["yyyymm=202401", "yyyymm=202402"]
    plan = spark.read.parquet(tables.raw).filter("yyyymm = 202402")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(yyyymm" in plan
