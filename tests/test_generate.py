import datetime as dt

from pyspark.sql import functions as F

from gridrollup.functions.defaults import fill_defaults
from gridrollup.sources.generate import generate_telemetry

END = dt.datetime(2024, 2, 1, 12, 0, 0)


def test_history_profile_ranges_and_mix(spark):
    df = generate_telemetry(spark, 20000, END, seed=7, profile="history", partitions=3)
    s = df.agg(F.count(F.lit(1)).alias("n"), F.min("recorded_at").alias("lo"), F.max("recorded_at").alias("hi"),
               F.min("megawatts").alias("mw0"), F.max("megawatts").alias("mw1"),
               F.min("pool_price_cad").alias("p0"), F.max("pool_price_cad").alias("p1"),
               F.avg("grid_frequency_hz").alias("hz"), F.stddev("grid_frequency_hz").alias("sd")).first()
    assert s.n == 20000
    assert END - dt.timedelta(days=7) <= s.lo and s.hi <= END
    assert 10 <= s.mw0 and s.mw1 <= 850 and 15 <= s.p0 and s.p1 <= 150
    assert abs(s.hz - 60) < 0.002 and abs(s.sd - 0.02) < 0.002
    mix = {r.asset_type: r["count"] / 20000 for r in df.groupBy("asset_type").count().collect()}
    for asset, share in {"GAS": 0.5, "WIND": 0.25, "SOLAR": 0.15, "HYDRO": 0.1}.items():
        assert abs(mix[asset] - share) < 0.02
    assert df.filter(F.col("recorded_at") != F.date_trunc("second", "recorded_at")).count() == 0


def test_same_rows_for_any_partition_count(spark):
    a = generate_telemetry(spark, 3000, END, seed=3, profile="late", partitions=1)
    b = generate_telemetry(spark, 3000, END, seed=3, profile="late", partitions=7)
    assert sorted(a.collect()) == sorted(b.collect())
    late = a.select(((F.unix_seconds("sent_at") - F.unix_seconds("recorded_at"))).alias("l"))
    r = late.agg(F.min("l"), F.max("l")).first()
    assert r[0] >= 0 and r[1] <= 3659
    assert a.filter(F.round("megawatts", 2) != F.col("megawatts")).count() == 0


def test_fill_defaults_adds_and_fills(spark):
    df = spark.createDataFrame([(1, None), (2, 59.5)], "id int, grid_frequency_hz float")
    out = fill_defaults(df, {"grid_frequency_hz": 60.0, "region_id": ""})
    rows = sorted(out.collect())
    assert [r.grid_frequency_hz for r in rows] == [60.0, 59.5]
    assert dict(out.dtypes)["grid_frequency_hz"] == "float"
    assert [r.region_id for r in rows] == ["", ""]
