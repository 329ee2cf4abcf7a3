"""Declared schemas of every stored table and input.

Nothing is inferred from data: readers pass these so a drifted file fails
loudly instead of silently changing a type.
"""

from pyspark.sql import types as T

REGIONS = ("CALGARY", "EDMONTON", "CENTRAL", "NORTH", "SOUTH")
ASSET_TYPES = ("GAS", "WIND", "SOLAR", "HYDRO")
# The five fields a telemetry message is declared to carry.
MESSAGE_FIELDS = ("recorded_at", "region_id", "asset_type", "megawatts", "pool_price_cad")
DEFAULT_FREQUENCY_HZ = 60.0

READINGS_INPUT = T.StructType([
    T.StructField("load_id", T.LongType()),
    T.StructField("recorded_at", T.TimestampType()),
    T.StructField("region_id", T.StringType()),
    T.StructField("asset_type", T.StringType()),
    T.StructField("megawatts", T.FloatType()),
    T.StructField("pool_price_cad", T.FloatType()),
    T.StructField("grid_frequency_hz", T.FloatType()),
])

# Stored batch readings (grid_telemetry); partitioned by yyyymm.
RAW_READINGS = T.StructType([
    T.StructField("load_id", T.LongType()),
    T.StructField("recorded_at", T.TimestampType()),
    T.StructField("region_id", T.StringType()),
    T.StructField("asset_type", T.StringType()),
    T.StructField("megawatts", T.FloatType()),
    T.StructField("pool_price_cad", T.FloatType()),
    T.StructField("grid_frequency_hz", T.FloatType()),
    T.StructField("yyyymm", T.IntegerType()),
])

READING_REJECTS = T.StructType([
    T.StructField("load_id", T.LongType()),
    T.StructField("region_id", T.StringType()),
    T.StructField("asset_type", T.StringType()),
    T.StructField("megawatts", T.FloatType()),
    T.StructField("pool_price_cad", T.FloatType()),
    T.StructField("grid_frequency_hz", T.FloatType()),
    T.StructField("reject_reason", T.StringType()),
])

# Records of the message topic, as archived or as read from the broker.
MESSAGES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

# Stored stream readings (raw_kafka_telemetry); partitioned by yyyymm.
RAW_STREAM = T.StructType([
    T.StructField("recorded_at", T.TimestampType()),
    T.StructField("region_id", T.StringType()),
    T.StructField("asset_type", T.StringType()),
    T.StructField("megawatts", T.FloatType()),
    T.StructField("pool_price_cad", T.FloatType()),
    T.StructField("yyyymm", T.IntegerType()),
])

STREAM_REJECTS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("raw_line", T.StringType()),
    T.StructField("reject_reason", T.StringType()),
])

# Regional power fact, hourly or minutely grain.
FACT = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("region_id", T.StringType()),
    T.StructField("avg_megawatts", T.DoubleType()),
    T.StructField("max_megawatts", T.FloatType()),
    T.StructField("avg_price_cad", T.DoubleType()),
    T.StructField("total_samples", T.LongType()),
])
FACT_KEYS = ("window_start", "region_id")
FACT_COLUMNS = tuple(f.name for f in FACT.fields)

# Mergeable rollup of readings per bucket and region.
PARTIALS = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("region_id", T.StringType()),
    T.StructField("sum_megawatts", T.DoubleType()),
    T.StructField("max_megawatts", T.FloatType()),
    T.StructField("sum_price_cad", T.DoubleType()),
    T.StructField("samples", T.LongType()),
])

REFRESH_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("started_at", T.TimestampType()),
])

HOURLY_SUMMARY = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("region_id", T.StringType()),
    T.StructField("avg_mw", T.FloatType()),
    T.StructField("max_mw", T.FloatType()),
    T.StructField("avg_price", T.FloatType()),
    T.StructField("total_records", T.LongType()),
])

# Input tables by name, for readers that take a data folder.
INPUT_TABLES = {
    "grid_readings": READINGS_INPUT,
    "grid_messages": MESSAGES,
    "fact_hourly_prior": FACT,
    "fact_minutely_prior": FACT,
    "refresh_runs": REFRESH_RUNS,
}
