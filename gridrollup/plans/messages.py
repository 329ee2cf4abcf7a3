"""Jobs over the archived message topic: decoding, validation and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridrollup.functions.messages import (
    decode_lines, decode_messages as decode_frame, explode_lines, with_json_fields,
)
from gridrollup.operators.stages import fence
from gridrollup.functions.timeparse import parse_event_time
from gridrollup.operators.profiles import (
    category_values, duplicate_bodies, field_profile, lateness_profile,
    lateness_quantiles as quantiles_by_region,
)
from gridrollup.plans.inputs import open_inputs
from gridrollup.sources.tables import scan_table

DECODED_COLUMNS = ("topic", "topic_partition", "msg_offset", "line_no", "sent_at", "recorded_at",
                   "region_id", "asset_type", "megawatts", "pool_price_cad", "reject_reason")


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    open_inputs(spark)
    return scan_table(spark, data_dir, "grid_messages")


def _objects(spark: SparkSession, data_dir: str, fields: tuple[str, ...] = ()) -> DataFrame:
    """Lines that are exactly one JSON object, with the named fields as
    variant columns ``_f_<name>``.  The fence keeps the filter from parsing
    each line again."""
    lines = explode_lines(_messages(spark, data_dir))
    return fence(with_json_fields(lines, fields)).filter(F.col("_is_object"))


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message line as a typed candidate reading with its reject reason."""
    return decode_frame(_messages(spark, data_dir)).select(*DECODED_COLUMNS)


def normalize_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct event-time text in the topic and the UTC time it denotes.

    Texts are de-duplicated (partial aggregation first) before parsing, so
    each spelling is parsed once.
    """
    objs = _objects(spark, data_dir, ("recorded_at",))
    texts = (objs.select(F.when(F.schema_of_variant("_f_recorded_at") == "STRING",
                                F.try_variant_get("_f_recorded_at", "$", "string")).alias("time_text"))
             .filter(F.col("time_text").isNotNull()).distinct())
    return texts.select("time_text", parse_event_time("time_text").alias("event_time"))


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and records per outcome: accepted, each reject reason, no_line.

    A record counts once per outcome its lines have.  Only records with two
    or more lines can repeat an outcome, so only those go through a distinct
    count; single-line records are counted directly.  The distinct count's
    shuffle therefore carries just the (rare) multi-line records.
    """
    lines = fence(decode_lines(explode_lines(_messages(spark, data_dir), with_count=True, with_blank=True)))
    multi = F.when(F.col("line_count") >= 2, F.struct("topic", "topic_partition", "msg_offset"))
    outcome = F.when(F.col("line").isNull(), "no_line").otherwise(F.coalesce("reject_reason", F.lit("accepted")))
    return (lines.select(outcome.alias("outcome"), "line", "line_count", multi.alias("multi_key"))
            .groupBy("outcome")
            .agg(F.count("line").alias("lines"),
                 F.count_if(F.col("line").isNull() | (F.col("line_count") == 1)).alias("single"),
                 F.count_distinct("multi_key").alias("multi"))
            .select("outcome", "lines", (F.col("single") + F.col("multi")).alias("messages")))


def stream_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted lines with their send time, for lateness profiles."""
    return decode_frame(_messages(spark, data_dir)).filter(F.col("reject_reason").isNull())


def event_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region: how late accepted readings arrive relative to their event time."""
    return lateness_profile(stream_candidates(spark, data_dir))


def lateness_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region: approximate p50/p90/p99 lateness with an exact reading count."""
    return quantiles_by_region(stream_candidates(spark, data_dir))


def message_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level JSON fields producers send, how often, and whether declared."""
    objs = _objects(spark, data_dir).select(F.array_distinct(F.json_object_keys("line")).alias("_keys"))
    return field_profile(objs, "_keys")


def duplicate_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message bodies delivered more than once, with counts and send-time span."""
    return duplicate_bodies(_messages(spark, data_dir))


def category_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spellings of region and asset type in both feeds, flagged canonical or not."""
    readings = scan_table(spark, data_dir, "grid_readings").select("region_id", "asset_type")
    objs = _objects(spark, data_dir, ("region_id", "asset_type"))
    text = {c: F.when(F.col(f"_f_{c}").isNull() | F.is_variant_null(f"_f_{c}"), F.lit(""))
            .otherwise(F.try_variant_get(f"_f_{c}", "$", "string")) for c in ("region_id", "asset_type")}
    lines = objs.select(text["region_id"].alias("region_id"), text["asset_type"].alias("asset_type"))
    return category_values({"grid_readings": readings, "grid_messages": lines})
