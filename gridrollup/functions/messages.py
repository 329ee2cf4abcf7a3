"""Message codec: topic records to typed reading candidates and back.

A record body holds one JSON object per line.  Decoding keeps every field
JVM-side: lines come from ``split`` + ``posexplode``, each line is parsed once
into a Spark VARIANT, and typed fields are read from it.

Rules for one line:

* It must be exactly one JSON object; trailing content or a second value on
  the same line makes it ``bad_json``.  Unknown fields are ignored.
* ``region_id`` / ``asset_type``: the text as sent; missing or JSON null
  gives ``''``.
* ``megawatts`` / ``pool_price_cad``: a JSON number, or a string holding only
  a decimal number, as float; missing or null gives 0; anything else is
  ``bad_measure``.
* ``recorded_at``: a JSON string readable by :func:`parse_event_time`;
  anything else is ``bad_time``.
* The reason is the first of ``bad_json``, ``bad_time``, ``bad_measure`` that
  applies; rejected lines carry NULL fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridrollup.functions.timeparse import parse_stripped_time, strip_text
from gridrollup.operators.stages import fence

RECORD_KEYS = ("topic", "topic_partition", "msg_offset")
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"
_NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"

BAD_JSON = "bad_json"
BAD_TIME = "bad_time"
BAD_MEASURE = "bad_measure"
REJECT_REASONS = (BAD_JSON, BAD_TIME, BAD_MEASURE)


# White space around a line feed, together with any blank lines after it.
_LINE_BREAK = r"[ \t\r\f\x0B]*\n[ \t\r\f\n\x0B]*"


def _tidy_body(c: Column) -> Column:
    """The body with every line trimmed and blank lines removed.

    Two regular-expression rewrites (collapse white space and blank lines
    around every line feed, then trim the ends): code-generated, no
    per-element lambda.  They would leave a body unchanged that runs from brace
    to brace in one line, as most do, so those skip them.
    """
    tidy_already = c.startswith("{") & c.endswith("}") & ~c.contains("\n")
    return F.when(tidy_already, c).otherwise(
        F.regexp_replace(F.regexp_replace(c, _LINE_BREAK, "\n"), r"^\s+|\s+$", ""))


def body_lines(value: Column | str) -> Column:
    """Array of the body's lines, each trimmed, blank ones dropped; NULL when
    the body is NULL or blank."""
    c = F.col(value) if isinstance(value, str) else value
    tidy = _tidy_body(c)
    return F.when(tidy != "", F.split(tidy, "\n"))


def explode_lines(messages: DataFrame, keep: tuple[str, ...] = ("topic", "topic_partition", "msg_offset", "sent_at"),
                  with_count: bool = False, with_blank: bool = False) -> DataFrame:
    """One row per non-blank line: ``keep`` columns, ``line_no`` (1-based), ``line``
    and, with ``with_count``, ``line_count`` (the record's number of lines).

    Null bodies and bodies with only blank lines give no row, or with
    ``with_blank`` one row with a null line.  The explode
    runs inside the scan's task, so it adds no shuffle.  The outer form of
    the generator is used on purpose: for the inner form the optimizer adds
    a ``size(...) > 0`` filter that repeats the body rewrite; here the one
    empty element a blank body yields is dropped after the generator.
    """
    tidy = _tidy_body(F.col("value"))
    count = [F.size(F.split(tidy, "\n")).alias("line_count")] if with_count else []
    exploded = messages.select(*keep, *count, F.posexplode_outer(F.split(tidy, "\n")).alias("pos", "line"))
    if with_blank:
        exploded = exploded.withColumn("line", F.nullif("line", F.lit("")))
    else:
        exploded = exploded.filter(F.col("line").isNotNull() & (F.col("line") != ""))
    return (exploded
            .select(*keep, *[c for c in ("line_count",) if with_count],
                    (F.col("pos") + 1).cast("int").alias("line_no"), "line"))


def _absent(v: Column) -> Column:
    return v.isNull() | F.is_variant_null(v)


def with_json_fields(lines: DataFrame, fields: tuple[str, ...], line_col: str = "line") -> DataFrame:
    """Add ``_is_object`` and one variant column ``_f_<name>`` per field.

    The line is parsed once, as the first element of an array that ends with
    the line's hash; fields are then read by path, without materializing the
    other, possibly large, fields of the object.  A trimmed line that starts
    with a brace and is followed by its hash is exactly one JSON object: the
    parser stops at the first closed array, so trailing content, brackets
    included, displaces or hides the hash.
    Missing fields give NULL, JSON null gives a variant null.
    """
    keep = [c for c in lines.columns]
    line = F.col(line_col)
    parsed = lines.select(*keep, F.try_parse_json(
        F.concat(F.lit("["), line, F.lit(","), F.xxhash64(line).cast("string"), F.lit("]"))).alias("_w"))
    is_object = (F.col("_w").isNotNull() & line.startswith("{")
                 & F.coalesce(F.try_variant_get("_w", "$[1]", "bigint") == F.xxhash64(line), F.lit(False)))
    flagged = parsed.select(*keep, "_w", is_object.alias("_is_object"))
    return flagged.select(*keep, "_is_object", *[
        F.when(F.col("_is_object"), F.try_variant_get("_w", f"$[0].{name}", "variant")).alias(f"_f_{name}")
        for name in fields])


def _variant_text(v: Column) -> Column:
    return F.when(v.isNull() | F.is_variant_null(v), F.lit("")).otherwise(F.try_variant_get(v, "$", "string"))


def _variant_string(v: Column) -> Column:
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


def decode_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add typed reading columns and ``reject_reason`` to a frame of lines.

    Keeps every input column.  The work is staged so each costly step runs
    once per line: parse the line, then pull the declared fields out of the
    parsed value by path, then type them.  (Spark does not share
    sub-expressions that sit inside CASE branches, so a single nested
    expression would re-parse.)
    """
    keep = list(lines.columns)
    fields = ("recorded_at", "region_id", "asset_type", "megawatts", "pool_price_cad")
    staged = (with_json_fields(lines, fields, line_col)
              .select(*keep, "_is_object",
                      strip_text(_variant_string(F.col("_f_recorded_at"))).alias("_tt"),
                      _variant_text(F.col("_f_region_id")).alias("_region_id"),
                      _variant_text(F.col("_f_asset_type")).alias("_asset_type"),
                      F.col("_f_megawatts").alias("_mw"), F.col("_f_pool_price_cad").alias("_price"))
              .select(*keep, "_is_object", "_region_id", "_asset_type",
                      parse_stripped_time(F.col("_tt")).alias("_recorded_at"),
                      *[c for m in ("_mw", "_price") for c in (
                          _absent(F.col(m)).alias(f"{m}_absent"),
                          F.schema_of_variant(m).rlike(_NUMERIC_VARIANT).alias(f"{m}_numeric"),
                          _variant_string(F.col(m)).alias(f"{m}_text"),
                          F.try_variant_get(m, "$", "float").alias(f"{m}_num"))]))

    def measure(m: str) -> tuple[Column, Column]:
        absent, numeric = F.col(f"{m}_absent"), F.col(f"{m}_numeric")
        text, num = F.col(f"{m}_text"), F.col(f"{m}_num")
        decimal_text = F.coalesce(text.rlike(DECIMAL_TEXT), F.lit(False))
        value = (F.when(absent, F.lit(0.0).cast("float"))
                 .when(numeric, num)
                 .when(decimal_text, text.try_cast("float")))
        return value, absent | numeric | decimal_text

    mw, mw_ok = measure("_mw")
    price, price_ok = measure("_price")
    reason = (F.when(~F.col("_is_object"), F.lit(BAD_JSON))
              .when(F.col("_recorded_at").isNull(), F.lit(BAD_TIME))
              .when(~(mw_ok & price_ok), F.lit(BAD_MEASURE)))
    typed = staged.select(*keep, "_region_id", "_asset_type", "_recorded_at",
                          mw.alias("_megawatts"), price.alias("_pool_price_cad"),
                          reason.alias("reject_reason"))
    ok = F.col("reject_reason").isNull()
    return typed.select(
        *keep,
        F.when(ok, F.col("_recorded_at")).alias("recorded_at"),
        F.when(ok, F.col("_region_id")).alias("region_id"),
        F.when(ok, F.col("_asset_type")).alias("asset_type"),
        F.when(ok, F.col("_megawatts")).alias("megawatts"),
        F.when(ok, F.col("_pool_price_cad")).alias("pool_price_cad"),
        "reject_reason",
    )


def decode_messages(messages: DataFrame, with_line: bool = False) -> DataFrame:
    """Every non-blank line of every record as a typed candidate reading.

    Columns: topic, topic_partition, msg_offset, line_no, sent_at,
    recorded_at, region_id, asset_type, megawatts, pool_price_cad,
    reject_reason, and with ``with_line`` the trimmed line text (for a
    quarantine).  Works on batch and streaming frames alike.  The output is
    fenced (see :func:`gridrollup.operators.stages.fence`), which also stops
    column pruning, so the line text is carried only when asked for.
    """
    cols = ["topic", "topic_partition", "msg_offset", "line_no", "sent_at", "recorded_at", "region_id",
            "asset_type", "megawatts", "pool_price_cad", "reject_reason"] + (["line"] if with_line else [])
    return fence(decode_lines(explode_lines(messages)).select(*cols))


def format_event_time(ts: Column | str) -> Column:
    """Zoneless UTC ISO text: seconds, plus six fraction digits unless zero."""
    c = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(c) % F.lit(1_000_000)
    fraction = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit(""))
    return F.concat(F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss"), fraction)


def encode_readings(readings: DataFrame) -> DataFrame:
    """Readings to unkeyed messages in the stream producer's format.

    ``value`` is one JSON object with the five declared fields; measures are
    rounded to two decimals.  Works on batch and streaming frames.
    """
    body = F.to_json(F.struct(
        format_event_time("recorded_at").alias("recorded_at"),
        F.col("region_id"), F.col("asset_type"),
        F.round(F.col("megawatts").cast("double"), 2).alias("megawatts"),
        F.round(F.col("pool_price_cad").cast("double"), 2).alias("pool_price_cad"),
    ), {"ignoreNullFields": "false"})
    return readings.select(F.lit(None).cast("string").alias("key"), body.alias("value"))
