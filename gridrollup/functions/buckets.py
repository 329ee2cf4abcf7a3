"""Tumbling time buckets and the month partition key."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_GRAIN_SECONDS = {"minute": 60, "hour": 3600}


def grain_seconds(grain: str) -> int:
    """Length of a bucket in seconds; grains are 'minute' and 'hour'."""
    try:
        return _GRAIN_SECONDS[grain]
    except KeyError:
        raise ValueError(f"unknown grain {grain!r}; use 'minute' or 'hour'") from None


def bucket_start(ts: Column | str, grain: str) -> Column:
    """Start of the half-open bucket holding ``ts`` (session zone, UTC)."""
    grain_seconds(grain)
    return F.date_trunc(grain, F.col(ts) if isinstance(ts, str) else ts)


def month_key(ts: Column | str) -> Column:
    """Integer month partition key, e.g. 202401."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return (F.year(c) * 100 + F.month(c)).cast("int")


def floor_to_grain(value: dt.datetime | None, grain: str) -> dt.datetime | None:
    """Driver-side floor of a UTC-naive datetime to a bucket boundary."""
    if value is None:
        return None
    step = grain_seconds(grain)
    epoch = dt.datetime(1970, 1, 1)
    seconds = (value - epoch) // dt.timedelta(seconds=1)
    return epoch + dt.timedelta(seconds=seconds - seconds % step)


MICROS = 1_000_000


def floor_micros(value_us: int | None, grain: str) -> int | None:
    """Driver-side floor of epoch microseconds to a bucket boundary."""
    if value_us is None:
        return None
    step = grain_seconds(grain) * MICROS
    return value_us - value_us % step


def micros_literal(value_us: int) -> Column:
    """A timestamp literal from epoch microseconds (no local-zone conversion)."""
    return F.timestamp_micros(F.lit(int(value_us)))
