"""Column expressions: time buckets, event-time parsing, message codecs."""

from gridrollup.functions.buckets import bucket_start, floor_to_grain, grain_seconds, month_key
from gridrollup.functions.timeparse import parse_event_time

__all__ = ["bucket_start", "floor_to_grain", "grain_seconds", "month_key", "parse_event_time"]
