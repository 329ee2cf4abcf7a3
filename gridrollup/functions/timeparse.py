"""Event-time text to whole-second UTC timestamps.

Producers send several spellings of the same instant.  Each accepted shape is
recognised by an anchored pattern first, rewritten to ISO form if it has another,
and only then cast to a timestamp.  Guarding by shape matters: the bare cast
reads a time of day as today's date and accepts partial dates.  Anything else,
and any impossible calendar date, gives NULL.

Accepted shapes (surrounding white space ignored; fractions dropped, never
rounded):

* ``YYYY-MM-DD`` alone (midnight), or followed by ``T`` or a space and
  ``HH:MM:SS`` with an optional fraction and an optional ``Z`` or
  ``+HH:MM`` / ``-HH:MM`` offset (no suffix means UTC);
* exactly 10 digits: epoch seconds;
* exactly 14 digits: ``YYYYMMDDHHMMSS``;
* ``Ddd, DD Mon YYYY HH:MM:SS GMT`` (the weekday is not checked);
* day-first ``DD/MM/YYYY HH:MM:SS``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"
ISO_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(?:\.\d+)?(?:Z|[+-]\d{2}:\d{2})?$"
EPOCH_PATTERN = r"^\d{10}$"
COMPACT_PATTERN = r"^(\d{4})(\d{2})(\d{2})(\d{2})(\d{2})(\d{2})$"
RFC1123_PATTERN = r"^[A-Za-z]{3}, (\d{2}) ([A-Za-z]{3}) (\d{4}) (\d{2}:\d{2}:\d{2}) GMT$"
DAY_FIRST_PATTERN = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}:\d{2}:\d{2})$"
# English month abbreviations used by RFC 1123 dates, January first.
MONTH_ABBREVIATIONS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")


def strip_text(text: Column) -> Column:
    """Text without surrounding white space."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def canonical_time_text(s: Column) -> Column:
    """ISO text for the calendar shapes of a stripped text, else NULL.

    Only the branch whose shape matches evaluates its extractions.
    """

    def g(pattern: str, idx: int) -> Column:
        return F.regexp_extract(s, pattern, idx)

    month_no = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), g(RFC1123_PATTERN, 2))
    rfc = F.concat(
        g(RFC1123_PATTERN, 3), F.lit("-"), F.lpad(month_no.cast("string"), 2, "0"), F.lit("-"),
        g(RFC1123_PATTERN, 1), F.lit(" "), g(RFC1123_PATTERN, 4),
    )
    return (F.when(s.rlike(ISO_PATTERN), s)
            .when(s.rlike(DATE_PATTERN), F.concat(s, F.lit(" 00:00:00")))
            .when(s.rlike(COMPACT_PATTERN), F.regexp_replace(s, COMPACT_PATTERN, "$1-$2-$3 $4:$5:$6"))
            .when(s.rlike(RFC1123_PATTERN), F.when(month_no > 0, rfc))
            .when(s.rlike(DAY_FIRST_PATTERN), F.regexp_replace(s, DAY_FIRST_PATTERN, "$3-$2-$1 $4")))


def parse_stripped_time(s: Column) -> Column:
    """As :func:`parse_event_time` for a text already stripped of white space.

    Pass a column reference: the text is used by several branches.
    """
    # No offset in the text means the session zone, which jobs pin to UTC.
    from_calendar = canonical_time_text(s).try_cast("timestamp")
    from_epoch = F.timestamp_seconds(s.try_cast("long"))
    parsed = F.when(s.rlike(EPOCH_PATTERN), from_epoch).otherwise(from_calendar)
    return F.date_trunc("second", parsed)


def parse_event_time(text: Column | str) -> Column:
    """Whole-second UTC timestamp for an accepted event-time text, else NULL."""
    c = F.col(text) if isinstance(text, str) else text
    return parse_stripped_time(strip_text(c))
