"""Time expressions. None of them depends on the session or host time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Observation times the feed sends: a date, a space or 'T', a time with an
# optional fraction, and an optional 'Z' or +hh:mm / -hh:mm offset.
OBSERVATION_TEXT = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"
_ZONED = r"(Z|[+-]\d{2}:\d{2})\z"


def parse_instant(text: Column) -> Column:
    """Parse an observation time into an instant (TIMESTAMP).

    Text without a zone is UTC; 'Z' or an offset names the instant
    exactly. Anything else, including impossible dates, gives NULL. The
    zone is always made explicit before parsing, so the session time zone
    plays no part.
    """
    spaced = F.regexp_replace(text, "T", " ")
    zoned = F.when(text.rlike(_ZONED), spaced).otherwise(F.concat(spaced, F.lit("Z")))
    # Keep at most microseconds; finer digits are dropped, not rounded.
    micro = F.regexp_replace(zoned, r"(\.\d{6})\d+", "$1")
    parsed = F.try_to_timestamp(micro, F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]XXX"))
    return F.when(text.rlike(OBSERVATION_TEXT), parsed)


def wall_clock(ts: Column, tz: str = "UTC") -> Column:
    """Wall-clock date and time (TIMESTAMP_NTZ) of an instant in zone ``tz``.

    Daylight-saving rules of that date apply. The UTC wall clock is counted
    from the epoch and converted once, so the session time zone plays no part.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), F.timestamp_add("MICROSECOND", F.unix_micros(ts), epoch))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.to_date(wall_clock(ts, "UTC"))


def time_of_day(ts: Column, tz: str = "UTC") -> Column:
    """'HH:mm:ss' of an instant in ``tz``: hours 00 to 23, fractions dropped."""
    return F.date_format(wall_clock(ts, tz), "HH:mm:ss")


def day_start(day: Column) -> Column:
    """Midnight of a date, as stored in the day table (TIMESTAMP_NTZ)."""
    return F.to_timestamp_ntz(F.date_format(day, "yyyy-MM-dd"), F.lit("yyyy-MM-dd"))
