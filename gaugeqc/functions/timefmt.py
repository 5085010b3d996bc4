"""Timestamp parsing for reading times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugeqc.functions.text import strip_ws

# yyyy-MM-dd HH:mm:ss with a space or a T before the time, nothing else.
READING_TIME_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})$"


def parse_reading_time(c) -> Column:
    """Parse the raw Timestamp text into a zone-less timestamp.

    Outer white space is removed first. Text that is not a real calendar time
    (junk, hour 24, second 60, February 30) gives NULL instead of failing, so one
    bad cell never stops a job. The shape is checked with one regular expression and
    the fields are then cut at fixed positions; make_timestamp_ntz makes the result
    independent of the session time zone.
    """
    t = strip_ws(F.col(c) if isinstance(c, str) else c)

    def part(start: int, length: int) -> Column:
        return F.substring(t, start, length).cast("int")

    return F.when(
        t.rlike(READING_TIME_PATTERN) & (part(18, 2) < 60),
        F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2)),
    )


def epoch_seconds(c) -> Column:
    """Seconds since 1970-01-01 00:00:00 of a zone-less timestamp, independent of the session zone."""
    t = F.col(c) if isinstance(c, str) else c
    return (
        F.unix_date(F.to_date(t)).cast("long") * 86400
        + F.hour(t).cast("long") * 3600
        + F.minute(t).cast("long") * 60
        + F.second(t).cast("long")
    )


def seconds_between(start, end) -> Column:
    """Whole seconds from start to end (zone-less timestamps, no daylight-saving shifts)."""
    return epoch_seconds(end) - epoch_seconds(start)


def from_epoch_seconds(c) -> Column:
    """The zone-less timestamp a given number of seconds after 1970-01-01 00:00:00."""
    s = F.col(c) if isinstance(c, str) else c
    days = F.floor(s / F.lit(86400)).cast("int")
    rest = (s - days.cast("long") * 86400).cast("int")
    return F.timestamp_add("SECOND", rest, F.date_from_unix_date(days).cast("timestamp_ntz"))
