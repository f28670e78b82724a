"""Time parsing and the 4-hour forecast cycle arithmetic.

A day is cut into six 4-hour cycles.  The first hour of each (00, 04, 08, 12,
16 and 20 h) is the *input hour*: messages issued then feed the forecast.  Its
end is the cycle *origin* (01, 05, ... 21 h) and the next three hours, twelve
15-minute *target buckets*, are forecast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowcast.functions.text import is_missing

#: Text layout of every time cell in the feeds.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
TIME_REGEX = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"

BUCKET_SECONDS = 15 * 60
CYCLE_HOURS = 4
BUCKETS_PER_HOUR = 4
TARGET_BUCKETS = 12


def parse_time(c: Column) -> Column:
    """Text ``yyyy-MM-dd HH:mm:ss`` to a timestamp; anything else (junk, blanks) to null.

    The layout is checked strictly and impossible calendar values such as
    2022-09-31 are rejected, so a bad cell never fails a job.
    """
    return F.when(c.rlike(TIME_REGEX), F.try_to_timestamp(c, F.lit(TIME_FORMAT)))


def is_junk_time(c: Column) -> Column:
    """A time cell that is neither missing nor a valid time."""
    return ~is_missing(c) & parse_time(c).isNull()


def floor_to_bucket(ts: Column, seconds: int = BUCKET_SECONDS) -> Column:
    """Start of the ``seconds``-long bucket holding ``ts`` (buckets include their start)."""
    s = F.unix_seconds(ts)
    return F.timestamp_seconds(s - F.pmod(s, F.lit(seconds)))


def is_input_hour(hour: Column) -> Column:
    """Hours 0, 4, 8, 12, 16 and 20: the observed first hour of each cycle."""
    return F.pmod(hour, F.lit(CYCLE_HOURS)) == 0


def floor_hour(hour: Column) -> Column:
    """Hour of the cycle origin at or before ``hour``: 1, 5, 9, 13, 17 or 21; hour 0 gives 21."""
    return (1 + CYCLE_HOURS * F.floor(F.pmod(hour - 1, F.lit(24)) / CYCLE_HOURS)).cast("int")


def minute_interval(ts: Column) -> Column:
    """Quarter of the hour, 0-3."""
    return F.floor(F.minute(ts) / 15).cast("int")


def horizon_interval(ts: Column) -> Column:
    """Position 0-11 of a target bucket after its cycle origin."""
    h = F.hour(ts)
    return (BUCKETS_PER_HOUR * (h - floor_hour(h)) + minute_interval(ts)).cast("int")


def cycle_origin(ts: Column) -> Column:
    """Origin of the cycle a target bucket belongs to: its date plus ``floor_hour`` hours."""
    return F.timestamp_add("HOUR", floor_hour(F.hour(ts)), F.to_timestamp(F.to_date(ts)))


def input_hour_origin(issued_at: Column) -> Column:
    """Origin fed by a message issued in an input hour: the end of that hour."""
    return F.timestamp_add("HOUR", F.hour(issued_at) + 1, F.to_timestamp(F.to_date(issued_at)))


def day_of_week(ts: Column) -> Column:
    """Monday 0 to Sunday 6."""
    return F.weekday(ts).cast("int")


def add_minutes(ts: Column, minutes) -> Column:
    return F.timestamp_add("MINUTE", minutes if isinstance(minutes, Column) else F.lit(minutes), ts)
