"""UTC time arithmetic that does not depend on the session time zone.

Spark's `to_date`, `date_trunc` and `date_format` follow `spark.sql.session.timeZone`.
The data model is defined in UTC, so these helpers work on epoch microseconds
instead and give the same answer in every session.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros_of(value) -> int:
    """Microseconds since the epoch of a UTC instant given as datetime or ISO text.

    Naive datetimes and text without an offset are read as UTC, never in the
    session time zone.  A number is taken as seconds.
    """
    if isinstance(value, (int, float)):
        return round(value * MICROS_PER_SECOND)
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return (value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)


def instant(value) -> Column:
    """A timestamp literal for whatever `micros_of` takes; a Column is returned as it is."""
    return value if isinstance(value, Column) else F.timestamp_micros(F.lit(micros_of(value)))


def epoch_micros(ts) -> Column:
    return F.unix_micros(_col(ts))


def floor_to(ts, seconds: int) -> Column:
    """The instant floored to a whole multiple of `seconds` since the epoch."""
    us = epoch_micros(ts)
    step = F.lit(seconds * MICROS_PER_SECOND)
    return F.timestamp_micros(us - F.pmod(us, step))


def ceil_to(ts, seconds: int) -> Column:
    """The smallest whole multiple of `seconds` since the epoch at or after the instant."""
    us = epoch_micros(ts)
    step = F.lit(seconds * MICROS_PER_SECOND)
    rem = F.pmod(us, step)
    return F.timestamp_micros(F.when(rem == 0, us).otherwise(us - rem + step))


def utc_minute(ts) -> Column:
    return floor_to(ts, 60)


def utc_hour(ts) -> Column:
    return floor_to(ts, 3600)


def utc_day(ts) -> Column:
    """The UTC calendar date of an instant."""
    us = epoch_micros(ts)
    day_us = F.lit(SECONDS_PER_DAY * MICROS_PER_SECOND)
    return F.date_from_unix_date(((us - F.pmod(us, day_us)) / day_us).cast("int"))


def whole_seconds_between(later, earlier) -> Column:
    """`later - earlier` in whole seconds, rounded down."""
    diff = epoch_micros(later) - epoch_micros(earlier)
    step = F.lit(MICROS_PER_SECOND)
    return ((diff - F.pmod(diff, step)) / step).cast("long")


def utc_text(ts, offset_seconds: int = 0) -> Column:
    """`yyyy-MM-dd HH:mm:ss` text of the wall time at a fixed UTC offset, sub-seconds truncated."""
    us = epoch_micros(ts) + F.lit(offset_seconds * MICROS_PER_SECOND)
    secs = ((us - F.pmod(us, F.lit(MICROS_PER_SECOND))) / MICROS_PER_SECOND).cast("long")
    day_secs = F.pmod(secs, F.lit(SECONDS_PER_DAY))
    days = ((secs - day_secs) / SECONDS_PER_DAY).cast("int")
    return F.when(us.isNotNull(), F.format_string(
        "%s %02d:%02d:%02d",
        F.date_from_unix_date(days).cast("string"),
        (day_secs / 3600).cast("int"),
        F.pmod((day_secs / 60).cast("int"), F.lit(60)),
        F.pmod(day_secs, F.lit(60)).cast("int"),
    ))
