"""Time keys derived from zoneless wall-clock pickup times.

Every expression here works on ``timestamp_ntz`` values and gives the same
answer under any session time zone, daylight-saving gaps included: none of
them passes through ``date_trunc``, ``date_format`` or ``from_unixtime``,
which interpret a time in the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def epoch_ntz() -> Column:
    """1970-01-01 00:00:00 as a zoneless timestamp."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def pickup_hour(ts: Column) -> Column:
    """Hour of day, 0 to 23."""
    return F.hour(ts)


def pickup_date(ts: Column) -> Column:
    """Calendar date."""
    return ts.cast("date")


def pickup_year(ts: Column) -> Column:
    """Calendar year."""
    return F.year(ts)


def pickup_month(ts: Column) -> Column:
    """Calendar month as text, ``yyyy-MM``."""
    return F.when(ts.isNotNull(), F.format_string("%04d-%02d", F.year(ts), F.month(ts)))


def floor_bucket(ts: Column, minutes: int = 5) -> Column:
    """Start of the ``minutes``-wide slot of the hour that holds ``ts``.

    Slots restart at every full hour, so with 7 minutes the last slot of an
    hour runs from minute 56 to 59.  Seconds and fractions are cleared.
    """
    if not 1 <= minutes <= 60:
        raise ValueError(f"bucket width must be 1 to 60 minutes, got {minutes}")
    minute = F.minute(ts)
    return F.make_timestamp_ntz(
        F.year(ts),
        F.month(ts),
        F.dayofmonth(ts),
        F.hour(ts),
        minute - minute % F.lit(minutes),
        F.lit(0),
    )


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to ``ts``, both read as wall-clock times.

    Built from the calendar day and the clock fields, which never consult the
    session time zone (``timestamp_diff`` and ``unix_timestamp`` do, and move
    times inside a daylight-saving gap).
    """
    days = F.date_diff(ts.cast("date"), F.lit("1970-01-01").cast("date")).cast("bigint")
    clock = F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)
    return days * F.lit(86400) + clock.cast("bigint")


def nearest_bucket_id(ts: Column, width_seconds: int = 300) -> Column:
    """Number of the nearest ``width_seconds`` mark counted from 1970, halves rounding up.

    A 64-bit id: ``floor((s + width/2) / width)``.  With five-minute marks
    10:02:29 maps to the 10:00 mark, 10:02:30 to 10:05, and 23:57:30 to the
    next day.
    """
    return F.floor((epoch_seconds(ts) * 2 + F.lit(width_seconds)) / F.lit(2 * width_seconds))


def bucket_label(bucket_id: Column, width_seconds: int = 300) -> Column:
    """The wall-clock time of a mark as text, ``yyyy-MM-dd HH:mm:ss``."""
    mark = F.timestamp_add("SECOND", bucket_id * F.lit(width_seconds), epoch_ntz())
    return mark.cast("string")
