"""UTC calendar buckets that do not depend on the session time zone.

Reports group by the UTC day, hour or month of a timestamp. ``to_date`` and
``date_trunc`` follow ``spark.sql.session.timeZone``; these helpers work on
epoch microseconds instead, so results are the same in every session.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_US_PER_DAY = 86_400_000_000
_US_PER_HOUR = 3_600_000_000


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_US_PER_DAY)).cast("int"))


def utc_month(ts: Column) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC hour containing a timestamp."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(_US_PER_HOUR)) * F.lit(_US_PER_HOUR))


def utc_midnight(day: Column) -> Column:
    """Timestamp of 00:00 UTC on a date."""
    return F.timestamp_micros(F.unix_date(day).cast("long") * F.lit(_US_PER_DAY))


def millis_between(start: Column, end: Column) -> Column:
    """Milliseconds from ``start`` to ``end`` as a double."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1000.0)
