"""Calendar parts of an instant, computed in UTC or in a named zone.

Spark's ``hour``, ``to_date`` and ``date_trunc`` on a TIMESTAMP follow the
session time zone.  Reports here must not, so UTC parts are computed from the
epoch microseconds, and zone parts go through a zone-less wall-clock value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_MINUTE = 60_000_000
_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def _floor_div(col: Column, n: int) -> Column:
    """Integer floor division: an exact multiple of n divided by n."""
    return ((col - F.pmod(col, F.lit(n))) / F.lit(n)).cast("bigint")


def _floor_to(col: Column, n: int) -> Column:
    """Largest multiple of n not above col, in integer arithmetic."""
    return col - F.pmod(col, F.lit(n))


def utc_hour(ts: Column) -> Column:
    """Hour of day 0-23 in UTC (INT)."""
    return F.pmod(_floor_div(F.unix_micros(ts), _MICROS_PER_HOUR), F.lit(24)).cast("int")


def utc_date(ts: Column) -> Column:
    """Calendar date in UTC (DATE)."""
    return F.date_from_unix_date(_floor_div(F.unix_micros(ts), _MICROS_PER_DAY).cast("int"))


def utc_trunc_hour(ts: Column) -> Column:
    """Instant truncated to the whole UTC hour."""
    return F.timestamp_micros(_floor_to(F.unix_micros(ts), _MICROS_PER_HOUR))


def utc_trunc_minute(ts: Column) -> Column:
    """Instant truncated to the whole UTC minute."""
    return F.timestamp_micros(_floor_to(F.unix_micros(ts), _MICROS_PER_MINUTE))


def utc_trunc(ts: Column, seconds: int) -> Column:
    """Instant truncated to a multiple of ``seconds`` since the epoch (UTC-aligned)."""
    return F.timestamp_micros(_floor_to(F.unix_micros(ts), seconds * 1_000_000))


def iso_weekday(date: Column) -> Column:
    """ISO day of week of a DATE: 1 Monday to 7 Sunday."""
    return (F.weekday(date) + 1).cast("int")


def utc_wall_clock(ts: Column) -> Column:
    """The instant as a zone-less UTC wall-clock value (TIMESTAMP_NTZ)."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), epoch)


def local_hour(ts: Column, tz: str) -> Column:
    """Wall-clock hour 0-23 of the instant in zone ``tz``, daylight saving applied."""
    local = F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall_clock(ts))
    return F.hour(local).cast("int")


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, fractional (DOUBLE)."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
