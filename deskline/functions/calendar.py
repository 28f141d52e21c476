"""UTC calendar parts of instants, independent of the session time zone.

All desk times are instants (``TIMESTAMP``).  Years, months and days are taken
in UTC.  ``utc_wall`` turns an instant into its UTC wall-clock time
(``TIMESTAMP_NTZ``), on which calendar functions do not depend on
``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskline.session import session_time_zone

MICROS_PER_DAY = 86_400_000_000


def utc_wall(ts: Column) -> Column:
    tz = session_time_zone()
    if tz in ("UTC", "Etc/UTC", "Z", "+00:00", "GMT"):
        return ts.cast("timestamp_ntz")
    return F.convert_timezone(F.lit(tz), F.lit("UTC"), ts.cast("timestamp_ntz"))


def from_utc_wall(ntz: Column) -> Column:
    """The instant whose UTC wall-clock time is ``ntz``."""
    tz = session_time_zone()
    if tz in ("UTC", "Etc/UTC", "Z", "+00:00", "GMT"):
        return ntz.cast("timestamp")
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), ntz).cast("timestamp")


def utc_year2(ts: Column) -> Column:
    """Two-digit UTC year, '26' for 2026."""
    return F.lpad((F.year(utc_wall(ts)) % 100).cast("string"), 2, "0")


def utc_month(ts: Column) -> Column:
    """UTC calendar month as 'yyyy-MM'."""
    return F.date_format(utc_wall(ts), "yyyy-MM")


def utc_date(ts: Column) -> Column:
    return F.to_date(utc_wall(ts))


def fractional_days(end: Column, start: Column) -> Column:
    """``end - start`` in days, seconds / 86400 (not counted midnights)."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(float(MICROS_PER_DAY))


def round_half_up(x: Column) -> Column:
    """Round to a whole number with halves going upward (2.5 to 3, -2.5 to -2)."""
    return F.floor(x + F.lit(0.5)).cast("bigint")


def instant(value: str | datetime) -> Column:
    """A TIMESTAMP literal for a UTC time given as text or a datetime."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return F.lit(value).cast("timestamp")
