"""Clock and calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000

# End date given to subscriptions that are still open.
OPEN_END_DATE = _dt.date(9000, 12, 31)


def shift_hours(local: Column, hours: int) -> Column:
    """Shift a checkout-local time by a fixed number of hours (no daylight saving)."""
    return local + F.make_dt_interval(F.lit(0), F.lit(hours))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def month_start(d: Column) -> Column:
    """First day of the month of a date or local time."""
    return F.trunc(F.to_date(d), "month")


def utc_month_start(ts: Column) -> Column:
    """First day of the UTC month of an instant."""
    return F.trunc(utc_date(ts), "month")


def round_half_up_tenths(numerator: Column, per_unit: int) -> Column:
    """``numerator / per_unit`` rounded to one decimal, halves upward, exact for longs."""
    tenth = per_unit // 10
    shifted = numerator.cast("decimal(38,0)") + F.lit(tenth // 2)
    # Whole tenths are divided without a remainder, so no digit is rounded on the way.
    whole = shifted - F.pmod(shifted, F.lit(tenth).cast("decimal(38,0)"))
    return (whole / F.lit(tenth).cast("decimal(38,0)")).cast("double") / F.lit(10.0)


def ntz_literal(value: _dt.datetime | str) -> Column:
    """A local (zone-less) timestamp literal."""
    return F.lit(str(value)).cast("timestamp_ntz")


def utc_instant(value: _dt.datetime) -> Column:
    """An instant given by its UTC wall time, independent of the session zone."""
    epoch = _dt.datetime(1970, 1, 1)
    return F.timestamp_micros(F.lit((value.replace(tzinfo=None) - epoch) // _dt.timedelta(microseconds=1)))


def local_micros(local: Column) -> Column:
    """Microseconds of a local (zone-less) time since 1970-01-01 00:00, with no zone rules applied."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), local)


def local_hour(local: Column) -> Column:
    """The full hour of a local (zone-less) time, with no zone rules applied."""
    hours = F.floor(local_micros(local) / F.lit(3_600_000_000)).cast("int")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), hours)
