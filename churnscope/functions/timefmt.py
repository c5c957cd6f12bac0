"""Time readings of event date texts, calendar buckets and elapsed-time units.

Event dates arrive as text such as ``2019-03-02T12:00:00Z``,
``2019-03-02T12:00:00.123Z``, ``2019-03-02T12:00:00+00:00``,
``2019-03-02T12:00:00-05:00`` or ``2019-03-02 12:00:00`` (a UTC clock).
The analyses read them two ways:

* the *wall time*: the clock as written, any zone suffix ignored;
* the *UTC reading*: the wall time minus the written offset.

All expressions here are pure functions of their inputs and never depend on
the session time zone: timestamps are ``TIMESTAMP_NTZ`` throughout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted start of a date text: a date, 'T' or a space, then a clock.
DATE_PREFIX = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}"

EPOCH_TEXT = "1970-01-01 00:00:00"
MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_time(text: Column | str) -> Column:
    """The clock as written (milliseconds kept, zone ignored); NULL if unreadable."""
    t = _col(text)
    return F.when(t.rlike(DATE_PREFIX), t.try_cast("timestamp_ntz"))


def offset_seconds(text: Column | str) -> Column:
    """Seconds east of UTC written at the end of the text (``-05:00``, ``+0000``); 0 for 'Z' or no zone.

    Only the last six characters are examined, with fixed positions, and a
    final 'Z' settles the matter, so the common forms cost no regular expression.
    """
    t = _col(text)
    six, five = F.right(t, F.lit(6)), F.right(t, F.lit(5))
    with_colon = six.rlike(r"^[+-]\d{2}:\d{2}$")
    without = five.rlike(r"^[+-]\d{4}$")
    suffix = F.when(with_colon, F.concat(F.substring(six, 1, 3), F.substring(six, 5, 2))).when(without, five)
    sign = F.when(F.substring(suffix, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    seconds = F.substring(suffix, 2, 2).cast("int") * 3600 + F.substring(suffix, 4, 2).cast("int") * 60
    return F.when(t.endswith("Z"), F.lit(0)).otherwise(F.coalesce(sign * seconds, F.lit(0)))


def utc_time(text: Column | str) -> Column:
    """The UTC reading: wall time minus the written offset (-05:00 adds 5 hours)."""
    return F.timestamp_add("SECOND", -offset_seconds(text), wall_time(text))


def add_hours(ts: Column | str, hours: int) -> Column:
    """``ts`` plus a whole number of hours."""
    return F.timestamp_add("HOUR", F.lit(hours), _col(ts))


def add_days(ts: Column | str, days: int) -> Column:
    """``ts`` plus a whole number of 24-hour days."""
    return F.timestamp_add("DAY", F.lit(days), _col(ts))


def month_start(ts: Column | str) -> Column:
    """First instant of the calendar month of ``ts``, as TIMESTAMP_NTZ."""
    return F.trunc(F.to_date(_col(ts)), "MM").cast("timestamp_ntz")


def year_start(ts: Column | str) -> Column:
    """First instant of the calendar year of ``ts``, as TIMESTAMP_NTZ."""
    return F.trunc(F.to_date(_col(ts)), "YYYY").cast("timestamp_ntz")


def warehouse_month(ts: Column | str, shift_hours: int = 5) -> Column:
    """The warehouse month bucket: month of the wall time read as UTC-5.

    The warehouse reads a zoneless wall time as EST (five hours behind UTC)
    before truncating in UTC, so ``2019-01-31 21:00`` falls in February.
    """
    return month_start(add_hours(ts, shift_hours))


def warehouse_year(ts: Column | str, shift_hours: int = 5) -> Column:
    """The warehouse year bucket, shifted like ``warehouse_month``."""
    return year_start(add_hours(ts, shift_hours))


def exploration_month(ts: Column | str, shift_hours: int = -5) -> Column:
    """The exploration month label: last day of the month of the UTC time shown in EST."""
    return F.last_day(F.to_date(add_hours(ts, shift_hours)))


def days_truncated(start: Column | str, end: Column | str) -> Column:
    """Whole days in ``end - start``, truncated toward zero (-12 h gives 0)."""
    return F.timestamp_diff("DAY", _col(start), _col(end))


def days_floored(start: Column | str, end: Column | str) -> Column:
    """Whole days in ``end - start``, rounded down (-12 h gives -1)."""
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("bigint")


def seconds_floored(start: Column | str, end: Column | str) -> Column:
    """Whole seconds in ``end - start``, rounded down."""
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")


def hours_floored(start: Column | str, end: Column | str) -> Column:
    """Whole hours in ``end - start``, rounded down."""
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return F.floor(micros / F.lit(3_600_000_000)).cast("bigint")


def time_bucket(ts: Column | str, seconds: int) -> Column:
    """Index of the fixed-width time bucket holding ``ts`` (buckets start at the epoch)."""
    micros = F.timestamp_diff("MICROSECOND", F.lit(EPOCH_TEXT).cast("timestamp_ntz"), _col(ts))
    return F.floor(micros / F.lit(seconds * 1_000_000)).cast("bigint")
