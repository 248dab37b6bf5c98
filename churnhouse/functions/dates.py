"""Calendar arithmetic on instants, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _utc_calendar_date(shifted: Column) -> Column:
    # Days since the epoch of an instant, read on a UTC clock.
    return F.date_from_unix_date(F.floor(F.unix_seconds(shifted) / _SECONDS_PER_DAY).cast("int"))


def local_date(ts: Column | str, tz: str) -> Column:
    """Calendar date of an instant on the wall clock of ``tz``; NULL stays NULL."""
    return _utc_calendar_date(F.from_utc_timestamp(_col(ts), tz))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant on a UTC clock; NULL stays NULL."""
    return _utc_calendar_date(_col(ts))


def wall_clock_text_to_utc_date(text: Column | str, tz: str) -> Column:
    """Read the first 19 characters of exported text as wall-clock time in ``tz``.

    The instant is then reduced to its UTC calendar date, so a local midnight
    east of Greenwich lands on the previous day. Text that is not a timestamp
    stops the job, as the source system would.
    """
    wall_clock = F.substring(_col(text), 1, 19).cast("timestamp_ntz")
    return F.convert_timezone(F.lit(tz), F.lit("UTC"), wall_clock).cast("date")


def month_diff(start: Column | str, end: Column | str) -> Column:
    """Month boundaries crossed from ``start`` to ``end``: 31 Jan to 1 Feb is 1."""
    s, e = _col(start), _col(end)
    return ((F.year(e) - F.year(s)) * 12 + F.month(e) - F.month(s)).cast("bigint")
