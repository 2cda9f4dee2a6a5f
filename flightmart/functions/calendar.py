"""Time parsing and calendar parts, independent of the session time zone.

All warehouse times are zoneless (``timestamp_ntz``): an ISO text keeps its
wall clock and loses its offset, and epoch seconds are read as UTC wall clock.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_clock(c: Column | str) -> Column:
    """ISO 8601 text to ``timestamp_ntz``, keeping the wall clock and dropping any offset."""
    return _col(c).try_cast("timestamp_ntz")


def epoch_seconds_to_ntz(c: Column | str) -> Column:
    """Epoch seconds (number or numeric text) to a zoneless UTC timestamp; NULL if not numeric."""
    micros = F.round(_col(c).try_cast("double") * F.lit(1_000_000)).try_cast("bigint")
    return F.timestamp_add("MICROSECOND", micros, F.expr(_EPOCH))


def epoch_micros(c: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 to a zoneless timestamp, read as UTC wall clock.

    Built from the calendar parts, which are zone-free on ``timestamp_ntz``
    (``timestamp_diff`` goes through the session time zone and is off by an
    hour for wall-clock times that a daylight-saving change skips there).
    """
    t = _col(c)
    days = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("bigint")
    seconds = days * 86_400 + F.hour(t) * 3_600 + F.minute(t) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), t) * 1_000_000).cast("bigint")


def micros_to_ntz(c: Column | str) -> Column:
    """The reverse of ``epoch_micros``."""
    return F.timestamp_add("MICROSECOND", _col(c), F.expr(_EPOCH))


def utc_instant(c: Column | str) -> Column:
    """A zoneless UTC wall-clock time as an instant (``timestamp``), whatever the session time zone."""
    return F.timestamp_micros(epoch_micros(c))


def instant_to_ntz(c: Column | str) -> Column:
    """An instant back to its zoneless UTC wall clock, whatever the session time zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(c)), F.expr(_EPOCH))


def utc_now() -> Column:
    """The current time as a zoneless UTC wall clock, one value per query."""
    return instant_to_ntz(F.current_timestamp())


def hour_start(c: Column | str) -> Column:
    """A zoneless time floored to its hour (``date_trunc`` would go through the session time zone)."""
    return F.timestamp_add("HOUR", F.hour(_col(c)), F.to_date(_col(c)).cast("timestamp_ntz"))


def week_start(c: Column | str) -> Column:
    """The Monday of a zoneless time's ISO week, as a date."""
    return F.date_sub(F.to_date(_col(c)), F.weekday(_col(c)))


def date_key(c: Column | str) -> Column:
    """Calendar key YYYYMMDD as an integer."""
    return F.date_format(_col(c), "yyyyMMdd").cast("int")


def iso_weekday(c: Column | str) -> Column:
    """ISO weekday, Monday 1 to Sunday 7."""
    return F.weekday(_col(c)) + 1


def is_weekend(c: Column | str) -> Column:
    return F.weekday(_col(c)) >= 5


def iso_week(c: Column | str) -> Column:
    """ISO week number (stored beside the calendar year, not the ISO year)."""
    return F.weekofyear(_col(c))


def month_name(c: Column | str) -> Column:
    """Full English month name, e.g. 'January'."""
    return F.date_format(_col(c), "MMMM")


def weekday_name(c: Column | str) -> Column:
    """Full English weekday name, e.g. 'Monday'."""
    return F.date_format(_col(c), "EEEE")
