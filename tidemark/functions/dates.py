"""Calendar helpers as native Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_start(c) -> Column:
    """Date of the Monday on or before the date of ``c``."""
    return F.trunc(F.to_date(_col(c)), "week")


def week_start_ts(c) -> Column:
    """Midnight of the Monday on or before ``c``, as timestamp_ntz.

    Goes through the date so that a timestamp_ntz input never picks up the
    session time zone.
    """
    return week_start(c).cast("timestamp_ntz")


def month_start(c) -> Column:
    """First day of the calendar month of ``c``."""
    return F.trunc(F.to_date(_col(c)), "month")


def midnight(c) -> Column:
    """A date as timestamp_ntz at midnight."""
    return F.to_date(_col(c)).cast("timestamp_ntz")


def logical_date(text) -> Column:
    """Run date from a logical timestamp text: its first ten characters as
    yyyy-MM-dd, with no time-zone conversion. Unparseable text gives null."""
    return F.try_to_date(F.substring(_col(text), 1, 10), "yyyy-MM-dd")


def date_text(c) -> Column:
    return F.date_format(_col(c), "yyyy-MM-dd")


def next_day_text(c) -> Column:
    """The next calendar day as yyyy-MM-dd text (not the next weekday)."""
    return F.date_format(F.date_add(F.to_date(_col(c)), 1), "yyyy-MM-dd")


def add_weekdays(day, h) -> Column:
    """The h-th weekday (Monday to Friday) after ``day``; holidays ignored.

    With w = weekday(day) (0 = Monday) the offset in calendar days is
    h + 2 * ((least(w, 4) + h) div 5) - greatest(w - 4, 0).
    """
    d = F.to_date(_col(day))
    h = _col(h) if not isinstance(h, int) else F.lit(h)
    w = F.weekday(d)
    offset = h + F.lit(2) * ((F.least(w, F.lit(4)) + h) / F.lit(5)).cast("int") \
        - F.greatest(w - F.lit(4), F.lit(0))
    return F.date_add(d, offset.cast("int"))


def seconds_between(start, end) -> Column:
    """Seconds from ``start`` to ``end`` as a double, microseconds kept."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)).cast("double") / F.lit(1e6)
