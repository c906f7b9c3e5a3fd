"""Calendar expressions: integer date keys, date parts and Portuguese names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.schemas import MONTH_NAMES, UNKNOWN_KEY, WEEKDAY_NAMES


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(c: str | Column) -> Column:
    """Date or timestamp as the integer yyyyMMdd; NULL stays NULL."""
    c = _col(c)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def date_key_or_unknown(c: str | Column) -> Column:
    """Like :func:`date_key` but a missing date gives the unknown key ``-1``."""
    return F.coalesce(date_key(c), F.lit(UNKNOWN_KEY))


def key_year(key: str | Column) -> Column:
    return (_col(key) / 10000).cast("int")


def key_month(key: str | Column) -> Column:
    return ((_col(key) / 100).cast("int") % 100).cast("int")


def key_to_date(key: str | Column) -> Column:
    k = _col(key)
    return F.make_date((k / 10000).cast("int"), ((k / 100).cast("int") % 100), k % 100)


def day_of_week(c: str | Column) -> Column:
    """Weekday number with Sunday as 0 and Saturday as 6."""
    return (F.dayofweek(_col(c)) - 1).cast("int")


def is_weekend(c: str | Column) -> Column:
    return day_of_week(c).isin(0, 6)


def month_name(month: str | Column) -> Column:
    """Portuguese month name of a month number 1..12."""
    return F.element_at(F.array(*[F.lit(n) for n in MONTH_NAMES]), _col(month).cast("int"))


def weekday_name(weekday: str | Column) -> Column:
    """Portuguese weekday name of a weekday number 0 (Sunday) .. 6."""
    return F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), _col(weekday).cast("int") + 1)


def month_start(year: str | Column, month: str | Column) -> Column:
    return F.make_date(_col(year), _col(month), F.lit(1))


def days_between(start: str | Column, end: str | Column) -> Column:
    """Calendar days from ``start`` to ``end``; times of day are ignored."""
    return F.datediff(_col(end).cast("date"), _col(start).cast("date")).cast("int")


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Exact seconds from ``start`` to ``end`` as a decimal, negative when reversed.

    The timestamps carry no time zone, so the difference is taken on their
    wall-clock values and never shifts with the session's zone or its
    daylight-saving changes.
    """
    s, e = _col(start), _col(end)
    days = F.datediff(e.cast("date"), s.cast("date")).cast("long")
    return (days * 86400 + _second_of_day(e) - _second_of_day(s)).cast("decimal(20,0)")


def _second_of_day(c: Column) -> Column:
    return F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)
