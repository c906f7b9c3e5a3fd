"""Typing of staged text: timestamps, integers and money.

Each target type has a validity predicate (NULL text is always valid) and a
parser. Parsers are strict: ANSI casts raise on malformed input, so a load that
skipped validation still fails instead of silently producing NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.schemas import MONEY_TYPE, TIMESTAMP_FORMAT

# Shapes accepted for each staged type, checked on the trimmed text.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
INTEGER_PATTERN = r"^[+-]?\d+$"
MONEY_PATTERN = r"^[+-]?\d+(\.\d{1,2})?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: str | Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text without time zone; NULL stays NULL."""
    return F.to_timestamp_ntz(_col(c), F.lit(TIMESTAMP_FORMAT))


def parse_int(c: str | Column) -> Column:
    return _col(c).cast("int")


def parse_money(c: str | Column) -> Column:
    return _col(c).cast(MONEY_TYPE)


PARSERS = {"timestamp": parse_timestamp, "int": parse_int, "money": parse_money}


def parse_as(c: str | Column, kind: str) -> Column:
    return PARSERS[kind](c)


def is_valid(c: str | Column, kind: str) -> Column:
    """True when the (already trimmed) text is NULL or has the form of ``kind``.

    A timestamp must have the exact shape and name a real date and time, an
    integer only digits, and money be a plain decimal with at most two places.
    Values too large for their column are well-formed; the bounds check reports
    them, and casting them stops a load.
    """
    c = _col(c)
    if kind == "timestamp":
        ok = c.rlike(TIMESTAMP_PATTERN) & F.try_to_timestamp(c, F.lit(TIMESTAMP_FORMAT)).isNotNull()
    elif kind == "int":
        ok = c.rlike(INTEGER_PATTERN)
    elif kind == "money":
        ok = c.rlike(MONEY_PATTERN)
    else:
        raise ValueError(f"unknown staged type {kind!r}")
    return c.isNull() | ok
