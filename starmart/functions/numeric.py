"""Exact rounded aggregates.

Means are a decimal sum divided by a count and rounded once, half away from zero.
Decimal division keeps only some places, so rounding its result would round
twice; the quotient is therefore found by whole-number division.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded_quotient(total: str | Column, parts: str | Column, scale: int, result_type: str) -> Column:
    """``total / parts`` rounded once to ``scale`` places, half away from zero; NULL when ``parts`` is 0.

    ``total`` has at most two decimal places and ``parts`` is a whole number.
    """
    total, parts = _col(total).cast("decimal(28,2)"), _col(parts).cast("decimal(20,0)")
    doubled = F.abs(total) * F.lit(2 * 10**scale).cast("decimal(8,0)")
    whole = F.call_function("div", (doubled + parts).cast("decimal(38,2)"), F.nullif(parts * 2, F.lit(0)))
    size = whole.cast("decimal(20,0)") * F.expr(f"CAST({10.0**-scale:.{scale}f} AS DECIMAL({scale + 1},{scale}))")
    return F.when(total < 0, -size).otherwise(size).cast(result_type)


def exact_mean(
    c: str | Column, scale: int, result_type: str, input_type: str = "decimal(20,2)"
) -> Column:
    """Mean of the non-NULL values, rounded half away from zero; NULL when none.

    Values are cast to ``input_type`` (a decimal wide enough to hold them
    exactly) so the sum and the division are exact decimal arithmetic.
    """
    c = _col(c)
    total = F.sum(c.cast(input_type))
    return rounded_quotient(total, F.count(c), scale, result_type)


def ratio_pct(part: str | Column, whole: str | Column, result_type: str = "decimal(5,2)") -> Column:
    """``100 * part / whole`` rounded half away from zero to two places; NULL when whole is 0."""
    p = _col(part).cast("decimal(20,0)")
    w = _col(whole).cast("decimal(20,0)")
    return F.round(F.try_divide(p * 100, w), 2).cast(result_type)


def flag_pct(flag: str | Column, result_type: str = "decimal(5,2)") -> Column:
    """Aggregate: percentage of non-NULL ``flag`` values that are true, two places."""
    f = _col(flag)
    return ratio_pct(F.count_if(f), F.count(f), result_type)


def money_sum(c: str | Column) -> Column:
    """Sum of non-NULL amounts as ``decimal(20,2)``; NULL when there are none."""
    return F.sum(_col(c)).cast("decimal(20,2)")
