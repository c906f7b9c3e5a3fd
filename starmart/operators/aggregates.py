"""Aggregate expressions used by the dimension and fact builders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def centroid_component(c: str | Column, scale: int = 10) -> Column:
    """Arithmetic mean of a coordinate, exact in decimal, rounded to ``scale`` places.

    Summing decimals makes the mean independent of the order rows arrive in.
    """
    return F.round(F.avg(_col(c).cast("decimal(24,16)")), scale).cast(f"decimal(15,{scale})")


def first_non_null(c: str | Column, order: str | Column) -> Column:
    """The non-NULL value of ``c`` with the smallest ``order`` in the group."""
    c = _col(c)
    return F.min_by(c, F.when(c.isNotNull(), _col(order)))


def dominant_value(value: str | Column, weight: str | Column, tiebreak: str | Column) -> Column:
    """``value`` of the row with the largest ``weight``.

    NULL weights rank last; ties go to the smallest ``tiebreak``. Ordering by a
    struct also works when every weight is NULL, where a plain ``max_by``
    returns NULL.
    """
    w = _col(weight)
    return F.max_by(_col(value), F.struct(w.isNotNull(), w, -_col(tiebreak)))


def item_and_order_counts(order_id: str = "order_id") -> list[Column]:
    """Row count as ``items`` and exact distinct order count as ``orders``."""
    return [F.count(F.lit(1)).alias("items"), F.count_distinct(F.col(order_id)).alias("orders")]
