"""Integrity checks that return their violations as rows.

A check passes when its result is empty (or every count is zero). Loads call
:func:`require_empty` / :func:`require_zero` before they write, so a violation
stops the job before any table is replaced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class DataQualityError(RuntimeError):
    """Raised when a load's input violates a warehouse constraint."""


def check_unique(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Key values that occur more than once, with their ``occurrences``."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences")).filter("occurrences > 1")


def check_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per column: (column_name, missing) over a single scan."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stacked = ", ".join(f"'{c}', `{c}`" for c in cols)
    return counts.selectExpr(f"stack({len(cols)}, {stacked}) as (column_name, missing)")


def count_orphans(child: DataFrame, child_col, parent: DataFrame, parent_col: str) -> DataFrame:
    """Single-row ``orphans``: child rows with a non-NULL reference missing from the parent.

    References are counted per value before the anti-join (partial aggregation
    before the shuffle), so a value carried by a large share of the child rows
    travels as one count per partition.
    """
    c = F.col(child_col) if isinstance(child_col, str) else child_col
    refs = (
        child.select(c.alias("_ref"))
        .filter(F.col("_ref").isNotNull())
        .groupBy("_ref")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    keys = parent.select(F.col(parent_col).alias("_ref")).distinct()
    missing = refs.join(keys, "_ref", "left_anti")
    return missing.agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("orphans"))


def check_unmatched(fact: DataFrame, keys: Sequence[str], unknown: int = -1) -> DataFrame:
    """One row per key: (key_name, unmatched) counting rows that hold ``unknown``."""
    counts = fact.agg(*[F.count_if(F.col(k) == unknown).alias(k) for k in keys])
    stacked = ", ".join(f"'{k}', `{k}`" for k in keys)
    return counts.selectExpr(f"stack({len(keys)}, {stacked}) as (key_name, unmatched)")


def require_empty(violations: DataFrame, what: str, sample: int = 10) -> None:
    """Raise :class:`DataQualityError` if ``violations`` has any row."""
    rows = violations.limit(sample).collect()
    if rows:
        shown = "; ".join(str(r.asDict()) for r in rows)
        raise DataQualityError(f"{what}: {shown}")


def fail_on(df: DataFrame, fault: Column) -> DataFrame:
    """``df``, failing with the message in ``fault`` at the first row where it isn't NULL.

    The check is part of the plan, so it runs with the query that reads the rows and needs no job of its own.
    """
    return df.where(F.when(fault.isNotNull(), F.raise_error(fault).cast("boolean")).otherwise(F.lit(True)))


def require_zero(counts: DataFrame, count_col: str, what: str) -> None:
    """Raise if any row of a count report has a positive ``count_col``."""
    require_empty(counts.filter(F.col(count_col) > 0), what)
