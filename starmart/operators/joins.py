"""Lookups of natural keys into dimensions and per-group rollups.

Small sides are broadcast only after their size has been measured against a
limit; larger sides use a shuffle join, where adaptive execution splits skewed
partitions (for example the partition holding a dominant seller).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.schemas import UNKNOWN_KEY

# Largest dimension, in rows, that is shipped to every executor; a session can
# change it with the setting below.
DEFAULT_BROADCAST_ROWS = 500_000
BROADCAST_ROWS_SETTING = "starmart.broadcast.maxRows"


def broadcast_limit(df: DataFrame) -> int:
    value = df.sparkSession.conf.get(BROADCAST_ROWS_SETTING, None)
    return int(value) if value else DEFAULT_BROADCAST_ROWS


def broadcast_if_small(df: DataFrame, max_rows: int | None = None, rows: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast when it holds at most ``max_rows`` rows.

    ``max_rows`` defaults to the session's ``starmart.broadcast.maxRows``
    (500,000). ``rows`` is a row count already measured (for example while the
    rows were numbered); without it the rows are counted, stopping after
    ``max_rows + 1``. Larger inputs are returned unchanged and joined with a
    shuffle.
    """
    if max_rows is None:
        max_rows = broadcast_limit(df)
    if rows is None:
        rows = df.limit(max_rows + 1).count()
    if rows <= max_rows:
        return F.broadcast(df)
    return df


def lookup_key(
    df: DataFrame,
    dim: DataFrame,
    left_on: str | Column,
    right_on: str,
    key: str,
    alias: str | None = None,
    default: int = UNKNOWN_KEY,
) -> DataFrame:
    """Resolve a natural key to a surrogate key; a miss or NULL gives ``default``.

    ``dim`` must be unique on ``right_on``, so the left side never multiplies.
    """
    out = alias or key
    probe = F.col(left_on) if isinstance(left_on, str) else left_on
    right = dim.select(F.col(right_on).alias("_lookup_nk"), F.col(key).alias("_lookup_key"))
    joined = df.join(right, probe == F.col("_lookup_nk"), "left")
    return joined.withColumn(out, F.coalesce(F.col("_lookup_key"), F.lit(default)).cast("long")).drop(
        "_lookup_nk", "_lookup_key"
    )


def code_list(spark, values: Sequence[str], value_col: str, key_col: str) -> DataFrame:
    """Literal code list keyed ``1..n`` in listed order."""
    rows = [(i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, f"{key_col} bigint, {value_col} string")


def attach_rollup(df: DataFrame, rollup: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Left join a rollup that has one row per ``on``, so ``df`` never multiplies."""
    return df.join(rollup, on, "left")


def with_group_total(df: DataFrame, by: str | Sequence[str], value: str, total: str) -> DataFrame:
    """Add the sum of ``value`` over each ``by`` group to every row.

    The sum is pre-aggregated per group (partial aggregation before the
    shuffle) and joined back, which stays balanced even when one group is huge.
    """
    keys = [by] if isinstance(by, str) else list(by)
    totals = df.groupBy(*keys).agg(F.sum(value).alias(total))
    return df.join(totals, keys, "left")
