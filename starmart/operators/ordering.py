"""Sorting, stacking, top-k and labelled counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sort_key(column: str, descending: bool = False) -> Column:
    """Sort key where NULL ranks as the largest value: last ascending, first descending."""
    c = F.col(column)
    return c.desc_nulls_first() if descending else c.asc_nulls_last()


def sort_rows(df: DataFrame, keys: Sequence[tuple[str, bool]]) -> DataFrame:
    """Sort on ``(column, descending)`` pairs with NULL as the largest value."""
    return df.orderBy(*[sort_key(c, d) for c, d in keys])


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Stack results by column name, keeping duplicates."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order`` (which must be a total order), ranked 1..k.

    The limit is the feature here; the input is a small mart result.
    """
    ranked = df.orderBy(*order).limit(k)
    return ranked.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def row_counts(tables: Mapping[str, DataFrame], label: str = "table_name") -> DataFrame:
    """One row per input: its label and row count, stacked in the given order."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias(label), "rows") for name, df in tables.items()]
    return union_all(parts)
