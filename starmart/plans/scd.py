"""Slowly changing dimension merges.

Type 1 overwrites the attributes of members present in a batch, keeps every
existing key and numbers unseen members after the current maximum key. Type 0
only adds unseen members. Both are idempotent: merging the same batch again
yields the same table. Results are meant to be written as a new table version
and swapped in (see :meth:`Warehouse.replace_table`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.checks import check_unique, require_empty
from starmart.operators.keys import add_surrogate_key
from starmart.schemas import UNKNOWN_KEY


def _split_unknown(dim: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    return dim.filter(F.col(key) != UNKNOWN_KEY), dim.filter(F.col(key) == UNKNOWN_KEY)


def _max_key(members: DataFrame, key: str) -> int:
    return members.agg(F.max(key)).first()[0] or 0


def scd1_upsert(dim: DataFrame, batch: DataFrame, key: str, natural_key: str) -> DataFrame:
    """Merge ``batch`` (dimension columns without the key) into ``dim``.

    Attributes come from the batch for every id it holds, NULLs included, and
    from the existing member otherwise.
    """
    require_empty(check_unique(batch, [natural_key]), f"batch: repeated {natural_key}")
    members, unknown = _split_unknown(dim, key)
    attributes = [c for c in dim.columns if c not in (key, natural_key)]
    b = members.alias("b")
    u = batch.select(natural_key, *attributes, F.lit(True).alias("_in_batch")).alias("u")
    merged = b.join(u, natural_key, "full_outer")
    in_batch = F.col("u._in_batch").isNotNull()
    values = [F.when(in_batch, F.col(f"u.{c}")).otherwise(F.col(f"b.{c}")).alias(c) for c in attributes]
    rows = merged.select(F.col(f"b.{key}").alias(key), natural_key, *values)
    kept = rows.filter(F.col(key).isNotNull())
    new = add_surrogate_key(
        rows.filter(F.col(key).isNull()).drop(key), key, [natural_key], start=_max_key(members, key) + 1
    )
    return kept.unionByName(new).select(*dim.columns).unionByName(unknown)


def unseen_members(dim: DataFrame, batch: DataFrame, key: str, natural_key: str) -> DataFrame:
    """Rows of ``batch`` whose ``natural_key`` is not in ``dim``, numbered after its largest key."""
    members, _ = _split_unknown(dim, key)
    unseen = batch.join(members.select(natural_key), natural_key, "left_anti")
    return add_surrogate_key(unseen, key, [natural_key], start=_max_key(members, key) + 1).select(*dim.columns)

