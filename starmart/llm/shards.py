"""Contiguous shards of nearly equal size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def balanced_shards(rows: DataFrame, order_col: str, size_col: str, shards: int) -> DataFrame:
    """Add ``shard`` and ``slot``: contiguous runs in ``order_col`` order with nearly equal total size.

    The rows are dealt out by ranges of ``order_col``; the total size and row
    count of each range, summed up in order, tell where it begins in the whole
    table. A row belongs to the shard in whose share of the total its middle
    lies, so a shard misses its share by less than one row. ``slot`` numbers the
    rows of a shard from 0. Null order values come first; rows with equal values
    are neighbours in any order. Columns of these names are replaced. ``rows`` should be narrow, as it is written to
    the checkpoint folder once; without that, a lost executor could deal the
    ranges out anew.
    """
    order = [F.col("key").asc_nulls_first(), F.col("size").asc()]
    packed = rows.select(F.struct("*").alias("row"), F.col(order_col).alias("key"), F.col(size_col).alias("size"))
    dealt = packed.repartitionByRange(*order).withColumn("range", F.spark_partition_id()).checkpoint()
    totals = dealt.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    starts = totals.select(
        "range",
        F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
        F.greatest(F.sum("bytes").over(whole), F.lit(1)).alias("total"),
    )
    within = Window.partitionBy("range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    size = F.col("size").cast("decimal(38,0)")
    middle = F.col("bytes_before") + F.coalesce(F.sum("size").over(within), F.lit(0)) + size / 2
    placed = dealt.join(F.broadcast(starts), "range").select(  # one row for each range
        "row",
        F.least(F.floor(middle * shards / F.col("total")), F.lit(shards - 1)).cast("int").alias("shard"),
        (F.col("rows_before") + F.coalesce(F.count("*").over(within), F.lit(0))).alias("number"),
    )
    first = placed.groupBy("shard").agg(F.min("number").alias("first"))
    kept = [F.col(f"row.`{name}`") for name in rows.columns if name not in ("shard", "slot")]
    return placed.join(F.broadcast(first), "shard").select(  # one row for each shard
        *kept, "shard", (F.col("number") - F.col("first")).alias("slot")
    )
