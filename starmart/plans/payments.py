"""What each payment contributed to each item of its order, to the cent."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def split_payments(fact: DataFrame, payments: DataFrame) -> DataFrame:
    """Every payment spread over its order's items in proportion to price, without losing a cent.

    Items are taken in order. Each gets the payment's share of all prices up to its own, cut to
    whole cents, less what the items before it got. So the amounts of a payment add up to its
    value, and each is less than a cent from its exact share. A missing price counts as zero; if
    an order's prices add up to zero, its items share equally. Payments without a value
    or without items are left out.
    """
    order = Window.partitionBy("order_id")
    so_far = order.orderBy("item_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cents = (F.coalesce("price", F.lit(0)) * 100).cast("decimal(18,0)")
    items = fact.select("order_id", "item_no", cents.alias("weight")).withColumn("total", F.sum("weight").over(order))
    items = items.withColumn("weight", F.when(F.col("total") == 0, F.lit(1)).otherwise(F.col("weight")).cast("decimal(18,0)"))
    items = items.select(
        "order_id", "item_no", "weight",
        F.sum("weight").over(so_far).cast("decimal(19,0)").alias("reached"), F.sum("weight").over(order).cast("decimal(19,0)").alias("total"),
    )
    paid = payments.where("value is not null").select(
        "order_id", "sequential", "payment_type", (F.col("value") * 100).cast("decimal(12,0)").alias("cents")
    )
    share = F.expr("(cents * reached) div total - (cents * (reached - weight)) div total")
    return items.join(paid, "order_id").select(
        "order_id", F.col("sequential").alias("payment_sequential"), "item_no", "payment_type",
        (share.cast("decimal(12,0)") * F.lit("0.01").cast("decimal(3,2)")).cast("decimal(10,2)").alias("amount"),
    )
