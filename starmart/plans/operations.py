"""Operational metrics straight from the staged transaction tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import dates
from starmart.functions.numeric import ratio_pct, rounded_quotient
from starmart.functions.text import clean_text
from starmart.functions.parse import parse_timestamp
from starmart.plans.fact import typed_items, typed_orders


def _mean_over(seconds: Column, per: int) -> Column:
    """Exact mean of ``seconds / per`` over non-NULL values, two places, half away from zero."""
    return rounded_quotient(F.sum(seconds), F.count(seconds) * per, 2, "decimal(12,2)")


def order_processing_times(stg_orders: DataFrame) -> DataFrame:
    """Mean hours to payment approval and days from approval to carrier, per purchase month."""
    orders = typed_orders(stg_orders)
    return (
        orders.groupBy(F.year("purchased_at").alias("year"), F.month("purchased_at").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count("approved_at").alias("approved"),
            _mean_over(dates.seconds_between("purchased_at", "approved_at"), 3600).alias("avg_approval_hours"),
            _mean_over(dates.seconds_between("approved_at", "carrier_at"), 86400).alias("avg_handover_days"),
        )
        .select("year", "month", "orders", "approved", "avg_approval_hours", "avg_handover_days")
    )


# Statuses after which nothing more is delivered, even where the delivery's time is missing.
CLOSED_STATUSES = ("delivered", "canceled", "unavailable")


def open_orders_by_day(stg_orders: DataFrame, customer: DataFrame) -> DataFrame:
    """Orders awaited at the end of each day per customer state, those overdue, and their mean age in days.

    ``customer`` has one row per ``customer_id``. An order adds to the counts on the day of its
    purchase and takes off on that of its delivery, so the work is a sum of changes per day and
    a running total, however long orders stay open. The promised day itself counts as overdue.
    """
    places = customer.select("customer_id", F.struct("state").alias("customer"))
    orders = typed_orders(stg_orders).join(places, "customer_id", "left").select(
        F.when(F.col("customer").isNull(), F.lit("NA")).otherwise(F.col("customer.state")).alias("state"),
        F.coalesce(F.lower("order_status").isin(*CLOSED_STATUSES), F.lit(False)).alias("closed"),
        *[F.to_date(f"{what}_at").alias(what) for what in ("purchased", "delivered", "estimated")],
    )
    last = orders.agg(F.greatest(F.max("purchased"), F.max("delivered"))).first()[0]
    bought, due = F.unix_date("purchased").cast("long"), F.greatest("purchased", "estimated")

    def change(day: Column, awaited: int, overdue: int, condition: Column) -> Column:
        made = F.struct(day.alias("day"), F.lit(awaited).alias("awaited"), (bought * awaited).alias("bought"), F.lit(overdue).alias("overdue"))
        return F.when(condition, made)

    is_open = F.col("delivered").isNull() | (F.col("delivered") > F.col("purchased"))
    gets_due = F.col("estimated").isNotNull() & (F.col("delivered").isNull() | (F.col("delivered") > due))
    changes = F.array(
        change(F.col("purchased"), 1, 0, is_open),
        change(F.col("delivered"), -1, 0, is_open & F.col("delivered").isNotNull()),
        change(due, 0, 1, gets_due),
        change(F.col("delivered"), 0, -1, gets_due & F.col("delivered").isNotNull()),
    )
    counts = ("awaited", "bought", "overdue")
    daily = (
        orders.where(F.col("delivered").isNotNull() | ~F.col("closed"))
        .select("state", F.inline(F.array_compact(changes)))
        .where(F.col("day") <= F.lit(last))
        .groupBy("state", "day")
        .agg(*[F.sum(c).alias(c) for c in counts])
    )
    in_time = Window.partitionBy("state").orderBy("day")
    until = F.coalesce(F.date_sub(F.lead("day").over(in_time), 1), F.lit(last))
    totals = daily.select("state", "day", until.alias("until"), *[F.sum(c).over(in_time).alias(c) for c in counts])
    days = totals.where("awaited > 0").select("state", F.explode(F.sequence("day", "until")).alias("day"), *counts)
    age = F.unix_date("day") * F.col("awaited") - F.col("bought")
    return days.select("day", "state", "awaited", "overdue", rounded_quotient(age, "awaited", 1, "decimal(10,1)").alias("avg_days"))


def shipping_limit_compliance(stg_items: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Per seller: items handed to the carrier, and those handed over after the deadline."""
    items = typed_items(stg_items).select("order_id", "seller_id", "shipping_limit_at")
    orders = typed_orders(stg_orders).select("order_id", "carrier_at")
    rows = items.join(orders, "order_id", "inner").filter(
        F.col("carrier_at").isNotNull() & F.col("shipping_limit_at").isNotNull()
    )
    return (
        rows.groupBy("seller_id")
        .agg(
            F.count(F.lit(1)).alias("shipped_items"),
            F.count_if(F.col("carrier_at") > F.col("shipping_limit_at")).alias("missed_items"),
        )
        .select("seller_id", "shipped_items", "missed_items", ratio_pct("missed_items", "shipped_items").alias("missed_pct"))
    )


def review_answer_times(stg_reviews: DataFrame) -> DataFrame:
    """Distinct reviews, those with a comment, and mean hours to answer, per creation month.

    Identical repeated rows count once; a review covering several orders counts
    once per order. Repeats are removed on a SHA-256 of the whole staged row
    (its JSON form, so NULLs and separators cannot collide) carried with the
    few derived columns, so the shuffle moves hashes instead of comment texts.
    """
    row_hash = F.sha2(F.to_json(F.struct(*[F.col(c) for c in stg_reviews.columns])), 256)
    rows = stg_reviews.select(
        row_hash.alias("_row"),
        parse_timestamp("review_creation_date").alias("created_at"),
        parse_timestamp("review_answer_timestamp").alias("answered_at"),
        F.col("review_comment_message").isNotNull().alias("has_comment"),
    )
    distinct = rows.select(
        "_row",
        F.year("created_at").alias("year"),
        F.month("created_at").alias("month"),
        "has_comment",
        dates.seconds_between("created_at", "answered_at").alias("answer_seconds"),
    ).dropDuplicates(["_row"])
    return (
        distinct.groupBy("year", "month")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count_if("has_comment").alias("with_comment"),
            _mean_over(F.col("answer_seconds"), 3600).alias("avg_answer_hours"),
        )
        .select("year", "month", "reviews", "with_comment", "avg_answer_hours")
    )


def frequent_products(items: DataFrame, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of all item rows, with their row counts.

    Counts are exact: each partition pre-aggregates its products before the
    shuffle, so even a product on a third of all rows costs one partial count
    per partition. The total row count is a single number fetched first.
    """
    ids = items.select(clean_text("product_id").alias("product_id"))
    total = ids.count()
    counts = ids.groupBy("product_id").agg(F.count(F.lit(1)).alias("items_estimate"))
    return counts.filter(F.col("items_estimate") >= F.lit(share * total))
