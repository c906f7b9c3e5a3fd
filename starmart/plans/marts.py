"""Analytical marts over the sales fact and its dimensions.

Every mart is a function from DataFrames to a DataFrame: filter the fact,
star-join the dimensions it reports on, aggregate with partial aggregation
before the shuffle, and sort where the result has an order. Dimensions are
broadcast only after their row count has been measured against a limit.

Conventions shared by all marts: ``items`` counts fact rows; ``orders`` counts
distinct order ids; revenue is the sum of non-NULL item prices (freight is not
revenue) and every order status counts; means are exact means of the non-NULL
values rounded half away from zero; percentages are ``100 * part / whole`` to
two places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starmart.functions import dates
from starmart.functions.numeric import exact_mean, money_sum, ratio_pct
from starmart.operators.aggregates import item_and_order_counts
from starmart.operators.joins import broadcast_if_small
from starmart.operators.keys import add_surrogate_key
from starmart.operators.ordering import sort_key, top_k
from starmart.schemas import UNKNOWN_KEY

MONEY_MEAN = "decimal(14,2)"
DAYS_MEAN = "decimal(10,1)"
PCT = "decimal(5,2)"

# Great-circle distance bands in km: (label, lower bound included).
DISTANCE_BANDS = (("0-100", 0), ("100-500", 100), ("500-1000", 500), ("1000-2000", 1000), ("2000+", 2000))
EARTH_RADIUS_KM = 6371.0


def has_natural_key(df: DataFrame, key: str) -> bool:
    """Whether ``key`` holds natural keys (text), as in facts planned for one question, not surrogate keys."""
    return isinstance(df.schema[key].dataType, StringType)


def known_members(fact: DataFrame, *keys: str) -> DataFrame:
    """Fact rows whose ``keys`` all resolved to a known member (not ``-1``).

    Natural keys are only known to be present; the join to their dimension drops unknown ones.
    """
    for k in keys:
        fact = fact.filter(F.col(k).isNotNull() if has_natural_key(fact, k) else F.col(k) != UNKNOWN_KEY)
    return fact


def delivered_items(fact: DataFrame, reviewed: bool = False) -> DataFrame:
    """Fact rows with a delivery (``actual_days``), optionally also with a review score.

    Order status is not consulted: a delivered timestamp is what counts.
    """
    cond = F.col("actual_days").isNotNull()
    if reviewed:
        cond = cond & F.col("review_score").isNotNull()
    return fact.filter(cond)


def star_join(fact: DataFrame, dim: DataFrame, key: str, columns: dict[str, str]) -> DataFrame:
    """Inner join of the fact to a dimension on its surrogate or natural key.

    ``columns`` maps dimension columns to their output names. The dimension is
    broadcast when its measured size allows; otherwise the join shuffles and
    adaptive execution splits skewed keys.
    """
    side = known_members(dim, key).select(key, *[F.col(c).alias(a) for c, a in columns.items()])
    # Dimensions with natural keys were measured when they were planned.
    return fact.join(side if has_natural_key(dim, key) else broadcast_if_small(side), key, "inner")


def _revenue() -> Column:
    return money_sum("price").alias("revenue")


def _avg_price() -> Column:
    return exact_mean("price", 2, MONEY_MEAN).alias("avg_price")


def _delivery_measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("items"),
        F.count_if(F.col("is_late")).alias("late_items"),
        exact_mean("actual_days", 1, DAYS_MEAN).alias("avg_actual_days"),
        exact_mean("promised_days", 1, DAYS_MEAN).alias("avg_promised_days"),
    ]


# -- the five published marts ---------------------------------------------
def revenue_by_category(fact: DataFrame, product: DataFrame) -> DataFrame:
    """Items, orders, revenue and mean price per category of known products."""
    joined = star_join(known_members(fact, "product_key"), product, "product_key", {"category": "category"})
    return (
        joined.groupBy("category")
        .agg(*item_and_order_counts(), _revenue(), _avg_price())
        .select("category", "items", "orders", "revenue", "avg_price")
        .orderBy(sort_key("revenue", descending=True))
    )


def orders_by_state(fact: DataFrame, customer: DataFrame) -> DataFrame:
    """Orders, items, revenue and mean freight and price per customer state."""
    joined = star_join(known_members(fact, "customer_key"), customer, "customer_key", {"state": "state"})
    return (
        joined.groupBy("state")
        .agg(
            *item_and_order_counts(),
            _revenue(),
            exact_mean("freight", 2, MONEY_MEAN).alias("avg_freight"),
            _avg_price(),
        )
        .select("state", "orders", "items", "revenue", "avg_freight", "avg_price")
        .orderBy(sort_key("orders", descending=True))
    )


def monthly_sales(fact: DataFrame) -> DataFrame:
    """Orders, items, revenue and mean price per purchase month, in time order.

    Year and month come straight from the integer purchase key, so no calendar
    join is needed; months without sales are absent.
    """
    by_month = fact.withColumn("year", dates.key_year("purchase_date_key")).withColumn(
        "month", dates.key_month("purchase_date_key")
    )
    return (
        by_month.groupBy("year", "month")
        .agg(*item_and_order_counts(), _revenue(), _avg_price())
        .select(
            "year",
            "month",
            dates.month_name("month").alias("month_name"),
            dates.month_start("year", "month").alias("month_start"),
            "orders",
            "items",
            "revenue",
            "avg_price",
        )
        .orderBy("year", "month")
    )


def seller_delivery(fact: DataFrame, seller: DataFrame) -> DataFrame:
    """Delivered items, lateness and mean days per known seller."""
    delivered = delivered_items(known_members(fact, "seller_key"))
    joined = star_join(delivered, seller, "seller_key", {"state": "state", "seller_id": "seller_id"})
    return joined.groupBy("state", "seller_id").agg(*_delivery_measures()).select(
        "state",
        "seller_id",
        "items",
        "late_items",
        ratio_pct("late_items", "items", PCT).alias("late_pct"),
        "avg_actual_days",
        "avg_promised_days",
    )


def review_vs_delivery(fact: DataFrame) -> DataFrame:
    """Delivered, reviewed items per review score with mean days and late share.

    The score is the order's highest review repeated on each item, so counts
    are items, not reviews.
    """
    rows = delivered_items(fact, reviewed=True)
    return (
        rows.groupBy("review_score")
        .agg(*_delivery_measures())
        .select(
            "review_score",
            "items",
            "avg_actual_days",
            "avg_promised_days",
            ratio_pct("late_items", "items", PCT).alias("late_pct"),
        )
        .orderBy("review_score")
    )


# -- roll-ups and rankings of the published marts ---------------------------
def late_rate_by_seller_state(seller_marts: DataFrame) -> DataFrame:
    """Seller delivery rolled up to seller state, weighted by items."""
    return (
        seller_marts.groupBy("state")
        .agg(F.sum("items").alias("items"), F.sum("late_items").alias("late_items"))
        .select("state", "items", "late_items", ratio_pct("late_items", "items", PCT).alias("late_pct"))
    )


def top_categories_by_revenue(category_marts: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` categories with the highest revenue; ties to the smaller name, NULL last."""
    rows = category_marts.filter(F.col("revenue").isNotNull())
    ranked = top_k(rows, [F.col("revenue").desc(), F.col("category").asc_nulls_last()], k)
    return ranked.select("rank", "category", "revenue")


def highest_freight_states(state_marts: DataFrame, k: int = 4) -> DataFrame:
    """The ``k`` customer states with the highest mean freight per item."""
    rows = state_marts.filter(F.col("avg_freight").isNotNull())
    ranked = top_k(rows, [F.col("avg_freight").desc(), F.col("state").asc_nulls_last()], k)
    return ranked.select("rank", "state", "avg_freight", "orders")


def peak_sales_month(month_marts: DataFrame) -> DataFrame:
    """The month with the most distinct orders; the earliest among ties."""
    ranked = top_k(month_marts, [F.col("orders").desc(), F.col("year").asc(), F.col("month").asc()], 1)
    return ranked.select("year", "month", "month_name", "orders", "revenue")


# -- further marts over the fact ----------------------------------------------
def orders_per_person(fact: DataFrame, customer: DataFrame) -> DataFrame:
    """Orders, items and revenue per stable person id."""
    joined = star_join(
        known_members(fact, "customer_key"), customer, "customer_key", {"customer_unique_id": "customer_unique_id"}
    )
    return joined.groupBy("customer_unique_id").agg(*item_and_order_counts(), _revenue()).select(
        "customer_unique_id", "orders", "items", "revenue"
    )


def seller_scorecard(fact: DataFrame, seller: DataFrame) -> DataFrame:
    """Per known seller: items, orders, revenue, deliveries, late share and mean order review.

    Rows are first reduced to one per (seller, order), which makes the distinct
    order count a plain count and lets each order's review count once.
    """
    per_order = (
        known_members(fact, "seller_key")
        .groupBy("seller_key", "order_id")
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.sum("price").alias("revenue"),
            F.count("actual_days").alias("delivered"),
            F.count_if(F.col("is_late") & F.col("actual_days").isNotNull()).alias("late"),
            F.max("review_score").alias("review_score"),
        )
    )
    per_seller = per_order.groupBy("seller_key").agg(
        F.sum("items").alias("items"),
        F.count(F.lit(1)).alias("orders"),
        money_sum("revenue").alias("revenue"),
        F.sum("delivered").alias("delivered_items"),
        F.sum("late").alias("late_items"),
        exact_mean("review_score", 2, PCT).alias("avg_review"),
    )
    joined = star_join(per_seller, seller, "seller_key", {"seller_id": "seller_id", "state": "state"})
    return joined.select(
        "seller_id",
        "state",
        "items",
        "orders",
        "revenue",
        "delivered_items",
        ratio_pct("late_items", "delivered_items", PCT).alias("late_pct"),
        "avg_review",
    )


def category_monthly_revenue(fact: DataFrame, product: DataFrame) -> DataFrame:
    """Items, orders and revenue per product category and purchase month."""
    joined = star_join(known_members(fact, "product_key"), product, "product_key", {"category": "category"})
    by_month = joined.withColumn("year", dates.key_year("purchase_date_key")).withColumn(
        "month", dates.key_month("purchase_date_key")
    )
    return by_month.groupBy("category", "year", "month").agg(*item_and_order_counts(), _revenue()).select(
        "category", "year", "month", "items", "orders", "revenue"
    )


def customer_state_delivery(fact: DataFrame, customer: DataFrame) -> DataFrame:
    """Delivered items, lateness and mean days per customer state."""
    delivered = known_members(fact, "customer_key").filter(F.col("actual_days").isNotNull())
    joined = star_join(delivered, customer, "customer_key", {"state": "state"})
    return joined.groupBy("state").agg(*_delivery_measures()).select(
        "state",
        "items",
        "late_items",
        ratio_pct("late_items", "items", PCT).alias("late_pct"),
        "avg_actual_days",
        "avg_promised_days",
    )


def cross_state_shipments(fact: DataFrame, seller: DataFrame, customer: DataFrame) -> DataFrame:
    """Items, revenue, mean freight and late share per (seller state, customer state)."""
    rows = known_members(fact, "seller_key", "customer_key")
    rows = star_join(rows, seller, "seller_key", {"state": "seller_state"})
    rows = star_join(rows, customer, "customer_key", {"state": "customer_state"})
    return (
        rows.groupBy("seller_state", "customer_state")
        .agg(
            F.count(F.lit(1)).alias("items"),
            _revenue(),
            exact_mean("freight", 2, MONEY_MEAN).alias("avg_freight"),
            F.count("actual_days").alias("delivered_items"),
            F.count_if(F.col("is_late") & F.col("actual_days").isNotNull()).alias("_late"),
        )
        .select(
            "seller_state",
            "customer_state",
            "items",
            "revenue",
            "avg_freight",
            "delivered_items",
            ratio_pct("_late", "delivered_items", PCT).alias("late_pct"),
        )
    )


def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    p1, p2 = F.radians(lat1.cast("double")), F.radians(lat2.cast("double"))
    dlat = p2 - p1
    dlng = F.radians(lng2.cast("double")) - F.radians(lng1.cast("double"))
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlng / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def distance_band(km: Column) -> Column:
    expr = None
    for label, lower in reversed(DISTANCE_BANDS):
        expr = F.when(km >= lower, F.lit(label)) if expr is None else expr.when(km >= lower, F.lit(label))
    return expr


def delivery_distance_bands(fact: DataFrame, geography: DataFrame) -> DataFrame:
    """Delivery days and lateness by seller-to-customer distance band."""
    rows = known_members(fact, "customer_geo_key", "seller_geo_key").filter(F.col("actual_days").isNotNull())
    for role, prefix in (("customer_geo_key", "c"), ("seller_geo_key", "s")):
        places = geography.withColumnRenamed("geo_key", role)
        rows = star_join(rows, places, role, {"latitude": f"{prefix}_lat", "longitude": f"{prefix}_lng"})
    km = haversine_km(F.col("s_lat"), F.col("s_lng"), F.col("c_lat"), F.col("c_lng"))
    return (
        rows.withColumn("band", distance_band(km))
        .groupBy("band")
        .agg(
            F.count(F.lit(1)).alias("items"),
            exact_mean("actual_days", 1, DAYS_MEAN).alias("avg_actual_days"),
            F.count_if(F.col("is_late")).alias("_late"),
        )
        .select("band", "items", "avg_actual_days", ratio_pct("_late", "items", PCT).alias("late_pct"))
    )


def payment_mix_by_month(fact: DataFrame, payment_type: DataFrame) -> DataFrame:
    """Orders, items and allocated payment per purchase month and dominant payment type."""
    types = F.broadcast(payment_type.select("payment_key", "payment_type"))
    rows = fact.join(types, "payment_key", "inner")
    by_month = rows.withColumn("year", dates.key_year("purchase_date_key")).withColumn(
        "month", dates.key_month("purchase_date_key")
    )
    return by_month.groupBy("year", "month", "payment_type").agg(
        *item_and_order_counts(), money_sum("allocated_payment").alias("allocated")
    ).select("year", "month", "payment_type", "orders", "items", "allocated")


def review_score_by_category(fact: DataFrame, product: DataFrame) -> DataFrame:
    """Per-item mean review score and share of low (1 or 2) scores per category."""
    rows = known_members(fact, "product_key").filter(F.col("review_score").isNotNull())
    joined = star_join(rows, product, "product_key", {"category": "category"})
    return (
        joined.groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("items"),
            exact_mean("review_score", 2, PCT).alias("avg_review"),
            F.count_if(F.col("review_score").isin(1, 2)).alias("_low"),
        )
        .select("category", "items", "avg_review", ratio_pct("_low", "items", PCT).alias("low_pct"))
    )


def weekday_sales(fact: DataFrame) -> DataFrame:
    """Orders, items, revenue and mean price per weekday of purchase (0 = Sunday)."""
    rows = fact.withColumn("weekday", dates.day_of_week(dates.key_to_date("purchase_date_key")))
    return (
        rows.groupBy("weekday")
        .agg(*item_and_order_counts(), _revenue(), _avg_price())
        .select(
            "weekday",
            dates.weekday_name("weekday").alias("weekday_name"),
            "orders",
            "items",
            "revenue",
            "avg_price",
        )
    )


def repeat_buyer_share_by_state(fact: DataFrame, customer: DataFrame) -> DataFrame:
    """Share of persons with two or more orders, per customer state."""
    joined = star_join(
        known_members(fact, "customer_key"),
        customer,
        "customer_key",
        {"state": "state", "customer_unique_id": "customer_unique_id"},
    )
    per_person = (
        joined.select("state", "customer_unique_id", "order_id")
        .distinct()
        .groupBy("state", "customer_unique_id")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    return (
        per_person.groupBy("state")
        .agg(F.count(F.lit(1)).alias("persons"), F.count_if(F.col("orders") >= 2).alias("repeat_persons"))
        .select("state", "persons", "repeat_persons", ratio_pct("repeat_persons", "persons", PCT).alias("repeat_pct"))
    )


def cancellation_rate_by_category(fact: DataFrame, product: DataFrame, status: DataFrame) -> DataFrame:
    """Share of items in cancelled orders per product category."""
    canceled = F.broadcast(status.filter(F.col("status") == "canceled").select("status_key", F.lit(True).alias("_canceled")))
    rows = star_join(known_members(fact, "product_key"), product, "product_key", {"category": "category"})
    rows = rows.join(canceled, "status_key", "left")
    return (
        rows.groupBy("category")
        .agg(F.count(F.lit(1)).alias("items"), F.count_if(F.col("_canceled").isNotNull()).alias("canceled_items"))
        .select("category", "items", "canceled_items", ratio_pct("canceled_items", "items", PCT).alias("canceled_pct"))
    )


def delivery_month_volume(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Delivered items, orders and late share per delivery month.

    The calendar plays its delivery role here; it holds one row per day, a
    bound fixed by its date range, so it is broadcast.
    """
    days = F.broadcast(
        calendar.filter(F.col("date_key") != UNKNOWN_KEY).select(
            F.col("date_key").alias("delivery_date_key"), "year", "month"
        )
    )
    rows = fact.filter(F.col("delivery_date_key") != UNKNOWN_KEY).join(days, "delivery_date_key", "inner")
    return (
        rows.groupBy("year", "month")
        .agg(*item_and_order_counts(), F.count_if(F.col("is_late")).alias("late_items"))
        .select("year", "month", "items", "orders", "late_items", ratio_pct("late_items", "items", PCT).alias("late_pct"))
    )


def installments_by_category(fact: DataFrame, product: DataFrame) -> DataFrame:
    """Mean instalment count and share of items paid in several instalments, per category."""
    rows = known_members(fact, "product_key").filter(F.col("installments").isNotNull())
    joined = star_join(rows, product, "product_key", {"category": "category"})
    return (
        joined.groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("items"),
            exact_mean("installments", 2, "decimal(10,2)").alias("avg_installments"),
            F.count_if(F.col("installments") > 1).alias("_multi"),
        )
        .select("category", "items", "avg_installments", ratio_pct("_multi", "items", PCT).alias("multi_pct"))
    )


# -- approximate marts ----------------------------------------------------------
# HyperLogLog sketch size: 2^14 buckets give about 0.8% relative standard error;
# small sets are held as exact coupon lists.
HLL_LG_K = 14
# Rank accuracy of the quantile sketch: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000


def approx_persons_by_state(fact: DataFrame, customer: DataFrame) -> DataFrame:
    """Exact items and estimated distinct persons per customer state.

    Sketches are built per partition and merged, so a state holding most rows
    never gathers its person ids in one place.
    """
    joined = star_join(
        known_members(fact, "customer_key"),
        customer,
        "customer_key",
        {"state": "state", "customer_unique_id": "customer_unique_id"},
    )
    return joined.groupBy("state").agg(
        F.count(F.lit(1)).alias("items"),
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_unique_id", HLL_LG_K)).cast("long").alias("persons_estimate"),
    )


def delivery_days_quantiles(fact: DataFrame, seller: DataFrame) -> DataFrame:
    """Exact items and approximate median and 90th percentile of delivery days per seller state."""
    delivered = known_members(fact, "seller_key").filter(F.col("actual_days").isNotNull())
    joined = star_join(delivered, seller, "seller_key", {"state": "state"})
    q = F.percentile_approx("actual_days", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        joined.groupBy("state")
        .agg(F.count(F.lit(1)).alias("items"), q.alias("_q"))
        .select(
            "state",
            "items",
            F.col("_q")[0].cast("int").alias("p50_days"),
            F.col("_q")[1].cast("int").alias("p90_days"),
        )
    )


# -- further business views -------------------------------------------------------
def freight_ratio_by_category(fact: DataFrame, product: DataFrame) -> DataFrame:
    """Revenue, freight and freight as a percentage of revenue per category of known products."""
    joined = star_join(known_members(fact, "product_key"), product, "product_key", {"category": "category"})
    return (
        joined.groupBy("category")
        .agg(F.count(F.lit(1)).alias("items"), _revenue(), money_sum("freight").alias("freight"))
        .select(
            "category",
            "items",
            "revenue",
            "freight",
            F.round(F.try_divide(F.col("freight") * 100, F.col("revenue")), 2).cast("decimal(12,2)").alias("freight_pct"),
        )
    )


def seller_revenue_share(fact: DataFrame, seller: DataFrame) -> DataFrame:
    """Revenue per known seller, its share of all known sellers' revenue, and its rank.

    The total is one number computed first. Ranks follow revenue, highest
    first (sellers without revenue last), ties to the smaller seller id; they
    are assigned by range partitioning and per-partition offsets, so no single
    task sorts every seller.
    """
    per_seller = (
        known_members(fact, "seller_key").groupBy("seller_key").agg(money_sum("price").alias("revenue"))
    )
    rows = star_join(per_seller, seller, "seller_key", {"seller_id": "seller_id", "state": "state"})
    total = rows.agg(F.sum("revenue")).first()[0]
    ordered = rows.select(
        "seller_id",
        "state",
        "revenue",
        F.col("revenue").isNull().alias("_no_revenue"),
        (-F.col("revenue")).alias("_neg_revenue"),
    )
    ranked = add_surrogate_key(ordered, "rank", ["_no_revenue", "_neg_revenue", "seller_id"])
    share = F.round(F.try_divide(F.col("revenue") * 100, F.lit(total).cast("decimal(20,2)")), 2)
    return ranked.select(
        F.col("rank").cast("int").alias("rank"), "seller_id", "state", "revenue", share.cast("decimal(5,2)").alias("share_pct")
    )


def revenue_by_category_en(fact: DataFrame, product: DataFrame) -> DataFrame:
    """Items, orders and revenue per English category name of known products.

    ``product`` has the opt-in translated and defaulted category names; products
    without a category or translation fall under ``unknown``.
    """
    joined = star_join(known_members(fact, "product_key"), product, "product_key", {"category_en": "category_en"})
    return joined.groupBy("category_en").agg(*item_and_order_counts(), _revenue()).select(
        "category_en", "items", "orders", "revenue"
    )
