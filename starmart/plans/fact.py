"""The item-grain sales fact.

Plan shape: payments, reviews and item prices are each reduced to one row per
order (partial aggregation before the shuffle), joined to the orders on
``order_id`` and then to the items on the same key, so the order-level side is
partitioned once and reused. Dimension lookups are left joins that fall back
to ``-1``; dimensions whose measured size is small are broadcast, larger ones
are shuffle-joined with adaptive skew splitting. Date keys are computed, not
looked up.

``sale_key`` numbers the items by order and item number. The orders are sorted and get
a run of numbers for their items each; an item's place within its order is found where items and
orders are joined. So the items themselves are shuffled once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import dates
from starmart.functions.parse import parse_int, parse_money, parse_timestamp
from starmart.functions.text import pad_zip
from starmart.operators.aggregates import dominant_value
from starmart.operators.checks import DataQualityError, fail_on, require_empty
from starmart.operators.joins import lookup_key
from starmart.operators.keys import number_groups
from starmart.plans.dimensions import Dimensions
from starmart.plans.staging import parse_errors
from starmart.session import run_concurrently
from starmart.schemas import CALENDAR_END, CALENDAR_START, FACT_COLUMNS, MONEY_LIMIT, UNKNOWN_KEY

# Dimensions the full fact looks keys up in.
LOOKUP_DIMENSIONS = ("customer", "seller", "product", "geography")


# -- typed staging ----------------------------------------------------------
def typed_orders(stg_orders: DataFrame) -> DataFrame:
    return stg_orders.select(
        "order_id",
        "customer_id",
        "order_status",
        parse_timestamp("order_purchase_timestamp").alias("purchased_at"),
        parse_timestamp("order_approved_at").alias("approved_at"),
        parse_timestamp("order_delivered_carrier_date").alias("carrier_at"),
        parse_timestamp("order_delivered_customer_date").alias("delivered_at"),
        parse_timestamp("order_estimated_delivery_date").alias("estimated_at"),
    )


def typed_items(stg_items: DataFrame) -> DataFrame:
    return stg_items.select(
        "order_id",
        parse_int("order_item_id").alias("item_no"),
        "product_id",
        "seller_id",
        parse_timestamp("shipping_limit_date").alias("shipping_limit_at"),
        parse_money("price").alias("price"),
        parse_money("freight_value").alias("freight"),
    )


def typed_payments(stg_payments: DataFrame) -> DataFrame:
    return stg_payments.select(
        "order_id",
        parse_int("payment_sequential").alias("sequential"),
        "payment_type",
        parse_int("payment_installments").alias("installments"),
        parse_money("payment_value").alias("value"),
    )


def typed_reviews(stg_reviews: DataFrame) -> DataFrame:
    return stg_reviews.select(
        "review_id",
        "order_id",
        parse_int("review_score").alias("review_score"),
        "review_comment_title",
        "review_comment_message",
        parse_timestamp("review_creation_date").alias("created_at"),
        parse_timestamp("review_answer_timestamp").alias("answered_at"),
    )


# -- per-order rollups ------------------------------------------------------
def payment_rollup(payments: DataFrame) -> DataFrame:
    """Per order: summed payment values, the largest instalment count and the
    type of the single largest payment (NULL amounts last, lowest sequence on ties)."""
    return payments.groupBy("order_id").agg(
        F.sum("value").cast("decimal(20,2)").alias("payment_total"),
        F.max("installments").alias("installments"),
        dominant_value("payment_type", "value", "sequential").alias("payment_type"),
    )


def review_rollup(reviews: DataFrame) -> DataFrame:
    """Per order: the highest review score (repeated review rows change nothing)."""
    return reviews.groupBy("order_id").agg(F.max("review_score").alias("review_score"))


def price_rollup(items: DataFrame) -> DataFrame:
    """Per order: the sum of its item prices, NULL when every price is NULL."""
    return items.groupBy("order_id").agg(F.sum("price").alias("price_total"))


# -- measures ---------------------------------------------------------------
def allocate(total: str, weight: str, weight_total: str) -> F.Column:
    """Spread an order total over its items in proportion to ``weight``.

    Orders whose weights sum to zero or NULL give the full total to every item;
    a NULL weight otherwise gets NULL. Each share is rounded half up to cents
    with no remainder correction, so shares need not add up to the total.
    """
    t, w, s = F.col(total), F.col(weight), F.col(weight_total)
    share = F.round(t.cast("decimal(14,2)") * w / s, 2)
    return F.when(s.isNull() | (s == 0), t).otherwise(share).cast("decimal(10,2)")


def late_flag(delivered: str, estimated: str) -> F.Column:
    """True when delivered strictly after the estimate; false when either is missing."""
    return F.coalesce(F.col(delivered) > F.col(estimated), F.lit(False))


# -- lookups ----------------------------------------------------------------
# Optional groups of fact columns and the lookups that produce them. Marts ask
# only for the groups they read, so unused dimensions are never built or joined.
PARTS = {
    "customer": ("customer_key",),
    "customer_geo": ("customer_geo_key",),
    "product": ("product_key",),
    "seller": ("seller_key",),
    "seller_geo": ("seller_geo_key",),
    "payments": ("allocated_payment", "installments", "payment_key"),
    "reviews": ("review_score",),
    "status": ("status_key",),
}
ALL_PARTS = frozenset(PARTS)


def known(dim: DataFrame, key: str) -> DataFrame:
    return dim.filter(F.col(key) != UNKNOWN_KEY)


def _party_lookup(
    dims: Dimensions, dim_name: str, id_col: str, key: str, geo_key: str | None
) -> DataFrame:
    """id -> surrogate key, plus the geography key of the zero-padded prefix if asked."""
    dim = known(dims.get(dim_name), key)
    if geo_key is None:
        return dims.broadcastable(dim_name, dim.select(id_col, key))
    geo = dims.broadcastable("geography", known(dims.geography, "geo_key").select("zip_prefix", "geo_key"))
    rows = dim.select(id_col, key, "zip_prefix")
    joined = lookup_key(rows, geo, pad_zip("zip_prefix"), "zip_prefix", "geo_key", geo_key)
    return dims.broadcastable(dim_name, joined.select(id_col, key, geo_key))


def _attach(df: DataFrame, lookup: DataFrame, on: str, defaults: dict[str, int]) -> DataFrame:
    joined = df.join(lookup, on, "left")
    for col_name, default in defaults.items():
        joined = joined.withColumn(col_name, F.coalesce(F.col(col_name), F.lit(default)).cast("long"))
    return joined


def _party_keys(df: DataFrame, dims: Dimensions, dim_name: str, id_col: str, key: str, geo_key: str | None) -> DataFrame:
    """Add the key of a customer or seller and, if asked, that of the place.

    Dimensions with natural keys need no lookup for the first, as the id is the key.
    """
    if not dims.natural:
        lookup = _party_lookup(dims, dim_name, id_col, key, geo_key)
        return _attach(df, lookup, id_col, {c: UNKNOWN_KEY for c in lookup.columns[1:]})
    df = df.withColumn(key, F.col(id_col))
    if geo_key is None:
        return df
    return df.join(dims.get(dim_name).select(id_col, pad_zip("zip_prefix").alias(geo_key)), id_col, "left")


def checked_lines(lines: DataFrame, start=CALENDAR_START, end=CALENDAR_END) -> DataFrame:
    """Items joined to their orders, failing at what a load of the fact refuses: repeated or
    unnumbered items, and dates outside the calendar. The join has dealt the rows out by order already.
    """
    before = F.lag("item_no").over(Window.partitionBy("order_id").orderBy("item_no"))
    day, delivered = F.to_date("purchased_at"), F.to_date("delivered_at")
    fault = (
        F.when(F.col("item_no").isNull(), F.lit("missing item number"))
        .when(F.col("item_no") == F.col("item_before"), F.lit("repeated (order_id, item_no)"))
        .when(day.isNull(), F.lit("missing purchase date"))
        .when(~day.between(F.lit(start), F.lit(end)), F.lit("purchase outside the calendar"))
        .when(~delivered.between(F.lit(start), F.lit(end)), F.lit("delivery outside the calendar"))
    )
    message = F.concat(F.lit("sales fact, order "), "order_id", F.lit(": "), fault)
    return fail_on(lines.withColumn("item_before", before), message).drop("item_before")


# -- the fact ---------------------------------------------------------------
def order_level(staged: dict[str, DataFrame], dims: Dimensions, parts=ALL_PARTS, prices: bool = True) -> DataFrame:
    """One row per order with the order-grain keys and measure inputs of ``parts``.

    Without ``prices`` the sum of an order's item prices is left to the caller.
    """
    orders = typed_orders(staged["market_orders"])
    if "customer" in parts or "customer_geo" in parts:
        geo_key = "customer_geo_key" if "customer_geo" in parts else None
        orders = _party_keys(orders, dims, "customer", "customer_id", "customer_key", geo_key)
    if "status" in parts:
        status = F.broadcast(known(dims.status, "status_key"))
        orders = lookup_key(orders, status, "order_status", "status", "status_key")
    if "payments" in parts:
        if prices:
            orders = orders.join(price_rollup(typed_items(staged["order_items"])), "order_id", "left")
        orders = orders.join(payment_rollup(typed_payments(staged["order_payments"])), "order_id", "left")
        types = F.broadcast(known(dims.payment_type, "payment_key"))
        orders = lookup_key(orders, types, "payment_type", "payment_type", "payment_key")
    if "reviews" in parts:
        orders = orders.join(review_rollup(typed_reviews(staged["order_reviews"])), "order_id", "left")
    return orders


def _seller_keys(df: DataFrame, dims: Dimensions, parts) -> DataFrame:
    if "seller" not in parts and "seller_geo" not in parts:
        return df
    return _party_keys(df, dims, "seller", "seller_id", "seller_key", "seller_geo_key" if "seller_geo" in parts else None)


def _item_keys(items: DataFrame, dims: Dimensions, parts) -> DataFrame:
    """Add the keys of products and sellers to the items.

    That comes before the orders are joined: if a dimension is too large to broadcast, only the items' few columns
    are shuffled for it, and the fact stays dealt out by order.
    """
    if "product" in parts:
        lookup = dims.broadcastable("product", known(dims.product, "product_key").select("product_id", "product_key"))
        items = _attach(items, lookup, "product_id", {"product_key": UNKNOWN_KEY})
    return _seller_keys(items, dims, parts)


def fact_lines(
    staged: dict[str, DataFrame], dims: Dimensions, parts=ALL_PARTS, numbers: DataFrame | None = None
) -> DataFrame:
    """The fact: one row per item whose order exists.

    ``parts`` selects the optional column groups of :data:`PARTS`; the rest of
    the fact's columns are always present. ``numbers`` holds the first ``sale_key`` of
    every order (see :func:`order_numbers`); without it the fact has none.
    With dimensions that have natural keys, the fact has these too, unresolved, and checks its rows as it is read.
    """
    parts = frozenset(parts)
    items, orders = typed_items(staged["order_items"]), order_level(staged, dims, parts, prices=numbers is None)
    if not dims.natural:
        items = _item_keys(items, dims, parts)
    if numbers is None:
        lines = items.join(orders, "order_id", "inner")
        if dims.natural:
            lines = checked_lines(lines)
    else:
        own = Window.partitionBy("order_id")
        place = F.row_number().over(own.orderBy("item_no")) - 1
        lines = items.join(orders.join(numbers, "order_id"), "order_id", "inner").withColumns(
            {"sale_key": F.col("first_key") + place, "price_total": F.sum("price").over(own)}
        )
    if "product" in parts and dims.natural:
        lines = lines.withColumn("product_key", F.col("product_id"))
    if dims.natural:
        lines = _seller_keys(lines, dims, parts)
    measures = {
        "sale_key": F.col("sale_key"),
        "order_id": F.col("order_id"),
        "item_no": F.col("item_no"),
        "purchase_date_key": dates.date_key("purchased_at"),
        "delivery_date_key": dates.date_key_or_unknown("delivered_at"),
        "customer_key": F.col("customer_key"),
        "product_key": F.col("product_key"),
        "seller_key": F.col("seller_key"),
        "status_key": F.col("status_key"),
        "payment_key": F.col("payment_key"),
        "customer_geo_key": F.col("customer_geo_key"),
        "seller_geo_key": F.col("seller_geo_key"),
        "price": F.col("price"),
        "freight": F.col("freight"),
        "allocated_payment": allocate("payment_total", "price", "price_total"),
        "installments": F.col("installments").cast("int"),
        "review_score": F.col("review_score").cast("int"),
        "promised_days": dates.days_between("purchased_at", "estimated_at"),
        "actual_days": dates.days_between("purchased_at", "delivered_at"),
        "is_late": late_flag("delivered_at", "estimated_at"),
    }
    skipped = {c for part, cols in PARTS.items() if part not in parts for c in cols}
    if numbers is None:
        skipped.add("sale_key")
    return lines.select(*[expr.alias(name) for name, expr in measures.items() if name not in skipped])


def require_parsable(staged: dict[str, DataFrame]) -> None:
    require_empty(parse_errors(staged), "staged values that do not parse")


def order_checks(start=CALENDAR_START, end=CALENDAR_END) -> dict[str, F.Column]:
    """Rules of an order with items: one row, numbered items, and dates in the calendar."""
    lo, hi = int(start.strftime("%Y%m%d")), int(end.strftime("%Y%m%d"))
    p, d = F.col("purchase_date_key"), F.col("delivery_date_key")
    return {
        "missing purchase date": p.isNull(),
        "purchase outside the calendar": (p < lo) | (p > hi),
        "delivery outside the calendar": (d != UNKNOWN_KEY) & ((d < lo) | (d > hi)),
        "missing item number": F.col("unnumbered"),
        "price or freight over the limit": F.col("too_large"),
        "repeated (order_id, item_no)": F.col("copies") > 1,
        "repeated order_id": F.col("orders") > 1,
    }


def order_numbers(staged: dict[str, DataFrame], start: int = 1, validate: bool = True) -> DataFrame:
    """``order_id`` and ``first_key``, the ``sale_key`` of its first item, for every order with items.

    The orders' items are counted on the way, so repeated items and dates outside the
    calendar are found here and stop the load.
    """
    large = [F.coalesce(F.abs(F.col(c).try_cast("decimal(38,2)")) >= F.lit(MONEY_LIMIT).cast("decimal(38,2)"), F.lit(False)) for c in ("price", "freight_value")]
    items = staged["order_items"].select("order_id", parse_int("order_item_id").alias("item_no"), (large[0] | large[1]).alias("too_large"))
    copies = items.repartition("order_id").groupBy("order_id", "item_no").agg(F.count("*").alias("copies"), F.max("too_large").alias("too_large"))
    sizes = copies.groupBy("order_id").agg(
        F.sum("copies").alias("items"), F.max("copies").alias("copies"),
        F.max(F.col("item_no").isNull()).alias("unnumbered"), F.max("too_large").alias("too_large"),
    )
    order_dates = typed_orders(staged["market_orders"]).select(
        "order_id",
        dates.date_key("purchased_at").alias("purchase_date_key"),
        dates.date_key_or_unknown("delivered_at").alias("delivery_date_key"),
    )
    first = [F.first(c).alias(c) for c in (*sizes.columns[1:], "purchase_date_key", "delivery_date_key")]
    sold = sizes.join(order_dates, "order_id").groupBy("order_id").agg(F.count("*").alias("orders"), *first)
    numbers, failed = number_groups(sold, "order_id", "items", "first_key", start, order_checks() if validate else {})
    bad = {what: orders for what, orders in failed.items() if orders}
    if bad:
        raise DataQualityError(f"sales fact, orders with faults: {bad}")
    return numbers


def sales_fact(
    staged: dict[str, DataFrame],
    dims: Dimensions,
    validate: bool = True,
    start: int = 1,
    orders: DataFrame | None = None,
) -> DataFrame:
    """The validated fact with ``sale_key`` numbered from ``start`` by (order_id, item_no).

    Staged text is checked to parse, the item grain and the calendar range are checked
    while the orders are numbered, and only then is the fact planned. ``orders`` restricts
    the fact to those staged orders.
    """
    chosen = staged if orders is None else dict(staged, market_orders=orders)
    steps = {"numbers": lambda: order_numbers(chosen, start=start, validate=validate)}
    if validate:
        steps = {"parsable": lambda: require_parsable(chosen), **steps}
    for name in LOOKUP_DIMENSIONS:
        steps[name] = lambda n=name: dims.get(n)
    numbers = run_concurrently(steps)["numbers"]
    return fact_lines(chosen, dims, ALL_PARTS, numbers).select(*FACT_COLUMNS)
