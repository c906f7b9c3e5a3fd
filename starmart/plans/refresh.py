"""Bringing a stored fact up to date with orders that changed after they were loaded.

Orders get delivered, reviewed and cancelled long after their first load. Every order has a
digest of the source values its fact rows depend on. Only orders whose digest is new or
different are computed again, and those with a member that wasn't known yet; all other
rows are carried over as they are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.keys import add_surrogate_key
from starmart.operators.ordering import union_all
from starmart.plans.dimensions import Dimensions
from starmart.plans.fact import sales_fact
from starmart.plans.load import (
    FACT_TABLE,
    insert_geography,
    load_staging,
    read_dimensions,
    read_staging,
    upsert_customers,
    upsert_products,
    upsert_sellers,
)
from starmart.plans.staging import StagedOrders
from starmart.schemas import FACT_COLUMNS, UNKNOWN_KEY
from starmart.session import run_concurrently
from starmart.sources.sinks import Warehouse
from starmart.sources.tables import Sources

DIGESTS_TABLE = "fact_order_digests"
CHANGES_TABLE = "fact_changes"
GRAIN = ["order_id", "item_no"]
# Keys of members that can arrive after the facts that refer to them.
MEMBER_KEYS = ["customer_key", "product_key", "seller_key", "customer_geo_key", "seller_geo_key"]

# What else a refresh keeps up to date: called with (warehouse, removed rows, added rows, folder of the new fact).
Follower = Callable[[Warehouse, DataFrame, DataFrame, str], None]

# The staged columns that an order's fact rows are computed from.
FACT_SOURCES = {
    "market_orders": (
        "customer_id", "order_status", "order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date"
    ),
    "order_items": ("order_item_id", "product_id", "seller_id", "price", "freight_value"),
    "order_payments": ("payment_sequential", "payment_type", "payment_installments", "payment_value"),
    "order_reviews": ("review_score",),
}


def order_digests(staged: dict[str, DataFrame]) -> DataFrame:
    """``order_id`` and ``digest`` of every staged order: the sum of its rows' hashes over all tables.

    Missing values are hashed as such, so a value that moves to another column changes the digest.
    """
    parts = []
    for table, columns in FACT_SOURCES.items():
        values = [F.coalesce(F.concat(F.lit("="), c), F.lit("")) for c in columns]
        is_order = F.lit(table == "market_orders")
        parts.append(staged[table].select("order_id", F.xxhash64(F.lit(table), *values).alias("hash"), is_order.alias("is_order")))
    total = F.sum(F.col("hash").cast("decimal(38,0)")).alias("digest")
    return union_all(parts).groupBy("order_id").agg(total, F.max("is_order").alias("known")).where("known").drop("known")


def with_former(fresh: DataFrame, known: DataFrame) -> DataFrame:
    """Fact rows with the other columns of the ``known`` row of the same order and item, if there is one.

    Both sides are dealt out by order already. Were the item an equality too, Spark would shuffle them once more by both.
    """
    former = known.withColumnsRenamed({"order_id": "_order", "item_no": "_item"})
    same = (F.col("order_id") == F.col("_order")) & F.col("item_no").between(F.col("_item"), F.col("_item"))
    return fresh.join(former, same, "left").drop("_order", "_item")


def refresh_fact(wh: Warehouse, staged: dict[str, DataFrame], dims: Dimensions, follow: Follower | None = None) -> DataFrame:
    """Update the stored fact to what ``staged`` holds now; returns it with a ``change`` for each row.

    ``change`` is ``added``, ``updated`` or ``unchanged``. Known rows keep their ``sale_key``; new
    ones are numbered after the largest, by order and item number. Rows that the sources
    no longer have disappear. ``dims`` must have the keys the fact was built with, which merges into
    stored dimensions keep.

    ``follow`` is called once the new fact is written, before it becomes the current one, with the
    warehouse, the former and the present rows of all orders that were computed again or are
    gone, and the new fact's folder.

    Changed orders are validated before anything is replaced. The fact is replaced before the digests:
    after a stop between the two, the same orders are computed again and found unchanged.
    """
    old, digests = wh.table(wh.warehouse, FACT_TABLE), order_digests(staged).checkpoint()
    same = digests.limit(0)
    if wh.exists(wh.warehouse, DIGESTS_TABLE):
        same = digests.join(wh.table(wh.warehouse, DIGESTS_TABLE), ["order_id", "digest"], "left_semi")
    unlinked = old.where(F.least(*MEMBER_KEYS) == UNKNOWN_KEY).select("order_id")
    changed = digests.join(same.join(unlinked, "order_id", "left_anti"), "order_id", "left_anti").select("order_id").checkpoint()

    measures = [c for c in FACT_COLUMNS if c not in ("sale_key", *GRAIN)]
    known = old.join(changed, "order_id", "left_semi").select(
        *GRAIN, F.col("sale_key").alias("old_key"), F.struct(*measures).alias("before")
    )
    fresh = with_former(sales_fact(StagedOrders(staged, changed), dims).drop("sale_key"), known)
    change = F.when(F.col("old_key").isNull(), "added").when(~F.struct(*measures).eqNullSafe(F.col("before")), "updated").otherwise("unchanged")
    fresh = fresh.withColumn("change", change).drop("before").checkpoint()

    last = old.agg(F.coalesce(F.max("sale_key"), F.lit(0))).first()[0]
    added = add_surrogate_key(fresh.where("old_key is null").drop("old_key"), "sale_key", GRAIN, start=last + 1)
    updated = fresh.where("old_key is not null").withColumnRenamed("old_key", "sale_key")
    kept = old.join(digests, "order_id", "left_semi").join(changed, "order_id", "left_anti")
    current = union_all([kept, updated.select(*FACT_COLUMNS), added.select(*FACT_COLUMNS)])

    changes = wh.replace_table(fresh.where("change <> 'unchanged'").select(*GRAIN, "change"), wh.warehouse, CHANGES_TABLE)
    path = wh.write_version(current.select(*FACT_COLUMNS), wh.warehouse, FACT_TABLE)
    if follow is not None:
        gone = old.join(digests, "order_id", "left_anti")
        follow(wh, old.join(changed, "order_id", "left_semi").unionByName(gone), fresh, path)
    fact = wh.point_to(wh.warehouse, FACT_TABLE, path)
    wh.replace_table(digests, wh.warehouse, DIGESTS_TABLE)
    return fact.join(changes, GRAIN, "left").select(*FACT_COLUMNS, F.coalesce("change", F.lit("unchanged")).alias("change"))


def refresh_orders(sources: Sources, wh: Warehouse, follow: Follower | None = None) -> DataFrame:
    """Bring a stored warehouse up to date with its sources; returns the fact with the ``change`` of each row.

    New and changed members are merged into the dimensions, which keep their keys, then the
    staging tables are replaced and the fact is refreshed. Fact rows whose customer, product,
    seller or place was missing are linked once it has arrived. Each step can be repeated, so a
    refresh that was stopped is simply run again. ``follow``: see :func:`refresh_fact`.
    """
    merges = {
        "customers": lambda: upsert_customers(wh, sources.customers),
        "sellers": lambda: upsert_sellers(wh, sources.sellers),
        "products": lambda: upsert_products(wh, sources.products),
        "geography": lambda: insert_geography(wh, sources.geolocation),
        "staging": lambda: load_staging(sources, wh),
    }
    run_concurrently(merges)
    return refresh_fact(wh, read_staging(wh), read_dimensions(wh), follow)


def link_late_members(sources: Sources, wh: Warehouse) -> DataFrame:
    """Refresh a stored warehouse and show which fact rows found a member they had lacked.

    One row for each fact row: its grain, its five member keys and ``linked``.
    """
    before = wh.table(wh.warehouse, FACT_TABLE).select(*GRAIN, F.struct(*MEMBER_KEYS).alias("before"))
    after = refresh_orders(sources, wh).join(before, GRAIN, "left")
    found = [(F.col(f"before.{key}") == UNKNOWN_KEY) & (F.col(key) != UNKNOWN_KEY) for key in MEMBER_KEYS]
    return after.select(*GRAIN, *MEMBER_KEYS, F.coalesce(F.greatest(*found), F.lit(False)).alias("linked"))
