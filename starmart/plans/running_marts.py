"""The five marts kept current by what each delivery changes, without a scan of the whole fact.

Every mart row is stored as sums and counts, which can be added to and taken from. Orders
that arrive or change come as whole orders, so even the number of distinct orders in a
group only moves by those. A refresh takes off what the changed orders contributed before
and adds what they contribute now.

The totals of a fact are stored before that fact becomes the current one, next to those of the
fact it replaces, and each row names its fact. So a stop at any point leaves totals that
match the stored fact, and repeating the refresh changes nothing twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.numeric import ratio_pct, rounded_quotient
from starmart.plans.load import FACT_TABLE
from starmart.plans.refresh import refresh_orders
from starmart.schemas import UNKNOWN_KEY
from starmart.sources.sinks import Warehouse
from starmart.sources.tables import Sources

TOTALS_TABLE = "mart_totals"
# Dimension -> (its key, the attribute that mart rows are named by).
GROUPED_BY = {
    "dim_product": ("product_key", "category"),
    "dim_customer": ("customer_key", "state"),
    "dim_seller": ("seller_key", "seller_id"),
}
# Fact column -> the marts that show its mean.
PRICED = ("revenue_by_category", "orders_by_state", "monthly_sales")
DELIVERED = ("seller_delivery", "review_vs_delivery")
SUMMED = ("price", "freight", "actual_days", "promised_days")
SUMS = ("items", "orders", "late_items", *(f"{c}_{kind}" for c in SUMMED for kind in ("sum", "count")))


def mart_totals(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Sums and counts of whole orders for every row of every mart: ``mart``, ``member`` and :data:`SUMS`."""
    for table, (key, name) in GROUPED_BY.items():
        fact = fact.join(dims[table].select(key, F.col(name).alias(f"_{name}")), key, "left")
    day, is_delivered = F.col("purchase_date_key").cast("string"), F.col("actual_days").isNotNull()

    def row(mart: str, member: Column, condition: Column) -> Column:
        return F.when(condition, F.struct(F.lit(mart).alias("mart"), member.cast("string").alias("member")))

    rows = F.array(
        row("revenue_by_category", F.col("_category"), F.col("product_key") != UNKNOWN_KEY),
        row("orders_by_state", F.col("_state"), F.col("customer_key") != UNKNOWN_KEY),
        row("monthly_sales", F.concat_ws("-", F.substring(day, 1, 4), F.substring(day, 5, 2)), F.lit(True)),
        row("seller_delivery", F.col("_seller_id"), (F.col("seller_key") != UNKNOWN_KEY) & is_delivered),
        row("review_vs_delivery", F.col("review_score"), is_delivered & F.col("review_score").isNotNull()),
    )
    sums = [F.count("*").alias("items"), F.count_if("is_late").alias("late_items")]
    for c in SUMMED:
        sums += [F.coalesce(F.sum(F.col(c).cast("decimal(20,2)")), F.lit(0)).cast("decimal(28,2)").alias(f"{c}_sum"), F.count(c).alias(f"{c}_count")]
    # An order's items are brought together before each becomes several rows, so only the items are shuffled.
    dealt = fact.select("order_id", "is_late", *SUMMED, F.array_compact(rows).alias("rows")).repartition("order_id")
    of_orders = dealt.withColumn("row", F.explode("rows")).groupBy("row", "order_id").agg(*sums)
    return _added_up(of_orders.select("row.*", F.lit(1).cast("long").alias("orders"), *[c for c in SUMS if c != "orders"]))


def _added_up(totals: DataFrame) -> DataFrame:
    """One row for each mart row; those without items disappear."""
    types = dict(totals.dtypes)
    return totals.groupBy("mart", "member").agg(*[F.sum(c).cast(types[c]).alias(c) for c in SUMS]).where("items > 0")


def _version(path: str) -> str:
    """A table version's folder name, which no other version has."""
    return path.rstrip("/").rsplit("/", 1)[-1]


def _regrouped(wh: Warehouse, before: dict[str, str]) -> bool:
    """Whether a known member has changed the attribute that mart rows are named by."""
    for table, (key, name) in GROUPED_BY.items():
        old = wh.spark.read.parquet(before[table]).select(key, F.col(name).alias("_old"))
        new = wh.table(wh.warehouse, table).select(key, name)
        if not old.join(new, key).where(~F.col(name).eqNullSafe(F.col("_old"))).isEmpty():
            return True
    return False


def keep_totals(wh: Warehouse, removed: DataFrame, added: DataFrame, path: str) -> None:
    """Store the totals of the fact written at ``path``, which differs from the current one by whole orders.

    They are computed anew only if there are none for the current fact, or if known members
    belong to other groups now.
    """
    dims = {table: wh.table(wh.warehouse, table) for table in GROUPED_BY}
    current = None
    if wh.exists(wh.warehouse, TOTALS_TABLE):
        stored = wh.table(wh.warehouse, TOTALS_TABLE)
        current = stored.where(F.col("fact") == _version(wh.location(wh.warehouse, FACT_TABLE)))
        known = current.select("members").first()
        if known is None or _regrouped(wh, known["members"]):
            totals = mart_totals(wh.spark.read.parquet(path), dims)
        else:
            taken = mart_totals(removed, dims).select("mart", "member", *[(-F.col(c)).alias(c) for c in SUMS])
            change = mart_totals(added, dims).unionByName(taken)
            totals = _added_up(current.select(*change.columns).unionByName(change))
    else:
        totals = mart_totals(wh.spark.read.parquet(path), dims)
    members = F.create_map(*[F.lit(x) for table in GROUPED_BY for x in (table, wh.location(wh.warehouse, table))])
    totals = totals.withColumns({"fact": F.lit(_version(path)), "members": members})
    wh.replace_table(totals if current is None else current.unionByName(totals), wh.warehouse, TOTALS_TABLE)


def stored_marts(wh: Warehouse) -> DataFrame:
    """All rows of the five marts over the current fact; measures that a mart lacks are NULL."""
    totals = wh.table(wh.warehouse, TOTALS_TABLE).where(F.col("fact") == _version(wh.location(wh.warehouse, FACT_TABLE)))
    priced, delivered = F.col("mart").isin(*PRICED), F.col("mart").isin(*DELIVERED)

    def mean(column: str, scale: int, kind: str) -> Column:
        return rounded_quotient(f"{column}_sum", f"{column}_count", scale, kind)

    return totals.select(
        "mart",
        "member",
        F.when(priced, F.col("orders")).alias("orders"),
        "items",
        F.when(priced & (F.col("price_count") > 0), F.col("price_sum")).cast("decimal(20,2)").alias("revenue"),
        F.when(priced, mean("price", 2, "decimal(14,2)")).alias("avg_price"),
        F.when(F.col("mart") == "orders_by_state", mean("freight", 2, "decimal(14,2)")).alias("avg_freight"),
        F.when(F.col("mart") == "seller_delivery", F.col("late_items")).alias("late_items"),
        F.when(delivered, ratio_pct("late_items", "items")).alias("late_pct"),
        F.when(delivered, mean("actual_days", 1, "decimal(10,1)")).alias("avg_actual_days"),
        F.when(delivered, mean("promised_days", 1, "decimal(10,1)")).alias("avg_promised_days"),
    )


def update_marts(sources: Sources, wh: Warehouse) -> DataFrame:
    """Refresh a stored warehouse and its marts from ``sources``; returns the marts' rows."""
    refresh_orders(sources, wh, follow=keep_totals)
    return stored_marts(wh)
