"""Integrity checks of the sources and the fact, returned as rows.

Each check reports violations (or per-column counts, zeros included) so a
load can stop before it writes, and so the counts can be monitored over time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import clean_text, pad_zip
from starmart.operators.checks import check_unmatched, count_orphans, require_empty, require_zero
from starmart.operators.ordering import union_all
from starmart.plans.fact import typed_payments
from starmart.plans.staging import parse_errors, staged_tables
from starmart.schemas import (
    FACT_LOOKUP_KEYS,
    MONEY_COLUMNS,
    MONEY_LIMIT,
    ORDER_STATUSES,
    PAYMENT_TYPES,
    REQUIRED_COLUMNS,
    TEXT_LIMITS,
)
from starmart.session import run_concurrently
from starmart.sources.tables import Sources

UNKNOWN_ID = "N/A"

# (table_name, key columns) of the natural keys that must be unique.
UNIQUE_KEYS = (
    ("customers", ("customer_id",)),
    ("sellers", ("seller_id",)),
    ("products", ("product_id",)),
    ("market_orders", ("order_id",)),
    ("order_items", ("order_id", "order_item_id")),
)


def _by_table(pairs) -> dict[str, list]:
    """Group ``(table, item)`` pairs by table, keeping their order."""
    grouped: dict[str, list] = {}
    for table, item in pairs:
        grouped.setdefault(table, []).append(item)
    return grouped


def check_unique_keys(sources: Sources) -> DataFrame:
    """Natural keys that occur twice or more, or equal the reserved ``'N/A'``."""
    parts = []
    for table, cols in UNIQUE_KEYS:
        trimmed = [clean_text(c) for c in cols]
        key = trimmed[0] if len(trimmed) == 1 else F.concat(trimmed[0], F.lit("|"), *trimmed[1:])
        counts = sources.table(table).select(key.alias("key")).filter(F.col("key").isNotNull())
        counts = counts.groupBy("key").agg(F.count(F.lit(1)).alias("occurrences"))
        flagged = counts.filter((F.col("occurrences") > 1) | (F.col("key") == UNKNOWN_ID))
        parts.append(flagged.select(F.lit(table).alias("table_name"), "key", "occurrences"))
    return union_all(parts)


def check_required_columns(sources: Sources) -> DataFrame:
    """Missing (NULL or blank) values per required column, zeros included."""
    parts = []
    for table, names in _by_table(REQUIRED_COLUMNS).items():
        counts = sources.table(table).agg(*[F.count_if(clean_text(c).isNull()).alias(c) for c in names])
        stacked = ", ".join(f"'{c}', `{c}`" for c in names)
        parts.append(
            counts.selectExpr(f"stack({len(names)}, {stacked}) as (column_name, missing)").select(
                F.lit(table).alias("table_name"), "column_name", "missing"
            )
        )
    return union_all(parts)


def check_foreign_keys(sources: Sources) -> DataFrame:
    """Orphan child rows per relation; NULL references are not orphans."""
    s = sources
    geo = s.geolocation.select(clean_text("geolocation_zip_code_prefix").alias("zip"))
    relations = [
        ("items_to_orders", s.order_items, clean_text("order_id"), s.market_orders.select(clean_text("order_id").alias("k")), "k"),
        ("items_to_products", s.order_items, clean_text("product_id"), s.products.select(clean_text("product_id").alias("k")), "k"),
        ("items_to_sellers", s.order_items, clean_text("seller_id"), s.sellers.select(clean_text("seller_id").alias("k")), "k"),
        ("orders_to_customers", s.market_orders, clean_text("customer_id"), s.customers.select(clean_text("customer_id").alias("k")), "k"),
        ("payments_to_orders", s.order_payments, clean_text("order_id"), s.market_orders.select(clean_text("order_id").alias("k")), "k"),
        ("reviews_to_orders", s.order_reviews, clean_text("order_id"), s.market_orders.select(clean_text("order_id").alias("k")), "k"),
        ("customers_to_geolocation", s.customers, pad_zip(clean_text("customer_zip_code_prefix")), geo, "zip"),
        ("sellers_to_geolocation", s.sellers, pad_zip(clean_text("seller_zip_code_prefix")), geo, "zip"),
    ]
    parts = [
        count_orphans(child, ref, parent, pk).select(F.lit(name).alias("relation"), "orphans")
        for name, child, ref, parent, pk in relations
    ]
    return union_all(parts)


def check_bounds(sources: Sources) -> DataFrame:
    """Values over the warehouse limits: text length and money magnitude."""
    spec = [(t, (c, "text", n)) for (t, c), n in TEXT_LIMITS.items()]
    spec += [(t, (c, "money", None)) for t, c in MONEY_COLUMNS]
    parts = []
    for table, checks in _by_table(spec).items():
        exprs = []
        for column, kind, limit in checks:
            value = clean_text(column)
            if kind == "text":
                exprs.append(F.count_if(F.length(value) > limit).alias(column))
            else:
                amount = value.try_cast("decimal(38,2)")
                exprs.append(F.count_if(F.abs(amount) >= F.lit(MONEY_LIMIT).cast("decimal(38,2)")).alias(column))
        names = [c for c, _, _ in checks]
        counts = sources.table(table).agg(*exprs)
        stacked = ", ".join(f"'{c}', `{c}`" for c in names)
        parts.append(
            counts.selectExpr(f"stack({len(names)}, {stacked}) as (column_name, violations)").select(
                F.lit(table).alias("table_name"), "column_name", "violations"
            )
        )
    return union_all(parts)


def validate_sources(sources: Sources) -> None:
    """Raise if keys repeat, required values are missing or values exceed the warehouse's limits."""
    checks = {
        "repeated keys": lambda: require_empty(check_unique_keys(sources), "repeated or reserved key"),
        "missing values": lambda: require_zero(check_required_columns(sources), "missing", "missing required values"),
        "bounds": lambda: require_zero(check_bounds(sources), "violations", "values over the limits"),
    }
    run_concurrently(checks)


def parse_check_staging(sources: Sources) -> DataFrame:
    """Staged values that do not parse as their target type."""
    return parse_errors(staged_tables(sources))


def check_code_domains(sources: Sources) -> DataFrame:
    """Source codes missing from the order-status and payment-type code lists."""

    def unknown_codes(df: DataFrame, column: str, codes, label: str) -> DataFrame:
        values = df.select(clean_text(column).alias("value")).filter(
            F.col("value").isNotNull() & ~F.col("value").isin(*codes)
        )
        return values.groupBy("value").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(label).alias("code_list"), "value", "rows"
        )

    return union_all(
        [
            unknown_codes(sources.market_orders, "order_status", ORDER_STATUSES, "order_status"),
            unknown_codes(sources.order_payments, "payment_type", PAYMENT_TYPES, "payment_type"),
        ]
    )


def unmatched_key_counts(fact: DataFrame) -> DataFrame:
    """Fact rows whose lookup fell back to the unknown member, per key."""
    return check_unmatched(fact, FACT_LOOKUP_KEYS)


def reconcile_payments(fact: DataFrame, stg_payments: DataFrame) -> DataFrame:
    """Amount paid versus the sum allocated to the order's items, per order."""
    paid = (
        typed_payments(stg_payments)
        .filter(F.col("value").isNotNull())
        .groupBy("order_id")
        .agg(F.sum("value").cast("decimal(20,2)").alias("paid"))
    )
    allocated = fact.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum("allocated_payment").cast("decimal(20,2)").alias("allocated")
    )
    return allocated.join(paid, "order_id", "inner").select(
        "order_id",
        "items",
        "paid",
        "allocated",
        (F.col("allocated") - F.col("paid")).cast("decimal(21,2)").alias("difference"),
    )
