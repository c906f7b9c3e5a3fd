"""Refreshing a warehouse from a new delivery without risking the existing one.

The whole delivery is checked first, and every violation is kept in a table for repair.
Only a delivery without any is built, beside the existing tables; a single record then
makes the finished build the current one. Whatever goes wrong before, the warehouse
stays as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.parse import is_valid
from starmart.functions.text import clean_text
from starmart.operators.ordering import union_all
from starmart.plans.load import build_warehouse
from starmart.plans.quality import UNIQUE_KEYS, UNKNOWN_ID
from starmart.plans.views import mart_views
from starmart.schemas import MONEY_COLUMNS, MONEY_LIMIT, REQUIRED_COLUMNS, STAGED_TYPES, TEXT_LIMITS, TEXT_SOURCES, TYPED_SOURCES
from starmart.sources.sinks import Warehouse
from starmart.sources.tables import Sources

VIOLATIONS_TABLE = "delivery_violations"
VIOLATION_COLUMNS = ("table_name", "row_key", "column_name", "reason", "value", "rows")


def _value_rules(table: str) -> list[tuple[str, str, Column]]:
    """(column, reason, condition) of the rules that concern a single value."""
    rules = [(c, "missing", clean_text(c).isNull()) for t, c in REQUIRED_COLUMNS if t == table]
    rules += [(c, "too long", F.length(clean_text(c)) > most) for (t, c), most in TEXT_LIMITS.items() if t == table]
    limit = F.lit(MONEY_LIMIT).cast("decimal(38,2)")
    rules += [(c, "too long", F.abs(clean_text(c).try_cast("decimal(38,2)")) >= limit) for t, c in MONEY_COLUMNS if t == table]
    rules += [(c, "unparsable", ~is_valid(clean_text(c), kind)) for c, kind in STAGED_TYPES.get(table, {}).items()]
    return rules


def _row_key(table: str, first: str) -> Column:
    key = clean_text(first)
    return F.concat_ws("|", key, clean_text("order_item_id")) if table == "order_items" else key


def _faulty_values(sources: Sources, table: str, first: str) -> DataFrame:
    """Violations of single values, found in one scan of the table."""
    faults = [
        F.when(condition, F.struct(F.lit(column).alias("column_name"), F.lit(reason).alias("reason"), clean_text(column).alias("value")))
        for column, reason, condition in _value_rules(table)
    ]
    found = sources.table(table).select(_row_key(table, first).alias("row_key"), F.explode(F.array_compact(F.array(*faults))).alias("fault"))
    return found.groupBy("row_key", "fault").agg(F.count("*").alias("rows")).select(
        F.lit(table).alias("table_name"), "row_key", "fault.*", "rows"
    )


def _repeated_keys(sources: Sources, table: str, keys: tuple[str, ...]) -> DataFrame:
    values = [clean_text(c).alias(f"key_{i}") for i, c in enumerate(keys)]
    complete = sources.table(table).select(_row_key(table, keys[0]).alias("row_key"), *values).dropna()
    counts = complete.groupBy("row_key", "key_0").agg(F.count("*").alias("rows"))
    return counts.where((F.col("rows") > 1) | (F.col("row_key") == UNKNOWN_ID)).select(
        F.lit(table).alias("table_name"), "row_key", F.lit(keys[0]).alias("column_name"), F.lit("repeated").alias("reason"),
        F.col("key_0").alias("value"), "rows",
    )


def delivery_violations(sources: Sources) -> DataFrame:
    """Every missing, repeated, too long or unparsable value of a delivery, with the row it stands in.

    ``row_key`` is the row's id (for items the order's id and the item number) and ``rows`` counts
    the source rows with this fault.
    """
    layouts = {name: columns[0] for name, columns in TEXT_SOURCES.items()}
    layouts |= {name: columns[0][0] for name, columns in TYPED_SOURCES.items()}
    parts = [_faulty_values(sources, table, first) for table, first in layouts.items() if _value_rules(table)]
    parts += [_repeated_keys(sources, table, keys) for table, keys in UNIQUE_KEYS]
    return union_all(parts).select(*VIOLATION_COLUMNS)


def refresh_warehouse(spark: SparkSession, sources: Sources, wh: Warehouse) -> DataFrame:
    """Replace the warehouse by one built from ``sources`` if they are free of violations.

    Returns the violations, stored in the staging namespace as ``delivery_violations``; with
    any of them, or if the build fails, every other table stays as it was. A refresh that was
    stopped can simply be run again.
    """
    violations = wh.replace_table(delivery_violations(sources), wh.staging, VIOLATIONS_TABLE)
    if violations.isEmpty():
        built = wh.successor()
        try:
            build_warehouse(spark, sources, built, publish=False, checked=True)
            wh.take_over(built, mart_views(wh.warehouse))
        finally:
            built.forget()
    return violations
