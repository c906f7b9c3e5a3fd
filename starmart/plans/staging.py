"""Staging: raw transaction rows as trimmed text, and their typing.

Staged tables keep every column as text, trimmed of spaces, tabs, CR and LF,
with empty values as NULL; nothing is parsed, dropped or merged. Typing happens
when the fact is built, after :func:`parse_errors` has confirmed that every
value parses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.parse import is_valid
from starmart.functions.text import clean_text
from starmart.operators.ordering import union_all
from starmart.schemas import STAGED_TYPES, STAGING_TABLES, TEXT_SOURCES
from starmart.sources.tables import Sources


def stage(df: DataFrame, columns) -> DataFrame:
    """Trim every field and turn empty values into NULL; one row per input row."""
    return df.select(*[clean_text(F.col(c).cast("string")).alias(c) for c in columns])


def stage_orders(sources: Sources) -> DataFrame:
    return stage(sources.market_orders, TEXT_SOURCES["market_orders"])


def stage_order_items(sources: Sources) -> DataFrame:
    return stage(sources.order_items, TEXT_SOURCES["order_items"])


def stage_payments(sources: Sources) -> DataFrame:
    return stage(sources.order_payments, TEXT_SOURCES["order_payments"])


def stage_reviews(sources: Sources) -> DataFrame:
    return stage(sources.order_reviews, TEXT_SOURCES["order_reviews"])


def staged_tables(sources: Sources) -> dict[str, DataFrame]:
    """The four staged transaction tables keyed by their source name."""
    return {
        "market_orders": stage_orders(sources),
        "order_items": stage_order_items(sources),
        "order_payments": stage_payments(sources),
        "order_reviews": stage_reviews(sources),
    }


def staging_table_name(source: str) -> str:
    return STAGING_TABLES[source]


class StagedOrders(dict):
    """The staged rows of some orders only.

    It remembers the tables that they are taken from, so that values can be checked before any join.
    """

    def __init__(self, staged: dict[str, DataFrame], orders: DataFrame):
        super().__init__({name: table.join(orders, "order_id", "left_semi") for name, table in staged.items()})
        self.whole, self.orders = staged, orders


def parse_errors(staged: dict[str, DataFrame]) -> DataFrame:
    """Staged values that do not parse as their target type.

    One row per (table_name, column_name, value) with ``rows`` carrying it.
    Each table is scanned once: the failing values of all its typed columns are
    gathered into one array per row and exploded. With :class:`StagedOrders` the orders
    are looked up for failing values only, so tables that parse aren't shuffled.
    """
    whole = staged.whole if isinstance(staged, StagedOrders) else staged
    parts = []
    for table, types in STAGED_TYPES.items():
        df = whole[table]
        failures = F.array_compact(
            F.array(
                *[
                    F.when(~is_valid(F.col(c), kind), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))
                    for c, kind in types.items()
                ]
            )
        )
        parts.append(
            df.select("order_id", F.explode(failures).alias("f")).select(
                "order_id", F.lit(table).alias("table_name"), "f.column_name", "f.value"
            )
        )
    failed = union_all(parts)
    if isinstance(staged, StagedOrders) and not failed.isEmpty():
        failed = failed.join(staged.orders, "order_id", "left_semi")
    return failed.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
