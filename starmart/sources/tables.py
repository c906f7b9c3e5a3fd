"""Readers for the marketplace source tables.

Transaction tables are read as all-text columns exactly as delivered; lookup
tables keep their stored types. Only the columns of the source layout are
selected, so Parquet scans read nothing else.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.schemas import TEXT_SOURCES, TYPED_SOURCES

# Column holding the input position of a row: (file name, row index in file).
INPUT_ORDER = "_input_order"


def source_schema(name: str) -> str:
    """The fixed layout of source table ``name`` as a DDL schema string."""
    if name in TEXT_SOURCES:
        return ", ".join(f"`{c}` string" for c in TEXT_SOURCES[name])
    return ", ".join(f"`{c}` {t}" for c, t in TYPED_SOURCES[name])


def read_parquet_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``{root}/{name}.parquet`` with its fixed source layout.

    The schema is given, not inferred, so no file footers are read while
    planning, and only the layout's columns can be selected.
    """
    return spark.read.schema(source_schema(name)).parquet(f"{root.rstrip('/')}/{name}.parquet")


def with_input_order(df: DataFrame) -> DataFrame:
    """Add the file name and row index of each row of a Parquet scan.

    Together they give the order in which rows were stored: files by name,
    rows as stored in each file.
    """
    return df.withColumn(
        INPUT_ORDER,
        F.struct(F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row")),
    )


@dataclass(frozen=True)
class Sources:
    """The nine raw marketplace tables as DataFrames."""

    market_orders: DataFrame
    order_items: DataFrame
    order_payments: DataFrame
    order_reviews: DataFrame
    customers: DataFrame
    sellers: DataFrame
    products: DataFrame
    geolocation: DataFrame
    category_translation: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def replace(self, **tables: DataFrame) -> "Sources":
        values = {name: getattr(self, name) for name in self.__dataclass_fields__}
        values.update(tables)
        return Sources(**values)


def read_sources(spark: SparkSession, root: str) -> Sources:
    """Read the nine source tables stored as ``{root}/{name}.parquet``.

    Geolocation also carries its input order (see :func:`with_input_order`),
    which decides the first city and state of each postal prefix.
    """
    tables = {name: read_parquet_table(spark, root, name) for name in (*TEXT_SOURCES, *TYPED_SOURCES)}
    tables["geolocation"] = with_input_order(tables["geolocation"])
    return Sources(**tables)


def read_csv_sources(spark: SparkSession, root: str) -> Sources:
    """Read the nine source tables from CSV files under ``{root}/{name}`` (a file or folder).

    Transactions are read as trimmed text (reviews with multi-line comments);
    lookups are trimmed and cast to their layout's types, failing on values
    that do not parse. Geolocation keeps its input order.
    """
    from starmart.sources.csv import read_multiline_csv, read_raw_csv, read_typed_csv

    base = root.rstrip("/")
    tables: dict[str, DataFrame] = {}
    for name, columns in TEXT_SOURCES.items():
        reader = read_multiline_csv if name == "order_reviews" else read_raw_csv
        tables[name] = reader(spark, f"{base}/{name}", columns)
    for name, schema in TYPED_SOURCES.items():
        tables[name] = read_typed_csv(spark, f"{base}/{name}", schema, keep_order=name == "geolocation")
    return Sources(**tables)
