"""Load jobs: staging, dimensions, fact, published views and the full refresh.

Every job is a repeatable full refresh: it validates first and replaces each
table by writing a new version and swapping the catalog entry, so a stopped
job leaves the previous tables readable and a rerun from the start gives the
same tables and rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from starmart.operators.ordering import row_counts
from starmart.plans.dimensions import (
    Dimensions,
    calendar,
    customer_dimension,
    customer_source,
    geography_dimension,
    geography_points,
    geography_rollup,
    payment_type_dimension,
    product_dimension,
    product_source,
    seller_dimension,
    seller_source,
    status_dimension,
    validate_geography,
)
from starmart.plans.fact import sales_fact
from starmart.plans.quality import validate_sources
from starmart.plans.scd import scd1_upsert, unseen_members
from starmart.plans.staging import StagedOrders, staged_tables
from starmart.plans.views import mart_views
from starmart.schemas import FACT_COLUMNS, STAGING_TABLES
from starmart.sources.sinks import Warehouse
from starmart.sources.tables import Sources

DIMENSION_TABLES = ("dim_customer", "dim_seller", "dim_product", "dim_geography")
FIXED_TABLES = ("dim_date", "dim_order_status", "dim_payment_type")
FACT_TABLE = "fact_sales"
MART_VIEWS = ("revenue_by_category", "orders_by_state", "monthly_sales", "seller_delivery", "review_vs_delivery")


# -- staging ----------------------------------------------------------------
def stage_table(sources: Sources, wh: Warehouse, source: str) -> DataFrame:
    """Replace one staging table with the trimmed text of its source table."""
    staged = staged_tables(sources)[source]
    return wh.replace_table(staged, wh.staging, STAGING_TABLES[source])


def staging_builds(sources: Sources, wh: Warehouse) -> list:
    staged = staged_tables(sources)
    return [(wh.staging, STAGING_TABLES[s], (lambda s=s: staged[s])) for s in STAGING_TABLES]


def load_staging(sources: Sources, wh: Warehouse) -> DataFrame:
    """Replace the four staging tables in order and report their row counts.

    The four writes run concurrently; the tables are committed in order and
    the first failure stops the rest from being committed.
    """
    wh.replace_in_order(staging_builds(sources, wh))
    return wh.row_counts({name: (wh.staging, name) for name in STAGING_TABLES.values()})


def read_staging(wh: Warehouse) -> dict[str, DataFrame]:
    return {source: wh.table(wh.staging, name) for source, name in STAGING_TABLES.items()}


# -- dimensions ---------------------------------------------------------------
def fixed_builds(spark: SparkSession, wh: Warehouse) -> list:
    return [
        (wh.warehouse, "dim_date", lambda: calendar(spark)),
        (wh.warehouse, "dim_order_status", lambda: status_dimension(spark)),
        (wh.warehouse, "dim_payment_type", lambda: payment_type_dimension(spark)),
    ]


def seed_fixed_dimensions(spark: SparkSession, wh: Warehouse) -> None:
    """Write the calendar and the two code lists, each with its unknown member."""
    wh.replace_in_order(fixed_builds(spark, wh))


def dimension_builders(sources: Sources) -> dict:
    return {
        "dim_customer": lambda: customer_dimension(sources.customers),
        "dim_seller": lambda: seller_dimension(sources.sellers),
        "dim_product": lambda: product_dimension(sources.products),
        "dim_geography": lambda: geography_dimension(sources.geolocation),
    }


def load_dimension(sources: Sources, wh: Warehouse, table: str) -> DataFrame:
    return wh.replace_table(dimension_builders(sources)[table](), wh.warehouse, table)


def dimension_builds(sources: Sources, wh: Warehouse) -> list:
    builders = dimension_builders(sources)
    return [(wh.warehouse, t, builders[t]) for t in DIMENSION_TABLES]


def load_dimensions(sources: Sources, wh: Warehouse) -> DataFrame:
    """Load customer, seller, product and geography in order; report row counts.

    The four dimensions are validated, keyed and written concurrently, then
    committed in order: a failing dimension stops itself and every later one
    from replacing its table, as a one-by-one load would.
    """
    wh.replace_in_order(dimension_builds(sources, wh))
    return wh.row_counts({t: (wh.warehouse, t) for t in DIMENSION_TABLES})


def read_dimensions(wh: Warehouse) -> Dimensions:
    w = wh.warehouse
    return Dimensions.of(
        customer=wh.table(w, "dim_customer"),
        seller=wh.table(w, "dim_seller"),
        product=wh.table(w, "dim_product"),
        geography=wh.table(w, "dim_geography"),
        status=wh.table(w, "dim_order_status"),
        payment_type=wh.table(w, "dim_payment_type"),
        calendar=wh.table(w, "dim_date"),
    )


# -- fact -------------------------------------------------------------------
def build_fact(wh: Warehouse) -> DataFrame:
    """Build the fact from the staged tables and dimensions, validate, then replace it."""
    fact = sales_fact(read_staging(wh), read_dimensions(wh))
    return wh.replace_table(fact, wh.warehouse, FACT_TABLE)


def warehouse_counts(wh: Warehouse) -> DataFrame:
    """Row counts of the four loaded dimensions and the fact."""
    order = ("dim_customer", "dim_product", "dim_seller", "dim_geography", FACT_TABLE)
    return wh.row_counts({t: (wh.warehouse, t) for t in order})


# -- views ------------------------------------------------------------------
def publish_marts(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Create or replace the five mart views in the warehouse's namespace; report their row counts.

    Views are queries over the stored tables, so they follow every later change of the fact.
    """
    for name, query in mart_views(wh.warehouse).items():
        wh.publish_view(name, query)
    return row_counts({name: wh.table(wh.warehouse, name) for name in MART_VIEWS}, label="view_name")


# -- full refresh -------------------------------------------------------------
def build_warehouse(
    spark: SparkSession, sources: Sources, wh: Warehouse, publish: bool = True, checked: bool = False
) -> DataFrame:
    """Check the sources and reset both namespaces, then load dimensions, staging, fact and (with ``publish``) views.

    Sources with repeated keys, missing required values or values over the limits
    are refused before anything is reset, unless they are known to be ``checked``.
    To keep the existing tables until a build is complete, use
    :func:`starmart.plans.delivery.refresh_warehouse`.
    Stops at the first failure; rerunning from the start rebuilds everything.
    Returns the row counts of the loaded dimensions and the fact.
    """
    if not checked:
        validate_sources(sources)
    wh.reset()
    # Fixed dimensions, loaded dimensions and staging tables are independent:
    # they are written together and committed in that order.
    wh.replace_in_order(fixed_builds(spark, wh) + dimension_builds(sources, wh) + staging_builds(sources, wh))
    build_fact(wh)
    if publish:
        publish_marts(spark, wh)
    return warehouse_counts(wh)


# -- incremental fact -----------------------------------------------------------
BATCH_COLUMN = "load_batch"


def _read_batches(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored batches; None before the first one. A fact that can't be read raises."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def append_fact_batch(
    spark: SparkSession,
    fact_path: str,
    batch: str,
    staged: dict[str, DataFrame],
    dims: Dimensions,
    batch_orders: DataFrame,
) -> DataFrame:
    """Add the facts of ``batch_orders`` to the fact stored at ``fact_path``.

    The fact is a Parquet dataset partitioned by ``load_batch``; batches are
    applied in ascending ``batch`` order. Orders already in an earlier batch
    are skipped, and ``sale_key`` continues after the largest key of earlier
    batches, numbering in (order_id, item_no) order. The batch is validated
    before writing and replaces only its own partition, which is committed at
    the end of the job: a run stopped midway leaves no partial batch, and a
    rerun rewrites the same rows instead of adding any.
    """
    earlier = _read_batches(spark, fact_path)
    start = 1
    orders = batch_orders
    if earlier is not None:
        earlier = earlier.filter(F.col(BATCH_COLUMN) < batch)
        top = earlier.agg(F.max("sale_key")).first()[0]
        start = (top or 0) + 1
        orders = orders.join(earlier.select("order_id"), "order_id", "left_anti")
    # Only what belongs to the batch's orders is checked and summed up.
    wanted = orders.select("order_id").checkpoint()
    numbered = sales_fact(StagedOrders(dict(staged, market_orders=batch_orders), wanted), dims, start=start)
    (
        numbered.withColumn(BATCH_COLUMN, F.lit(batch))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COLUMN)
        .parquet(fact_path)
    )
    return read_fact_batches(spark, fact_path)


def read_fact_batches(spark: SparkSession, fact_path: str) -> DataFrame:
    """The incrementally built fact with its columns in fact order."""
    return spark.read.parquet(fact_path).select(*FACT_COLUMNS)



# -- dimension merges -------------------------------------------------------------
def upsert_dimension(wh: Warehouse, table: str, batch: DataFrame, key: str, natural_key: str) -> DataFrame:
    """Type 1 merge of ``batch`` into a stored dimension, written as a new version and swapped in."""
    merged = scd1_upsert(wh.table(wh.warehouse, table), batch, key, natural_key)
    return wh.replace_table(merged, wh.warehouse, table)


def insert_dimension(wh: Warehouse, table: str, batch: DataFrame, key: str, natural_key: str) -> DataFrame:
    """Type 0 insert: append the members of ``batch`` that a stored dimension lacks."""
    unseen = unseen_members(wh.table(wh.warehouse, table), batch, key, natural_key)
    return wh.append_table(unseen, wh.warehouse, table, [key, natural_key])


def upsert_customers(wh: Warehouse, customers: DataFrame) -> DataFrame:
    """Merge raw customer rows into ``dim_customer``, overwriting attributes (type 1)."""
    return upsert_dimension(wh, "dim_customer", customer_source(customers), "customer_key", "customer_id")


def upsert_sellers(wh: Warehouse, sellers: DataFrame) -> DataFrame:
    """Merge raw seller rows into ``dim_seller``, overwriting attributes (type 1)."""
    return upsert_dimension(wh, "dim_seller", seller_source(sellers), "seller_key", "seller_id")


def upsert_products(wh: Warehouse, products: DataFrame) -> DataFrame:
    """Merge raw product rows into ``dim_product``, overwriting attributes (type 1)."""
    return upsert_dimension(wh, "dim_product", product_source(products), "product_key", "product_id")


def insert_geography(wh: Warehouse, geolocation: DataFrame) -> DataFrame:
    """Add postal prefixes of raw coordinate samples that ``dim_geography`` lacks (type 0).

    New prefixes are collapsed exactly as in the full load; existing members
    keep their centroid, city and state.
    """
    points = geography_points(geolocation)
    validate_geography(points)
    return insert_dimension(wh, "dim_geography", geography_rollup(points), "geo_key", "zip_prefix")
