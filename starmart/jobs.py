"""Ready-to-run jobs over a folder of source tables.

Every function here takes a SparkSession and the folder holding the source
tables as ``{name}.parquet`` and returns a DataFrame. Marts are computed from
the sources: the fact is planned with natural keys, and the mart joins each
dimension once and aggregates. Jobs that write (staging, dimensions, warehouse, merges)
write under a fresh folder inside the session's checkpoint folder, which a
cluster keeps on shared storage.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starmart.plans import delivery, forecast, insights, load, marts, models, operations, payments, quality, running_marts
from starmart.plans.dimensions import (
    Dimensions,
    build_dimensions,
    default_category,
    natural_dimension,
    natural_dimensions,
    translate_category,
)
from starmart.plans.fact import ALL_PARTS, fact_lines, order_level, sales_fact, typed_payments, typed_reviews
from starmart.plans.staging import staged_tables
from starmart.session import scratch_path
from starmart.sources.sinks import Warehouse, lasting_warehouse, named_warehouse
from starmart.sources.tables import Sources, read_csv_sources, read_sources


# The loaded dimensions behind each optional group of fact columns.
PART_DIMENSIONS = {
    "customer": ("customer",),
    "customer_geo": ("customer", "geography"),
    "product": ("product",),
    "seller": ("seller",),
    "seller_geo": ("seller", "geography"),
    "payments": (),
    "reviews": (),
    "status": (),
}


@dataclass(frozen=True)
class SalesModel:
    """Sources, staged tables, keyed dimensions and the planned fact."""

    sources: Sources
    staged: dict[str, DataFrame]
    dims: Dimensions
    fact: DataFrame


def sales_model(spark: SparkSession, root: str, parts=ALL_PARTS) -> SalesModel:
    """Plan the fact (without ``sale_key``) from ``root`` with the column groups ``parts``.

    Marts do not need ``sale_key``, so the fact stays a lazy plan. Only the
    dimensions behind ``parts`` (and those a mart reads) are built; each is
    validated, keyed and checkpointed on first use.
    """
    sources = read_sources(spark, root)
    staged = staged_tables(sources)
    needed = sorted({name for part in parts for name in PART_DIMENSIONS[part]})
    dims = build_dimensions(spark, sources).prefetch(needed)
    return SalesModel(sources, staged, dims, fact_lines(staged, dims, parts))


def mart_model(spark: SparkSession, root: str, parts) -> SalesModel:
    """The fact for one question: natural keys in place of surrogate keys, with the column groups ``parts``.

    No dimension is numbered or looked up beforehand, so a mart joins each dimension once. What
    would stop a load of the fact or of these dimensions fails the mart too.
    """
    sources = read_sources(spark, root)
    staged, dims = staged_tables(sources), natural_dimensions(spark, sources)
    return SalesModel(sources, staged, dims, fact_lines(staged, dims, parts))


def new_warehouse(spark: SparkSession) -> Warehouse:
    """A warehouse in a new folder under the checkpoint root, with its own namespaces."""
    tag = uuid.uuid4().hex[:10]
    return Warehouse(spark, scratch_path(spark, "warehouse"), staging=f"stg_{tag}", warehouse=f"dw_{tag}")


# -- fact and published marts ---------------------------------------------------
def build_sales_fact(spark: SparkSession, root: str) -> DataFrame:
    """The validated item-grain fact: keys, allocated payment, instalments, best review, lead times, lateness.

    Sources are checked for repeated keys, missing values and limits, staged
    values are checked to parse, dimensions and item grain are
    validated, and only then is the fact written as a new version of the
    fact table and swapped in; the stored table is returned.
    """
    sources = read_sources(spark, root)
    quality.validate_sources(sources)
    fact = sales_fact(staged_tables(sources), build_dimensions(spark, sources))
    wh = new_warehouse(spark)
    return wh.replace_table(fact, wh.warehouse, load.FACT_TABLE)


def revenue_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Items, distinct orders, revenue and mean price per category of known products, largest revenue first."""
    m = mart_model(spark, root, {"product"})
    return marts.revenue_by_category(m.fact, m.dims.product)


def orders_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Distinct orders, items, revenue, mean freight and mean price per customer state, most orders first."""
    m = mart_model(spark, root, {"customer"})
    return marts.orders_by_state(m.fact, m.dims.customer)


def monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Orders, items, revenue and mean price per purchase month, in time order, with the month's name."""
    return marts.monthly_sales(mart_model(spark, root, set()).fact)


def seller_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Delivered items, late items and percentage, mean actual and promised days per known seller."""
    m = mart_model(spark, root, {"seller"})
    return marts.seller_delivery(m.fact, m.dims.seller)


def review_vs_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Delivered, reviewed items per review score with mean days and late percentage."""
    return marts.review_vs_delivery(mart_model(spark, root, {"reviews"}).fact)


def late_rate_by_seller_state(spark: SparkSession, root: str) -> DataFrame:
    """Seller delivery rolled up to seller state with an item-weighted late percentage."""
    return marts.late_rate_by_seller_state(seller_delivery(spark, root))


def top_categories_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The five categories with the highest revenue, ranked."""
    return marts.top_categories_by_revenue(revenue_by_category(spark, root))


def highest_freight_states(spark: SparkSession, root: str) -> DataFrame:
    """The four customer states with the highest mean freight per item, ranked."""
    return marts.highest_freight_states(orders_by_state(spark, root))


def peak_sales_month(spark: SparkSession, root: str) -> DataFrame:
    """The purchase month with the most distinct orders (earliest among ties)."""
    return marts.peak_sales_month(monthly_sales(spark, root))


def orders_per_person(spark: SparkSession, root: str) -> DataFrame:
    """Orders, items and revenue per stable person id (customer ids change with every order)."""
    m = mart_model(spark, root, {"customer"})
    return marts.orders_per_person(m.fact, m.dims.customer)


def seller_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Per known seller: items, orders, revenue, delivered items, late percentage and mean order review."""
    m = mart_model(spark, root, {"seller", "reviews"})
    return marts.seller_scorecard(m.fact, m.dims.seller)


def category_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Items, distinct orders and revenue per product category and purchase month."""
    m = mart_model(spark, root, {"product"})
    return marts.category_monthly_revenue(m.fact, m.dims.product)


def customer_state_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Delivered items, lateness and mean days per customer state."""
    m = mart_model(spark, root, {"customer"})
    return marts.customer_state_delivery(m.fact, m.dims.customer)


def cross_state_shipments(spark: SparkSession, root: str) -> DataFrame:
    """Items, revenue, mean freight and late percentage per (seller state, customer state)."""
    m = mart_model(spark, root, {"seller", "customer"})
    return marts.cross_state_shipments(m.fact, m.dims.seller, m.dims.customer)


def delivery_distance_bands(spark: SparkSession, root: str) -> DataFrame:
    """Delivery days and lateness by great-circle distance band between seller and customer."""
    m = mart_model(spark, root, {"customer_geo", "seller_geo"})
    return marts.delivery_distance_bands(m.fact, m.dims.geography)


def payment_mix_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Orders, items and allocated payment per purchase month and dominant payment type."""
    m = mart_model(spark, root, {"payments"})
    return marts.payment_mix_by_month(m.fact, m.dims.payment_type)


def split_payments_exactly(spark: SparkSession, root: str) -> DataFrame:
    """What each payment contributed to each item of its order, adding up to the cent."""
    m = mart_model(spark, root, set())
    return payments.split_payments(m.fact, typed_payments(m.staged["order_payments"]))


def review_score_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Mean review score and share of low scores per product category."""
    m = mart_model(spark, root, {"product", "reviews"})
    return marts.review_score_by_category(m.fact, m.dims.product)


def weekday_sales(spark: SparkSession, root: str) -> DataFrame:
    """Orders, items, revenue and mean price per weekday of purchase (0 is Sunday)."""
    return marts.weekday_sales(mart_model(spark, root, set()).fact)


def repeat_buyer_share_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Share of persons with two or more orders, per customer state."""
    m = mart_model(spark, root, {"customer"})
    return marts.repeat_buyer_share_by_state(m.fact, m.dims.customer)


def cancellation_rate_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Share of items in cancelled orders per product category."""
    m = mart_model(spark, root, {"product", "status"})
    return marts.cancellation_rate_by_category(m.fact, m.dims.product, m.dims.status)


def delivery_month_volume(spark: SparkSession, root: str) -> DataFrame:
    """Delivered items, orders and late share per delivery month (calendar in its delivery role)."""
    m = mart_model(spark, root, set())
    return marts.delivery_month_volume(m.fact, m.dims.calendar)


def installments_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Mean instalment count and share of multi-instalment items per product category."""
    m = mart_model(spark, root, {"product", "payments"})
    return marts.installments_by_category(m.fact, m.dims.product)


def approx_persons_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Exact items and a sketch estimate of distinct persons per customer state."""
    m = mart_model(spark, root, {"customer"})
    return marts.approx_persons_by_state(m.fact, m.dims.customer)


def delivery_days_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact items and approximate median and 90th percentile of delivery days per seller state."""
    m = mart_model(spark, root, {"seller"})
    return marts.delivery_days_quantiles(m.fact, m.dims.seller)


# -- operational metrics ----------------------------------------------------------
def order_processing_times(spark: SparkSession, root: str) -> DataFrame:
    """Mean hours to payment approval and days from approval to carrier, per purchase month."""
    return operations.order_processing_times(staged_tables(read_sources(spark, root))["market_orders"])


def open_orders_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Orders still awaited, and overdue, at the end of every day per customer state."""
    sources = read_sources(spark, root)
    return operations.open_orders_by_day(staged_tables(sources)["market_orders"], natural_dimensions(spark, sources).customer)


def shipping_limit_compliance(spark: SparkSession, root: str) -> DataFrame:
    """Per seller: items handed to the carrier and those handed over after the deadline."""
    staged = staged_tables(read_sources(spark, root))
    return operations.shipping_limit_compliance(staged["order_items"], staged["market_orders"])


def review_answer_times(spark: SparkSession, root: str) -> DataFrame:
    """Distinct reviews, those with a comment and mean hours to answer, per creation month."""
    return operations.review_answer_times(staged_tables(read_sources(spark, root))["order_reviews"])


def frequent_products(spark: SparkSession, root: str) -> DataFrame:
    """Products on at least one percent of all item rows, with their counts."""
    return operations.frequent_products(read_sources(spark, root).order_items)


# -- checks -------------------------------------------------------------------
def check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    """Natural keys that repeat or collide with the unknown member; empty when the check passes."""
    return quality.check_unique_keys(read_sources(spark, root))


def check_required_columns(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per required column, zeros included."""
    return quality.check_required_columns(read_sources(spark, root))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Orphan child rows per relation, zeros included."""
    return quality.check_foreign_keys(read_sources(spark, root))


def check_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Values over the warehouse's text-length and money limits, per column."""
    return quality.check_bounds(read_sources(spark, root))


def parse_check_staging(spark: SparkSession, root: str) -> DataFrame:
    """Staged values that do not parse as their target type; empty when the fact can be typed."""
    return quality.parse_check_staging(read_sources(spark, root))


def check_code_domains(spark: SparkSession, root: str) -> DataFrame:
    """Order statuses and payment types missing from the code lists, with their row counts."""
    return quality.check_code_domains(read_sources(spark, root))


def unmatched_key_counts(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows whose lookup fell back to the unknown member, per fact key."""
    return quality.unmatched_key_counts(sales_model(spark, root).fact)


def reconcile_payments(spark: SparkSession, root: str) -> DataFrame:
    """Per order: amount paid, sum allocated to its items and the difference."""
    m = mart_model(spark, root, {"payments"})
    return quality.reconcile_payments(m.fact, m.staged["order_payments"])


# -- dimensions and categories ---------------------------------------------------
def dim_customer_load(spark: SparkSession, root: str) -> DataFrame:
    """Build, validate and write the customer dimension; returns the written table."""
    wh = new_warehouse(spark)
    return load.load_dimension(read_sources(spark, root), wh, "dim_customer")


def dim_seller_load(spark: SparkSession, root: str) -> DataFrame:
    """Build, validate and write the seller dimension; returns the written table."""
    wh = new_warehouse(spark)
    return load.load_dimension(read_sources(spark, root), wh, "dim_seller")


def dim_product_load(spark: SparkSession, root: str) -> DataFrame:
    """Build, validate and write the product dimension; returns the written table."""
    wh = new_warehouse(spark)
    return load.load_dimension(read_sources(spark, root), wh, "dim_product")


def dim_geography_load(spark: SparkSession, root: str) -> DataFrame:
    """Collapse coordinate samples to one row per postal prefix and write the geography dimension."""
    wh = new_warehouse(spark)
    return load.load_dimension(read_sources(spark, root), wh, "dim_geography")


def translate_category_job(spark: SparkSession, root: str) -> DataFrame:
    """Each product's category with its English name from the translation table (opt-in)."""
    s = read_sources(spark, root)
    return translate_category(s.products, s.category_translation)


def default_category_job(spark: SparkSession, root: str) -> DataFrame:
    """Translated categories with placeholders for missing names (opt-in)."""
    s = read_sources(spark, root)
    return default_category(translate_category(s.products, s.category_translation))


# -- load jobs ----------------------------------------------------------------
def load_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Load the four dimensions in order, stopping at the first failure; returns their row counts."""
    return load.load_dimensions(read_sources(spark, root), new_warehouse(spark))


def stage_orders(spark: SparkSession, root: str) -> DataFrame:
    """Replace the orders staging table with trimmed text; returns the staged table."""
    return load.stage_table(read_sources(spark, root), new_warehouse(spark), "market_orders")


def stage_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Replace the order items staging table with trimmed text; returns the staged table."""
    return load.stage_table(read_sources(spark, root), new_warehouse(spark), "order_items")


def stage_payments(spark: SparkSession, root: str) -> DataFrame:
    """Replace the payments staging table with trimmed text; returns the staged table."""
    return load.stage_table(read_sources(spark, root), new_warehouse(spark), "order_payments")


def stage_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Replace the reviews staging table with trimmed text (multi-line comments intact)."""
    return load.stage_table(read_sources(spark, root), new_warehouse(spark), "order_reviews")


def load_staging(spark: SparkSession, root: str) -> DataFrame:
    """Replace the four staging tables in order; returns their row counts."""
    return load.load_staging(read_sources(spark, root), new_warehouse(spark))


def build_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Full refresh from the sources to dimensions, staging, fact and views; returns table counts."""
    return load.build_warehouse(spark, read_sources(spark, root), new_warehouse(spark))


def publish_marts(spark: SparkSession, root: str) -> DataFrame:
    """Build the warehouse, then (re)publish the five mart views and count their rows."""
    wh = new_warehouse(spark)
    load.build_warehouse(spark, read_sources(spark, root), wh, publish=False)
    return load.publish_marts(spark, wh)


def load_warehouse_from_csv(spark: SparkSession, csv_root: str, warehouse_root: str, name: str) -> DataFrame:
    """Full refresh of the lasting warehouse ``name`` from CSV files; returns the table counts.

    Later sessions reach it with :func:`starmart.sources.sinks.open_warehouse`, and see the
    previous build until this one is complete. Files of earlier builds stay in place.
    """
    wh = named_warehouse(spark, warehouse_root, name)
    counts = load.build_warehouse(spark, read_csv_sources(spark, csv_root), wh)
    wh.save()
    return counts


def refresh_warehouse(spark: SparkSession, root: str, warehouse_root: str, name: str, csv: bool = False) -> DataFrame:
    """Refresh the lasting warehouse ``name`` from a delivery, or list what is wrong with it.

    A delivery with any violation changes nothing but the list of them, which is returned and stored.
    """
    wh = lasting_warehouse(spark, warehouse_root, name)
    violations = delivery.refresh_warehouse(spark, (read_csv_sources if csv else read_sources)(spark, root), wh)
    wh.save()
    return violations


def update_warehouse(spark: SparkSession, root: str, warehouse_root: str, name: str, csv: bool = False) -> DataFrame:
    """Bring the lasting warehouse ``name`` up to date with new and changed orders; returns its marts' rows.

    Only those orders are computed, so this suits frequent deliveries; the warehouse must exist.
    """
    wh = lasting_warehouse(spark, warehouse_root, name)
    marts_now = running_marts.update_marts((read_csv_sources if csv else read_sources)(spark, root), wh)
    wh.save()
    return marts_now


# -- models ---------------------------------------------------------------------
def model_features(spark: SparkSession, root: str) -> DataFrame:
    """Per-order features of every order, from the orders and their fact rows."""
    m = sales_model(spark, root, {"seller"})
    orders = order_level(m.staged, m.dims, {"customer", "reviews"})
    return models.order_features(orders, m.fact, m.dims.customer, m.dims.seller)


def low_review_model(spark: SparkSession, root: str) -> DataFrame:
    """Probability of a low review for every delivered order (trained on non-held-out orders)."""
    return models.low_review_scores(model_features(spark, root))


def late_delivery_model(spark: SparkSession, root: str) -> DataFrame:
    """Probability, known at purchase, that each order is delivered after its promise."""
    return models.late_delivery_scores(model_features(spark, root))


# -- further business views -------------------------------------------------------
def freight_ratio_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, freight and freight as a percentage of revenue per product category."""
    m = mart_model(spark, root, {"product"})
    return marts.freight_ratio_by_category(m.fact, m.dims.product)


def seller_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per known seller, its share of all sellers' revenue and its rank."""
    m = mart_model(spark, root, {"seller"})
    return marts.seller_revenue_share(m.fact, m.dims.seller)


def revenue_by_category_en(spark: SparkSession, root: str) -> DataFrame:
    """Items, orders and revenue per English category name (opt-in translation and defaults)."""
    m = mart_model(spark, root, {"product"})
    names = default_category(translate_category(m.sources.products, m.sources.category_translation))
    return marts.revenue_by_category_en(m.fact, natural_dimension(names, "product_key", "product_id", "products"))


def repeat_purchase_interval(spark: SparkSession, root: str) -> DataFrame:
    """Days between consecutive orders of the same person, by customer state."""
    m = mart_model(spark, root, {"customer"})
    sold = order_level(m.staged, m.dims, {"customer"}).join(m.staged["order_items"], "order_id", "left_semi")
    return insights.repeat_purchase_interval(sold, m.dims.customer)


def seller_revenue_concentration_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Share of each month's revenue held by its ten strongest sellers."""
    m = mart_model(spark, root, {"seller"})
    return insights.seller_revenue_concentration_by_month(marts.star_join(m.fact, m.dims.seller, "seller_key", {}))


def sales_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Items expected, and sold, per product category in each of eight weeks from August 2018."""
    m = mart_model(spark, root, {"product"})
    return forecast.sales_forecast(m.fact, m.dims.product)


def sales_cube(spark: SparkSession, root: str) -> DataFrame:
    """Sales by purchase month, customer state and product category, with all subtotals."""
    m = sales_model(spark, root, {"customer", "product"})
    return insights.sales_cube(m.fact, m.dims.customer, m.dims.product)


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products found in the same order, with their lift over chance."""
    m = sales_model(spark, root, {"product"})
    return insights.products_bought_together(m.fact, m.dims.product)


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    """Buyers in five segments by how recently, how often and for how much they bought."""
    m = mart_model(spark, root, {"customer"})
    return insights.customer_segments(m.fact, m.dims.customer)


def complaint_words(spark: SparkSession, root: str) -> DataFrame:
    """Words of review comments and how often they go with low scores."""
    return insights.complaint_words(typed_reviews(staged_tables(read_sources(spark, root))["order_reviews"]))


def city_spellings(spark: SparkSession, root: str) -> DataFrame:
    """One name per state for every spelling of a city among customers, sellers and coordinates."""
    s = read_sources(spark, root)
    return insights.city_spellings(
        [
            (s.customers, "customer_state", "customer_city"),
            (s.sellers, "seller_state", "seller_city"),
            (s.geolocation, "geolocation_state", "geolocation_city"),
        ]
    )
