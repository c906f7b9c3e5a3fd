"""Dimension builders: calendar, code lists, customer, seller, product, geography.

Each loaded dimension has one row per natural key, a dense surrogate key in
ascending byte order of that key, and a ``-1`` unknown member. Sources are
validated before anything is numbered or written: a repeated key, a key that
collides with the unknown member or a value over its column limit fails.
"""

from __future__ import annotations

import datetime as dt
import threading
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions import dates
from starmart.functions.text import clean_text, map_columns
from starmart.operators.aggregates import centroid_component, first_non_null
from starmart.operators.checks import DataQualityError, fail_on, require_empty
from starmart.operators.joins import broadcast_if_small
from starmart.operators.keys import (
    RangeProfile,
    number_profiled,
    number_ranged_with_count,
    profile_ranged,
    range_checkpoint,
    with_unknown_member,
)
from starmart.schemas import (
    CALENDAR_END,
    CALENDAR_START,
    CODE_UNKNOWN_DESCRIPTION,
    DEFAULT_CATEGORY,
    DEFAULT_CATEGORY_EN,
    ORDER_STATUS_CODES,
    PAYMENT_TYPE_CODES,
    UNKNOWN_CUSTOMER,
    UNKNOWN_DATE,
    UNKNOWN_GEOGRAPHY,
    UNKNOWN_PRODUCT,
    UNKNOWN_SELLER,
)
from starmart.session import run_concurrently
from starmart.sources.tables import INPUT_ORDER, Sources

UNKNOWN_ID = "N/A"


# -- generated dimensions -------------------------------------------------
def calendar(
    spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END
) -> DataFrame:
    """One row per day from ``start`` to ``end`` (both included), plus key ``-1``."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("date")
    )
    dim = days.select(
        dates.date_key("date").alias("date_key"),
        "date",
        F.dayofmonth("date").alias("day"),
        F.month("date").alias("month"),
        F.year("date").alias("year"),
        F.quarter("date").alias("quarter"),
        dates.weekday_name(dates.day_of_week("date")).alias("weekday_name"),
        dates.month_name(F.month("date")).alias("month_name"),
        dates.is_weekend("date").alias("is_weekend"),
    )
    return with_unknown_member(dim, "date_key", UNKNOWN_DATE)


def code_dimension(
    spark: SparkSession, codes: Sequence[tuple[str, str]], key: str, value: str
) -> DataFrame:
    """Literal code list keyed ``1..n`` in listed order, plus the ``-1`` member."""
    rows = [(i + 1, code, desc) for i, (code, desc) in enumerate(codes)]
    rows.append((-1, UNKNOWN_ID, CODE_UNKNOWN_DESCRIPTION))
    return spark.createDataFrame(rows, f"{key} bigint, {value} string, description string")


def status_dimension(spark: SparkSession) -> DataFrame:
    return code_dimension(spark, ORDER_STATUS_CODES, "status_key", "status")


def payment_type_dimension(spark: SparkSession) -> DataFrame:
    return code_dimension(spark, PAYMENT_TYPE_CODES, "payment_key", "payment_type")


# -- loaded dimensions ----------------------------------------------------
def source_checks(natural_key: str, limits: Mapping[str, int], forbidden: str = UNKNOWN_ID) -> dict[str, Column]:
    """Row-level rules of a dimension source: present key, unreserved key, values within limits."""
    checks = {
        f"missing {natural_key}": F.col(natural_key).isNull(),
        f"{natural_key} equal to {forbidden!r}": F.col(natural_key) == forbidden,
    }
    checks.update({f"{c} longer than {n}": F.length(c) > n for c, n in limits.items()})
    return checks


def raise_on_violations(profile: RangeProfile, what: str, key_label: str) -> None:
    bad = {k: v for k, v in profile.flags.items() if v}
    if profile.repeated:
        bad[f"repeated {key_label}"] = profile.repeated
    if bad:
        raise DataQualityError(f"{what}: {bad}")


def keyed_dimension(
    src: DataFrame,
    key: str,
    natural_key: str,
    limits: Mapping[str, int],
    unknown: Mapping[str, object],
    what: str,
    forbidden: str = UNKNOWN_ID,
    validate: bool = True,
) -> tuple[DataFrame, int]:
    """Validate ``src``, number it by ``natural_key`` and add the unknown member.

    One pass over the range-checkpointed rows counts each partition, finds
    repeated keys and applies the row rules; nothing is numbered or returned
    when a rule fails. Returns the dimension and its number of rows, unknown
    member included.
    """
    ranged = range_checkpoint(src, [natural_key])
    checks = source_checks(natural_key, limits, forbidden) if validate else {}
    profile = profile_ranged(ranged, [natural_key], checks)
    if validate:
        raise_on_violations(profile, what, natural_key)
    keyed = number_profiled(ranged, key, profile).select(key, *src.columns)
    return with_unknown_member(keyed, key, unknown), sum(profile.rows.values()) + 1


def customer_source(customers: DataFrame) -> DataFrame:
    return customers.select(
        clean_text("customer_id").alias("customer_id"),
        clean_text("customer_unique_id").alias("customer_unique_id"),
        clean_text("customer_city").alias("city"),
        clean_text("customer_state").alias("state"),
        clean_text("customer_zip_code_prefix").alias("zip_prefix"),
    )


CUSTOMER_LIMITS = {"customer_id": 50, "customer_unique_id": 50, "city": 100, "state": 2, "zip_prefix": 10}


def customer_dimension_sized(customers: DataFrame, validate: bool = True) -> tuple[DataFrame, int]:
    return keyed_dimension(
        customer_source(customers),
        "customer_key",
        "customer_id",
        CUSTOMER_LIMITS,
        UNKNOWN_CUSTOMER,
        "customers",
        validate=validate,
    )


def customer_dimension(customers: DataFrame) -> DataFrame:
    """One row per customer id. Person ids, cities and prefixes are copied as trimmed."""
    return customer_dimension_sized(customers)[0]


def seller_source(sellers: DataFrame) -> DataFrame:
    return sellers.select(
        clean_text("seller_id").alias("seller_id"),
        clean_text("seller_city").alias("city"),
        clean_text("seller_state").alias("state"),
        clean_text("seller_zip_code_prefix").alias("zip_prefix"),
    )


SELLER_LIMITS = {"seller_id": 50, "city": 100, "state": 2, "zip_prefix": 10}


def seller_dimension_sized(sellers: DataFrame, validate: bool = True) -> tuple[DataFrame, int]:
    return keyed_dimension(
        seller_source(sellers), "seller_key", "seller_id", SELLER_LIMITS, UNKNOWN_SELLER, "sellers", validate=validate
    )


def seller_dimension(sellers: DataFrame) -> DataFrame:
    """One row per seller with city, state and postal prefix as trimmed."""
    return seller_dimension_sized(sellers)[0]


# Product dimension columns from the source's columns; the source's
# ``lenght`` spelling is corrected here. The English name is filled only by
# the opt-in translation.
PRODUCT_COLUMNS = {
    "product_id": "product_id",
    "category": "product_category_name",
    "category_en": None,
    "name_length": "product_name_lenght",
    "description_length": "product_description_lenght",
    "photos": "product_photos_qty",
    "weight_g": "product_weight_g",
    "length_cm": "product_length_cm",
    "height_cm": "product_height_cm",
    "width_cm": "product_width_cm",
}


def product_source(products: DataFrame) -> DataFrame:
    return map_columns(products, PRODUCT_COLUMNS)


PRODUCT_LIMITS = {"product_id": 50, "category": 100}


def product_dimension_sized(products: DataFrame, validate: bool = True) -> tuple[DataFrame, int]:
    return keyed_dimension(
        product_source(products),
        "product_key",
        "product_id",
        PRODUCT_LIMITS,
        UNKNOWN_PRODUCT,
        "products",
        validate=validate,
    )


def product_dimension(products: DataFrame) -> DataFrame:
    """One row per product; the category is copied and the English name left NULL."""
    return product_dimension_sized(products)[0]


def geography_points(geolocation: DataFrame) -> DataFrame:
    """Trimmed coordinate samples with their input order."""
    return geolocation.select(
        clean_text("geolocation_zip_code_prefix").alias("zip_prefix"),
        F.col("geolocation_lat").alias("lat"),
        F.col("geolocation_lng").alias("lng"),
        clean_text("geolocation_city").alias("city"),
        clean_text("geolocation_state").alias("state"),
        F.col(INPUT_ORDER),
    )


def geography_rollup(points: DataFrame) -> DataFrame:
    """One row per prefix: mean coordinates and first non-NULL city and state.

    Repeated samples and outliers all count. The aggregation is partial before
    the shuffle, so a prefix with a huge share of samples stays cheap.
    """
    return points.groupBy("zip_prefix").agg(
        first_non_null("city", INPUT_ORDER).alias("city"),
        first_non_null("state", INPUT_ORDER).alias("state"),
        centroid_component("lat").alias("latitude"),
        centroid_component("lng").alias("longitude"),
    )


def validate_geography(points: DataFrame) -> None:
    """Raise if a sample has no postal prefix or that of the unknown member."""
    require_empty(points.filter(F.col("zip_prefix").isNull()).limit(1), "geolocation: sample without a postal prefix")
    reserved = UNKNOWN_GEOGRAPHY["zip_prefix"]
    require_empty(
        points.filter(F.col("zip_prefix") == reserved).select("zip_prefix").limit(1),
        f"geolocation: prefix {reserved!r} collides with the unknown member",
    )


def geography_dimension_sized(geolocation: DataFrame, validate: bool = True) -> tuple[DataFrame, int]:
    points = geography_points(geolocation)
    if validate:
        validate_geography(points)
    ranged = range_checkpoint(geography_rollup(points), ["zip_prefix"])
    keyed, rows = number_ranged_with_count(ranged, "geo_key")
    keyed = keyed.select("geo_key", "zip_prefix", "city", "state", "latitude", "longitude")
    return with_unknown_member(keyed, "geo_key", UNKNOWN_GEOGRAPHY), rows + 1


def geography_dimension(geolocation: DataFrame) -> DataFrame:
    """Collapse coordinate samples to one row per postal prefix, keyed in prefix order."""
    return geography_dimension_sized(geolocation)[0]


# -- category translation (opt-in) ----------------------------------------
def translate_category(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Product id, trimmed category and its English name from the translation table.

    The translation is a fixed lookup; it is broadcast after its size is checked.
    """
    names = translation.select(
        clean_text("product_category_name").alias("_name"),
        clean_text("product_category_name_english").alias("category_en"),
    )
    items = products.select(
        clean_text("product_id").alias("product_id"), clean_text("product_category_name").alias("category")
    )
    return items.join(broadcast_if_small(names), F.col("category") == F.col("_name"), "left").select(
        "product_id", "category", "category_en"
    )


def default_category(translated: DataFrame) -> DataFrame:
    """Replace missing category names with the placeholder values."""
    return translated.withColumn("category", F.coalesce("category", F.lit(DEFAULT_CATEGORY))).withColumn(
        "category_en", F.coalesce("category_en", F.lit(DEFAULT_CATEGORY_EN))
    )


# -- all dimensions -------------------------------------------------------
DIMENSION_NAMES = ("customer", "seller", "product", "geography", "status", "payment_type", "calendar")


class Dimensions:
    """The seven dimensions, each built on first use and then reused.

    Row counts measured while a dimension was numbered are kept, so deciding
    whether a dimension is small enough to broadcast costs no extra job.
    """

    def __init__(self, builders: Mapping[str, Callable[[], DataFrame | tuple[DataFrame, int]]], natural: bool = False):
        self.natural = natural  # whether the loaded dimensions are keyed by their natural keys
        self._builders = dict(builders)
        self._tables: dict[str, DataFrame] = {}
        self._rows: dict[str, int] = {}
        self._locks = {name: threading.Lock() for name in self._builders}

    @classmethod
    def of(cls, **tables: DataFrame) -> "Dimensions":
        return cls({name: (lambda df=df: df) for name, df in tables.items()})

    def get(self, name: str) -> DataFrame:
        with self._locks[name]:
            if name not in self._tables:
                built = self._builders[name]()
                if isinstance(built, tuple):
                    built, self._rows[name] = built
                self._tables[name] = built
        return self._tables[name]

    def prefetch(self, names) -> "Dimensions":
        """Build the named dimensions now, as concurrent Spark jobs."""
        run_concurrently({name: (lambda n=name: self.get(n)) for name in names})
        return self

    def rows(self, name: str) -> int | None:
        """Row count of a built dimension when it is already known."""
        self.get(name)
        return self._rows.get(name)

    def broadcastable(self, name: str, df: DataFrame) -> DataFrame:
        """``df`` (derived from dimension ``name``, no larger) marked for broadcast if small."""
        return broadcast_if_small(df, rows=self.rows(name))

    customer = property(lambda self: self.get("customer"))
    seller = property(lambda self: self.get("seller"))
    product = property(lambda self: self.get("product"))
    geography = property(lambda self: self.get("geography"))
    status = property(lambda self: self.get("status"))
    payment_type = property(lambda self: self.get("payment_type"))
    calendar = property(lambda self: self.get("calendar"))


def _generated_builders(spark: SparkSession) -> dict[str, Callable[[], tuple[DataFrame, int]]]:
    return {
        "status": lambda: (status_dimension(spark), len(ORDER_STATUS_CODES) + 1),
        "payment_type": lambda: (payment_type_dimension(spark), len(PAYMENT_TYPE_CODES) + 1),
        "calendar": lambda: (calendar(spark), (CALENDAR_END - CALENDAR_START).days + 2),
    }


def build_dimensions(spark: SparkSession, sources: Sources, validate: bool = True) -> Dimensions:
    """Dimensions built from the sources on first use (loaded ones are checkpointed).

    With ``validate=False`` the source checks are skipped; use it only for
    sources that a load has already validated.
    """
    return Dimensions(
        {
            "customer": lambda: customer_dimension_sized(sources.customers, validate),
            "seller": lambda: seller_dimension_sized(sources.sellers, validate),
            "product": lambda: product_dimension_sized(sources.products, validate),
            "geography": lambda: geography_dimension_sized(sources.geolocation, validate),
            **_generated_builders(spark),
        }
    )


def natural_dimension(src: DataFrame, key: str, natural_key: str, what: str, forbidden: str = UNKNOWN_ID) -> DataFrame:
    """``src`` with ``key`` as a copy of its natural key, and no unknown member.

    Reading a repeated, missing or reserved key fails the query. The rows are dealt out and
    sorted by the natural key for that, which a join on ``key`` then needs no more.
    """
    copies = F.count(F.lit(1)).over(Window.partitionBy(natural_key))
    fault = (
        F.when(F.col(natural_key).isNull(), F.lit(f"{what}: missing {natural_key}"))
        .when(F.col(natural_key) == forbidden, F.lit(f"{what}: {natural_key} equal to {forbidden!r}"))
        .when(F.col("copies") > 1, F.concat(F.lit(f"{what}: repeated {natural_key} "), F.col(natural_key)))
    )
    return fail_on(src.withColumn("copies", copies), fault).select(F.col(natural_key).alias(key), *src.columns)


def natural_dimensions(spark: SparkSession, sources: Sources) -> Dimensions:
    """Dimensions for questions that need attributes but no surrogate keys: nothing is numbered or stored.

    Row counts come from the sources; a dimension that is small enough is marked for broadcast.
    """

    def loaded(table: DataFrame, source: DataFrame, key: str, natural_key: str, what: str):
        rows = table.count()
        return broadcast_if_small(natural_dimension(source, key, natural_key, what), rows=rows), rows

    def geography():
        reserved = UNKNOWN_GEOGRAPHY["zip_prefix"]
        places = geography_rollup(geography_points(sources.geolocation))
        dim = natural_dimension(places, "geo_key", "zip_prefix", "geolocation", reserved)
        return broadcast_if_small(dim), None

    s = sources
    return Dimensions(
        {
            "customer": lambda: loaded(s.customers, customer_source(s.customers), "customer_key", "customer_id", "customers"),
            "seller": lambda: loaded(s.sellers, seller_source(s.sellers), "seller_key", "seller_id", "sellers"),
            "product": lambda: loaded(s.products, product_source(s.products), "product_key", "product_id", "products"),
            "geography": geography,
            **_generated_builders(spark),
        },
        natural=True,
    )
