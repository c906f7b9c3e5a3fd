"""Questions about buyers, products, comments and places beyond the published marts.

Groups are reduced before any window or join sees them (a person's orders to one row
per day and state, a city's rows to one per spelling), so that a dominant person,
state or product doesn't gather its rows in one task.
"""

from __future__ import annotations

import unicodedata

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starmart.functions import dates
from starmart.functions.numeric import money_sum, ratio_pct, rounded_quotient
from starmart.functions.text import clean_text
from starmart.operators.joins import broadcast_if_small
from starmart.plans.marts import known_members, star_join
from starmart.session import scratch_path

SEGMENTS = 5
SEGMENT_SEED = 3


# -- buyers -----------------------------------------------------------------
def repeat_purchase_interval(orders: DataFrame, customer: DataFrame) -> DataFrame:
    """Number, mean and median of the days between a person's consecutive orders, per customer state.

    ``orders`` has one row per order with ``customer_key`` and ``purchased_at``. An
    interval belongs to the state of its later order.
    """
    columns = {"state": "state", "customer_unique_id": "person"}
    placed = star_join(known_members(orders, "customer_key"), customer, "customer_key", columns)
    days = (
        placed.where(F.col("person").isNotNull())
        .groupBy("person", F.to_date("purchased_at").alias("day"), "state")
        .agg(F.count(F.lit(1)).alias("orders"), F.min(F.struct("purchased_at", "order_id")).alias("first"))
    )
    # All orders of a day but its first follow one of the same day, after 0 days.
    before = F.lag("day").over(Window.partitionBy("person").orderBy("first"))
    gaps = days.withColumn("gap", F.date_diff("day", before)).select(
        "state",
        F.explode(
            F.array(
                F.struct(F.col("gap").alias("days"), F.col("gap").isNotNull().cast("long").alias("times")),
                F.struct(F.lit(0).alias("days"), (F.col("orders") - 1).alias("times")),
            )
        ).alias("interval"),
    )
    return (
        gaps.select("state", "interval.*")
        .where("times > 0")
        .groupBy("state")
        .agg(
            F.sum("times").alias("intervals"),
            F.sum(F.col("days") * F.col("times")).alias("total"),
            F.percentile("days", F.lit(0.5), F.col("times")).alias("median"),
        )
        .select(
            "state",
            "intervals",
            rounded_quotient("total", "intervals", 1, "decimal(10,1)").alias("avg_days"),
            F.col("median").cast("decimal(10,1)").alias("median_days"),
        )
    )


def customer_segments(fact: DataFrame, customer: DataFrame) -> DataFrame:
    """Five groups of buyers by days since their last order, number of orders and revenue.

    k-means over all persons, with each feature scaled to unit deviation. Segment 1
    has the highest mean revenue. The features are stored, since the iterations read them
    again and again. With fewer than five different buyers there are fewer segments.
    """
    columns = {"customer_unique_id": "customer_unique_id"}
    last_day = fact.agg(F.max(dates.key_to_date("purchase_date_key"))).first()[0]
    persons = (
        star_join(known_members(fact, "customer_key"), customer, "customer_key", columns)
        .where(F.col("customer_unique_id").isNotNull())
        .groupBy("customer_unique_id", "order_id")
        .agg(F.max("purchase_date_key").alias("day"), F.sum("price").alias("revenue"))
        .groupBy("customer_unique_id")
        .agg(
            F.date_diff(F.lit(last_day).cast("date"), dates.key_to_date(F.max("day"))).alias("recency_days"),
            F.count(F.lit(1)).alias("orders"),
            F.coalesce(money_sum("revenue"), F.lit(0).cast("decimal(20,2)")).alias("revenue"),
        )
    )
    spark, path = fact.sparkSession, scratch_path(fact.sparkSession, "buyers")
    persons.write.parquet(path)
    persons = spark.read.parquet(path)
    features = {
        "recency": F.col("recency_days").cast("double"),
        "frequency": F.log(F.col("orders").cast("double")),
        "value": F.log(F.greatest(F.col("revenue").cast("double"), F.lit(0.0)) + 1),
    }
    spread = persons.agg(*[F.stddev_pop(c).alias(name) for name, c in features.items()]).first()
    if spread["recency"] is None:
        return persons.withColumn("segment", F.lit(None).cast("int"))
    scaled = persons.select("*", *[(c / (spread[name] or 1.0)).alias(name) for name, c in features.items()])
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(scaled)
    model = KMeans(k=SEGMENTS, seed=SEGMENT_SEED, maxIter=100, tol=1e-5, predictionCol="cluster").fit(vectors)
    assigned = model.transform(vectors)
    means = assigned.groupBy("cluster").agg(F.avg("revenue").alias("mean")).orderBy(F.desc("mean"), "cluster").collect()
    number = F.create_map(*[F.lit(v) for i, row in enumerate(means, 1) for v in (row["cluster"], i)])
    return assigned.select(
        "customer_unique_id", "recency_days", "orders", "revenue", number[F.col("cluster")].alias("segment")
    )


# -- sales ------------------------------------------------------------------
def seller_revenue_concentration_by_month(fact: DataFrame) -> DataFrame:
    """Revenue per purchase month and the share of the month's ten strongest sellers."""
    sellers = (
        known_members(fact, "seller_key")
        .groupBy(
            dates.key_year("purchase_date_key").alias("year"), dates.key_month("purchase_date_key").alias("month"), "seller_key"
        )
        .agg(F.coalesce(money_sum("price"), F.lit(0).cast("decimal(20,2)")).alias("revenue"))
    )
    strongest = Window.partitionBy("year", "month").orderBy(F.desc("revenue"), "seller_key")
    top = (
        sellers.withColumn("place", F.row_number().over(strongest))
        .where("place <= 10")
        .groupBy("year", "month")
        .agg(money_sum("revenue").alias("top_revenue"))
    )
    months = sellers.groupBy("year", "month").agg(F.count(F.lit(1)).alias("sellers"), money_sum("revenue").alias("revenue"))
    # Amounts in cents, so that the percentage is a quotient of whole numbers.
    share = rounded_quotient(F.col("top_revenue") * 100, F.col("revenue") * 100, 4, "decimal(12,4)") * 100
    return months.join(top, ["year", "month"]).select(
        "year", "month", "sellers", "revenue", "top_revenue", share.cast("decimal(5,2)").alias("top_pct")
    )


def sales_cube(fact: DataFrame, customer: DataFrame, product: DataFrame) -> DataFrame:
    """Sales by purchase month, customer state and product category, with all subtotals.

    An order has one month and one state, so orders counted once per category (or once
    in all) can be added up over months and states; no distinct count is needed.
    Unknown customers and products count under the unknown member's state and category.
    """
    states = broadcast_if_small(customer.select("customer_key", "state"))
    categories = broadcast_if_small(product.select("product_key", "category"))
    month = dates.month_start(dates.key_year("purchase_date_key"), dates.key_month("purchase_date_key"))
    sums = [F.sum("items").alias("items"), money_sum("revenue").alias("revenue"), money_sum("freight").alias("freight")]
    by_category = (
        fact.join(states, "customer_key")
        .join(categories, "product_key")
        .groupBy("order_id", month.alias("month_start"), "state", "category")
        .agg(F.count(F.lit(1)).alias("items"), money_sum("price").alias("revenue"), money_sum("freight").alias("freight"))
    )
    by_order = by_category.groupBy("order_id", "month_start", "state").agg(*sums).withColumn("category", F.lit(None).cast("string"))

    def cells(orders: DataFrame, split: bool) -> DataFrame:
        finest = orders.groupBy("month_start", "state", "category").agg(F.count(F.lit(1)).alias("orders"), *sums)
        kept = [F.col("category")]
        sets = [[F.col(c) for c in some] + kept for some in (["month_start", "state"], ["month_start"], ["state"], [])]
        return finest.groupingSets(sets, "month_start", "state", "category").agg(
            (F.grouping("month_start") == 0).alias("by_month"),
            (F.grouping("state") == 0).alias("by_state"),
            F.lit(split).alias("by_category"),
            F.sum("orders").alias("orders"),
            *sums,
        )

    columns = ["by_month", "by_state", "by_category", "month_start", "state", "category", "orders", "items", "revenue", "freight"]
    return cells(by_category, True).select(columns).unionAll(cells(by_order, False).select(columns))


def products_bought_together(fact: DataFrame, product: DataFrame) -> DataFrame:
    """Pairs of products found in one order, with their lift over chance.

    Lift is the number of orders with both, divided by the number expected if
    products were chosen independently. Pairs are counted by key; the ids join the counts.
    """
    baskets = known_members(fact, "product_key").select("order_id", "product_key").distinct()
    total = baskets.agg(F.count_distinct("order_id")).first()[0]
    counts = star_join(
        baskets.groupBy("product_key").agg(F.count(F.lit(1)).alias("orders")), product, "product_key", {"product_id": "id"}
    )
    first, second = (baskets.select("order_id", F.col("product_key").alias(key)) for key in ("key_1", "key_2"))
    pairs = first.join(second, "order_id").where("key_1 < key_2").groupBy("key_1", "key_2").agg(F.count(F.lit(1)).alias("orders"))
    for i in ("1", "2"):
        side = counts.select(F.col("product_key").alias(f"key_{i}"), F.struct("id", "orders").alias(f"side_{i}"))
        pairs = pairs.join(side, f"key_{i}")
    a, b = F.least("side_1", "side_2"), F.greatest("side_1", "side_2")
    expected = a["orders"].cast("double") * b["orders"]
    return pairs.select(
        a["id"].alias("product_a"),
        b["id"].alias("product_b"),
        "orders",
        a["orders"].alias("orders_a"),
        b["orders"].alias("orders_b"),
        (F.col("orders").cast("double") * F.lit(total) / expected).alias("lift"),
    )


# -- comments and places ------------------------------------------------------
def complaint_words(reviews: DataFrame) -> DataFrame:
    """Words of review comments with the share of low scores (1 or 2) among their reviews.

    A review spread over several rows counts once, with the words of all its rows, and is
    low if one of them is.
    """
    words = F.regexp_extract_all("review_comment_message", F.lit(r"([\p{L}\p{M}]+)"))
    written = reviews.select(
        F.coalesce("review_id", F.lit("")).alias("review_id"),
        F.explode(F.array_distinct(F.transform(words, F.lower))).alias("word"),
    ).distinct()
    low = reviews.where("review_score <= 2").select(F.coalesce("review_id", F.lit("")).alias("review_id")).distinct()
    marked = written.join(low.withColumn("low", F.lit(True)), "review_id", "left")
    return (
        marked.groupBy("word")
        .agg(F.count(F.lit(1)).alias("reviews"), F.count("low").alias("low_reviews"))
        .select("word", "reviews", "low_reviews", ratio_pct("low_reviews", "reviews").alias("low_pct"))
    )


def _plain_name(names: Column | str) -> Column:
    """Names in lower case without accents or cedillas, with single blanks."""

    def plain(name: str) -> str:
        letters = unicodedata.normalize("NFD", name.lower())
        return " ".join("".join(c for c in letters if not unicodedata.combining(c)).split())

    def plain_all(batch):
        return batch.map(plain, na_action="ignore")

    return F.pandas_udf(plain_all, StringType())(names)


def city_spellings(places: list[tuple[DataFrame, Column | str, Column | str]]) -> DataFrame:
    """Every spelling of a city, its rows, and the most frequent spelling of that city in its state.

    ``places`` lists (table, state column, city column). Spellings are one city when they differ
    only in case, accents and the width of blanks.
    """
    rows = None
    for table, state, city in places:
        part = table.select(clean_text(state).alias("state"), clean_text(city).alias("spelling"))
        rows = part if rows is None else rows.unionAll(part)
    spellings = rows.where(F.col("spelling").isNotNull()).groupBy("state", "spelling").agg(F.count(F.lit(1)).alias("rows"))
    same_city = Window.partitionBy("state", "plain").orderBy(F.desc("rows"), "spelling")
    named = spellings.withColumn("plain", _plain_name("spelling"))
    return named.select("state", "spelling", F.first("spelling").over(same_city).alias("city"), "rows")
