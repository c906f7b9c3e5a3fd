"""How many items each product category will sell in the next weeks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import dates
from starmart.plans.marts import known_members, star_join

FORECAST_START = dt.date(2018, 8, 6)
FORECAST_WEEKS = 8
# A week counts half as much as one that is so many weeks younger.
HALF_LIFE_WEEKS = 6


def sales_forecast(fact: DataFrame, product: DataFrame, start: dt.date = FORECAST_START, weeks: int = FORECAST_WEEKS) -> DataFrame:
    """Items per category in each of ``weeks`` weeks from the Monday ``start``: those sold and those expected.

    Expected is the mean of all earlier weeks since the category's first sale, recent ones
    counting more; weeks without sales count as zero. Sales from ``start`` on have no part in it.
    Single weeks vary too much for the last one to be a good guess of the next.
    """
    day = dates.key_to_date("purchase_date_key")
    sold = star_join(known_members(fact, "product_key"), product, "product_key", {"category": "category"})
    weekly = sold.groupBy("category", F.date_diff(day, F.lit(start)).alias("days")).agg(F.count(F.lit(1)).alias("items"))
    week = F.floor(F.col("days") / 7)  # 0 is the first week of the forecast, -1 the last one before it
    decay = 0.5 ** (1 / HALF_LIFE_WEEKS)
    weighted = F.when(F.col("week") < 0, F.col("items") * F.pow(F.lit(decay), -F.col("week") - 1))
    later = [F.coalesce(F.sum(F.when(F.col("week") == k, F.col("items"))), F.lit(0)) for k in range(weeks)]
    categories = (
        weekly.withColumn("week", week)
        .groupBy("category")
        .agg(F.sum(weighted).alias("weighted"), (-F.min("week")).alias("age"), F.array(*later).alias("sold"))
        .where("age > 0")
    )
    # The weights of all weeks since the first sale add up to a geometric series.
    weights = (1 - F.pow(F.lit(decay), F.col("age"))) / (1 - decay)
    return categories.select("category", (F.col("weighted") / weights).alias("forecast"), F.posexplode("sold").alias("week", "items")).select(
        "category", F.date_add(F.lit(start), F.col("week") * 7).alias("week_start"), "items", "forecast"
    )
