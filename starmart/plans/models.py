"""Order-level classifiers trained with Spark MLlib.

Features are aggregated per order from the fact and its dimensions on the
cluster, and the models train distributed; nothing is collected to the driver.
Orders whose id ends in the hex digit ``f`` are held out of training so the
models can be scored on orders they never saw.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import dates
from starmart.operators.joins import broadcast_if_small
from starmart.plans.fact import late_flag

HOLDOUT_SUFFIX = "f"

NUMERIC_DELIVERY = ["items", "sellers", "price_total", "freight_total", "promised_days", "actual_days", "delay_days", "is_late_num"]
NUMERIC_PURCHASE = ["items", "sellers", "price_total", "freight_total", "promised_days", "purchase_month", "purchase_weekday", "cross_state"]
CATEGORICAL = ["customer_state", "seller_state"]


def is_held_out(order_id: str = "order_id") -> F.Column:
    return F.substring(F.col(order_id), -1, 1) == HOLDOUT_SUFFIX


def order_features(orders: DataFrame, lines: DataFrame, customer: DataFrame, seller: DataFrame) -> DataFrame:
    """One row per order: delivery measures, basket measures and the states involved.

    ``orders`` are order-level rows (typed timestamps, ``customer_key`` and
    ``review_score``); ``lines`` are the fact rows. Orders without items keep
    a zero basket. The seller state is that of the order's first item; an
    unknown customer or seller gives the state ``NA``.
    """
    cust = customer.select("customer_key", F.col("state").alias("customer_state"))
    sell = seller.select("seller_key", F.col("state").alias("seller_state"))
    baskets = (
        lines.join(broadcast_if_small(sell), "seller_key", "left")
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.count_distinct("seller_key").alias("sellers"),
            F.sum("price").cast("double").alias("price_total"),
            F.sum("freight").cast("double").alias("freight_total"),
            F.min_by("seller_state", "item_no").alias("seller_state"),
        )
    )
    base = orders.select(
        "order_id",
        "customer_key",
        "review_score",
        dates.days_between("purchased_at", "estimated_at").alias("promised_days"),
        dates.days_between("purchased_at", "delivered_at").alias("actual_days"),
        late_flag("delivered_at", "estimated_at").cast("int").alias("is_late_num"),
        F.month("purchased_at").alias("purchase_month"),
        dates.day_of_week("purchased_at").alias("purchase_weekday"),
    )
    joined = base.join(broadcast_if_small(cust), "customer_key", "left").join(baskets, "order_id", "left")
    return (
        joined.withColumn("delay_days", F.col("actual_days") - F.col("promised_days"))
        .withColumn("customer_state", F.coalesce("customer_state", F.lit("NA")))
        .withColumn("seller_state", F.coalesce("seller_state", F.lit("NA")))
        .withColumn("cross_state", (F.col("customer_state") != F.col("seller_state")).cast("int"))
        .fillna(0, subset=["items", "sellers", "price_total", "freight_total", "promised_days", "delay_days"])
    )


def _pipeline(numeric: list[str], label: str, seed: int) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep"
    )
    assembler = VectorAssembler(
        inputCols=numeric + [f"{c}_vec" for c in CATEGORICAL], outputCol="features", handleInvalid="keep"
    )
    forest = RandomForestClassifier(
        labelCol=label, featuresCol="features", numTrees=60, maxDepth=6, minInstancesPerNode=5, seed=seed
    )
    return Pipeline(stages=[*indexers, encoder, assembler, forest])


def _positive_probability(scored: DataFrame, out: str) -> DataFrame:
    return scored.withColumn(out, vector_to_array("probability")[1].cast("double"))


def heldout_auc(scored: DataFrame, label: str, score: str) -> float:
    """Area under the ROC curve of ``score`` on held-out labelled rows."""
    held = scored.filter(is_held_out() & F.col(label).isNotNull())
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label, metricName="areaUnderROC")
    return evaluator.evaluate(held.select(F.col(score), F.col(label).cast("double").alias(label)))


# -- low review ----------------------------------------------------------------------
def low_review_training_set(features: DataFrame) -> DataFrame:
    """Delivered orders with the label ``low`` (best review 1 or 2; NULL when unreviewed)."""
    delivered = features.filter(F.col("actual_days").isNotNull())
    return delivered.withColumn("low", F.when(F.col("review_score").isNotNull(), (F.col("review_score") <= 2).cast("double")))


def fit_low_review(training: DataFrame, seed: int = 7) -> PipelineModel:
    train = training.filter(F.col("low").isNotNull() & ~is_held_out())
    return _pipeline(NUMERIC_DELIVERY, "low", seed).fit(train)


def low_review_scores(features: DataFrame, seed: int = 7) -> DataFrame:
    """``order_id`` and ``p_low``, the probability of a low review, for every delivered order.

    ``features`` come from :func:`order_features`; review scores serve only as labels.
    """
    data = low_review_training_set(features).cache()
    model = fit_low_review(data, seed)
    scored = _positive_probability(model.transform(data), "p_low")
    return scored.select("order_id", "p_low")


# -- late delivery ---------------------------------------------------------------------
def late_delivery_training_set(features: DataFrame) -> DataFrame:
    """Every order with the label ``late`` when its outcome is known (it was delivered)."""
    return features.withColumn("late", F.when(F.col("actual_days").isNotNull(), F.col("is_late_num").cast("double")))


def late_delivery_scores(features: DataFrame, seed: int = 11) -> DataFrame:
    """``order_id``, ``p_late`` (probability of delivery after the promise) and ``held_out``.

    Only facts known at purchase are used: promised days, basket size and
    value, purchase month and weekday, and the states involved.
    """
    data = late_delivery_training_set(features).cache()
    train = data.filter(F.col("late").isNotNull() & ~is_held_out())
    model = _pipeline(NUMERIC_PURCHASE, "late", seed).fit(train)
    scored = _positive_probability(model.transform(data), "p_late")
    return scored.select("order_id", "p_late", is_held_out().alias("held_out"), "late")
