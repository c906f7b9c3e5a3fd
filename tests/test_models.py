"""Held-out accuracy of the order classifiers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.functions.text import clean_text
from starmart.plans import models


@pytest.fixture(scope="module")
def sf_dir(data_root):
    return str(data_root / "sf0.01")


def test_low_review_model_scores_every_delivered_order(spark, sf_dir):
    scores = jobs.low_review_model(spark, sf_dir)
    orders = spark.read.parquet(f"{sf_dir}/market_orders.parquet")
    delivered = orders.filter(clean_text("order_delivered_customer_date").isNotNull()).select(
        clean_text("order_id").alias("order_id")
    )
    assert sorted(r.order_id for r in scores.select("order_id").collect()) == sorted(
        r.order_id for r in delivered.collect()
    )
    assert scores.filter((F.col("p_low") < 0) | (F.col("p_low") > 1) | F.col("p_low").isNull()).count() == 0
    labels = models.low_review_training_set(jobs.model_features(spark, sf_dir)).select("order_id", "low")
    assert models.heldout_auc(scores.join(labels, "order_id"), "low", "p_low") >= 0.6


def test_late_delivery_model_beats_chance_on_held_out_orders(spark, sf_dir):
    scores = jobs.late_delivery_model(spark, sf_dir)
    assert models.heldout_auc(scores, "late", "p_late") >= 0.6
