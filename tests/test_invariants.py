"""Invariants of the fact and the warehouse on the smallest source tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.functions.text import clean_text
from starmart.plans import load
from starmart.plans.dimensions import build_dimensions
from starmart.plans.fact import sales_fact
from starmart.plans.staging import staged_tables
from starmart.sources.tables import read_sources


@pytest.fixture(scope="module")
def fact(spark, small_dir):
    return jobs.build_sales_fact(spark, small_dir).cache()


def test_fact_rows_are_items_with_an_order(spark, small_dir, fact):
    items = spark.read.parquet(f"{small_dir}/order_items.parquet").select(clean_text("order_id").alias("order_id"))
    orders = spark.read.parquet(f"{small_dir}/market_orders.parquet").select(clean_text("order_id").alias("order_id"))
    assert fact.count() == items.join(orders, "order_id", "left_semi").count()


def test_sale_keys_are_dense(fact):
    keys = sorted(r.sale_key for r in fact.select("sale_key").collect())
    assert keys == list(range(1, len(keys) + 1))


def test_sale_keys_follow_the_grain(fact):
    rows = fact.select("sale_key", "order_id", "item_no").collect()
    by_key = [(r.order_id, r.item_no) for r in sorted(rows, key=lambda r: r.sale_key)]
    assert by_key == sorted(by_key)


def test_allocation_error_is_at_most_half_a_cent_per_item(spark, small_dir, fact):
    per_order = fact.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_if(F.col("price").isNull()).alias("null_prices"),
        F.sum("price").alias("price_total"),
        F.sum("allocated_payment").alias("allocated"),
    )
    payments = spark.read.parquet(f"{small_dir}/order_payments.parquet")
    paid = payments.groupBy(clean_text("order_id").alias("order_id")).agg(
        F.sum(clean_text("payment_value").cast("decimal(10,2)")).alias("paid")
    )
    checked = per_order.join(paid, "order_id").filter(
        (F.col("null_prices") == 0) & (F.col("price_total") != 0) & F.col("paid").isNotNull()
    )
    worst = checked.select((F.abs(F.col("allocated") - F.col("paid")) - F.col("items") * 0.005).alias("excess"))
    assert checked.count() > 0
    assert worst.agg(F.max("excess")).first()[0] <= 0


def test_fact_survives_repartitioned_inputs(spark, small_dir, fact):
    sources = read_sources(spark, small_dir)
    shuffled = sources.replace(
        **{name: sources.table(name).repartition(7) for name in ("market_orders", "order_items", "order_payments", "customers")}
    )
    again = sales_fact(staged_tables(shuffled), build_dimensions(spark, shuffled))
    assert sorted(again.collect()) == sorted(fact.collect())


def test_warehouse_rerun_gives_the_same_tables(spark, small_dir):
    sources = read_sources(spark, small_dir)
    wh = jobs.new_warehouse(spark)
    first_counts = sorted(load.build_warehouse(spark, sources, wh).collect())
    first_fact = sorted(wh.table(wh.warehouse, "fact_sales").collect())
    second_counts = sorted(load.build_warehouse(spark, sources, wh).collect())
    second_fact = sorted(wh.table(wh.warehouse, "fact_sales").collect())
    assert first_counts == second_counts
    assert first_fact == second_fact
    views = {r.view_name: r.rows for r in load.publish_marts(spark, wh).collect()}
    assert set(views) == set(load.MART_VIEWS)
    assert views["review_vs_delivery"] <= 5
