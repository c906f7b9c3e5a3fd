"""What large tables are shuffled by."""

import re

import pytest

from starmart.plans.fact import fact_lines
from starmart.plans.dimensions import build_dimensions
from starmart.plans.refresh import with_former
from starmart.plans.running_marts import mart_totals
from starmart.plans.staging import StagedOrders, parse_errors, staged_tables
from starmart.schemas import FACT_COLUMNS
from starmart.sources.tables import read_sources


@pytest.fixture
def no_broadcasts(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "starmart.broadcast.maxRows": "0"}
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_values_of_some_orders_are_checked_without_a_join(spark, small_dir):
    staged = staged_tables(read_sources(spark, small_dir))
    orders = staged["market_orders"].select("order_id").limit(20).checkpoint()
    assert "Join" not in _plan(parse_errors(StagedOrders(staged, orders)))
    items = spark.createDataFrame([("a", "x"), ("b", "y")], "order_id string, order_item_id string")
    bad = dict(staged, order_items=staged["order_items"].limit(0).unionByName(items, allowMissingColumns=True))
    found = parse_errors(StagedOrders(bad, spark.createDataFrame([("b",)], "order_id string"))).collect()
    assert [(r.column_name, r.value) for r in found] == [("order_item_id", "y")]


def test_items_find_their_keys_before_they_meet_the_orders(spark, small_dir, no_broadcasts):
    sources = read_sources(spark, small_dir)
    plan = _plan(fact_lines(staged_tables(sources), build_dimensions(spark, sources)))
    joins = re.findall(r"SortMergeJoin(?:\(\w+=\w+\))? \[(\w+)#", plan)
    assert joins[0] == "order_id" and {"product_id", "seller_id"} <= set(joins)


def test_former_rows_join_without_another_shuffle(spark, no_broadcasts):
    fresh = spark.createDataFrame([("a", 1), ("a", 2), ("b", 1)], "order_id string, item_no int").repartition(3, "order_id")
    known = spark.createDataFrame([("a", 1, 7), ("a", 3, 8)], "order_id string, item_no int, old_key int").repartition(3, "order_id")
    joined = with_former(fresh, known)
    assert _plan(joined).count("Exchange") == 2
    assert sorted(joined.collect(), key=str) == [("a", 1, 7), ("a", 2, None), ("b", 1, None)]


def test_mart_totals_shuffle_each_item_once(spark, small_dir):
    fact = spark.createDataFrame([], "order_id string, item_no int, sale_key long, purchase_date_key int, delivery_date_key int, customer_key long,"
        "product_key long, seller_key long, status_key long, payment_key long, customer_geo_key long, seller_geo_key long, price decimal(10,2),"
        "freight decimal(10,2), allocated_payment decimal(10,2), installments int, review_score int, promised_days int, actual_days int, is_late boolean")
    sources = read_sources(spark, small_dir)
    dims = build_dimensions(spark, sources)
    plan = _plan(mart_totals(fact.select(*FACT_COLUMNS).repartition(2), {f"dim_{name}": dims.get(name) for name in ("product", "customer", "seller")}))
    assert "hashpartitioning(row#" not in plan
