"""The integrity checks report the violations planted in the hand-made dataset."""

from __future__ import annotations

from starmart.plans import quality
from starmart.plans.dimensions import build_dimensions
from starmart.plans.fact import sales_fact
from starmart.plans.staging import staged_tables
from starmart.sources.tables import read_sources
from tests import golden


def _sources(spark, tmp_path, **changes):
    tables = dict(golden.TABLES)
    tables.update(changes)
    return read_sources(spark, golden.write_tables(spark, str(tmp_path), tables))


def test_unique_keys_reports_repeats_and_reserved_ids(spark, tmp_path):
    sources = _sources(
        spark,
        tmp_path,
        customers=golden.CUSTOMERS + [(" c1", "u9", "1", "x", "SP"), ("N/A", "u8", "1", "x", "SP")],
        order_items=golden.ITEMS + [golden.ITEMS[0]],
    )
    rows = {(r.table_name, r.key): r.occurrences for r in quality.check_unique_keys(sources).collect()}
    assert rows == {("customers", "c1"): 2, ("customers", "N/A"): 1, ("order_items", "o1|1"): 2}


def test_foreign_keys_count_orphans_per_relation(spark, tmp_path):
    rows = dict(quality.check_foreign_keys(_sources(spark, tmp_path)).collect())
    assert rows == {
        "items_to_orders": 1,
        "items_to_products": 1,
        "items_to_sellers": 1,
        "orders_to_customers": 1,
        "payments_to_orders": 0,
        "reviews_to_orders": 0,
        "customers_to_geolocation": 1,
        "sellers_to_geolocation": 0,
    }


def test_code_domains_and_required_columns(spark, tmp_path):
    sources = _sources(spark, tmp_path, market_orders=[("o6", "c1", " ", "2017-01-01 00:00:00", None, None, None, None)] + golden.ORDERS)
    domains = {(r.code_list, r.value): r.rows for r in quality.check_code_domains(sources).collect()}
    assert domains == {("order_status", "lost"): 1}
    missing = {(r.table_name, r.column_name): r.missing for r in quality.check_required_columns(sources).collect()}
    assert missing[("market_orders", "order_status")] == 1
    assert sum(missing.values()) == 1


def test_bounds_and_unmatched_keys(spark, tmp_path):
    items = list(golden.ITEMS)
    items[0] = items[0][:5] + ("123456789.00",) + items[0][6:]
    sources = _sources(spark, tmp_path, order_items=items, sellers=golden.SELLERS + [("s3", "1", "gamma", "RJX")])
    bounds = {(r.table_name, r.column_name): r.violations for r in quality.check_bounds(sources).collect()}
    assert bounds[("order_items", "price")] == 1
    assert bounds[("sellers", "seller_state")] == 1
    assert sum(bounds.values()) == 2
    clean = _sources(spark, tmp_path / "clean")
    fact = sales_fact(staged_tables(clean), build_dimensions(spark, clean))
    unmatched = dict(quality.unmatched_key_counts(fact).collect())
    assert unmatched == {
        "delivery_date_key": 2,
        "customer_key": 1,
        "product_key": 1,
        "seller_key": 1,
        "status_key": 1,
        "payment_key": 1,
        "customer_geo_key": 3,
        "seller_geo_key": 1,
    }


def test_parse_errors_match_reference_sql(spark, tmp_path):
    import glob
    import os

    import duckdb

    from starmart.plans.sql import reference_sql

    # Made-up malformed values planted for the test.
    items = list(golden.ITEMS)
    items[0] = items[0][:5] + ("abc",) + items[0][6:]
    items[1] = items[1][:5] + ("1.234",) + items[1][6:]
    orders = list(golden.ORDERS)
    orders[0] = orders[0][:3] + ("2017-02-30 10:00:00",) + orders[0][4:]
    reviews = list(golden.REVIEWS)
    reviews[0] = reviews[0][:2] + ("7.5",) + reviews[0][3:]
    folder = golden.write_tables(
        spark, str(tmp_path), dict(golden.TABLES, order_items=items, market_orders=orders, order_reviews=reviews)
    )
    ours = sorted(tuple(r) for r in quality.parse_check_staging(read_sources(spark, folder)).collect())
    con = duckdb.connect()
    for path in glob.glob(f"{folder}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM read_parquet('{path}/*.parquet')")
    expected = sorted(con.execute(reference_sql("parse_check_staging")).fetchall())
    assert ours == expected
    assert {(t, c) for t, c, _, _ in ours} == {
        ("order_items", "price"),
        ("market_orders", "order_purchase_timestamp"),
        ("order_reviews", "review_score"),
    }
