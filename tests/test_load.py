"""Load jobs: ordered commits, failure isolation and repeatable refreshes."""

from __future__ import annotations

import pytest

from starmart.jobs import new_warehouse
from starmart.operators.checks import DataQualityError
from starmart.plans import load
from starmart.sources.tables import read_sources
from tests import golden


def test_failing_dimension_stops_later_commits(spark, tmp_path):
    tables = dict(golden.TABLES, sellers=golden.SELLERS + [golden.SELLERS[0]])
    sources = read_sources(spark, golden.write_tables(spark, str(tmp_path), tables))
    wh = new_warehouse(spark)
    with pytest.raises(DataQualityError, match="repeated seller_id"):
        load.load_dimensions(sources, wh)
    assert wh.exists(wh.warehouse, "dim_customer")
    assert not wh.exists(wh.warehouse, "dim_seller")
    assert not wh.exists(wh.warehouse, "dim_product")
    assert not wh.exists(wh.warehouse, "dim_geography")


def test_failed_reload_keeps_previous_tables(spark, tmp_path):
    good = read_sources(spark, golden.write_tables(spark, str(tmp_path / "good")))
    wh = new_warehouse(spark)
    load.load_dimensions(good, wh)
    before = sorted(wh.table(wh.warehouse, "dim_product").collect())
    bad_tables = dict(golden.TABLES, customers=golden.CUSTOMERS + [golden.CUSTOMERS[0]])
    bad = read_sources(spark, golden.write_tables(spark, str(tmp_path / "bad"), bad_tables))
    with pytest.raises(DataQualityError):
        load.load_dimensions(bad, wh)
    assert sorted(wh.table(wh.warehouse, "dim_product").collect()) == before


def test_staging_counts_and_rerun(spark, tmp_path):
    sources = read_sources(spark, golden.write_tables(spark, str(tmp_path)))
    wh = new_warehouse(spark)
    first = sorted(load.load_staging(sources, wh).collect())
    second = sorted(load.load_staging(sources, wh).collect())
    assert first == second
    assert dict(first) == {
        "stg_orders": len(golden.ORDERS),
        "stg_order_items": len(golden.ITEMS),
        "stg_order_payments": len(golden.PAYMENTS),
        "stg_order_reviews": len(golden.REVIEWS),
    }


def test_build_warehouse_counts(spark, tmp_path):
    sources = read_sources(spark, golden.write_tables(spark, str(tmp_path)))
    counts = dict(load.build_warehouse(spark, sources, new_warehouse(spark)).collect())
    assert counts == {"dim_customer": 4, "dim_product": 4, "dim_seller": 3, "dim_geography": 3, "fact_sales": 8}


@pytest.mark.parametrize(
    "table,row,message",
    [
        ("order_items", lambda: (golden.ITEMS[0][0], "9", golden.ITEMS[0][2], " ", *golden.ITEMS[0][4:]), "seller_id"),
        ("market_orders", lambda: golden.ORDERS[0], "occurrences"),
        ("geolocation", lambda: (None, 1.0, 1.0, "x", "SP"), "geolocation_zip_code_prefix"),
        ("geolocation", lambda: ("99999", 1.0, 1.0, "x", "SAOPAUL"), "geolocation_state"),
    ],
)
def test_refused_sources_leave_no_fact(spark, tmp_path, table, row, message):
    tables = dict(golden.TABLES, **{table: golden.TABLES[table] + [row()]})
    wh = new_warehouse(spark)
    with pytest.raises(DataQualityError, match=message):
        load.build_warehouse(spark, read_sources(spark, golden.write_tables(spark, str(tmp_path), tables)), wh)
    assert not wh.exists(wh.warehouse, load.FACT_TABLE)


def test_unreadable_fact_is_not_taken_for_a_new_one(spark, tmp_path):
    assert load._read_batches(spark, str(tmp_path / "none")) is None
    (tmp_path / "fact").mkdir()
    (tmp_path / "fact" / "part-0.parquet").write_text("no parquet")
    with pytest.raises(Exception, match="not a Parquet file"):
        load._read_batches(spark, str(tmp_path / "fact"))


def test_views_follow_the_fact(spark, tmp_path):
    sources = read_sources(spark, golden.write_tables(spark, str(tmp_path)))
    wh, other = new_warehouse(spark), new_warehouse(spark)
    load.build_warehouse(spark, sources, wh)
    load.build_warehouse(spark, sources, other)

    def shown(warehouse, view):
        return sorted(golden.normalise(warehouse.table(warehouse.warehouse, view).collect()), key=str)

    expected = {name: sorted(getattr(golden, name.upper()), key=str) for name in load.MART_VIEWS}
    assert {name: shown(wh, name) for name in load.MART_VIEWS} == expected
    fact = wh.table(wh.warehouse, load.FACT_TABLE).where("order_id = 'o2'")
    wh.replace_table(fact, wh.warehouse, load.FACT_TABLE)
    assert shown(wh, "monthly_sales") == [(2017, 2, "Fevereiro", "2017-02-01", 1, 2, "30.00", "30.00")]
    assert shown(wh, "seller_delivery") == [("SP", "s1", 2, 2, "100.00", "7.0", "7.0")]
    assert shown(other, "monthly_sales") == expected["monthly_sales"]


def test_append_adds_only_new_valid_rows(spark):
    wh = new_warehouse(spark)
    schema = "k long, name string"
    wh.replace_table(spark.createDataFrame([(1, "a"), (2, "b")], schema), wh.warehouse, "dim")
    wh.append_table(spark.createDataFrame([(3, "c"), (4, "aa")], schema), wh.warehouse, "dim", ["k", "name"])
    for rows, message in [([(4, "d")], "known k"), ([(5, "b")], "known name"), ([(5, "d"), (5, "e")], "repeated k"), ([(None, "d")], "without k")]:
        with pytest.raises(DataQualityError, match=message):
            wh.append_table(spark.createDataFrame(rows, schema), wh.warehouse, "dim", ["k", "name"])
    wh.append_table(spark.createDataFrame([], schema), wh.warehouse, "dim", ["k", "name"])
    assert sorted(map(tuple, wh.table(wh.warehouse, "dim").collect())) == [(1, "a"), (2, "b"), (3, "c"), (4, "aa")]
