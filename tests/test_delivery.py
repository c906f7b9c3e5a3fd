"""Refreshing a stored warehouse: faulty deliveries, failed builds and interrupted switches."""

from __future__ import annotations

import pytest

from starmart.jobs import new_warehouse
from starmart.plans import delivery, load
from starmart.plans.delivery import delivery_violations, refresh_warehouse
from starmart.sources.tables import read_sources
from tests import golden

# Made-up deliveries: one with a fault of every kind, one in which an order's date can't be placed.
FAULTY = dict(
    golden.TABLES,
    market_orders=golden.ORDERS + [("o7", " ", "shipped", "2017-13-01 00:00:00", None, None, None, None)],
    order_items=golden.ITEMS[:-1] + [("o9", "1", "p1", "s1", "2017-04-04 00:00:00", "12,90", "123456789.00"), golden.ITEMS[0]],
    products=golden.PRODUCTS + [("N/A", "x" * 101, None, None, None, None, None, None, None)],
    sellers=golden.SELLERS + [("", "1310", "alpha", "SPX")] * 2,
)
VIOLATIONS = {
    ("market_orders", "o7", "customer_id", "missing", None, 1),
    ("market_orders", "o7", "order_purchase_timestamp", "unparsable", "2017-13-01 00:00:00", 1),
    ("order_items", "o9|1", "price", "unparsable", "12,90", 1),
    ("order_items", "o9|1", "freight_value", "too long", "123456789.00", 1),
    ("order_items", "o1|1", "order_id", "repeated", "o1", 2),
    ("products", "N/A", "product_id", "repeated", "N/A", 1),
    ("products", "N/A", "product_category_name", "too long", "x" * 101, 1),
    ("sellers", None, "seller_id", "missing", None, 2),
    ("sellers", None, "seller_state", "too long", "SPX", 2),
}


def _sources(spark, folder, tables=None):
    return read_sources(spark, golden.write_tables(spark, str(folder), tables))


def _contents(wh):
    tables = [(wh.warehouse, t) for t in (*load.DIMENSION_TABLES, load.FACT_TABLE, *load.MART_VIEWS)]
    tables += [(wh.staging, t) for t in load.STAGING_TABLES.values()]
    return {name: sorted(map(str, wh.table(ns, name).collect())) for ns, name in tables}


def test_every_kind_of_violation_is_listed(spark, tmp_path):
    assert {tuple(r) for r in delivery_violations(_sources(spark, tmp_path, FAULTY)).collect()} == VIOLATIONS
    assert delivery_violations(_sources(spark, tmp_path / "good")).isEmpty()


def test_faulty_delivery_changes_nothing_and_a_clean_one_everything(spark, tmp_path):
    wh = new_warehouse(spark)
    fewer = dict(golden.TABLES, order_items=golden.ITEMS[:3])
    load.build_warehouse(spark, _sources(spark, tmp_path / "old", fewer), wh)
    before = _contents(wh)
    assert len(VIOLATIONS) == refresh_warehouse(spark, _sources(spark, tmp_path / "bad", FAULTY), wh).count()
    assert _contents(wh) == before
    assert refresh_warehouse(spark, _sources(spark, tmp_path / "new"), wh).count() == 0
    assert golden.normalise(wh.table(wh.warehouse, "fact_sales").orderBy("sale_key").collect()) == golden.FACT
    assert golden.normalise(wh.table(wh.warehouse, "monthly_sales").collect()) == golden.MONTHLY_SALES
    assert not [d for d in spark.catalog.listDatabases() if d.name.startswith(f"{wh.warehouse}_")]


def test_failed_build_leaves_the_old_tables(spark, tmp_path, monkeypatch):
    wh = new_warehouse(spark)
    load.build_warehouse(spark, _sources(spark, tmp_path / "old"), wh)
    before = _contents(wh)
    late = [golden.ORDERS[0][:3] + ("2021-01-01 00:00:00",) + golden.ORDERS[0][4:], *golden.ORDERS[1:]]
    with pytest.raises(Exception, match="outside the calendar"):
        refresh_warehouse(spark, _sources(spark, tmp_path / "late", dict(golden.TABLES, market_orders=late)), wh)
    assert _contents(wh) == before


def test_interrupted_switch_is_completed(spark, tmp_path, monkeypatch):
    """The catalog still shows old tables after the record was written; restoring finishes the switch."""
    wh = new_warehouse(spark)
    load.build_warehouse(spark, _sources(spark, tmp_path / "old", dict(golden.TABLES, order_items=golden.ITEMS[:3])), wh)
    real, moved = wh.point_to, []

    def stop_after_two(namespace, table, path, columns=None):
        if namespace in (wh.staging, wh.warehouse) and table != delivery.VIOLATIONS_TABLE:
            moved.append(table)
            if len(moved) == 3:
                raise KeyboardInterrupt
        return real(namespace, table, path, columns)

    monkeypatch.setattr(wh, "point_to", stop_after_two)
    with pytest.raises(KeyboardInterrupt):
        refresh_warehouse(spark, _sources(spark, tmp_path / "new"), wh)
    monkeypatch.undo()
    wh.restore()
    assert golden.normalise(wh.table(wh.warehouse, "fact_sales").orderBy("sale_key").collect()) == golden.FACT
