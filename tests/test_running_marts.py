"""Marts that follow deliveries by adding and taking off totals of changed orders."""

from __future__ import annotations

import pytest

from starmart.jobs import new_warehouse
from starmart.plans import load, marts, running_marts
from starmart.plans.running_marts import TOTALS_TABLE, stored_marts, update_marts
from tests import golden
from tests.test_refresh import BEFORE, _sources


def _expected(wh):
    """The published marts over the stored fact, in the form of the stored ones."""
    fact, dims = wh.table(wh.warehouse, "fact_sales"), load.read_dimensions(wh)
    found = {
        "revenue_by_category": (marts.revenue_by_category(fact, dims.product), "category"),
        "orders_by_state": (marts.orders_by_state(fact, dims.customer), "state"),
        "monthly_sales": (marts.monthly_sales(fact), "month_start"),
        "seller_delivery": (marts.seller_delivery(fact, dims.seller).drop("state"), "seller_id"),
        "review_vs_delivery": (marts.review_vs_delivery(fact), "review_score"),
    }
    rows = {}
    for mart, (df, member) in found.items():
        for row in df.drop("year", "month", "month_name").collect():
            values = row.asDict()
            name = values.pop(member)
            rows[mart, None if name is None else str(name)[: 7 if mart == "monthly_sales" else None]] = values
    return rows


def _stored(wh):
    shown = [r.asDict() for r in stored_marts(wh).collect()]
    own = {mart: list(values) for (mart, _), values in _expected(wh).items()}
    return {(r["mart"], r["member"]): {c: r[c] for c in own[r["mart"]]} for r in shown}


@pytest.fixture
def stored(spark, tmp_path):
    wh = new_warehouse(spark)
    before = _sources(spark, tmp_path / "before", dict(BEFORE, customers=golden.CUSTOMERS))
    load.build_warehouse(spark, before, wh, publish=False)
    update_marts(before, wh)
    return wh


def test_marts_follow_changed_orders(spark, tmp_path, stored, monkeypatch):
    assert _stored(stored) == _expected(stored)
    computed, whole = [], running_marts.mart_totals
    monkeypatch.setattr(running_marts, "mart_totals", lambda fact, dims: computed.append({r.order_id for r in fact.collect()}) or whole(fact, dims))
    update_marts(_sources(spark, tmp_path / "after"), stored)
    assert _stored(stored) == _expected(stored)
    # o1 is as before; o4 is looked at again because its members are still unknown.
    assert sorted(computed, key=sorted) == [{"o0", "o2", "o4"}, {"o2", "o3", "o4"}]


def test_stopped_update_is_repeated(spark, tmp_path, stored, monkeypatch):
    """Stopped before the totals and then before the fact is replaced, the marts stay as they were."""
    sources, point_to, before = _sources(spark, tmp_path / "after"), stored.point_to, _stored(stored)
    for stop_at in (TOTALS_TABLE, load.FACT_TABLE):

        def stopping(namespace, table, *version):
            if table == stop_at:
                raise KeyboardInterrupt
            return point_to(namespace, table, *version)

        monkeypatch.setattr(stored, "point_to", stopping)
        with pytest.raises(KeyboardInterrupt):
            update_marts(sources, stored)
        monkeypatch.undo()
        assert _stored(stored) == before
    update_marts(sources, stored)
    assert _stored(stored) == _expected(stored)


def test_members_that_change_groups(spark, tmp_path, stored):
    moved = [golden.CUSTOMERS[0][:4] + ("MG",), *golden.CUSTOMERS[1:]]
    update_marts(_sources(spark, tmp_path / "moved", dict(golden.TABLES, customers=moved)), stored)
    assert _stored(stored) == _expected(stored)
    assert _stored(stored)["orders_by_state", "MG"]["orders"] == 2
