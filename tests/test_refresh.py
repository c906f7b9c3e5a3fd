"""A stored fact after orders changed, arrived or disappeared, also if a refresh was stopped midway."""

from __future__ import annotations

import pytest

from starmart.jobs import new_warehouse
from starmart.operators.checks import DataQualityError
from starmart.plans import load, refresh
from starmart.sources.tables import read_sources
from tests import golden

# Before: o2 isn't delivered or reviewed yet, o3 hasn't come, customer c1 is unknown and o0 still exists.
BEFORE = dict(
    golden.TABLES,
    market_orders=[
        ("o0", "c2", "created", "2017-01-02 00:00:00", None, None, None, None), golden.ORDERS[0],
        golden.ORDERS[1][:2] + ("shipped",) + golden.ORDERS[1][3:6] + (None, golden.ORDERS[1][7]), *golden.ORDERS[3:],
    ],
    order_items=[("o0", "1", "p1", "s1", None, "5.00", "1.00"), *golden.ITEMS],
    order_reviews=[r for r in golden.REVIEWS if r[1] != "o2"],
    customers=golden.CUSTOMERS[1:],
)
# Keys of the first load stay: o0 had 1; the rows of o1, o2 and o4 follow; those of o3 are new.
KEYS = {("o1", 1): 2, ("o1", 2): 3, ("o1", 3): 4, ("o2", 1): 5, ("o2", 2): 6, ("o4", 1): 7, ("o3", 1): 8, ("o3", 2): 9}
CHANGES = {"o1": "updated", "o2": "updated", "o3": "added", "o4": "unchanged"}
CUSTOMERS = {-1: -1, 1: 3, 2: 1, 3: 2}  # keys of a full build and those of c2, c3 and then c1


def _sources(spark, folder, tables=None):
    return read_sources(spark, golden.write_tables(spark, str(folder), tables))


def _expected():
    return sorted((KEYS[row[1:3]], *row[1:5], CUSTOMERS[row[5]], *row[6:]) for row in golden.FACT)


def _fact(wh):
    return golden.normalise(wh.table(wh.warehouse, "fact_sales").orderBy("sale_key").collect())


@pytest.fixture
def stored(spark, tmp_path):
    wh = new_warehouse(spark)
    load.build_warehouse(spark, _sources(spark, tmp_path / "before", BEFORE), wh, publish=False)
    return wh


def test_changed_orders(spark, tmp_path, stored, monkeypatch):
    sources = _sources(spark, tmp_path / "after")
    rows = refresh.refresh_orders(sources, stored).collect()
    assert {(r.order_id, r.change) for r in rows} == set(CHANGES.items())
    assert _fact(stored) == _expected()

    computed, whole = [], refresh.sales_fact
    monkeypatch.setattr(refresh, "sales_fact", lambda staged, dims: computed.append(staged["market_orders"].count()) or whole(staged, dims))
    again = refresh.refresh_orders(sources, stored).collect()
    assert {r.change for r in again} == {"unchanged"} and _fact(stored) == _expected()
    assert computed == [2]  # o3 and o4 still lack a place or other members; the rest isn't computed again


def test_stopped_refresh_is_repeated(spark, tmp_path, stored, monkeypatch):
    """Each run gets one table further than the one before it."""
    sources, point_to = _sources(spark, tmp_path / "after"), stored.point_to
    for stop_at in (refresh.CHANGES_TABLE, load.FACT_TABLE, refresh.DIGESTS_TABLE):

        def stopping(namespace, table, *version):
            if table == stop_at:
                raise KeyboardInterrupt
            return point_to(namespace, table, *version)

        monkeypatch.setattr(stored, "point_to", stopping)
        with pytest.raises(KeyboardInterrupt):
            refresh.refresh_orders(sources, stored)
        monkeypatch.undo()
    refresh.refresh_orders(sources, stored)
    assert _fact(stored) == _expected()


def test_faulty_change_leaves_the_fact(spark, tmp_path, stored):
    before = _fact(stored)
    bad = _sources(spark, tmp_path / "bad", dict(golden.TABLES, order_items=golden.ITEMS + [golden.ITEMS[4]]))
    with pytest.raises(DataQualityError, match="repeated"):
        refresh.refresh_orders(bad, stored)
    assert _fact(stored) == before


def test_late_members_are_linked(spark, tmp_path, stored):
    found = refresh.link_late_members(_sources(spark, tmp_path / "after", dict(BEFORE, customers=golden.CUSTOMERS)), stored)
    linked = {(r.order_id, r.item_no): r.linked for r in found.collect()}
    assert {grain for grain, is_linked in linked.items() if is_linked} == {("o1", 1), ("o1", 2), ("o1", 3)}
