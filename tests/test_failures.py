"""Edge and failure cases: one change at a time to the hand-made dataset."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from starmart import jobs
from starmart.operators.checks import DataQualityError
from starmart.plans.dimensions import build_dimensions, geography_dimension
from starmart.plans.fact import sales_fact
from starmart.plans.staging import staged_tables
from starmart.sources.tables import read_sources
from tests import golden


def _build(spark, tmp_path, **changes):
    tables = dict(golden.TABLES)
    tables.update(changes)
    folder = golden.write_tables(spark, str(tmp_path), tables)
    sources = read_sources(spark, folder)
    dims = build_dimensions(spark, sources)
    return sources, dims, sales_fact(staged_tables(sources), dims)


def _replace(rows, index, position, value):
    row = list(rows[index])
    row[position] = value
    out = list(rows)
    out[index] = tuple(row)
    return out


def test_repeated_customer_fails(spark, tmp_path):
    with pytest.raises(DataQualityError, match="repeated customer_id"):
        _build(spark, tmp_path, customers=golden.CUSTOMERS + [golden.CUSTOMERS[0]])


def test_padded_duplicate_customer_fails(spark, tmp_path):
    with pytest.raises(DataQualityError):
        _build(spark, tmp_path, customers=golden.CUSTOMERS + [(" c1\t",) + golden.CUSTOMERS[0][1:]])


def test_repeated_item_fails(spark, tmp_path):
    with pytest.raises(DataQualityError, match="repeated"):
        _build(spark, tmp_path, order_items=golden.ITEMS + [golden.ITEMS[0]])


def test_reserved_customer_id_fails(spark, tmp_path):
    with pytest.raises(DataQualityError, match="N/A"):
        _build(spark, tmp_path, customers=golden.CUSTOMERS + [("N/A", "u9", "1", "x", "SP")])


def test_reserved_geography_prefix_fails(spark, tmp_path):
    folder = golden.write_tables(
        spark, str(tmp_path), {"geolocation": golden.GEOLOCATION + [("00000", 0.0, 0.0, "x", "SP")]}
    )
    with pytest.raises(DataQualityError, match="00000"):
        geography_dimension(read_sources_geo(spark, folder))


def read_sources_geo(spark, folder):
    from starmart.sources.tables import INPUT_ORDER, with_input_order

    return with_input_order(spark.read.parquet(f"{folder}/geolocation.parquet")).select(
        "geolocation_zip_code_prefix",
        "geolocation_lat",
        "geolocation_lng",
        "geolocation_city",
        "geolocation_state",
        INPUT_ORDER,
    )


def test_blank_purchase_fails(spark, tmp_path):
    with pytest.raises(DataQualityError, match="missing purchase"):
        _build(spark, tmp_path, market_orders=_replace(golden.ORDERS, 0, 3, " "))


def test_delivery_outside_calendar_fails(spark, tmp_path):
    with pytest.raises(DataQualityError, match="delivery outside the calendar"):
        _build(spark, tmp_path, market_orders=_replace(golden.ORDERS, 0, 6, "2020-01-01 10:00:00"))


def test_state_too_long_fails(spark, tmp_path):
    with pytest.raises(DataQualityError, match="state longer than 2"):
        _build(spark, tmp_path, customers=_replace(golden.CUSTOMERS, 0, 4, "SPX"))


def test_malformed_price_fails(spark, tmp_path):
    with pytest.raises(DataQualityError, match="do not parse"):
        _build(spark, tmp_path, order_items=_replace(golden.ITEMS, 0, 5, "abc"))


def test_impossible_date_fails(spark, tmp_path):
    with pytest.raises(DataQualityError, match="do not parse"):
        _build(spark, tmp_path, market_orders=_replace(golden.ORDERS, 0, 3, "2017-02-30 10:00:00"))


def test_price_too_large_fails(spark, tmp_path):
    with pytest.raises((DataQualityError, PySparkException)):
        _build(spark, tmp_path, order_items=_replace(golden.ITEMS, 0, 5, "123456789.00"))


def test_blank_payment_values_keep_type_and_null_allocation(spark, tmp_path):
    payments = _replace(_replace(golden.PAYMENTS, 3, 4, ""), 4, 4, None)
    _, _, fact = _build(spark, tmp_path, order_payments=payments)
    rows = fact.filter("order_id = 'o2'").collect()
    assert {r.payment_key for r in rows} == {2}
    assert {r.allocated_payment for r in rows} == {None}
    assert {r.installments for r in rows} == {6}


def test_long_prefix_is_cut_and_matches(spark, tmp_path):
    _, _, fact = _build(spark, tmp_path, customers=_replace(golden.CUSTOMERS, 1, 2, "200401"))
    assert {r.customer_geo_key for r in fact.filter("order_id = 'o2'").collect()} == {2}


def test_delivery_exactly_at_estimate_is_not_late(spark, tmp_path):
    orders = _replace(golden.ORDERS, 1, 6, "2017-02-08 00:00:00")
    _, _, fact = _build(spark, tmp_path, market_orders=orders)
    assert {r.is_late for r in fact.filter("order_id = 'o2'").collect()} == {False}


def test_padded_status_and_case(spark, tmp_path):
    orders = _replace(_replace(golden.ORDERS, 0, 2, " delivered\t"), 1, 2, "Delivered")
    _, _, fact = _build(spark, tmp_path, market_orders=orders)
    keys = {r.order_id: r.status_key for r in fact.select("order_id", "status_key").distinct().collect()}
    assert keys["o1"] == 1
    assert keys["o2"] == -1


@pytest.mark.parametrize(
    "changes, message",
    [
        ({"order_items": golden.ITEMS + [golden.ITEMS[0]]}, "repeated .order_id, item_no"),
        ({"market_orders": _replace(golden.ORDERS, 0, 3, "2021-02-03 10:00:00")}, "purchase outside the calendar"),
        ({"market_orders": _replace(golden.ORDERS, 0, 3, "")}, "missing purchase date"),
        ({"market_orders": golden.ORDERS + [golden.ORDERS[0]]}, "repeated .order_id, item_no"),
    ],
)
def test_marts_refuse_what_the_fact_refuses(spark, tmp_path, changes, message):
    folder = golden.write_tables(spark, str(tmp_path), {**golden.TABLES, **changes})
    with pytest.raises(PySparkException, match=message):
        jobs.monthly_sales(spark, folder).collect()


def test_marts_refuse_repeated_dimension_keys(spark, tmp_path):
    tables = {**golden.TABLES, "customers": golden.CUSTOMERS + [golden.CUSTOMERS[0]]}
    with pytest.raises(PySparkException, match="repeated customer_id"):
        jobs.orders_by_state(spark, golden.write_tables(spark, str(tmp_path), tables)).collect()
