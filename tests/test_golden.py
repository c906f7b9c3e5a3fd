"""The hand-made dataset: every fact column and the five published marts."""

from __future__ import annotations

import pytest

from starmart.plans import marts
from starmart.plans.dimensions import build_dimensions
from starmart.plans.fact import sales_fact
from starmart.plans.staging import staged_tables
from starmart.sources.tables import read_sources
from tests import golden


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    folder = golden.write_tables(spark, str(tmp_path_factory.mktemp("golden")))
    sources = read_sources(spark, folder)
    staged = staged_tables(sources)
    dims = build_dimensions(spark, sources)
    fact = sales_fact(staged, dims)
    return sources, dims, fact


def test_fact_rows(model):
    _, _, fact = model
    assert golden.normalise(fact.orderBy("sale_key").collect()) == golden.FACT


def test_fact_schema(model):
    _, _, fact = model
    types = dict(fact.dtypes)
    assert types["sale_key"] == "bigint"
    assert types["item_no"] == "int"
    assert types["price"] == "decimal(10,2)"
    assert types["allocated_payment"] == "decimal(10,2)"
    assert types["is_late"] == "boolean"


def test_geography_centroid_and_first_city(model):
    _, dims, _ = model
    rows = {r.zip_prefix: r for r in dims.geography.collect()}
    assert str(rows["01310"].latitude) == "-23.6000000000"
    assert str(rows["01310"].longitude) == "-46.7000000000"
    assert rows["01310"].city == "alpha"
    assert rows["00000"].geo_key == -1


def _mart(rows):
    return sorted(golden.normalise(rows), key=lambda r: tuple((v is not None, str(v)) for v in r))


def test_revenue_by_category(model):
    _, dims, fact = model
    result = marts.revenue_by_category(fact, dims.product).collect()
    assert _mart(result) == _mart(golden.REVENUE_BY_CATEGORY)
    # Sorted by revenue, descending, NULL first.
    assert [r.category for r in result] == [None, "jogos", "livros"]


def test_orders_by_state(model):
    _, dims, fact = model
    assert _mart(marts.orders_by_state(fact, dims.customer).collect()) == _mart(golden.ORDERS_BY_STATE)


def test_monthly_sales(model):
    _, _, fact = model
    result = marts.monthly_sales(fact).collect()
    assert golden.normalise(result) == golden.MONTHLY_SALES


def test_seller_delivery(model):
    _, dims, fact = model
    assert _mart(marts.seller_delivery(fact, dims.seller).collect()) == _mart(golden.SELLER_DELIVERY)


def test_review_vs_delivery(model):
    _, _, fact = model
    assert golden.normalise(marts.review_vs_delivery(fact).collect()) == golden.REVIEW_VS_DELIVERY
