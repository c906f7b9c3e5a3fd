"""Approximate queries against brute-force exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.plans import marts


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def model(spark, data_root, request):
    sf = str(data_root / request.param)
    return jobs.sales_model(spark, sf, {"customer", "seller"})


def test_persons_estimate_within_bounds(model):
    estimates = {r.state: r for r in marts.approx_persons_by_state(model.fact, model.dims.customer).collect()}
    joined = model.fact.filter("customer_key != -1").join(model.dims.customer, "customer_key")
    exact = {
        r.state: (r.items, r.persons)
        for r in joined.groupBy("state")
        .agg(F.count(F.lit(1)).alias("items"), F.count_distinct("customer_unique_id").alias("persons"))
        .collect()
    }
    assert set(estimates) == set(exact)
    for state, (items, persons) in exact.items():
        got = estimates[state]
        assert got.items == items
        if persons < 100:
            assert got.persons_estimate == persons
        else:
            assert abs(got.persons_estimate - persons) <= 0.05 * persons


def test_quantiles_within_rank_tolerance(model):
    result = {r.state: r for r in marts.delivery_days_quantiles(model.fact, model.dims.seller).collect()}
    rows = (
        model.fact.filter("seller_key != -1 AND actual_days IS NOT NULL")
        .join(model.dims.seller.select("seller_key", "state"), "seller_key")
        .groupBy("state")
        .agg(F.sort_array(F.collect_list("actual_days")).alias("days"))
        .collect()
    )
    for r in rows:
        days, n = r.days, len(r.days)
        got = result[r.state]
        assert got.items == n
        slack = max(1, math.floor(0.01 * n))
        for q, value in ((0.5, got.p50_days), (0.9, got.p90_days)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, d in enumerate(days) if d == value]
            assert ranks and min(abs(k - target) for k in ranks) <= slack
