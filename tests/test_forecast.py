"""Weekly forecasts against a plain computation and against repeating the last week."""

import datetime as dt
from collections import Counter

import pytest

from starmart import jobs
from starmart.plans.forecast import FORECAST_START, HALF_LIFE_WEEKS, sales_forecast


def _key(day):
    return int(day.strftime("%Y%m%d"))


def test_forecast_follows_earlier_weeks_only(spark):
    monday = FORECAST_START
    sales = [("a", -1, 4), ("a", -3, 2), ("a", 0, 5), ("a", 8, 9), (None, -20, 3), ("new", 1, 7)]  # product, week, items
    rows = [(f"p{name}", _key(monday + dt.timedelta(days=7 * week + 6 * (k % 2)))) for name, week, n in sales for k in range(n)]
    products = spark.createDataFrame([("pa", "a"), ("pNone", None), ("pnew", "new"), ("unsold", "b")], "product_key string, category string")

    def forecast(rows):
        fact = spark.createDataFrame(rows + [("unknown", _key(monday))], "product_key string, purchase_date_key int")
        return {(r.category, r.week_start): (r["items"], r.forecast) for r in sales_forecast(fact, products).collect()}

    found = forecast(rows)
    assert len(found) == 16 and {category for category, _ in found} == {"a", None}
    decay = 0.5 ** (1 / HALF_LIFE_WEEKS)
    expected = (4 + 2 * decay**2) / (1 + decay + decay**2)
    assert found["a", monday] == (5, pytest.approx(expected))
    assert found["a", monday + dt.timedelta(days=49)] == (0, pytest.approx(expected))
    earlier = forecast([r for r in rows if r[1] < _key(monday)])
    assert {k: v[1] for k, v in earlier.items()} == {k: v[1] for k, v in found.items()}


def test_forecast_beats_repeating_the_last_week(spark, data_root):
    folder = str(data_root / "sf0.1")
    rows = jobs.sales_forecast(spark, folder).collect()
    m = jobs.mart_model(spark, folder, {"product"})
    week = (_key(FORECAST_START - dt.timedelta(days=7)), _key(FORECAST_START))
    before = m.fact.where(f"purchase_date_key >= {week[0]} AND purchase_date_key < {week[1]}").join(m.dims.product, "product_key")
    last = Counter(r.category for r in before.select("category").collect())
    ours = sum(abs(r.forecast - r["items"]) for r in rows)
    naive = sum(abs(last[r.category] - r["items"]) for r in rows)
    assert ours <= 0.9 * naive, (ours, naive, sum(r["items"] for r in rows))
