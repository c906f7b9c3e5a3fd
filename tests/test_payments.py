"""Payments split over items: nothing is lost, and no amount is a cent off."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

from starmart.plans.payments import split_payments


def test_amounts_add_up(spark):
    prices = {"a": ["10.00"] * 3, "b": ["0.00", None], "c": ["19.99", None, "0.01", "7.35", "0.00"], "d": ["5.00"]}
    values = {"a": ["100.00", "0.01"], "b": ["33.33"], "c": ["12.34", "0.05", "99999999.99"], "d": [None], "e": ["1.00"]}
    items = [(o, i, p and Decimal(p)) for o, ps in prices.items() for i, p in enumerate(ps, 1)]
    paid = [(o, i, "voucher", v and Decimal(v)) for o, vs in values.items() for i, v in enumerate(vs, 1)]
    rows = split_payments(
        spark.createDataFrame(items, "order_id string, item_no int, price decimal(10,2)"),
        spark.createDataFrame(paid, "order_id string, sequential int, payment_type string, value decimal(10,2)"),
    ).collect()
    amounts = defaultdict(dict)
    for r in rows:
        amounts[r.order_id, r.payment_sequential][r.item_no] = r.amount
    assert {k: sum(v.values()) for k, v in amounts.items()} == {(o, i): v for o, i, _, v in paid if v is not None and o in prices}
    for (order, number), parts in amounts.items():
        weights = [Decimal(p or 0) for p in prices[order]]
        weights = weights if sum(weights) else [Decimal(1)] * len(weights)
        value = Decimal(values[order][number - 1])
        assert all(abs(parts[i] - value * w / sum(weights)) < Decimal("0.01") for i, w in enumerate(weights, 1))
    assert sorted(amounts["a", 1].values()) == [Decimal("33.33"), Decimal("33.33"), Decimal("33.34")]
