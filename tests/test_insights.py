"""Expected rows worked out by hand for the questions beyond the published marts."""

from __future__ import annotations

import datetime as dt

import pytest

from starmart import jobs
from starmart.plans import insights
from tests import golden


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return golden.write_tables(spark, str(tmp_path_factory.mktemp("golden")))


def _rows(df):
    return sorted(golden.normalise(df.collect()), key=str)


def test_interval_counts_for_the_later_orders_state(spark, folder):
    assert _rows(jobs.repeat_purchase_interval(spark, folder)) == [("RJ", 1, "2.0", "2.0")]


def test_orders_of_one_day_follow_each_other_after_no_days(spark):
    customer = spark.createDataFrame([(1, "u", "SP"), (2, "u", "RJ")], "customer_key long, customer_unique_id string, state string")
    placed = [("a", 1, 1, 9), ("b", 2, 1, 10), ("c", 1, 1, 11), ("d", 1, 4, 8), ("e", 1, 4, 8), ("f", 2, 9, 0)]
    orders = spark.createDataFrame(
        [(o, key, dt.datetime(2018, 3, day, hour)) for o, key, day, hour in placed],
        "order_id string, customer_key long, purchased_at timestamp_ntz",
    )
    # SP: c after 0 days, d after 3, e after 0. RJ: b after 0, f after 5.
    assert _rows(insights.repeat_purchase_interval(orders, customer)) == [("RJ", 2, "2.5", "2.5"), ("SP", 3, "1.0", "0.0")]


def test_only_ten_sellers_make_up_the_top(spark):
    fact = spark.createDataFrame(
        [(n, 20180105, n) for n in range(1, 13)] + [(-1, 20180105, 99), (1, 20180203, None)],
        "seller_key long, purchase_date_key int, price int",
    )
    fact = fact.withColumn("price", fact.price.cast("decimal(10,2)"))
    assert _rows(insights.seller_revenue_concentration_by_month(fact)) == [
        (2018, 1, 12, "78.00", "75.00", "96.15"),
        (2018, 2, 1, "0.00", "0.00", None),
    ]


def test_cube_holds_the_total_and_the_monthly_sales(spark, folder):
    rows = _rows(jobs.sales_cube(spark, folder))
    assert [r[6:] for r in rows if not any(r[:3])] == [(4, 8, "80.00", "25.00")]
    months = [(r[3], *r[6:9]) for r in rows if r[:3] == (True, False, False)]
    assert sorted(months) == [(m[3], m[4], m[5], m[6]) for m in golden.MONTHLY_SALES]
    assert (False, True, True, None, "NA", "sem_categoria", 1, 1, "20.00", "3.00") in rows


def test_lift_of_pairs(spark, folder):
    assert sorted(map(tuple, jobs.products_bought_together(spark, folder).collect())) == [
        ("p1", "p2", 1, 2, 2, 0.75),
        ("p2", "p3", 1, 2, 1, 1.5),
    ]


def test_segments_are_filled_and_follow_revenue(spark, small_dir):
    rows = jobs.customer_segments(spark, small_dir).collect()
    revenue = {s: [float(r.revenue) for r in rows if r.segment == s] for s in range(1, 6)}
    assert sum(map(len, revenue.values())) == len(rows) == len({r.customer_unique_id for r in rows})
    means = [sum(v) / len(v) for v in revenue.values()]
    assert means == sorted(means, reverse=True)


def test_words_of_a_review_count_once(spark):
    # Invented comments.
    reviews = spark.createDataFrame(
        [("r1", 5, "NÃO veio, não!"), ("r1", 1, "veio\nesta"), ("r2", 4, "está 2x veio"), ("r3", 2, None), ("r4", None, "")],
        "review_id string, review_score int, review_comment_message string",
    )
    assert _rows(insights.complaint_words(reviews)) == [
        ("esta", 1, 1, "100.00"),
        ("está", 1, 0, "0.00"),
        ("não", 1, 1, "100.00"),
        ("veio", 2, 1, "50.00"),
        ("x", 1, 0, "0.00"),
    ]


def test_spellings_differ_only_in_case_accents_and_blanks(spark):
    places = spark.createDataFrame(
        [("SP", "são  xodu"), ("SP", "SÃO XODU"), ("SP", " sao xodu "), ("SP", "sao xodu"), ("RJ", "São Xodu"), ("SP", "sao-xodu"), (None, "x"), ("SP", " ")],
        "state string, city string",
    )
    assert _rows(insights.city_spellings([(places, "state", "city")])) == sorted(
        [
            ("SP", "são  xodu", "sao xodu", 1),
            ("SP", "SÃO XODU", "sao xodu", 1),
            ("SP", "sao xodu", "sao xodu", 2),
            ("SP", "sao-xodu", "sao-xodu", 1),
            ("RJ", "São Xodu", "São Xodu", 1),
            (None, "x", "x", 1),
        ],
        key=str,
    )
