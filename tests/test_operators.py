"""Generic operators against brute-force versions on small inputs."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from starmart.operators.aggregates import dominant_value, first_non_null
from starmart.operators.keys import add_surrogate_key, with_unknown_member
from starmart.operators.ordering import sort_rows, top_k


def test_surrogate_keys_match_global_row_number(spark):
    df = spark.range(5000).select(F.sha2(F.col("id").cast("string"), 256).alias("k"), "id")
    keyed = add_surrogate_key(df.repartition(13), "key", ["k"], num_partitions=7)
    expected = df.select("k", F.row_number().over(Window.orderBy("k")).cast("long").alias("key"))
    assert sorted(keyed.select("k", "key").collect()) == sorted(expected.collect())


def test_surrogate_keys_stable_under_repartitioning(spark):
    df = spark.range(2000).select(F.concat(F.lit("id-"), F.col("id").cast("string")).alias("k"))
    a = add_surrogate_key(df.repartition(3), "key", ["k"], num_partitions=4).collect()
    b = add_surrogate_key(df.repartition(11), "key", ["k"], num_partitions=9).collect()
    assert sorted(a) == sorted(b)


def test_surrogate_keys_start_and_empty_partitions(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",)], "k string")
    keyed = add_surrogate_key(df, "key", ["k"], start=11, num_partitions=8)
    assert sorted((r.k, r.key) for r in keyed.collect()) == [("a", 11), ("b", 12), ("c", 13)]


def test_unknown_member(spark):
    df = spark.createDataFrame([(1, "x", 5)], "key bigint, name string, n int")
    out = with_unknown_member(df, "key", {"name": "N/A"})
    assert sorted(out.collect(), key=lambda r: r.key)[0].asDict() == {"key": -1, "name": "N/A", "n": None}


def test_dominant_value_nulls_last_and_ties(spark):
    rows = [
        ("o1", 1, "voucher", 30.0),
        ("o1", 2, "voucher", 30.0),
        ("o1", 3, "credit_card", 40.0),
        ("o2", 1, "boleto", 20.0),
        ("o2", 2, "credit_card", 20.0),
        ("o3", 1, "voucher", None),
        ("o3", 2, "boleto", None),
        ("o4", 1, "boleto", None),
        ("o4", 2, "voucher", 5.0),
    ]
    df = spark.createDataFrame(rows, "o string, seq int, t string, v double")
    got = {r.o: r.t for r in df.groupBy("o").agg(dominant_value("t", "v", "seq").alias("t")).collect()}
    assert got == {"o1": "credit_card", "o2": "boleto", "o3": "voucher", "o4": "voucher"}


def test_first_non_null_in_order(spark):
    rows = [("a", None, 1), ("a", "x", 2), ("a", "y", 3), ("b", None, 1)]
    df = spark.createDataFrame(rows, "g string, c string, pos int")
    got = {r.g: r.c for r in df.groupBy("g").agg(first_non_null("c", "pos").alias("c")).collect()}
    assert got == {"a": "x", "b": None}


def test_sort_rows_null_largest(spark):
    df = spark.createDataFrame([(None,), (2,), (1,)], "v int")
    assert [r.v for r in sort_rows(df, [("v", True)]).collect()] == [None, 2, 1]
    assert [r.v for r in sort_rows(df, [("v", False)]).collect()] == [1, 2, None]


def test_top_k_ranks(spark):
    df = spark.createDataFrame([("a", 5), ("b", 7), ("c", 7), ("d", 1)], "k string, v int")
    out = top_k(df, [F.col("v").desc(), F.col("k")], 2).orderBy("rank").collect()
    assert [(r.rank, r.k) for r in out] == [(1, "b"), (2, "c")]


def test_surrogate_keys_with_step(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",)], "k string")
    keyed = add_surrogate_key(df, "key", ["k"], start=100, step=10)
    assert sorted((r.k, r.key) for r in keyed.collect()) == [("a", 100), ("b", 110), ("c", 120)]


def test_groups_get_runs_of_numbers(spark):
    from starmart.operators.keys import number_groups

    sizes = {f"g{k:03}": k % 7 + 1 for k in range(300)}
    groups = spark.createDataFrame(list(sizes.items()), "g string, size int").repartition(5)
    numbered, failed = number_groups(groups, "g", "size", "first", 10, {"large": F.col("size") > 5, "none": F.col("size") < 0})
    expected, following = {}, 10
    for group, size in sizes.items():
        expected[group], following = following, following + size
    assert dict(map(tuple, numbered.collect())) == expected
    assert failed == {"large": sum(n > 5 for n in sizes.values()), "none": 0}
    assert number_groups(groups.limit(0), "g", "size", "first")[0].count() == 0
