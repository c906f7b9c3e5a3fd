"""Shards cover the table in order, in nearly equal sizes."""

import random

from starmart.llm.shards import balanced_shards


def test_contiguous_and_balanced(spark):
    rng = random.Random(6)
    rows = [(k, rng.choice([1, 5, 400]), "old") for k in rng.sample(range(10_000), 900)] + [(None, 7, "a"), (None, 7, "b"), (3, 900, "x"), (3, 900, "x")]
    found = balanced_shards(spark.createDataFrame(rows, "k long, bytes long, slot string").repartition(7), "k", "bytes", 16)
    assert found.columns == ["k", "bytes", "shard", "slot"]
    found = sorted((r["shard"], r["slot"], -1 if r["k"] is None else r["k"], r["bytes"]) for r in found.collect())
    assert len(found) == len(rows) and [r[2] for r in found] == sorted(r[2] for r in found)
    share = sum(r[1] for r in rows) / 16
    for shard in range(16):
        own = [r for r in found if r[0] == shard]
        assert [r[1] for r in own] == list(range(len(own)))
        assert abs(sum(r[3] for r in own) - share) <= 900


def test_few_rows(spark):
    assert balanced_shards(spark.createDataFrame([], "k long, bytes long"), "k", "bytes", 16).count() == 0
    assert balanced_shards(spark.createDataFrame([(1, 0)], "k long, bytes long"), "k", "bytes", 16).first()["slot"] == 0
