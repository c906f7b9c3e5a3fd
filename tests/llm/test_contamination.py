"""Benchmark matches against a plain search for every window."""

import random
import re

import pytest
from pyspark.sql import functions as F

from starmart.llm.contamination import benchmark_matches, hit_words, is_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if c < "\x80" else c for c in text or ""))


def plain(text, items):
    own, hit, found = words(text), set(), set()
    for name, item in items:
        if name is None or item is None or not words(item):
            continue
        theirs = words(item)
        size = min(13, len(theirs))
        windows = {tuple(theirs[i : i + size]) for i in range(len(theirs) - size + 1)}
        for i in range(len(own) - size + 1):
            if tuple(own[i : i + size]) in windows:
                found.add(name)
                hit.update(range(i, i + size))
    return len(own), len(hit), sorted(found)


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_matches_equal_a_plain_search(spark, block_bytes):
    random.seed(3)
    vocabulary = "a b c é1 straße x9".split()
    items = [(f"q{i}", " ".join(random.choices(vocabulary, k=random.choice([3, 8, 12, 13, 14, 30])))) for i in range(12)]
    items += [("q1", items[1][1]), ("empty", "?!"), ("none", None), (None, "a b c a b c"), ("long", " ".join(["a"] * 40))]
    texts = [None, "", "--", "a " * 500, items[4][1].upper() + "!"]
    for _ in range(60):
        parts = [random.choice(items[:12])[1], "unseen", " ".join(random.choices(vocabulary, k=20)), "other-words, "]
        texts.append(" ".join(random.choices(parts, k=random.randint(1, 6))))
    benchmark = spark.createDataFrame(items, "name string, body string")
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "k long, t string").repartition(3)
    found = benchmark_matches(F.col("t"), benchmark, "name", "body", block_bytes=block_bytes)
    rows = docs.select("k", "t", found.alias("f")).select("k", "t", "f", hit_words(F.col("f")).alias("hit"), is_contaminated(F.col("f")).alias("bad")).collect()
    for r in rows:
        n, hit, names = plain(r["t"], items)
        assert (r["f"]["n_words"], r["hit"], r["f"]["items"]) == (n, hit, names)
        assert r["bad"] == (hit > 0 and 20 * hit >= n)
        covered = [w for s in r["f"]["spans"] for w in words(r["t"][s["start"] : s["end"]])]
        assert len(covered) == hit
    assert len(rows) == len(texts)


def test_empty_benchmark(spark):
    benchmark = spark.createDataFrame([], "name string, body string")
    docs = spark.createDataFrame([("a b",), (None,)], "t string")
    found = docs.select(benchmark_matches(F.col("t"), benchmark, "name", "body").alias("f")).collect()
    assert sorted(r["f"]["n_words"] for r in found) == [0, 2] and not any(r["f"]["spans"] for r in found)
