"""Repeated strings against a count of every string."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starmart.llm import repeats


def plain_kept(texts, length):
    counts = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    kept = []
    for t in texts:
        covered = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if counts[t[i : i + length]] > 1:
                covered[i : i + length] = b"\1" * length
        kept.append(bytes(b for b, c in zip(t, covered) if not c))
    return kept


@pytest.mark.parametrize("length,crowd", [(200, 2000), (200, 2), (70, 2000), (20, 3)])
def test_kept_bytes_equal_a_plain_count(spark, monkeypatch, length, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    rng = random.Random(length)
    base = ["".join(rng.choices("ab cdé", k=rng.randint(0, 700))) for _ in range(20)]
    texts = [None, "", "x" * (length - 1), "y" * length, "z" * (length + 1), "Nd, " * 150, "Nd, " * 90 + "q" + "Nd, " * 80, *base, base[0]]
    for _ in range(40):
        a, b = rng.choice(base), rng.choice(base)
        i = rng.randint(0, len(a))
        texts.append(a[i : i + rng.randint(100, 500)] + rng.choice(["", "é", "zz"]) + b[: rng.randint(0, 400)])
    rows = [(k if k % 9 else None, t) for k, t in enumerate(texts)]  # some ids are null
    docs = spark.createDataFrame(rows, "k long, t string").withColumn("check", F.lit(1)).repartition(4)
    found = repeats.repeated_spans(docs, "k", "t", length)
    found = found.select("id", "text", repeats.without_spans(F.col("text"), F.col("spans")).alias("kept")).collect()
    raw = [(t or "").encode() for t in texts]
    want = sorted((k or -1, t, kept) for (k, _), t, kept in zip(rows, raw, plain_kept(raw, length)))
    assert sorted((r["id"] or -1, bytes(r["text"]), bytes(r["kept"])) for r in found) == want


@pytest.mark.parametrize("crowd", [2000, 2])
def test_single_changes_in_periodic_texts_stay(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    rng = random.Random(5)
    texts = []
    for k in range(80):
        unit = "".join(rng.choices("0123456789., ", k=rng.randint(3, 40)))
        rows = unit * (1200 // len(unit))
        at = rng.randint(300, 800)
        texts += [rows[:at] + f"<{k}>" + rows[at:]]
    docs = spark.createDataFrame(list(enumerate(texts)), "k long, t string").repartition(4)
    found = repeats.repeated_spans(docs, "k", "t")
    kept = dict(found.select("id", repeats.without_spans(F.col("text"), F.col("spans"))).collect())
    assert [bytes(kept[k]) for k in range(80)] == plain_kept([t.encode() for t in texts], 200)
