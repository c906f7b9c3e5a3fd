"""Fingerprints and groups against plain versions over all pairs."""

import random

import xxhash
from pyspark.sql import functions as F

from starmart.llm.simhash import bit_links, fingerprint, grid_neighbours, near_duplicates

MASK = (1 << 64) - 1


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """Smallest id that links of at most two bits reach, for (id, fingerprint) pairs."""
    group = {i: i for i, _ in prints}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in prints:
        for j, b in prints:
            if (a ^ b).bit_count() <= 2 and root(i) != root(j):
                group[max(root(i), root(j))] = min(root(i), root(j))
    return {i: root(i) for i, _ in prints}


def test_groups_of_texts(spark):
    random.seed(1)
    texts = [None, "", " \t", "One", "one", "two words", "É a b c"]
    base = [" ".join(random.choices("red green blue amber teal".split(), k=k)) for k in (5, 40, 200, 2000)]
    texts += base + [t + " end" for t in base] + [base[3].replace("teal", "Teal", 3)] * 3
    rows = list(enumerate(texts, 5))
    found = near_duplicates(spark.createDataFrame(rows, "k long, t string").withColumn("bits", F.lit("x")), "k", "t").collect()
    prints = [(i, plain_fingerprint(t)) for i, t in rows]
    assert {r["id"]: r["bits"] & MASK for r in found} == dict(prints)
    assert {r["id"]: r["component_id"] for r in found} == plain_groups(prints)


def test_links_connect_exactly_the_close_fingerprints(spark):
    random.seed(2)
    prints = [random.getrandbits(64) for _ in range(40)]
    for distance in (1, 2, 3, 4):
        prints += [p ^ sum(1 << b for b in random.sample(range(64), distance)) for p in prints[:40]]
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in set(prints)]
    near = {r["bits"] & MASK for r in grid_neighbours(spark.createDataFrame(signed, "bits long")).collect()}
    assert {p for p in prints if any(0 < (p ^ q).bit_count() <= 2 for q in prints)} <= near
    links = {(r["a"] & MASK, r["b"] & MASK) for r in bit_links(spark.createDataFrame(signed, "bits long")).collect()}
    assert all((a ^ b).bit_count() <= 2 for a, b in links)
    rank = {p: i for i, p in enumerate(sorted(set(prints)))}
    groups = plain_groups([(rank[p], p) for p in set(prints)])
    from starmart.llm.components import connected_components

    edges = spark.createDataFrame([(rank[a], rank[b]) for a, b in links], "a long, b long")
    found = {r["node"]: r["root"] for r in connected_components(edges).collect()}
    assert {i: g for i, g in groups.items() if i in found} == found
    assert all(groups[i] == i for i in groups if i not in found)


def test_very_long_text():
    text = b"alpha beta gamma delta " * 60_000
    assert fingerprint(text, 3) & MASK == plain_fingerprint(text.decode())


def test_group_of_rows_without_ids(spark):
    rows = [(None, "same words here"), (4, "same words here"), (None, "alone and quite different from it"), (4, "same words here")]
    found = near_duplicates(spark.createDataFrame(rows, "k long, t string"), "k", "t").collect()
    assert sorted((r["id"] or 0, r["component_id"]) for r in found if r["component_id"]) == [(0, 4), (4, 4), (4, 4)]
    assert len(found) == 4
