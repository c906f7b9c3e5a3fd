"""Hard negatives against a search of all rows."""

import itertools

import numpy as np
import pytest

from starmart.llm import hard_negatives as mining


def plain_negatives(rows, is_anchor):
    found = []
    for at, (anchor, vector, label) in enumerate(rows):
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for k, (i, v, other) in enumerate(rows) if k != at)
        for minus, positive, _ in [s for s in scored if s[2] == label][:5]:
            fitting = [(-m, i) for m, i, other in scored if other != label and -30 * minus <= -100 * m <= -90 * minus]
            found += [(anchor, positive, rank, i, -minus, score) for rank, (score, i) in enumerate(fitting[:10], 1)]
    return sorted(found)


@pytest.mark.parametrize("block_rows", [4096, 16])
def test_equals_a_search_of_all_rows(spark, monkeypatch, block_rows):
    """Small blocks make several batches and parts; clusters let bounds rule blocks out."""
    monkeypatch.setattr(mining, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(mining, "BLOCKS_AT_ONCE", 4)
    monkeypatch.setattr(mining, "ZONES_AT_ONCE", 8)
    rng = np.random.default_rng(2)
    vectors = rng.integers(-9, 9, (12, 5))[rng.integers(0, 12, 400)] * 3 + rng.integers(-2, 3, (400, 5))
    vectors[50:120] = vectors[7]  # many equal rows, and so ties
    vectors[120:125] = 0
    rows = [(i, v, "abc"[i * 7 % 3]) for i, v in enumerate(vectors.tolist())]
    rows += [rows[40], (401, (-vectors[40]).tolist(), "only one of its label")]
    odd = [(420, None, "a"), (440, [float("inf")] * 5, "a"), (460, [None] + [1.0] * 4, "b"), (480, [1.0] * 5, None), (500, [1.0, 2.0], "b")]
    table = spark.createDataFrame([(i, v and [x / 4 if x is not None else None for x in v], c) for i, v, c in rows + odd], "k long, v array<double>, id string")
    found = mining.hard_negatives(table.repartition(3), "k", "v", "id", "id % 20 = 0", scale=4)
    assert sorted(map(tuple, found.collect())) == plain_negatives(rows, lambda i: i % 20 == 0)


def test_empty_table(spark):
    assert mining.hard_negatives(spark.createDataFrame([], "k long, v array<float>, l int"), "k", "v", "l", "true").count() == 0


def test_curve_visits_every_cell_by_single_steps():
    cells = np.array(list(itertools.product(range(8), repeat=3)))
    path = cells[np.argsort(np.array([int.from_bytes(k, "big") for k in mining.hilbert_keys(cells, 3)]))]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
