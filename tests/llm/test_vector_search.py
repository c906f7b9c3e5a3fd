"""Neighbours against a search of all vectors."""

import numpy as np
import pytest

from starmart.llm.vector_search import nearest


@pytest.mark.parametrize("varied_norms", [False, True])
def test_recall_order_and_scores(spark, varied_norms):
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(1500, 24))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if varied_norms:
        vectors *= rng.uniform(0.5, 3, size=(1500, 1))
    vectors[700:760] = vectors[3]  # many rows with one vector
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(2000, None), (2020, [0.0] * 24), (2040, [None] + [1.0] * 23), (2060, [float("nan")] * 24), (2080, [1.0, 2.0]), (None, [1.0] * 24)]
    table = spark.createDataFrame(rows + odd, "k long, v array<double>").repartition(4)
    found = nearest(table, "id % 20 = 0", "k", "v", 20).collect()
    hits = 0
    for query in range(0, 1500, 20):
        own = sorted((r["rank"], r["id"], r["score"]) for r in found if r["query_id"] == query)
        products = (vectors * vectors[query]).sum(axis=1)
        want = [k for k in np.lexsort((np.arange(1500), -products)) if k != query][:20]
        assert [r[0] for r in own] == list(range(1, 21))
        assert [r[1] for r in own] == sorted((r[1] for r in own), key=lambda k: (-products[k], k))
        assert all(abs(products[k] - score) < 1e-12 for _, k, score in own)
        hits += len({r[1] for r in own} & set(want))
    assert hits / (75 * 20) >= 0.9 and len(found) == 75 * 20


def test_fewer_vectors_than_asked_for(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [-1.0, 0.0])], "k long, v array<float>")
    assert [(r["rank"], r["id"]) for r in nearest(table, "id = 0", "k", "v").orderBy("rank").collect()] == [(1, 1), (2, 2)]
    assert nearest(table.limit(0), "id = 0", "k", "v").count() == 0
