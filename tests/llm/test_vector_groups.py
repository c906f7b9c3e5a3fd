"""Vector groups against a comparison of all pairs."""

import numpy as np
import pytest

from starmart.llm import vector_groups
from starmart.llm.vector_groups import near_vector_groups


def plain_groups(rows, threshold):
    """(links, smallest linked id) of each (id, vector, label)."""
    units = np.array([np.array(v) / np.linalg.norm(v) for _, v, _ in rows])
    labels = np.array([label for *_, label in rows])
    linked = (units @ units.T >= threshold) & (labels[:, None] == labels)
    np.fill_diagonal(linked, True)
    least = np.array([i for i, *_ in rows])
    while True:
        lower = np.where(linked, least, least.max()).min(axis=1)
        if (lower == least).all():
            return {i: (int(n) - 1, int(c)) for (i, *_), n, c in zip(rows, linked.sum(axis=1), least)}
        least = lower


@pytest.mark.parametrize("spread", [0.02, 0.1])
def test_links_and_groups(spark, monkeypatch, spread):
    """Tight copies, a cloud whose pairs lie on both sides of the threshold, and a chain through it."""
    monkeypatch.setattr(vector_groups, "LEAF", 100)
    rng = np.random.default_rng(5)
    strangers = rng.normal(size=(500, 12))
    cloud = strangers[0] / np.linalg.norm(strangers[0]) + spread * rng.normal(size=(250, 12))
    rows = [(i, v.tolist(), i % 7 % 2) for i, v in enumerate(np.concatenate((strangers, cloud, cloud[:50] * 3)))]
    odd = [(9000, None, 1), (9001, [0.0] * 12, 1), (9002, [None] + [1.0] * 11, 1), (9003, [float("nan")] * 12, 0), (9004, [1.0, 2.0], 0), (9005, rows[550][1], None)]
    table = spark.createDataFrame(rows + odd, "k long, v array<double>, row int").repartition(5)
    found = {r["id"]: (r["links"], r["component_id"]) for r in near_vector_groups(table, "k", "v", "row", 0.93).collect()}
    assert {k: found.pop(k) for k, *_ in odd} == {k: (0, k) for k, *_ in odd}
    plain = plain_groups(rows, 0.93)
    assert all(found[k][0] <= links for k, (links, _) in plain.items())
    assert sum(n for n, _ in found.values()) >= 0.99 * sum(n for n, _ in plain.values())
    assert sum(found[k][1] == least for k, (_, least) in plain.items()) >= 0.99 * len(plain)


def test_repeated_rows_and_empty_table(spark):
    rows = [(1, [1.0, 0.0], "a"), (1, [1.0, 0.0], "a"), (None, [2.0, 0.0], "a"), (3, [1.0, 0.1], "b")]
    table = spark.createDataFrame(rows, "k long, v array<float>, l string")
    found = sorted((r["id"] or 0, r["links"], r["component_id"]) for r in near_vector_groups(table, "k", "v", "l", 0.93).collect())
    assert found == [(0, 2, 1), (1, 2, 1), (1, 2, 1), (3, 0, 3)]
    assert near_vector_groups(table.limit(0), "k", "v", "l", 0.93).count() == 0
