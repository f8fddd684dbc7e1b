"""Recall against a comparison with every vector."""

from __future__ import annotations

import numpy as np

from hourglass.llm import neighbours

ROW = "vec_id long, embedding array<float>, leaf string"


def test_recall_and_scores(spark):
    random = np.random.default_rng(8)
    centres = random.normal(size=(40, 16))
    vectors = (centres[random.integers(40, size=6000)] + 0.5 * random.normal(size=(6000, 16))).astype(np.float32)
    vectors[100:160] = vectors[100]  # copies
    table = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(vectors)], ROW)
    found = neighbours.nearest(table, table.where("vec_id % 20 = 0"), k=20).collect()
    exact = vectors.astype(float)
    by_query = {}
    for r in sorted(found, key=lambda r: (r["query"], r["rank"])):
        by_query.setdefault(r["query"], []).append((r["id"], r["score"]))
    hits = 0
    assert sorted(by_query) == list(range(0, 6000, 20))
    for query, near in by_query.items():
        scores = (exact[query] * exact).sum(axis=1)
        scores[query] = -np.inf
        true = np.lexsort((np.arange(6000), -scores))[:20]
        assert len(near) == 20 and near == sorted(near, key=lambda n: (-n[1], n[0]))
        assert all(abs(score - scores[i]) < 1e-9 for i, score in near)
        hits += len(set(true.tolist()) & {i for i, _ in near})
    assert hits / (20 * len(by_query)) > 0.9


def test_odd_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, None), (3, [0.0, 0.0]), (4, [float("nan"), 1.0]), (5, [None, 1.0]), (6, [float("inf"), 1.0]), (None, [1.0, 1.0]), (7, [1.0, 0.0]), (7, [1.0, 0.0]), (8, [])]
    table = spark.createDataFrame([(*r, "x") for r in rows], ROW)
    found = [(r["query"], r["rank"], r["id"], r["score"]) for r in neighbours.nearest(table, table.where("vec_id IN (0, 2, 3)"), k=20).orderBy("query", "rank").collect()]
    assert found == [(0, 1, 7, 1.0), (0, 2, 1, 0.5)]
    assert neighbours.nearest(table.limit(0), table.limit(0), k=3).count() == 0


def test_repeated_rows_take_no_places(spark):
    vectors = np.random.default_rng(3).normal(size=(60, 8)).astype(np.float32)
    vectors[10:40] = vectors[10]  # equal vectors with ids of their own
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    once, repeated = (spark.createDataFrame(r, ROW) for r in (rows, rows * 2 + rows[10:11] * 30))

    def found(table):
        return [tuple(r) for r in neighbours.nearest(table, table.where("vec_id % 5 = 0"), k=20).orderBy("query", "rank").collect()]

    assert len(found(once)) == 12 * 20 and found(repeated) == found(once)


def test_leaves_share_shelves_or_fill_several():
    filled = {0: 10, 1: neighbours.SHELF - 10, 3: 5, 4: 3 * neighbours.SHELF - 1, 7: 1, 8: neighbours.SHELF}
    assert neighbours._shelves(filled) == {0: range(1), 1: range(1), 3: range(1, 2), 4: range(2, 5), 7: range(5, 6), 8: range(6, 7)}


def test_many_shelves_and_blocks_of_queries(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHELF", 300)
    monkeypatch.setattr(neighbours, "BLOCK", 40)
    test_recall_and_scores(spark)
