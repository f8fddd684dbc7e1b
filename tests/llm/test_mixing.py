from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from hourglass.llm import mixing
from tests.llm.conftest import documents


def plain_targets(sizes, weights, share, most):
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s)))}
    full, budget = set(), share * sum(sizes.values())
    while True:
        free = set(sizes) - full
        level = (budget - sum(most * sizes[s] for s in full)) / sum(weight[s] for s in free) if free else 0
        over = {s for s in free if level * weight[s] > most * sizes[s]}
        if not over:
            return {s: float(most * sizes[s]) if s in full else level * weight[s] for s in sizes}
        full |= over


def test_each_source_gets_its_target(spark):
    draw = random.Random(7)
    rows = [(i, "w " * draw.randrange(1, 40), draw.choice(["a", "hot", "hot", "hot", "é", "z", None])) for i in range(4000)]
    taken = mixing.copies(documents(spark, rows)).select("doc.doc_id", "doc.source", "size", "target", "copies")
    found = taken.collect()
    sizes, got = {}, {}
    for r in found:
        sizes[r["source"]] = sizes.get(r["source"], 0) + r["size"]
        got[r["source"]] = got.get(r["source"], 0) + r["size"] * r["copies"]
    expected = plain_targets(sizes, (5, 2, 1), 1.5, 2)
    assert len(found) == len(rows) and {r["copies"] for r in found} <= {0, 1, 2}
    for r in found:
        assert r["target"] == pytest.approx(expected[r["source"]])
    for source, size in got.items():
        assert abs(size - expected[source]) <= 80, source
    again = mixing.copies(documents(spark, rows[::-1])).select("doc.doc_id", "doc.source", "size", "target", "copies")
    assert taken.exceptAll(again).isEmpty()


@pytest.mark.parametrize("rows_per_block", [4096, 16])
def test_documents_are_served_by_finish_time(spark, monkeypatch, rows_per_block):
    monkeypatch.setattr(mixing, "ROWS_PER_BLOCK", rows_per_block)
    chance = random.Random(11)
    rows = [(i, "w " * chance.randrange(0, 30), chance.choice(["a", "hot", "hot", "hot", "z", None])) for i in range(1500)]
    found = mixing.copies(documents(spark, rows)).withColumn("draw", mixing.draw("doc.doc_id", F.col("size"))).select(
        "doc.doc_id", "doc.source", "size", "source_size", "target", "copies", "draw").collect()
    finish, so_far = [], {}
    for r in sorted(found, key=lambda r: r["draw"]):
        so_far[r["source"]] = so_far.get(r["source"], 0) + r["size"]
        finish += [((i * r["source_size"] + so_far[r["source"]]) / r["target"], r["size"], r["doc_id"]) for i in range(2)]
    budget = sum({r["source"]: r["target"] for r in found}.values()) * (1 + 1e-12)
    taken, copies = 0, dict.fromkeys((r["doc_id"] for r in found), 0)
    for _, together in itertools.groupby(sorted(finish), key=lambda f: f[0]):
        together = list(together)
        taken += sum(size for _, size, _ in together)
        if taken > budget:
            break
        for _, _, doc in together:
            copies[doc] += 1
    assert {r["doc_id"]: r["copies"] for r in found if r["size"]} == {r["doc_id"]: copies[r["doc_id"]] for r in found if r["size"]}


def test_odd_rows(spark, odd_docs, no_docs):
    mixed = mixing.mix(odd_docs)
    assert mixed.columns == odd_docs.columns
    assert mixed.where(F.col("doc_id") == 5).count() >= 1
    assert mixing.copies(odd_docs).count() == odd_docs.count()
    assert mixing.mix(no_docs).count() == 0
    assert mixing.copies(documents(spark, [(1, "", "a"), (2, None, None)])).where("copies = 0").count() == 2
