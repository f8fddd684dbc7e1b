from __future__ import annotations

from collections import Counter

import pytest

from hourglass.llm import queries, sharding


def test_slots_are_even_and_stable():
    names = [f"s{i}" for i in range(50)]
    table = sharding.fill_slots(names, 5003)
    assert max(Counter(table).values()) - min(Counter(table).values()) <= 1 and min(table) == 0
    fewer = sharding.fill_slots(names[:-1], 5003)
    moved = sum(a != b for a, b in zip(table, fewer) if a != 49)
    assert moved < 0.1 * 5003
    for bad in ([], ["a", "a"]):
        with pytest.raises(ValueError):
            sharding.fill_slots(bad)
    with pytest.raises(ValueError):
        sharding.fill_slots(["a"], 5004)


def test_every_row_has_a_shard(odd_docs, no_docs, spark, scratch):
    shards = ["a", "b", "c"]
    placed = sharding.place(odd_docs, ["doc_id"], shards)
    assert placed.where("shard IN ('a', 'b', 'c')").count() == odd_docs.count()
    assert placed.select("row.doc_id", "shard").distinct().groupBy("doc_id").count().where("count > 1").isEmpty()
    assert sharding.place(no_docs, ["doc_id"], shards).count() == 0
    sharding.write_shards(odd_docs, ["doc_id"], shards, f"{scratch}/shards")
    assert spark.read.parquet(f"{scratch}/shards").count() == odd_docs.count()


def test_whole_documents_are_on_their_shards(odd_docs, spark, scratch, monkeypatch):
    odd_docs.write.parquet(f"{scratch}/documents.parquet")
    monkeypatch.setattr(queries, "shared_root", lambda spark: f"{scratch}/shared")
    placed = queries.place_on_shards(spark, scratch)
    expected = sharding.place(odd_docs, ["doc_id"], queries.SHARDS).select("row.doc_id", "slot", "shard")
    assert placed.exceptAll(expected).isEmpty() and expected.exceptAll(placed).isEmpty()
    written = spark.read.parquet(f"{scratch}/shared/shards-*").select("row.*")
    assert written.exceptAll(odd_docs).isEmpty() and odd_docs.exceptAll(written).isEmpty()
