"""Ranked search for many items at once, straight from the texts, without an index of the documents.

All terms of all items go into one Aho-Corasick automaton. Each is guarded by
a space on both sides, and texts are rewritten to terms with spaces between,
so a match is always a whole term. One scan of a text then gives how often
each item term is in it. From the counts of all documents follow the terms'
weights, and a matrix product over blocks of documents scores them for every
item. Tasks keep only the best documents of each item.

Items are the queries: they are taken in blocks, so that neither the automaton
nor what a task keeps grows with their number.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hourglass.llm.common import TERM_BYTES, cut_lineage, prepare_workers

# Items that are searched for in one pass over the documents.
ITEMS_PER_PASS = 1_000
# Cells of the matrix of documents and terms that a task scores at once.
CELLS = 2_000_000
COUNTS = "id long, n long, term array<int>, tf array<int>"
FOUND = "item long, id long, score long"


def terms_of(text: str | None) -> bytes:
    """The text's terms in lower case, each followed by a space, and one space in front."""
    return b" " + (text or "").encode().translate(TERM_BYTES) + b" "


@lru_cache(maxsize=2)
def _automaton(terms: tuple[bytes, ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for i, term in enumerate(terms):
        # One character for each byte, so that texts need no decoding.
        found.add_word(f" {term.decode('latin-1')} ", i)
    found.make_automaton()
    return found


def count_terms(docs: DataFrame, terms: tuple[bytes, ...]) -> DataFrame:
    """For each document with any term (id, n: its number of terms), which of ``terms`` it has and how often."""
    prepare_workers()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(terms)
        for batch in batches:
            ids, lengths, places, times = [], [], [], []
            for doc, text in zip(batch["id"].to_pylist(), batch["text"]):
                own = terms_of(text.as_py())
                n = len(own.split())
                if n:
                    matches = np.fromiter((i for _, i in automaton.iter(own.decode("latin-1"))), np.int32) if terms else np.zeros(0, np.int32)
                    place, tf = np.unique(matches, return_counts=True)
                    ids.append(doc)
                    lengths.append(n)
                    places.append(place)
                    times.append(tf.astype(np.int32))
            ends = pa.array(np.cumsum([0, *map(len, places)]), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.zeros(0, np.int32), *x]), pa.int32())) for x in (places, times)]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(lengths, pa.int64()), *lists], ["id", "n", "term", "tf"])

    return docs.mapInArrow(count, COUNTS)


class _Best:
    """The ``k`` best documents of each item so far."""

    def __init__(self, k: int, items: int):
        self.k, self.least = k, np.ones(items, np.int64)
        self.item = self.id = self.score = np.zeros(0, np.int64)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        """Take in the scores of more documents, a row each and a column for each item."""
        least = self.least if len(ids) <= self.k else np.maximum(self.least, np.partition(scores, -self.k, axis=0)[-self.k])
        row, item = np.nonzero(scores >= least)
        item, own, score = (np.concatenate(x) for x in ((self.item, item), (self.id, ids[row]), (self.score, scores[row, item])))
        order = np.lexsort((own, -score, item))
        place = np.arange(len(order)) - np.searchsorted(item[order], item[order])
        order = order[place < self.k]
        self.item, self.id, self.score = item[order], own[order], score[order]
        last = place[place < self.k] == self.k - 1
        self.least[self.item[last]] = self.score[last]


def _search(docs: DataFrame, items: list[tuple[int, frozenset[bytes]]], k: int) -> DataFrame:
    """(item, id, score) of each task's best documents for each item."""
    terms = tuple(sorted(set().union(*(own for _, own in items))))
    counted = cut_lineage(count_terms(docs, terms))
    n_docs, n_terms = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    known = counted.select(F.explode("term").alias("term")).groupBy("term").count().collect()  # no more rows than the items have terms
    weight = np.zeros(len(terms))
    for r in known:
        weight[r["term"]] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * r["count"] + 1)))
    place = {term: i for i, term in enumerate(terms)}
    of_item = np.zeros((len(terms), len(items)))
    for i, (_, own) in enumerate(items):
        of_item[[place[t] for t in own], i] = 1
    weights, item_ids = of_item * weight[:, None], np.array([i for i, _ in items])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, step = _Best(k, len(item_ids)), max(1, CELLS // max(len(weights), 1))
        for batch in batches:
            batch = batch.filter(batch["id"].is_valid())
            for low in range(0, len(batch), step):
                some = batch.slice(low, step)
                n, tf = some["n"].to_numpy(), some["tf"].flatten().to_numpy().astype(np.int64)
                row = np.repeat(np.arange(len(some)), np.diff(some["tf"].offsets.to_numpy()))
                length = 100 - 90 + 90 * n * n_docs // n_terms
                share = np.zeros((len(some), len(weights)))
                share[row, some["term"].flatten().to_numpy()] = 1_000_000_000 * tf // (1000 * tf + 8 * length[row])
                # Whole numbers far below 2 ** 53, so the products and sums of doubles are exact.
                best.add(some["id"].to_numpy(), (share @ weights).astype(np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (item_ids[best.item], best.id, best.score)], ["item", "id", "score"])

    return counted.mapInArrow(score, FOUND)


def search(docs: DataFrame, items: DataFrame, k: int = 10, items_per_pass: int = ITEMS_PER_PASS, id_column: str = "doc_id",
           text_column: str = "text", item_column: str = "item_id") -> DataFrame:
    """The ``k`` documents that fit each item best: item, rank (from 1), id and score.

    Equal scores go by the smaller id; only scores above 0 count. NULL texts
    have no terms, and very long ones are scanned whole. Rows that share an
    item id are one item with the terms of all; items without an id or terms
    find nothing. Documents without an id count for the weights but are never
    found, and a repeated row counts like any other document. Empty tables
    give an empty result.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    asked = cut_lineage(items.select(F.col(item_column).cast("long").alias("item"), "text").where("item IS NOT NULL"))
    passes = asked.select("item").distinct().count() // items_per_pass + 1
    found = docs.sparkSession.createDataFrame([], FOUND)
    for i in range(passes):
        own: dict[int, set[bytes]] = {}
        for r in asked.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == i).toLocalIterator():  # about items_per_pass items
            own.setdefault(r["item"], set()).update(terms_of(r["text"]).split())
        if own:
            found = found.unionByName(cut_lineage(_search(docs, [(item, frozenset(terms)) for item, terms in sorted(own.items())], k)))
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("item", "rank", "id", "score")
