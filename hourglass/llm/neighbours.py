"""Nearest vectors by a hierarchical k-means tree, searched best bin first.

A tree of cluster centres is fitted to a bounded sample; every vector then
belongs to one leaf. A search goes down the tree, keeps the branches it passes
by in a priority queue, and goes on with the most promising one, leaf after
leaf. How many leaves it has to visit is measured: for a sample of queries the
true neighbours are found by comparing with every vector, and visits are
widened until the wanted share of them lies in the leaves visited.

Searching runs as one grouped job. Neighbouring leaves stand on one shelf, as
many as a task compares at once, and a query that visits any of them meets the
whole shelf and takes its nearest from there once. Equal vectors are one query, and of equal
vectors only as many as can be among the nearest are kept, so that a vector
repeated millions of times costs no more than any other.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hourglass.llm.common import cut_lineage, prepare_workers

BRANCHES = 8
# Vectors the tree is fitted to, and those a leaf should have; with more leaves than the sample allows, leaves grow.
SAMPLE = 40_000
LEAF = 256
MIN_SAMPLE_PER_LEAF = 8
# Queries whose true neighbours are found, to tell how many leaves to visit for the wanted recall.
CALIBRATED = 256
RECALL = 0.97
# Vectors on a shelf, and queries that meet them in one task.
SHELF = 8_192
BLOCK = 20_000
FOUND = "query long, id long, score double"


class Tree:
    """Cluster centres in levels; ``children[n]`` are the nodes below n, ``leaf[n]`` numbers the nodes without any."""

    def __init__(self, sample: np.ndarray, leaves: int, seed: int = 0):
        random = np.random.default_rng(seed)
        self.centre: list[np.ndarray] = [sample.mean(axis=0) if len(sample) else np.zeros(0)]
        self.children: list[np.ndarray] = [np.zeros(0, int)]
        grown = [(-len(sample), 0, sample)]
        n_leaves = 1
        # Always part the fullest leaf.
        while n_leaves < leaves and -grown[0][0] > BRANCHES:
            _, node, own = heapq.heappop(grown)
            centres, at = _k_means(own, BRANCHES, random)
            if len(centres) < 2:
                continue
            self.children[node] = np.arange(len(self.centre), len(self.centre) + len(centres))
            for i, centre in enumerate(centres):
                heapq.heappush(grown, (-int((at == i).sum()), len(self.centre), own[at == i]))
                self.centre.append(centre)
                self.children.append(np.zeros(0, int))
            n_leaves += len(centres) - 1
            if not grown:
                break
        self.below = [np.stack([self.centre[c] for c in below]) if len(below) else None for below in self.children]
        ends = [n for n, below in enumerate(self.children) if not len(below)]
        self.leaf = dict(zip(ends, range(len(ends)), strict=True))

    def place(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector: down the tree by the nearest centre."""
        out = np.zeros(len(vectors), np.int32)
        todo = [(0, np.arange(len(vectors)))]
        while todo:
            node, rows = todo.pop()
            if node in self.leaf:
                out[rows] = self.leaf[node]
            elif len(rows):
                at = _nearest(vectors[rows], self.below[node])
                todo += [(child, rows[at == i]) for i, child in enumerate(self.children[node])]
        return out

    def visits(self, query: np.ndarray) -> Iterator[int]:
        """All leaves, best bin first: by the inner product with the centre."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            while node not in self.leaf:
                near = self.below[node] @ query
                best = int(near.argmax())
                for i, child in enumerate(self.children[node].tolist()):
                    if i != best:
                        heapq.heappush(queue, (-float(near[i]), child))
                node = int(self.children[node][best])
            yield self.leaf[node]


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * vectors @ centres.T).argmin(axis=1)


def _k_means(vectors: np.ndarray, k: int, random: np.random.Generator, rounds: int = 8) -> tuple[np.ndarray, np.ndarray]:
    centres = np.unique(vectors[random.choice(len(vectors), min(k, len(vectors)), replace=False)], axis=0)
    for _ in range(rounds):
        at = _nearest(vectors, centres)
        used = np.unique(at)
        centres = np.stack([vectors[at == i].mean(axis=0) for i in used])
    at = _nearest(vectors, centres)
    used, at = np.unique(at, return_inverse=True)
    return centres[used], at


def _matrix(column: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    """Vectors as rows of doubles."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def _best(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> pa.Table:
    """Each query's ``k`` nearest of these vectors.

    A matrix product tells which can be among them. Their scores are then
    summed up one by one in one order, so equal vectors score the same.
    """
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    step = max(1, 4_000_000 // max(len(vectors), 1))
    for low in range(0, len(queries), step):
        some = queries[low:low + step]
        rough = some @ vectors.T
        k_th = np.partition(rough, -k, axis=1)[:, -k] if len(vectors) > k else np.full(len(some), -np.inf)
        slack = 1e-9 * (1 + np.abs(k_th))
        row, at = np.nonzero(rough >= np.where(np.isfinite(k_th), k_th - slack, -np.inf)[:, None])
        exact = (some[row] * vectors[at]).sum(axis=1)
        order = np.lexsort((ids[at], -exact, row))
        row, at, exact = row[order], at[order], exact[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        kept = place < k
        found.append((query_ids[low + row[kept]], ids[at[kept]], exact[kept]))
    query, near, score = (np.concatenate(x) if found else np.zeros(0, t) for x, t in zip(zip(*found) if found else [()] * 3, (int, int, float)))
    return pa.table({"query": pa.array(query, pa.int64()), "id": pa.array(near, pa.int64()), "score": pa.array(score, pa.float64())})


def usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """(id, vector) of the vectors that can be compared: not NULL or zero, all numbers finite, of the most usual length."""
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<float>").alias("vector")).where("id IS NOT NULL")
    fine = rows.where(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0))
    usual = fine.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return fine.where(F.size("vector") == (usual["length"] if usual else 0))


def nearest(vectors: DataFrame, queries: DataFrame, k: int, id_column: str = "vec_id", vector_column: str = "embedding", recall: float = RECALL) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, itself left out.

    Returns query, rank (from 1), id and score, ties to the smaller id. Vectors
    that cannot be compared take no part, on either side. Fewer than ``k``
    other vectors are all found. Rows that share an id are the same vector's.
    """
    prepare_workers()
    spark = vectors.sparkSession
    # Of equal vectors only the k + 1 smallest ids can be among the nearest of any query. A repeated row is no further copy.
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    points = cut_lineage(usable(vectors, id_column, vector_column).distinct().withColumn("copy", copy).where(F.col("copy") <= k + 1).drop("copy"))
    asked = cut_lineage(usable(queries, id_column, vector_column))
    distinct = cut_lineage(asked.groupBy("vector").agg(F.min("id").alias("query")))
    n = points.count()
    if not n or distinct.isEmpty():
        return spark.createDataFrame([], "query long, rank int, id long, score double")

    share = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, SAMPLE / n))
    sample = _matrix(points.where(share).orderBy("id").limit(2 * SAMPLE).select("vector").toArrow()["vector"], size := len(points.first()["vector"]))
    tree = spark.sparkContext.broadcast(Tree(sample, max(1, min(n // LEAF, len(sample) // MIN_SAMPLE_PER_LEAF))))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["id"], batch["vector"], pa.array(tree.value.place(_matrix(batch["vector"], size)), pa.int32())], ["id", "vector", "leaf"])

    placed = cut_lineage(points.mapInArrow(place, "id long, vector array<float>, leaf int"))
    filled = {r["leaf"]: r["count"] for r in placed.groupBy("leaf").count().collect()}  # no more rows than the tree has leaves
    shelves = _shelves(filled)
    visits = _calibrate(placed, distinct, tree.value, k + 1, size, recall)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, shelf = [], []
            for i, query in enumerate(_matrix(batch["vector"], size)):
                seen = n_leaves = 0
                met: set[int] = set()
                for at in tree.value.visits(query):
                    if n_leaves >= visits and seen > k:
                        break
                    n_leaves += 1
                    if at in filled:
                        seen += filled[at]
                        met.update(shelves[at])
                row += [i] * len(met)
                shelf += sorted(met)
            yield pa.RecordBatch.from_arrays([batch["query"].take(pa.array(row, pa.int32())), pa.array(shelf, pa.int32())], ["query", "shelf"])

    visiting = cut_lineage(distinct.select("query", "vector").mapInArrow(visit, "query long, shelf int"))
    # The queries of a shelf are dealt out in blocks, and each block meets a copy of the shelf.
    blocks = visiting.groupBy("shelf").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    visiting = visiting.join(distinct, "query").join(blocks, "shelf").select(
        "query", "vector", "shelf", F.pmod(F.xxhash64("query"), "blocks").cast("int").alias("block"))
    # No more rows than the tree has leaves.
    places = F.broadcast(spark.createDataFrame([(leaf, own.start, len(own)) for leaf, own in shelves.items()], "leaf int, first int, parts int"))
    stored = placed.join(places, "leaf").select("id", "vector", (F.col("first") + F.pmod(F.xxhash64("id"), "parts")).cast("int").alias("shelf"))
    stored = stored.join(blocks, "shelf").select("id", "vector", "shelf", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))

    def compare(asking: pa.Table, there: pa.Table) -> pa.Table:
        return _best(_matrix(asking["vector"], size), asking["query"].to_numpy(), _matrix(there["vector"], size), there["id"].to_numpy(), k + 1)

    found = visiting.groupBy("shelf", "block").cogroup(stored.groupBy("shelf", "block")).applyInArrow(compare, FOUND)
    first = _ranked(found, "query", k + 1).select(F.col("query").alias("same"), "id", "score")
    known = distinct.join(asked.withColumnRenamed("id", "asking"), "vector").select("asking", "query")
    answers = known.join(first, F.col("query") == F.col("same")).where(F.col("id") != F.col("asking")).select(F.col("asking").alias("query"), "id", "score")
    return _ranked(answers.distinct(), "query", k).select("query", "rank", "id", "score")


def _shelves(filled: dict[int, int]) -> dict[int, range]:
    """The shelves of each leaf: one that it shares with its neighbours, or several if it is too full for one."""
    out, shelf, held = {}, 0, 0
    for leaf in sorted(filled):
        parts = -(-filled[leaf] // SHELF)
        if held and held + filled[leaf] > SHELF:
            shelf, held = shelf + 1, 0
        out[leaf] = range(shelf, shelf + parts)
        shelf, held = (shelf, held + filled[leaf]) if parts == 1 else (shelf + parts, 0)
    return out


def _ranked(found: DataFrame, by: str, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(by).orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def _calibrate(placed: DataFrame, queries: DataFrame, tree: Tree, k: int, size: int, recall: float) -> int:
    """The leaves to visit until ``recall`` of the true neighbours of a sample of queries are in them."""
    some = queries.orderBy(F.xxhash64("query")).limit(CALIBRATED).select("query", "vector").toArrow()
    asked, ids = _matrix(some["vector"], size), some["query"].to_numpy()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _best(asked, ids, _matrix(batch["vector"], size), batch["id"].to_numpy(), k).to_batches()

    true = _ranked(placed.select("id", "vector").mapInArrow(compare, FOUND), "query", k).join(placed.select("id", "leaf"), "id")
    leaves: dict[int, list[int]] = {}
    for r in true.select("query", "leaf").collect():  # k rows for each query of the sample
        leaves.setdefault(r["query"], []).append(r["leaf"])
    after = []
    for query, vector in zip(ids.tolist(), asked, strict=True):
        order = {leaf: i + 1 for i, leaf in enumerate(tree.visits(vector))}
        after += [order[leaf] for leaf in leaves.get(query, [])]
    return int(np.quantile(after, recall, method="higher")) if after else 1
