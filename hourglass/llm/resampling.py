"""Draw the documents that look most like a target collection, by importance weights.

Texts are bags of words and word pairs, hashed to buckets. How much more often
a bucket is hit in the target than in the documents is its gain, and a
document's weight is the mean gain of what it holds. Noise that depends only on
the document's id turns the best weights into a random draw in proportion to
them, without replacement, that every run repeats.

The draw needs the documents in order of their scores. They are ranked by a
radix sort: one pass for each digit of the key, the least one first. A pass
counts digits in each block of rows, adds the counts up to the place where
every block's rows of a digit begin, and moves each row straight to its place.
Rows of equal digits keep their order, so the last pass leaves final ranks. No
task ever holds more than a block.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Sequence
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hourglass.llm.common import TERM_BYTES, cut_lineage, prepare_workers

BUCKETS = 10_000
DIGIT_BITS = 11
# Rows of a block, at least; with so many rows that there would be more than MAX_BLOCKS, blocks grow.
BLOCK = 4_096
MAX_BLOCKS = 8_192
SCORED = "id long, n_words long, n_features long, weight long, score long"


def buckets_of(text: str | None) -> np.ndarray:
    """The bucket of every word and every pair of neighbouring words; its checksum tells it."""
    words = (text or "").encode().translate(TERM_BYTES).split()
    single = list(map(crc32, words))
    # A checksum goes on from that of the text before it.
    pairs = map(crc32, [b" " + word for word in words[1:]], single)
    return np.array([*single, *pairs], np.int64) % BUCKETS


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket."""
    prepare_workers()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += np.bincount(buckets_of(text.as_py()), minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    out = np.zeros(BUCKETS, np.int64)
    for r in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[r["bucket"]] = r["n"]
    return out


def gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's gain: how much likelier it is in the target, as 1000 times the logarithm."""
    s_all, t_all = int(documents.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all))) for s, t in zip(documents.tolist(), target.tolist())], np.int64)


def noise(key: str) -> int:
    """A draw from the Gumbel distribution, times 1000, that depends on ``key`` alone."""
    h = int(hashlib.sha256(key.encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def score(docs: DataFrame, gain: np.ndarray, seed: int) -> DataFrame:
    """(id, n_words, n_features, weight, score) of documents (id, text)."""
    prepare_workers()

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch["id"].to_pylist(), batch["text"]):
                own = buckets_of(text.as_py())
                weight = int(gain[own].sum()) // len(own) if len(own) else 0
                rows.append((doc, (len(own) + 1) // 2, len(own), weight, weight + noise(f"{seed}:{'' if doc is None else doc}")))
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (zip(*rows) if rows else [()] * 5)], ["id", "n_words", "n_features", "weight", "score"])

    return docs.mapInArrow(of, SCORED)


def radix_places(rows: DataFrame, keys: Sequence[Column]) -> DataFrame:
    """``rows`` with ``place``, from 0, in ascending order of ``keys``: whole numbers, the most important one first.

    NULLs come last. Rows with equal keys take places next to each other.
    """
    columns = rows.columns
    names = [f"key{i}" for i in range(len(keys))]
    # Before the first pass, Spark's row numbers are the places. They have gaps, but none inside a block.
    number = F.monotonically_increasing_id()
    rows = cut_lineage(rows.select(F.struct("*").alias("row"), *[k.cast("long").alias(n) for n, k in zip(names, keys)], number.alias("place")))
    bounds = rows.agg(F.count("*").alias("n"), *[f(n).alias(f"{f.__name__}_{n}") for n in names for f in (F.min, F.max)]).first()
    size = max(BLOCK, bounds["n"] // MAX_BLOCKS)

    for name in reversed(names):
        least, most = bounds[f"min_{name}"] or 0, bounds[f"max_{name}"] or 0
        value = F.coalesce(F.col(name) - least, F.lit(most - least + 1))
        for shift in range(0, (most - least + 1).bit_length(), DIGIT_BITS):
            digit = F.shiftright(value, shift).bitwiseAND((1 << DIGIT_BITS) - 1).cast("int")
            rows = cut_lineage(_pass(rows.withColumns({"digit": digit, "block": F.expr(f"place div {size}")})))
    return rows.select(*[F.col("row")[c].alias(c) for c in columns], "place")


def _pass(rows: DataFrame) -> DataFrame:
    """One stable counting sort by ``digit``, which moves every row to its new place."""
    counts = rows.groupBy("block", "digit").agg(F.count("*").alias("n"))
    totals = np.zeros(1 << DIGIT_BITS, np.int64)
    for r in counts.groupBy("digit").agg(F.sum("n").alias("n")).collect():  # one row for each value of a digit
        totals[r["digit"]] = r["n"]
    begins = np.cumsum(totals) - totals
    # Rows of a digit in earlier blocks come before those of this block.
    earlier = F.sum("n").over(Window.partitionBy("digit").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select("block", "digit", F.coalesce(earlier, F.lit(0)).alias("earlier"))

    def move(block: pa.Table, start: pa.Table) -> pa.Table:
        places = block["place"].to_numpy()
        in_order = np.empty(len(places), np.int64)
        in_order[places - places.min()] = np.arange(len(places))
        block = block.take(pa.array(in_order))
        digits = block["digit"].to_numpy().astype(np.int16)
        order = np.argsort(digits, kind="stable")  # a counting sort for numbers this short
        within = np.empty(len(order), np.int64)
        within[order] = np.arange(len(order)) - np.searchsorted(digits[order], digits[order])
        at = begins.copy()
        at[start["digit"].to_numpy()] += start["earlier"].to_numpy()
        return block.drop_columns(["place", "digit", "block"]).append_column("place", pa.array(at[digits] + within))

    return rows.groupBy("block").cogroup(starts.groupBy("block")).applyInArrow(move, rows.drop("digit", "block").schema)


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7, id_column: str = "doc_id",
             text_column: str = "text") -> DataFrame:
    """Score all ``docs`` by their likeness to the texts of ``target``, and rank the ``percent`` of them that is drawn.

    Returns id, n_features, weight, score and rank (from 1; NULL if not
    drawn). Only documents with at least ``min_words`` words take part in the
    draw; equal scores go by the smaller id, and documents without an id
    come last. NULL texts are empty, very long ones count whole, and a repeated
    row is a document of its own. Without any target text, gains tell only how
    rare a bucket is. An empty table gives an empty result.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    gain = gains(bucket_counts(docs), bucket_counts(target))
    scored = cut_lineage(score(docs, gain, seed))
    able = F.col("n_words") >= min_words
    drawn = scored.where(able).count() * percent // 100
    ranked = radix_places(scored.where(able), [-F.col("score"), F.col("id")])
    rank = F.when(F.col("place") < drawn, F.col("place") + 1)
    out = ("id", "n_features", "weight", "score")
    return ranked.select(*out, rank.alias("rank")).unionByName(scored.where(~able).select(*out, F.lit(None).cast("long").alias("rank")))
