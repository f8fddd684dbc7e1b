"""Near copies by SimHash fingerprints, found by hashing the balls around them.

A text's fingerprint has 64 bits; each is the majority of that bit over the
hashes of the text's word shingles, so texts that share most shingles differ in
few bits. To find fingerprints at most ``radius`` bits apart without comparing
pairs, every one emits all its variants within half the radius, and
fingerprints that emit the same variant meet there. For an odd radius, half is
not whole: two fingerprints exactly ``radius`` apart have an odd and an even
number of set bits, so those with an even number also emit the next larger
sphere. Of that sphere, variants with all changes in one half of the bits do:
of any 2h + 1 differing bits, h + 1 lie in one half.

The meeting point bounds both the number of fingerprints that can meet (no
more than a ball holds) and how far apart they are, so each is linked to one
hub at the point instead of to every other. Copies share a fingerprint and
enter the search once, however many there are.

Most variants of a fingerprint share their low bits. A fingerprint is therefore
shuffled once for each value that the low bits of its variants take, and makes
the variants with that value where it arrives.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from itertools import combinations
from operator import or_

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hourglass.llm.common import cut_lineage, prepare_workers
from hourglass.llm.components import components

BITS = 64
# Variants are dealt out by so many low bits.
LOW_BITS = 16
# Variants that one task makes and compares, about.
VARIANTS_PER_TASK = 1_000_000
SEED = 42
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def simhash(text: bytes, shingle: int) -> int:
    """The fingerprint of one text, as a signed number; 0 for a text without words."""
    words = text.translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        hashes = [xxhash.xxh64_intdigest(joined, SEED)]
    else:
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        ends = np.cumsum(lengths) - 1
        starts = (ends - lengths + 1).tolist()
        digest = xxhash.xxh64_intdigest
        hashes = [digest(joined[a:b], SEED) for a, b in zip(starts, ends[shingle - 1:].tolist())]
    bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """The SimHash of a text's word shingles; NULL counts as an empty text."""

    prepare_workers()

    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([simhash((t or "").encode(), shingle) for t in texts.to_pylist()], pa.int64())

    return of(text)


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _masks(flips: int, within: range) -> list[int]:
    return [_signed(reduce(or_, (1 << b for b in bits), 0)) for bits in combinations(within, flips)]


def _by_low_bits(masks: list[int]) -> dict[int, list[int]]:
    """Masks by what they flip in the low bits."""
    out: dict[int, list[int]] = {}
    for mask in masks:
        out.setdefault(mask & ((1 << LOW_BITS) - 1), []).append(mask)
    return out


def _longs(values: Iterable[int]) -> Column:
    return F.expr(f"array({','.join(f'{v}L' for v in values)})")


def _masks_of(by_low: dict[int, list[int]]) -> Column:
    """The masks with the low bits ``flipped``. Only those without any or with one flip leave others to choose."""
    several = {low: masks for low, masks in by_low.items() if len(masks) > 1}
    out = F.array("flipped")
    for low, masks in several.items():
        out = F.when(F.col("flipped") == low, _longs(masks)).otherwise(out)
    return out


def close_links(fingerprints: DataFrame, radius: int = 3) -> DataFrame:
    """Links (a, b) between fingerprints at most ``radius`` bits apart.

    ``fingerprints`` has each one once, in column ``fingerprint``. Not every
    close pair is a link, but every close pair is connected by links.
    """
    half = radius // 2
    ball = [m for flips in range(half + 1) for m in _masks(flips, range(BITS))]
    sphere = [m for low in (0, BITS // 2) for m in _masks(half + 1, range(low, low + BITS // 2))] if radius % 2 else []
    inner, outer = _by_low_bits(ball), _by_low_bits(ball + sphere)
    even = F.bit_count("fingerprint") % 2 == 0
    low = F.explode(F.when(even, _longs(outer)).otherwise(_longs(inner)))
    tasks = min(fingerprints.count() * len(ball + sphere) // VARIANTS_PER_TASK + 1, 1 << LOW_BITS)
    dealt = fingerprints.select("fingerprint", low.alias("flipped")).withColumn(
        "low", F.col("fingerprint").bitwiseXOR(F.col("flipped")).bitwiseAND((1 << LOW_BITS) - 1).cast("int")).repartition(tasks, "low")
    masks = F.when(even, _masks_of(outer)).otherwise(_masks_of(inner))
    variants = dealt.select("low", "fingerprint", F.explode(masks).alias("mask")).select(
        "low", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant"), "fingerprint")
    # At a meeting point, everyone links to the smallest of those within half the radius: the two are close for certain.
    near = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("variant"))) <= half
    hub = F.min(F.when(near, F.col("fingerprint"))).over(Window.partitionBy("low", "variant"))
    met = variants.withColumn("hub", hub).where(F.col("hub") != F.col("fingerprint"))
    links = met.select(F.col("fingerprint").alias("a"), F.col("hub").alias("b")).distinct()
    return links.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius)


def near_copies(docs: DataFrame, shingle: int = 3, radius: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """A row for every row of ``docs``: id, fingerprint and component, the smallest id of its near copies.

    Near copies are the texts that can be reached over fingerprints at most
    ``radius`` bits apart. Texts without words are copies of each other. A
    component whose ids are all NULL is NULL.
    """
    marked = cut_lineage(docs.select(F.col(id_column).alias("id"), fingerprint(F.col(text_column), shingle).alias("fingerprint")))
    groups = cut_lineage(marked.groupBy("fingerprint").agg(F.min("id").alias("least")))
    roots = components(close_links(groups.select("fingerprint"), radius))
    rooted = groups.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("least").alias("component"))
    named = rooted.join(smallest, "root").select(F.col("fingerprint").alias("of"), "component")
    return marked.join(named, F.col("fingerprint") == F.col("of")).select("id", "fingerprint", "component")


def drop_near_copies(docs: DataFrame, shingle: int = 3, radius: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near copies, the one with the smallest id.

    A document is known by its id and text together, so rows without an id
    are told apart, and rows that repeat both are one document.
    """
    key = F.xxhash64(F.col(id_column), F.col(text_column))
    named = docs.select(F.struct(F.col(id_column).isNull(), F.col(id_column), key.alias("key")).alias("id"), F.col(text_column).alias("text"))
    first = near_copies(named, shingle, radius, "id", "text").select("component.key").distinct()
    rows = docs.select(F.struct("*").alias("doc"), key.alias("key"))
    return rows.join(first, "key", "left_semi").dropDuplicates(["key"]).select("doc.*")
