"""Mix sources to target weights by weighted fair queueing.

Each source is a queue of its documents in shuffled order. A document's
virtual finish time is the number of its source's words up to and including
it, divided by the source's target. Serving the documents of all sources by
finish time and stopping at the total budget takes from every source its
target, to within a document. A source can be served more than once, up to
``most`` times over.

No queue is ever in one task. The shuffled order is a hash that also names
equal blocks; running totals are kept for each block and only completed
within it, so a source with a third of all documents is as many blocks as it
needs. What is left to remember of the queues is one row for each source: how
far into the shuffled order each of its passes got.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hourglass.llm.common import cut_lineage, text_of, words_of
from hourglass.operators.lookup import small_side

ROWS_PER_BLOCK = 1 << 12
# Finish times are near 1 where the budget ends; what is far beyond shares a block.
LAST_TIME = 4.0


def word_count(text_column: str = "text") -> Column:
    return F.size(words_of(text_of(text_column))).cast("long")


def targets(sizes: DataFrame, weights: Sequence[float], share: float, most: int) -> DataFrame:
    """Each source's target, from (source, source_size).

    ``weights`` repeat over the sources by code point, NULL last. All targets
    add up to ``share`` of all sizes. None is above ``most`` times its source:
    what would be goes to the other sources by weight.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    weighed = cut_lineage(sizes.withColumn("weight", weight))
    cap = most * F.col("source_size")
    total = weighed.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, -1
    while True:
        is_full = cap <= level * F.col("weight")
        now = weighed.agg(F.sum(F.when(is_full, cap).otherwise(0)).alias("used"), F.sum(F.when(is_full, 0.0).otherwise(F.col("weight"))).alias("free"),
                          F.count_if(is_full).alias("full")).first()
        if now["full"] == full or not now["free"]:
            break
        level, full = (share * total - now["used"]) / now["free"], now["full"]
    return weighed.withColumn("target", F.least(cap.cast("double"), level * F.col("weight")))


def plan(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: int = 2) -> DataFrame:
    """Serve the queues of (source, size, draw) up to the budget.

    Returns a row for each source: source, source_size, target, and
    ``reached``, an array with the last ``draw`` served in each of its passes
    (NULL for a pass that served none). A source without words has target 0
    and serves nothing.
    """
    bits = max(0, math.ceil(math.log2(max(1, docs.count()) / ROWS_PER_BLOCK)))
    docs = docs.withColumn("block", F.shiftright("draw", 63 - bits))
    blocks = cut_lineage(docs.groupBy("source", "block").agg(F.sum("size").alias("block_size")))
    sources = cut_lineage(targets(blocks.groupBy("source").agg(F.sum("block_size").alias("source_size")), weights, share, most))
    before = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.withColumn("start", F.coalesce(F.sum("block_size").over(before), F.lit(0)))
    starts = starts.join(small_side(sources), starts["source"].eqNullSafe(sources["source"])).select(
        starts["source"].alias("of"), F.col("block").alias("at"), "start", "source_size", "target")
    within = Window.partitionBy("source", "block").orderBy("draw")
    queue = docs.withColumn("upto", F.sum("size").over(within)).join(
        small_side(starts), F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at")))
    times = [(F.lit(i) * F.col("source_size") + F.col("start") + F.col("upto")) / F.col("target") for i in range(most)]
    queue = cut_lineage(queue.where("target > 0").select("source", "size", "draw", F.array(*times).alias("finish")))

    end = _budget_end(queue, bits, sources.agg(F.sum("target")).first()[0] or 0.0)
    reached = [F.max(F.when(F.col("finish")[i] <= end, F.col("draw"))) for i in range(most)]
    served = queue.groupBy("source").agg(F.array(*reached).alias("reached")).withColumnRenamed("source", "of")
    return cut_lineage(sources.join(served, F.col("source").eqNullSafe(F.col("of")), "left").select(
        "source", "source_size", "target", "reached"))


def _budget_end(queue: DataFrame, bits: int, budget: float) -> float:
    """The finish time of the last document within the budget, over all sources and passes."""
    budget *= 1 + 1e-12  # sums of doubles
    blocks = 1 << (bits + 4)
    served = queue.select("size", F.explode("finish").alias("finish")).withColumn(
        "span", F.floor(F.least(F.col("finish"), F.lit(LAST_TIME)) * blocks))
    spans = cut_lineage(served.groupBy("span").agg(F.sum("size").alias("size")))
    # First which stretch of spans holds the end, then which span of it: no task sees more than about the root of all spans.
    stretch = F.shiftright("span", (bits + 6) // 2)
    last, already = _overrun(spans.groupBy(stretch.alias("at")).agg(F.sum("size").alias("size")), 0, budget)
    if last is None:
        return math.inf
    last, already = _overrun(spans.where(stretch == last).select(F.col("span").alias("at"), "size"), already, budget)
    running = F.sum("size").over(Window.partitionBy("span").orderBy("finish"))
    end = served.where(F.col("span") == last).withColumn("running", running).where(
        F.col("running") + already <= budget).agg(F.max("finish")).first()[0]
    return math.nextafter(last / blocks, 0) if end is None else end


def _overrun(sizes: DataFrame, already: int, budget: float) -> tuple[int | None, int]:
    """The first ``at`` with which the sizes add up to more than the budget, and the total before it."""
    total = F.lit(already) + F.sum("size").over(Window.orderBy("at").rowsBetween(Window.unboundedPreceding, 0))
    first = sizes.withColumn("total", total).where(F.col("total") > budget).orderBy("at").first()
    return (first["at"], first["total"] - first["size"]) if first else (None, already)


def draw(id_column: str, size: Column, seed: int = 0) -> Column:
    """A document's place in the shuffled order, the same in every run; not negative."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_column), size), 1)


def copies(docs: DataFrame, size: Column | None = None, id_column: str = "doc_id", source_column: str = "source",
           weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: int = 2, seed: int = 0) -> DataFrame:
    """Every row of ``docs`` with how often the mix takes it; ``size`` defaults to the words in its text.

    Returns columns doc (the whole row as a struct, so no name can clash),
    size, source_size, target and copies (0 to ``most``). Rows equal in id
    and size are taken together. A NULL source is a source of its own; a NULL
    text has size 0, and very long ones count whole. Sources without a word
    are taken 0 times. An empty table gives an empty result.
    """
    size = word_count() if size is None else size
    measured = cut_lineage(docs.select(F.col(source_column).alias("source"), size.alias("size"), F.col(id_column).alias("id"))
                           .select("source", "size", draw("id", F.col("size"), seed).alias("draw")))
    mix = plan(measured, weights, share, most).select(F.col("source").alias("of"), "source_size", "target", "reached")
    rows = docs.select(F.struct("*").alias("doc"), size.alias("size"))
    place = draw(f"doc.{id_column}", F.col("size"), seed)
    joined = rows.withColumn("draw", place).join(small_side(mix), F.col(f"doc.{source_column}").eqNullSafe(F.col("of")), "left")
    taken = sum((F.coalesce((F.col("draw") <= F.col("reached")[i]).cast("int"), F.lit(0)) for i in range(most)), F.lit(0))
    return joined.select("doc", "size", "source_size", "target", taken.alias("copies"))


def mix(docs: DataFrame, **settings) -> DataFrame:
    """The documents of the mix with the columns of ``docs``; one taken twice is there twice."""
    taken = copies(docs, **settings)
    return taken.select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("doc.*")
