"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.llm.common import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); root is the smallest node that can be reached.

    In every round a node takes the smallest root among its neighbours', then
    the root of that root, so the distance covered grows by more than one step
    a round. Rounds end when nothing changes. Each is stored before the next.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = cut_lineage(both.where("a <> b").distinct())
    roots = cut_lineage(both.groupBy("a").agg(F.min("b").alias("least")).select(
        F.col("a").alias("node"), F.least("a", "least").alias("root")))
    while True:
        seen = both.join(roots, F.col("b") == F.col("node")).groupBy("a").agg(F.min("root").alias("near"))
        near = roots.join(seen, F.col("node") == F.col("a")).select("node", F.least("root", "near").alias("near"), F.col("root").alias("was"))
        above = roots.select(F.col("node").alias("via"), F.col("root").alias("above"))
        now = cut_lineage(near.join(above, F.col("near") == F.col("via"), "left").select(
            "node", F.least("near", "above").alias("root"), "was"))
        changed = now.where("root <> was").limit(1).count()
        roots = now.select("node", "root")
        if not changed:
            return roots
