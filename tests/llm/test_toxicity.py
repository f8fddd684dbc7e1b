"""Held-out accuracy on made-up texts where only a pair of words is toxic."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from hourglass.llm import toxicity


def test_learns_pairs(spark, odd_docs):
    draw = random.Random(6)
    rows = []
    for i in range(3000):
        insult, group = draw.random() < 0.4, draw.random() < 0.4
        words = [f"w{chr(97 + draw.randrange(26))}{chr(97 + draw.randrange(26))}" for _ in range(20)] + ["gronk"] * insult + ["zelphs"] * group
        draw.shuffle(words)
        rows.append((i, " ".join(words), int(insult and group)))
    docs = spark.createDataFrame(rows, "id long, text string, label int")
    model = toxicity.learn(docs.select("id", "text"), docs.where("id % 3 <> 1").select("id", "label"))
    scored = docs.where("id % 3 = 1").select("label", toxicity.score(F.col("text"), model).alias("score"))
    assert scored.agg(F.avg(((F.col("score") >= 0.5) == (F.col("label") == 1)).cast("int"))).first()[0] > 0.97
    odd = odd_docs.select(toxicity.score(F.col("text"), model).alias("score"))
    assert odd.where("score BETWEEN 0 AND 1").count() == odd_docs.count()


def test_labels_of_one_kind_or_none(spark, odd_docs):
    docs = odd_docs.select(F.col("doc_id").alias("id"), "text")
    for labels in ([], [(1, 0), (None, 1), (5, None), (99, 1)]):
        model = toxicity.learn(docs, spark.createDataFrame(labels, "id long, label int"))
        assert docs.where(toxicity.score(F.col("text"), model) < 0.5).count() == docs.count()


def test_learns_pairs_with_a_word_that_is_neutral_alone(spark):
    """The group's name is in as many toxic texts as any word; only beside the ambiguous insult it tells something."""
    draw = random.Random(3)
    rows = []
    for i in range(9000):
        group, insult = draw.random() < 0.25, draw.random() < 0.11
        open_insult = not group and draw.random() < 0.11
        words = [f"w{chr(97 + draw.randrange(26))}{chr(97 + draw.randrange(26))}" for _ in range(20)]
        words += ["zelphs"] * group + ["gronk"] * insult + ["vilest"] * open_insult
        draw.shuffle(words)
        rows.append((i, " ".join(words), int(open_insult or (insult and group)), (group, insult, open_insult)))
    docs = spark.createDataFrame(rows, "id long, text string, label int, has struct<a boolean, b boolean, c boolean>")
    model = toxicity.learn(docs.select("id", "text"), docs.where("id % 3 <> 1").select("id", "label"))
    called = docs.where("id % 3 = 1").withColumn("toxic", (toxicity.score(F.col("text"), model) >= 0.7).cast("int")).groupBy("has").agg(F.avg("toxic").alias("share"))
    share = {tuple(r["has"]): r["share"] for r in called.collect()}
    assert share[True, True, False] > 0.9 and share[False, False, True] > 0.9
    assert max(share[False, False, False], share[True, False, False], share[False, True, False]) < 0.02
