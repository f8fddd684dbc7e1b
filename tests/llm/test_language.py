"""Held-out accuracy on made-up languages, each with syllables of its own."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from hourglass.llm import language

SYLLABLES = {"aa": ["ka", "lo", "mi", "ta", "ren", "so"], "bb": ["schu", "ber", "ein", "ta", "gen", "lo"], "cc": ["éa", "oux", "lle", "mi", "ren", "que"]}


def _texts(draw, n):
    rows = []
    for i in range(n):
        lang = draw.choice("aaaabc") * 2
        words = ["".join(draw.choices(SYLLABLES[lang], k=draw.randrange(1, 4))) for _ in range(draw.choice([6, 40, 900]))]
        rows.append((i, " ".join(words).title(), lang))
    return rows


def test_held_out_texts(spark):
    docs = spark.createDataFrame(_texts(random.Random(2), 900), "id long, text string, lang string")
    model = language.learn(docs.where("id % 3 > 0"), max_learned=150)
    assert model.languages == ("aa", "bb", "cc")
    found = docs.where("id % 3 = 0").select("lang", language.predict(F.col("text"), model).alias("found"))
    assert found.agg(F.avg((F.col("found.language") == F.col("lang")).cast("int"))).first()[0] > 0.97
    assert found.where("found.score BETWEEN 0 AND 1").count() == 300


def test_texts_without_letters_and_nothing_learned(spark, odd_docs, no_docs):
    model = language.learn(odd_docs)
    found = odd_docs.select("text", language.predict(F.col("text"), model).alias("found")).collect()
    assert {(r["text"] or "").strip() != "" for r in found if r["found"]["language"] == "en"} == {True}
    assert {r["found"] for r in found if not (r["text"] or "").strip()} == {("und", 0.0)}
    digits = spark.createDataFrame([("12 34!",), ("ß",)], "text string").select(language.predict(F.col("text"), model).alias("found"))
    assert [r["found"]["language"] for r in digits.collect()] == ["und", "en"]
    nothing = language.learn(no_docs)
    assert odd_docs.where(language.predict(F.col("text"), nothing)["language"] != "und").count() == 0
