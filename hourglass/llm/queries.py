"""Each operator over the tables of a folder, with the settings used in production."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.llm import (
    bpe,
    language,
    licenses,
    mixing,
    neighbours,
    pii,
    quality,
    resampling,
    search,
    sharding,
    simhash,
    toxicity,
    urls,
)
from hourglass.llm.common import cut_lineage, read
from hourglass.plans.workspace import shared_root

TOKENIZER_FILE = "word_bpe_49k.json"
SHARDS = tuple(f"shard-{i:03d}" for i in range(256))
SITE_RULES = [
    urls.site_rule("com/", urls.ALLOW), urls.site_rule("example.com/en/", urls.BLOCK), urls.site_rule("www.example.com/en/", urls.ALLOW),
    urls.site_rule("net/es/", urls.BLOCK), urls.site_rule("net/fr/", urls.BLOCK),
]


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its packed token ids and of the text decoded from them."""
    encode, decode = bpe.codec(spark, tokenizer_file())
    encoded = read(spark, folder, "documents").select("doc_id", encode("text").alias("ids"))
    decoded = encoded.select("doc_id", "ids", decode("ids").alias("decoded"))
    return decoded.select("doc_id", bpe.token_count(F.col("ids")).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, and the smallest id among its near copies."""
    found = simhash.near_copies(read(spark, folder, "documents"), shingle=3, radius=3)
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path and verdict of every page's address."""
    return urls.judge(read(spark, folder, "pages"), SITE_RULES + urls.UNWANTED).withColumnRenamed("id", "page_id")


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    judged = quality.judge(read(spark, folder, "documents"))
    return judged.select(F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         F.col("failed").alias("base_failed"), "kept", "site_rate")


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licence that every document is or names."""
    return licenses.scan(read(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    sized = cut_lineage(read(spark, folder, "documents").select("doc_id", "source", mixing.word_count().alias("size")))
    taken = mixing.copies(sized, F.col("size"), weights=(5, 2, 1), share=1.5, most=2)
    return taken.select("doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def place_on_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document to its shard; returns where each one is, from the files written."""
    path = f"{shared_root(spark)}/shards-{uuid.uuid4().hex}"
    sharding.write_shards(read(spark, folder, "documents"), ["doc_id"], SHARDS, path)
    return spark.read.parquet(path).select("row.doc_id", sharding.slot_of(F.col("row.doc_id")).alias("slot"), "shard")


TOXIC_SCORE = 0.7


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.Model:
    """Learned from the labelled documents, but for a third that is held out by a checksum of the id."""
    labels = read(spark, folder, "labels").where(~held_out("doc_id")).select(F.col("doc_id").alias("id"), F.col("toxic").alias("label"))
    return toxicity.learn(read(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text"), labels)


def held_out(id_column: str):
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 3 == 1


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that has seen no held-out label."""
    model = toxicity_model(spark, folder)
    scored = read(spark, folder, "documents").select("doc_id", held_out("doc_id").alias("held_out"), toxicity.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = read(spark, folder, "embeddings")
    found = neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: how much of each kind in plain form, and where all of it is."""

    def places(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found = pii.find(read(spark, folder, "documents")).withColumn("plain", F.filter("spans", lambda s: s["strict"]))
    kinds = F.transform("plain", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in pii.KINDS]
    return found.select(F.col("id").alias("doc_id"), *counts, F.sha2(places("plain"), 256).alias("base_sha256"), places("spans").alias("spans"))


def predict_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones; a checksum of the id holds the others out."""
    docs = read(spark, folder, "documents")
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    found = language.predict(F.col("text"), language.learn(docs.where(~held).select("text", "lang")))
    return docs.select("doc_id", held.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")


def search_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    found = search.search(read(spark, folder, "documents"), read(spark, folder, "benchmark"), k=10)
    return found.select(F.col("item").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")


def draw_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Weight and score of every document by its likeness to the benchmark, and the quarter that is drawn."""
    found = resampling.resample(read(spark, folder, "documents"), read(spark, folder, "benchmark"), percent=25, min_words=20, seed=7)
    return found.withColumnRenamed("id", "doc_id")
