"""Turn raw documents into token ids for training, stage by stage.

Toxic documents go, one document of each group of near copies stays, personal
data is masked, sources are mixed to their target weights, and the texts are
encoded. Every stage is written to the cluster's shared folder before the next
one reads it, so a lost executor costs no more than the stage at hand.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.llm import bpe, mixing, pii, simhash, toxicity
from hourglass.llm.common import read
from hourglass.llm.queries import TOXIC_SCORE, tokenizer_file, toxicity_model
from hourglass.plans.workspace import shared_root


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model fitted to the labelled ones doesn't call toxic; one without text stays."""
    return docs.where(toxicity.score(F.col("text"), toxicity_model(spark, sf_dir)) < TOXIC_SCORE)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: that with the smallest id."""
    return simhash.drop_near_copies(docs, shingle=3, radius=3)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and ``n_chars`` counted anew."""
    return pii.mask(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents from each source up to its target; one that the mix takes twice is there twice."""
    return mixing.mix(docs, weights=(5, 2, 1), share=1.5, most=2)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Id, source, token count and packed token ids of every document."""
    to_ids, _ = bpe.codec(spark, tokenizer_file())
    encoded = docs.select("doc_id", "source", to_ids("text").alias("ids"))
    return encoded.select("doc_id", "source", bpe.token_count(F.col("ids")).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("personal_data", mask_personal_data),
    ("mix", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; returns the encoded ones."""
    folder = f"{shared_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
