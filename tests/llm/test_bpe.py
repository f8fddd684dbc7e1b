"""Token ids and decoded text equal the tokenizer library's."""

from __future__ import annotations

import os
import random
from array import array

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hourglass.llm import bpe

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def same_as_library(texts):
    library = Tokenizer.from_file(FILE)
    library.no_padding()
    library.no_truncation()
    with open(FILE, encoding="utf-8") as file:
        encoder = bpe.Encoder(file.read())
    for text, packed in zip(texts, encoder.encode([(t or "").encode() for t in texts]), strict=True):
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert list(array("I", packed)) == expected, text
        assert encoder.decode(packed) == library.decode(expected, skip_special_tokens=False), text


def test_odd_texts():
    same_as_library([
        None, "", " ", "\n\t", "Hello, WORLD!!  it's 2024", "don't we'LL they've", "<|endoftext|>", "a<|startoftext|>b <|endoftext|>", "<|endoftext", "É e\u0301 ﬁ ǅ İstanbul",
        "x\u00a0y\u2003z\u3000q", "\x1c\x1d a\x85b", "日本語のテキスト 한국어 العربية", "\U0001f600\U0001f468\u200d\U0001f469\u200d\U0001f467", "a" * 3000, "ab" * 2000 + "\n" + "1" * 50, "\x00 \ufffd \ufeff"])


def test_random_texts():
    draw = random.Random(3)
    letters = "aabcdeeeinorstth'.,!-0159 ÉéßñçöẞΣςσ中文あ\u0301\u00a0\u2028\t\n<|>$€\U0001f600"
    same_as_library(["".join(draw.choices(letters, k=draw.randrange(1, 60))) for _ in range(3000)])


def test_every_row_is_encoded(spark, odd_docs, no_docs):
    encode, decode = bpe.codec(spark, FILE)
    done = odd_docs.select("doc_id", encode("text").alias("ids")).withColumn("decoded", decode("ids"))
    counts = [r[0] for r in done.where("doc_id IN (1, 2, 3, 5)").orderBy("doc_id").select(bpe.token_count(F.col("ids"))).collect()]
    assert counts[:4] == [4, 4, 0, 0] and counts[4] >= 60_000
    assert done.count() == odd_docs.count()
    assert no_docs.select(encode("text")).count() == 0
