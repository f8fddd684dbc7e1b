"""Counts against plain Python, and the verdict on whole sites."""

from __future__ import annotations

import random
import re

from hourglass.llm import quality
from tests.llm.conftest import documents


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_counts(spark, no_docs):
    draw = random.Random(2)
    texts = ["".join(draw.choice(["a", "b", "É", "\U0001f600", "#"]) + draw.choice([" ", " ", "\n", "\t", " "]) for _ in range(draw.randrange(70))) for _ in range(150)]
    texts += [None, "", "\n\n \n", "a b c d e", "a a a a a a", "x\n x\nx\nx ", "a b c d e a b c d e"]
    found = quality.counts(documents(spark, [(i, t, "s") for i, t in enumerate(texts)])).orderBy("id").collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert [tuple(r[n] for n in names) for r in found] == [plain_counts(t) for t in texts]
    assert quality.judge(no_docs).count() == 0


def test_a_failing_site_takes_its_documents_along(spark):
    good, bad = " ".join(f"w{i}" for i in range(30)), "too short"
    rows = [(i, good if i % 10 else bad, f"site{i % 7}") for i in range(700)]
    rows += [(1000 + i, bad if i % 10 else good, "spam") for i in range(200)] + [(2000, bad, "tiny"), (2001, good, "tiny"), (2002, good, None)]
    judged = {r["id"]: r for r in quality.judge(documents(spark, rows)).collect()}
    assert len(judged) == len(rows)
    assert not any(judged[i]["kept"] for i in range(1000, 1200))
    assert all(judged[i]["kept"] == bool(i % 10) for i in range(700))
    assert judged[2001]["kept"] and judged[2002]["kept"]  # one failure in two documents is no verdict on a site
