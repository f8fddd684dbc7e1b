"""Ranked search against a plain scoring of every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from hourglass.llm import search
from tests.llm.conftest import documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs, items, k):
    counts = [(i, Counter(terms(t))) for i, t, _ in docs if terms(t)]
    n_docs, n_terms = len(counts), sum(c.total() for _, c in counts)
    has = Counter(t for _, c in counts for t in c)
    found = []
    for item, own in items.items():
        scores = []
        for i, c in counts:
            length = 10 + 90 * c.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * has[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * length)) for t in own if t in c)
            if score > 0 and i is not None:
                scores.append((-score, i))
        found += [(item, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k])]
    return sorted(found)


def found(docs, items, **kwargs):
    return sorted(map(tuple, search.search(docs, items, **kwargs).collect()))


def test_matches_plain_scores_in_any_number_of_passes(spark):
    draw = random.Random(1)
    words = ["a", "an", "ant", "art", "the", "there", "Zoë", "x9", "9", "été", "naïve word"] + [f"w{i}" for i in range(40)]
    rows = [(i, draw.choice(["", " "]).join(draw.choice(words) + draw.choice([" ", ", ", "_", "\n", "-"]) for _ in range(draw.randrange(60))), "s") for i in range(200)]
    rows += [(200 + i, rows[3][1], "s") for i in range(30)]  # equal scores
    items = {i: " ".join(draw.choices(words, k=draw.randrange(1, 9))) for i in range(25)}
    table = spark.createDataFrame(list(items.items()), "item_id long, text string")
    want = plain_search(rows, {i: set(terms(t)) for i, t in items.items()}, 5)
    assert found(documents(spark, rows), table, k=5) == want
    assert found(documents(spark, rows), table, k=5, items_per_pass=7) == want


def test_odd_rows(spark, odd_docs, no_docs):
    items = [(1, "ONE two"), (1, "solo"), (2, None), (3, "..."), (None, "one"), (4, "word8999"), (4, "word8999"), (5, "here")]
    table = spark.createDataFrame(items, "item_id long, text string")
    rows = [(r["doc_id"], r["text"], "") for r in odd_docs.collect()]
    want = plain_search(rows, {1: {"one", "two", "solo"}, 4: {"word8999"}, 5: {"here"}}, 10)
    assert found(odd_docs, table) == want and [w[:3] for w in want if w[0] in (4, 5)] == [(4, 1, 5)]
    assert found(no_docs, table) == [] == found(odd_docs, table.limit(0))
