"""Plain forms against their patterns, and what the labelers add. All personal data here is made up for the tests."""

from __future__ import annotations

import random
import re

from hourglass.llm import pii
from tests.llm.conftest import documents

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def holds(kind, match):
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(p) <= 255 for p in match.split("."))
    if kind == "card":
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(d // 10 + d % 10 for d in doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain_spans(text):
    found = [(k, m.start(), m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if holds(k, m[0])]
    return sorted(found, key=lambda s: (s[1], pii.KINDS.index(s[0])))


def test_plain_forms():
    draw = random.Random(4)
    texts = ["".join(draw.choices("0123456789012345 --..+()@ab%É", k=draw.randrange(60))) for _ in range(20_000)]
    texts += ["".join(draw.choices("aaab..@@- ", k=draw.randrange(30))) for _ in range(20_000)]
    texts += ["1.2.3.4.5.6.7.8", "000001.2.3.4", "4111 1111 1111 1111", "a@b@c.de", "x@y.z@w.com", "+1 (234) 567-8901", "1.2.3.4444 1.2.3.4", "1" * 5000, "٣.٣.٣.٣ ١@b.c"]
    for text in texts:
        assert pii.strict_spans(text) == plain_spans(text), text


def test_long_texts_take_linear_time():
    for piece in ("a.", "1.", "1 ", "+1 ", "@", "a@", "(at) ", "12-"):
        pii.candidates(piece * 200_000)


def test_learned_spans_and_mask(spark, odd_docs, no_docs):
    rows = [(i, f"Call the phone 0{20 + i} 555 {1000 + i} or write to ann{i}@example.com today", "s") for i in range(60)]
    rows += [(100 + i, f"mail: bob{i} (at) example (dot) org please", "s") for i in range(30)] + [(200, None, "s"), (201, "", "s")]
    docs = documents(spark, rows)
    found = {r["id"]: [(s["kind"], s["strict"]) for s in r["spans"]] for r in pii.find(docs).collect()}
    assert all(("email", True) in found[i] for i in range(60))
    assert all(found[100 + i] == [("email", False)] for i in range(30))
    assert found[200] == found[201] == []
    masked = pii.mask(docs)
    assert masked.columns == docs.columns
    texts = {r["doc_id"]: r["text"] for r in masked.collect()}
    assert texts[100] == "mail: <EMAIL> please" and "ann" not in texts[0] and texts[200] is None and texts[201] == ""
    assert pii.mask(odd_docs).count() == odd_docs.count() and pii.mask(no_docs).count() == 0 == pii.find(no_docs).count()
