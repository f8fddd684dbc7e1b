"""Personal data: e-mail and IP addresses, payment cards and phone numbers.

Strict patterns find the plain forms; what they find always counts. Looser
patterns propose more: addresses written "name (at) host (dot) org", phone
numbers without a country code, cards in groups whose check digit is off. No
single sign settles those, so several labelers vote on every candidate, for,
against or not at all: the strict pattern, lists of known endings, prefixes
and ranges, the words before it, and its shape.

No labels are needed. Expectation-maximisation tells from how the labelers
agree over the whole corpus how reliable each is, and so how likely each
candidate is real. A logistic classifier fitted to those likelihoods, with the
candidate's surroundings as further features, makes the decision. All it needs
from the corpus is how often each pattern of votes occurs, a few hundred
numbers at most.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourglass.llm.common import cut_lineage, text_of, prepare_workers

KINDS = ("email", "ip", "card", "phone")

LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match never starts inside a run of digits, so none of these looks at a digit twice.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
ANY_SIGN = re.compile(r"[0-9@]|[\[(](?:at|AT)[\])]")

LOOSE_EMAIL = re.compile(r"[A-Za-z0-9._%+-]{1,64}\s?[\[(](?:at|AT)[\])]\s?[A-Za-z0-9-]{1,63}(?:(?:\.|\s?[\[(](?:dot|DOT)[\])]\s?)[A-Za-z0-9-]{1,63}){1,4}")
LOOSE_PHONE = re.compile(r"(?<![\w.+-])(?:\([0-9]{2,5}\)|0?[0-9]{2,4})[ .-][0-9]{3,4}[ .-][0-9]{3,4}(?![\w-]|\.[0-9])")

# Lists of the gazetteer labeler: endings of addresses, issuers' first digits, networks nobody's machine is in.
ENDINGS = frozenset("com org net edu gov info io de fr es it uk eu ch at nl be pl pt se no dk fi ie us ca mx br ar jp cn in au nz ru".split())
ISSUERS = ("34", "35", "36", "37", "4", "51", "52", "53", "54", "55", "60", "62", "65")
NO_HOST = ("0.", "127.", "255.")
# Words of the context labeler, in the text just before a candidate.
CONTEXT = 40
CUES = {
    "email": re.compile(r"\b(?:e-?mail|mail|contact|correo|courriel|write|kontakt)\b", re.I),
    "ip": re.compile(r"\b(?:ip|address|adresse|server|host|client|from)\b", re.I),
    "card": re.compile(r"\b(?:card|visa|master|credit|payment|karte|carte|tarjeta)", re.I),
    "phone": re.compile(r"\b(?:phone|tel|call|mobile|fax|cell|telefon|téléphone|teléfono)", re.I),
}
NOT_CUES = re.compile(r"(?:\b(?:version|ver|v|section|chapter|isbn|order|invoice|page|no)\.?|[=#$€£\"'])\s?$", re.I)


@dataclass(frozen=True)
class Candidate:
    kind: str
    start: int
    end: int
    strict: bool
    pattern: str  # kind, votes and surroundings


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(d * 2 - 9 * (d > 4) for d in map(int, digits[-2::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def strict_spans(text: str) -> list[tuple[str, int, int]]:
    """What the plain forms match, by start, then kind. A match that fails its check is dropped."""
    found = [("email", a, b) for a, b in _emails(text)]
    found += [("ip", m.start(), m.end()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m[0].split("."))]
    found += [("card", m.start(), m.end()) for m in CARD.finditer(text) if 12 <= m.end() - m.start() and 12 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    found += [("phone", m.start(), m.end()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _loose_spans(text: str, taken: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    found = [("email", m.start(), m.end()) for m in LOOSE_EMAIL.finditer(text)] if "(" in text or "[" in text else []
    found += [("phone", m.start(), m.end()) for m in LOOSE_PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 12]
    found += [("card", m.start(), m.end()) for m in CARD.finditer(text) if 15 <= m.end() - m.start() and 15 <= len(_digits(m[0])) <= 16]
    free, spans, i = [], sorted(taken, key=lambda s: s[1]), 0
    end = 0  # of the taken spans that start before a candidate ends
    for kind, a, b in sorted(found, key=lambda s: s[2]):
        while i < len(spans) and spans[i][1] < b:
            end = max(end, spans[i][2])
            i += 1
        if end <= a:
            free.append((kind, a, b))
            end = b
    return free


def _votes(text: str, kind: str, start: int, end: int, strict: bool) -> str:
    """A sign for each labeler: + for personal data, - against, 0 for no opinion; then whether a letter or digit touches it."""
    span, before = text[start:end], text[max(0, start - CONTEXT):start]
    digits = _digits(span)
    if kind == "email":
        listed, shape = re.split(r"[^A-Za-z]+", span)[-1].lower() in ENDINGS, ".." not in span
    elif kind == "ip":
        listed, shape = not span.startswith(NO_HOST), all(p == "0" or p[0] != "0" for p in span.split("."))
    elif kind == "card":
        listed, shape = digits.startswith(ISSUERS), luhn(digits)
    else:
        listed, shape = digits[0] != "0" or digits[:2] != "00", 10 <= len(digits) <= 13
    cue = "-" if NOT_CUES.search(before) else "+" if CUES[kind].search(before) else "0"
    touched = text[start - 1:start].isalnum() or text[end:end + 1].isalnum()
    return f"{'+' if strict else '0'}{'+' if listed else '-'}{cue}{'+' if shape else '-'}{'t' if touched else 'f'}"


def candidates(text: str | None) -> list[Candidate]:
    """All strict and loose matches in a text with their patterns."""
    if not text or not ANY_SIGN.search(text):
        return []
    strict = strict_spans(text)
    found = [(*s, True) for s in strict] + [(*s, False) for s in _loose_spans(text, strict)]
    found.sort(key=lambda s: (s[1], KINDS.index(s[0])))
    return [Candidate(kind, a, b, plain, f"{kind}:{_votes(text, kind, a, b, plain)}") for kind, a, b, plain in found]


def candidates_in(text: Column) -> Column:
    """The candidates of a text as an array of structs."""
    prepare_workers()

    @F.arrow_udf("array<struct<kind:string,start:int,end:int,strict:boolean,pattern:string>>")
    def of(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("strict", pa.bool_()), ("pattern", pa.string())]))
        return pa.array([[vars(c) for c in candidates(t)] for t in texts.to_pylist()], kind)

    return of(text)


def reliabilities(patterns: dict[str, int], rounds: int = 50) -> dict[str, float]:
    """How likely each pattern is personal data, by expectation-maximisation over how often each occurs.

    Two hidden classes, each labeler with its own chance of each vote in
    either. It starts from the balance of the votes, and every vote has been
    seen a little in both classes, so that few candidates can't settle it.
    """
    names = sorted(patterns)
    count = np.array([patterns[n] for n in names], float)
    votes = np.array([["-0+".index(v) for v in n.split(":")[1][:4]] for n in names]).reshape(len(names), 4)
    likely = 1 / (1 + np.exp(-1.5 * (votes - 1).sum(axis=1)))
    prior_votes = np.array([[0.15, 0.35, 0.5], [0.5, 0.35, 0.15]]) * 4  # real, not real
    for _ in range(rounds):
        log = np.zeros((2, len(names)))
        for c, share in enumerate((likely, 1 - likely)):
            weight = count * share
            log[c] = np.log((weight.sum() + 1) / (count.sum() + 2))
            for labeler in range(4):
                seen = np.bincount(votes[:, labeler], weights=weight, minlength=3) + prior_votes[c]
                log[c] += np.log(seen / seen.sum())[votes[:, labeler]]
        likely = 1 / (1 + np.exp(np.clip(log[1] - log[0], -50, 50)))
    return dict(zip(names, likely.tolist(), strict=True))


def classify(patterns: dict[str, int], penalty: float = 1.0, rounds: int = 30) -> dict[str, float]:
    """The final classifier's probability for every pattern: logistic regression on the likelihoods of the votes."""
    if not patterns:
        return {}
    likely = reliabilities(patterns)
    names = sorted(patterns)

    def features(name: str) -> list[float]:
        kind, signs = name.split(":")
        return [1.0, *(float(kind == k) for k in KINDS), *(float(s == "+") - float(s == "-") for s in signs[:4]), float(signs[4] == "t")]

    x, y = np.array([features(n) for n in names]), np.array([likely[n] for n in names])
    weight = np.sqrt([patterns[n] for n in names])  # so that common patterns don't drown the rest
    w = np.zeros(x.shape[1])
    for _ in range(rounds):  # Newton's method
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (weight * (p - y)) + penalty * w
        w -= np.linalg.solve((x.T * (weight * p * (1 - p))) @ x + penalty * np.eye(len(w)), gradient)
    return dict(zip(names, (1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))).tolist(), strict=True))


# Loose matches count from this probability on.
ACCEPTED = 0.8


def learn(found: DataFrame) -> list[str]:
    """The patterns whose loose matches count, from all candidates of a corpus in column ``found``."""
    rows = found.select(F.explode("found.pattern").alias("pattern")).groupBy("pattern").count().collect()  # patterns, not candidates
    return sorted(name for name, p in classify({r["pattern"]: r["count"] for r in rows}).items() if p >= ACCEPTED)


def find(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """A row for every row of ``docs``: id and its spans (kind, start, end, strict, pattern), by start.

    Places count code points, the end is the first after the span. A NULL text has none.
    """
    found = cut_lineage(docs.select(F.col(id_column).alias("id"), candidates_in(text_of(text_column)).alias("found")))
    counted = F.array(*[F.lit(p) for p in learn(found)]).cast("array<string>")
    return found.select("id", F.filter("found", lambda c: c["strict"] | F.array_contains(counted, c["pattern"])).alias("spans"))


def masked(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with every span replaced by its kind; spans that overlap are one, of the first one's kind."""
    out, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: s[1]):
        if start >= done:
            out += [text[done:start], f"<{kind.upper()}>"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def mask(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with the personal data in their texts replaced; NULL stays NULL.

    Learns from all texts first. The spans are then found again where the text
    is, so that no text has to move.
    """
    counted = frozenset(learn(cut_lineage(docs.select(candidates_in(text_of(text_column)).alias("found")))))

    @F.arrow_udf("string")
    def hide(texts: pa.Array) -> pa.Array:
        return pa.array([t and masked(t, [(c.kind, c.start, c.end) for c in candidates(t) if c.strict or c.pattern in counted]) for t in texts.to_pylist()], pa.string())

    return docs.withColumn(text_column, hide(F.col(text_column)))
