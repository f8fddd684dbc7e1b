"""Toxicity scores by a factorization machine over hashed terms.

A text's terms are its words and the beginnings of longer words, so that a
stem counts with any ending. Additive weights cannot tell that a word which is
harmless alone is an insult next to the mention of a group; the factorization
machine also learns a short vector for each term, and the product of two
terms' vectors is what the pair adds to the score.

Terms are hashed to 64 bits, which keeps them apart without a vocabulary. Only
terms whose texts are more or less often toxic than expected, by more than
chance, get a weight: the rest, nearly all, would only add noise to long texts.
At first the usual share of toxic texts is what is expected. Then it is what the
machine says that knows the first terms: a group's name that is harmless in
most texts stands out now, because texts with an insult beside it are toxic
more often than the insult alone explains.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.ml.classification import FMClassifier
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourglass.llm.common import cut_lineage, held, prepare_workers

# Letters only: digits, punctuation and symbols end a word.
WORD = re.compile(r"[^\W\d_]+")
STEMS = (4, 5, 6)

# Labelled texts to learn from; more are sampled down to about this many, by a hash of their id.
MAX_LEARNED = 40_000
# Terms that each round may add, those that depart most from chance.
MAX_TERMS = 4_096
ROUNDS = 2
# Texts whose terms a task counts at once.
TEXTS_AT_ONCE = 500
# Words whose terms a task remembers.
MAX_KNOWN = 200_000
# How far, as the square of a standard score, a term has to depart; and in how many texts it has to be.
MIN_DEPARTURE = 12.0
MIN_TEXTS = 3


def terms_of(word: str) -> list[int]:
    """Hashes of a lower-case word and its stems."""
    return [xxhash.xxh64_intdigest(word) - (1 << 63)] + [xxhash.xxh64_intdigest(f"{word[:n]}*") - (1 << 63) for n in STEMS if len(word) > n]


def words(text: str | None) -> set[str]:
    return set(WORD.findall((text or "").lower()))


@dataclass(frozen=True)
class Model:
    """Weights and vectors of the terms that have any, and the score of a text without them."""

    terms: tuple[int, ...]
    weights: np.ndarray
    vectors: np.ndarray
    base: float

    def __hash__(self) -> int:
        return hash((self.terms, self.base))

    def __eq__(self, other: object) -> bool:
        return isinstance(other, Model) and self.terms == other.terms and self.base == other.base and np.array_equal(self.weights, other.weights)


def _departures(labelled: DataFrame, model: Model) -> DataFrame:
    """(term, n, departure): in how many texts a term is, and how far their labels are from what ``model`` expects of them.

    Scores and counts in one step, so that a task needs a single Python worker.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _scorer(model)
        without_terms = scorer.score(None)
        # A few texts at a time, as there are many more terms than texts.
        for some in (batch.slice(low, TEXTS_AT_ONCE) for batch in batches for low in range(0, len(batch), TEXTS_AT_ONCE)):
            terms, labels, scores = [], [], []
            for text, label in zip(some["text"].to_pylist(), some["label"].to_pylist(), strict=True):
                likely = scorer.score(text)
                # A term can only make a pair in texts that have one with a weight already.
                if not model.terms or likely != without_terms:
                    own = {t for word in words(text) for t in terms_of(word)}
                    terms.append(np.fromiter(own, np.int64, len(own)))
                    labels.append(label)
                    scores.append(likely)
            if terms:
                found, at = np.unique(np.concatenate(terms), return_inverse=True)
                label, expected = (np.repeat(np.array(of), [len(t) for t in terms]) for of in (labels, scores))
                sums = [np.bincount(at, weights=w, minlength=len(found)) for w in (np.ones(len(at)), label - expected, expected * (1 - expected))]
                yield pa.RecordBatch.from_arrays([pa.array(found), *map(pa.array, sums)], ["term", "n", "excess", "variance"])

    sums = labelled.mapInArrow(count, "term long, n double, excess double, variance double").groupBy("term").agg(*[F.sum(c).alias(c) for c in ("n", "excess", "variance")])
    # A text that was sure to be harmless and isn't says little alone, so the variance is that of one text more.
    return sums.select("term", "n", (F.col("excess") ** 2 / (F.col("variance") + 0.25)).alias("departure"))


def _choose_terms(labelled: DataFrame, model: Model, max_terms: int) -> set[int]:
    chosen = _departures(labelled, model).where((F.col("n") >= MIN_TEXTS) & (F.col("departure") >= MIN_DEPARTURE))
    return {r["term"] for r in chosen.orderBy(F.desc("departure"), "term").limit(max_terms).select("term").collect()}


def _fit(sample: DataFrame, terms: tuple[int, ...], factors: int) -> Model:
    place = {term: i for i, term in enumerate(terms)}

    @F.udf(VectorUDT())
    def features(text):
        own = {place[t] for word in words(text) for t in terms_of(word) if t in place}
        return Vectors.sparse(len(place), sorted(own), [1.0] * len(own))

    machine = FMClassifier(featuresCol="features", labelCol="label", factorSize=factors, regParam=1e-3, stepSize=0.1, maxIter=150, initStd=0.05, seed=1)
    fitted = machine.fit(cut_lineage(sample.select("label", features("text").alias("features"))))
    return Model(terms, fitted.linear.toArray(), fitted.factors.toArray(), float(fitted.intercept))


def learn(docs: DataFrame, labels: DataFrame, max_learned: int = MAX_LEARNED, max_terms: int = MAX_TERMS, factors: int = 4) -> Model:
    """Fit a model to the texts of ``docs`` (id, text) by ``labels`` (id, label: 1 for toxic, 0 for not).

    Labels that are NULL or have no text are left out. With labels of one
    kind only, or none, every text gets their share as its score.
    """
    prepare_workers()
    labels = labels.where("id IS NOT NULL AND label IS NOT NULL").select("id", F.col("label").cast("double").alias("label"))
    share = min(1.0, max_learned / max(labels.count(), 1))
    some = labels.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(1_000_000 * share))
    # So many labels at most can be sent to every task, and no text has to move.
    sample = cut_lineage(docs.join(F.broadcast(some), "id").select(F.coalesce("text", F.lit("")).alias("text"), "label"))
    toxic = sample.agg(F.avg("label")).first()[0] or 0.0
    usual = min(max(toxic, 1e-6), 1 - 1e-6)
    model = Model((), np.zeros(0), np.zeros((0, factors)), float(np.log(usual / (1 - usual))))
    for _ in range(ROUNDS if 0 < toxic < 1 else 0):
        more = _choose_terms(sample, model, max_terms) - set(model.terms)
        if not more:
            break
        model = _fit(sample, tuple(sorted(more | set(model.terms))), factors)
    return model


class _Scorer:
    """Scores texts by a model; remembers which words have weights."""

    def __init__(self, model: Model):
        self.model, self.place = model, {t: i for i, t in enumerate(model.terms)}
        self.known: dict[str, tuple[int, ...]] = {}

    def score(self, text: str | None) -> float:
        own: set[int] = set()
        known = self.known
        for word in words(text):
            places = known.get(word)
            if places is None:
                places = tuple(self.place[t] for t in terms_of(word) if t in self.place)
                if len(known) < MAX_KNOWN:  # the most frequent words come early
                    known[word] = places
            if places:
                own.update(places)
        total = self.model.base
        if own:
            at = sorted(own)
            vectors = self.model.vectors[at]
            total += self.model.weights[at].sum() + 0.5 * (vectors.sum(axis=0) ** 2 - (vectors**2).sum(axis=0)).sum()
        return float(1 / (1 + np.exp(-np.clip(total, -500, 500))))


def _scorer(model: Model) -> _Scorer:
    return held(_Scorer, model)


def score(text: Column, model: Model) -> Column:
    """How likely a text is toxic, from 0 to 1; NULL counts as an empty text."""
    prepare_workers()

    @F.arrow_udf("double")
    def of(texts: pa.Array) -> pa.Array:
        score_one = _scorer(model).score
        return pa.array([score_one(t) for t in texts.to_pylist()], pa.float64())

    return of(text)
