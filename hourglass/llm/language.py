"""Tell a text's language by a string kernel.

Two texts are alike if they hold the same character sequences, short and less
short ones: the kernel counts the n-grams of one to three bytes that are present
in both, over the geometric mean of how many each has. Comparing with every
labelled text would be too much, so a text is compared with a few landmark
texts (the Nyström method), and a ridge regression for each language against
the rest turns the likenesses into scores.

Long texts hold nearly all n-grams of any language. Texts are therefore cut
into pieces of one length, all pieces are compared with all landmarks in one
matrix product, and a text's score is the mean over its pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourglass.llm.common import prepare_workers

UNKNOWN = "und"
LONGEST = 3
# N-grams are hashed to so many places.
PLACES = 8_192
# Bytes of a piece, and pieces that are compared at once.
PIECE = 1_500
PIECES = 512
# Texts to learn from for each language, and in all, at most; of each, one piece. More are sampled by a hash of the text.
MAX_LEARNED, MAX_LEARNED_IN_ALL = 1_500, 20_000
# Landmarks of each language, at most; and of all.
LANDMARKS, MAX_LANDMARKS = 40, 400
RIDGE = 1e-3
# ASCII letters count in lower case, and everything else in ASCII as a space.
LETTERS = bytes(c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def _bytes(text: str | None) -> bytes:
    return b" ".join((text or "").lower().encode().translate(LETTERS).split(b" "))


def presence(pieces: list[bytes]) -> np.ndarray:
    """A row for each piece with 1 where it has an n-gram, divided by the square root of how many it has."""
    out = np.zeros((len(pieces), PLACES), np.float32)
    # Spaces between pieces keep their n-grams apart.
    codes = np.frombuffer(b"".join(p + b" " * LONGEST for p in pieces), np.uint8).astype(np.uint32)
    row = np.repeat(np.arange(len(pieces)), [len(p) + LONGEST for p in pieces]) * PLACES
    gram = np.zeros(len(codes), np.uint32)
    for n in range(LONGEST):
        gram = gram[:len(codes) - n] * np.uint32(256) + codes[n:]
        hashed = (gram * np.uint32(2_654_435_761) + np.uint32(n * 40_503)) >> np.uint32(32 - PLACES.bit_length() + 1)
        out.reshape(-1)[row[:len(gram)] + hashed] = 1
    return out / np.sqrt(np.maximum(out.sum(axis=1, keepdims=True), 1))


@dataclass(frozen=True)
class Model:
    """Landmarks as rows of :func:`presence`, and what each adds to the score of every language."""

    languages: tuple[str, ...]
    landmarks: np.ndarray
    weights: np.ndarray

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """A row for each text: the mean score of its pieces, by their length, for every language."""
        total = np.zeros((len(texts), len(self.languages)))
        pieces = [(i, text[at:at + PIECE]) for i, text in enumerate(texts) for at in range(0, max(len(text), 1), PIECE)]
        for low in range(0, len(pieces), PIECES):
            owner, some = zip(*pieces[low:low + PIECES])
            found = presence(list(some)) @ self.landmarks.T @ self.weights
            np.add.at(total, np.array(owner), found * np.array([len(p) or 1 for p in some])[:, None])
        return total / np.array([len(t) or 1 for t in texts])[:, None]


def learn(docs: DataFrame, max_learned: int = MAX_LEARNED, seed: int = 0) -> Model:
    """Fit a model to labelled documents (text, lang); those without text, letters or language are left out.

    Each language counts the same, however many documents it has.
    """
    prepare_workers()
    labelled = docs.where("text IS NOT NULL AND lang IS NOT NULL")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}  # one row for each language
    max_learned = min(max_learned, MAX_LEARNED_IN_ALL // max(len(counts), 1))
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, max_learned / n))]) if counts else F.create_map()
    drawn = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [_bytes(t.as_py()) for t in batch["text"]]
            # The piece in the middle, since texts often begin and end alike.
            middle = [t[max(0, (len(t) - PIECE) // 2):][:PIECE] for t in own]
            yield pa.RecordBatch.from_arrays([pa.array(middle, pa.binary()), batch["lang"]], ["piece", "lang"])

    some = labelled.where(drawn < share[F.col("lang")]).select("text", "lang") if counts else labelled.select("text", "lang")
    sample = some.mapInArrow(cut, "piece binary, lang string").where("length(trim(cast(piece AS string))) > 0").orderBy("lang", "piece").toArrow()
    known, of = np.unique(np.array(sample["lang"].to_pylist(), object).astype(str), return_inverse=True)
    if not len(known):
        return Model((), np.zeros((0, PLACES), np.float32), np.zeros((0, 0)))

    pieces = sample["piece"].to_pylist()
    random = np.random.default_rng(seed)
    each = max(1, min(LANDMARKS, MAX_LANDMARKS // len(known)))
    chosen = np.concatenate([random.permutation(np.flatnonzero(of == i))[:each] for i in range(len(known))])
    landmarks = np.unique(presence([pieces[i] for i in chosen]), axis=0)
    # With likenesses L to the landmarks and M among them, texts become L @ M ** -0.5, and the regression is linear in those.
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(float))
    kept = values > 1e-6 * values.max()
    root = vectors[:, kept] / np.sqrt(values[kept])
    mapped = np.concatenate([presence(pieces[low:low + PIECES]) @ landmarks.T for low in range(0, len(pieces), PIECES)]) @ root
    weight = (1 / np.bincount(of))[of][:, None]
    wanted = (of[:, None] == np.arange(len(known))).astype(float)
    solved = np.linalg.solve(mapped.T @ (weight * mapped) + RIDGE * np.eye(mapped.shape[1]), mapped.T @ (weight * wanted))
    return Model(tuple(known.tolist()), landmarks, root @ solved)


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def predict(text: Column, model: Model) -> Column:
    """The text's ``language`` and its ``score`` from 0 to 1.

    NULL, empty and other texts without any letter are ``und`` with score 0,
    as is every text if nothing was learned. Very long texts count whole.
    """
    prepare_workers()

    @F.arrow_udf("language string, score double")
    def of(texts: pa.Array) -> pa.Array:
        own = texts.to_pylist()
        asked = [i for i, t in enumerate(own) if has_letter(t)] if model.languages else []
        language, score = [UNKNOWN] * len(own), [0.0] * len(own)
        if asked:
            scores = model.scores([_bytes(own[i]) for i in asked])
            for i, best, value in zip(asked, scores.argmax(axis=1), scores.max(axis=1).clip(0, 1)):
                language[i], score[i] = model.languages[best], float(value)
        return pa.StructArray.from_arrays([pa.array(language, pa.string()), pa.array(score, pa.float64())], ["language", "score"])

    return of(text)
