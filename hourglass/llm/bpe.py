"""Byte-pair encoding by walking a trie of the distinct words, and decoding.

Byte-pair encodings nest: cut the last token off the encoding of a text and
what remains is the encoding of the shorter text. So the last token of every
prefix is all there is to know about a word. The distinct words of many texts
form a trie; walked depth-first, each node gets the last token of its prefix
from the nodes above it, once for all the words that share the prefix. A
word's tokens are then read off backwards.

Which token ends a prefix follows from pairs of neighbours: token ``b`` can
follow token ``a`` if the merges that build both never join their touching
ends first. The texts are cut into words by the tokenizer file's own rules.

Token ids are packed as little-endian unsigned 32-bit integers, four bytes
for each token, as training shards hold them.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterable
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from hourglass.llm.common import held, prepare_workers

# Texts are encoded in groups of so many bytes. A Python worker remembers the words of the latest groups: once it has
# learned so many, it starts anew, and takes over what it meets again.
GROUP_BYTES = 8_000_000
KNOWN_WORDS = 300_000
# Words that share one trie; they come in order, so those with a common beginning meet in one.
TRIE_WORDS = 50_000
# Pairs of tokens whose fit is remembered.
KNOWN_PAIRS = 500_000
# White space beyond ASCII (and a few control characters) inside a chunk.
OTHER_SPACE = re.compile(r"\s")


class Merges:
    """The merge tree of a vocabulary: what each token is made of, and which tokens can be neighbours."""

    def __init__(self, vocab: dict[str, int], merges: list, suffix: str):
        self.ids, self.suffix = vocab, suffix
        self.parts: dict[int, tuple[int, int]] = {}
        self.joined: dict[tuple[int, int], int] = {}  # two tokens -> the rank of their merge
        self.rank: dict[int, int] = {}
        for rank, merge in enumerate(merges):
            a, b = merge.split(" ") if isinstance(merge, str) else merge
            pair, token = (vocab[a], vocab[b]), vocab[a + b]
            self.joined[pair] = rank
            self.parts[token], self.rank[token] = pair, rank
        if len(self.parts) < len(merges):
            raise ValueError("every merge must make a token of its own")
        self._neighbours: dict[tuple[int, int], bool] = {}
        # Tokens that their own text is encoded to, by text; a word's last character carries the suffix.
        whole: set[int] = set()
        for token, (a, b) in self.parts.items():
            made = lambda t: t in whole or t not in self.parts
            if made(a) and made(b) and self._apart(a, b, self.rank[token]):
                whole.add(token)
        self.inner: dict[str, int] = {}
        self.final: dict[str, int] = {}
        for text, token in vocab.items():
            if token in whole or token not in self.parts and len(text.removesuffix(suffix) if text != suffix else text) == 1:
                ends = suffix and text.endswith(suffix) and text != suffix
                (self.final if ends else self.inner)[text.removesuffix(suffix) if ends else text] = token
        if not suffix:
            self.final = self.inner
        self.longest = max(map(len, [*self.inner, *self.final]))

    def _apart(self, a: int, b: int, until: float = float("inf")) -> bool:
        """Do ``a`` and ``b``, side by side, stay two tokens under all merges of a rank below ``until``?

        Goes back in time: the later-made of the two is taken apart, as its
        inner end was the other's neighbour before. Of equal merges the left
        one comes first.
        """
        while True:
            if self.joined.get((a, b), until) < until:
                return False
            made_a, made_b = self.rank.get(a, -1), self.rank.get(b, -1)
            if made_a < 0 and made_b < 0:
                return True
            if made_a > made_b:
                until, a = made_a, self.parts[a][1]
            else:
                until, b = made_b + 1, self.parts[b][0]

    def can_follow(self, a: int, b: int) -> bool:
        known = self._neighbours.get((a, b))
        if known is None:
            if len(self._neighbours) >= KNOWN_PAIRS:
                self._neighbours.clear()
            known = self._neighbours[a, b] = self._apart(a, b)
        return known

    def encode(self, words: Iterable[str]) -> dict[str, bytes]:
        """The packed token ids of each word; sorted, the words are their trie in depth-first order."""
        out: dict[str, bytes] = {}
        neighbours, longest = self._neighbours, self.longest
        last: list[int] = [-1]  # the last token of each prefix of the word at hand, by length
        start: list[int] = [0]  # and where it starts
        above = ""
        for word in sorted(words):
            length = len(word)
            shared, most = 0, min(len(above), length, len(last) - 1)
            while shared < most and above[shared] == word[shared]:
                shared += 1
            del last[shared + 1:], start[shared + 1:]
            tokens = self.inner
            for end in range(shared + 1, length + 1):
                if end == length:
                    tokens = self.final
                for at in range(end - 1, max(-1, end - longest - 1), -1):
                    token = tokens.get(word[at:end])
                    if token is not None:
                        if not at:
                            break
                        fits = neighbours.get((last[at], token))
                        if fits or fits is None and self.can_follow(last[at], token):
                            break
                else:
                    raise ValueError(f"no encoding for {word[:end][-40:]!r}")
                last.append(token)
                start.append(at)
            ids = [last.pop()]
            at = start.pop()
            while at:
                ids.append(last[at])
                at = start[at]
            ids.reverse()
            out[word] = array("I", ids).tobytes()
            above = word
        return out


class Encoder:
    """Encodes and decodes texts by a tokenizer file's content; remembers words between texts."""

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        rules = json.loads(tokenizer)
        model = rules["model"]
        if model["type"] != "BPE" or rules["decoder"] or model["continuing_subword_prefix"] or not rules["pre_tokenizer"]:
            raise ValueError("only byte-pair encodings with a split rule and without a decoder are read")
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] or t["normalized"] for t in rules["added_tokens"]):
            raise ValueError("added tokens must match as they are")
        library = Tokenizer.from_str(tokenizer)
        self.normalize = library.normalizer.normalize_str if library.normalizer else str
        self.split = library.pre_tokenizer.pre_tokenize_str
        self.merges = Merges(model["vocab"], model["merges"], model["end_of_word_suffix"] or "")
        self.added = {t["content"]: t["id"] for t in rules["added_tokens"]}
        self.cut = re.compile("(" + "|".join(re.escape(t) for t in sorted(self.added, key=len, reverse=True)) + ")") if self.added else None
        self.text = {i: t.encode() for t, i in [*model["vocab"].items(), *self.added.items()]}
        self.known: dict[bytes, bytes] = {}
        self.earlier: dict[bytes, bytes] = {}

    def _words(self, texts: list[str]) -> list[list[str]]:
        """The words of each text, by the file's rules, for texts without white space: cut all together, then told apart by place."""
        joined = self.normalize(" ".join(texts))
        lengths = [len(t) for t in joined.split(" ")]
        if len(lengths) != len(texts):
            return [[word for word, _ in self.split(self.normalize(t))] for t in texts]
        out: list[list[str]] = [[] for _ in texts]
        at, end = 0, lengths[0]
        for word, (start, _) in self.split(joined):
            while start > end:
                at += 1
                end += 1 + lengths[at]
            out[at].append(word)
        return out

    def _learn(self, chunks: list[bytes]) -> None:
        """Remember the token ids of texts without ASCII white space."""
        odd, plain = [], []
        for chunk in chunks:
            text = chunk.decode()
            (odd if self.cut and self.cut.search(text) or OTHER_SPACE.search(text) else plain).append((chunk, text))
        pieces: dict[bytes, list[str | int]] = {}
        for low in range(0, len(plain), 10_000):
            some = plain[low:low + 10_000]
            pieces.update(zip([c for c, _ in some], self._words([t for _, t in some]), strict=True))
        for chunk, text in odd:
            parts = [p for p in (self.cut.split(text) if self.cut else [text]) if p]
            pieces[chunk] = [w for p in parts for w in ([self.added[p]] if p in self.added else [w for w, _ in self.split(self.normalize(p))])]
        packed: dict[str | int, bytes] = dict(self.merges.encode({p for own in pieces.values() for p in own if isinstance(p, str)}))
        packed |= {token: array("I", [token]).tobytes() for token in self.added.values()}
        for chunk, own in pieces.items():
            self.known[chunk] = b"".join([packed[p] for p in own]) if len(own) != 1 else packed[own[0]]

    def encode(self, data: list[bytes]) -> list[bytes]:
        """Packed token ids of each text, given in UTF-8. Words apart by ASCII white space never share a token."""
        cuts, size = [0], 0
        for i, text in enumerate(data):
            size += len(text)
            if size >= GROUP_BYTES:
                cuts.append(i + 1)
                size = 0
        out: list[bytes] = []
        for low, high in pairwise([*cuts, len(data)]):
            new: set[bytes] = set()
            for text in data[low:high]:
                new.update(text.split())
            if len(self.known) > KNOWN_WORDS:
                self.earlier, self.known = self.known, {}
            new -= self.known.keys()
            self.known.update((chunk, self.earlier[chunk]) for chunk in new & self.earlier.keys())
            unknown = sorted(new - self.known.keys(), key=bytes.lower)  # so that spellings of a word meet in one trie
            del new
            for first in range(0, len(unknown), TRIE_WORDS):
                self._learn(unknown[first:first + TRIE_WORDS])
            out += [b"".join(map(self.known.__getitem__, text.split())) for text in data[low:high]]
        return out

    def decode(self, ids: bytes | None) -> str:
        """The tokens' texts, apart by blanks, as a tokenizer without a decoder puts them."""
        return b" ".join(map(self.text.__getitem__, memoryview(ids or b"").cast("I"))).decode()


def _encoder(tokenizer: str) -> Encoder:
    """One for each Python worker, so that tasks after the first know most words."""
    return held(Encoder, tokenizer)


def codec(spark: SparkSession, tokenizer_file: str):
    """Two functions on columns: text to packed token ids, and packed token ids to text.

    The tokenizer file is read here and sent to the workers once; its size
    doesn't depend on the texts. A NULL text encodes as an empty one.
    """
    prepare_workers()
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.array(_encoder(tokenizer.value).encode(texts.cast(pa.binary()).fill_null(b"").to_pylist()), pa.binary())

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        decode_one = _encoder(tokenizer.value).decode
        return pa.array([decode_one(i) for i in ids.to_pylist()], pa.string())

    return encode, decode


def token_count(ids: Column) -> Column:
    return F.length(ids).cast("long") / 4
