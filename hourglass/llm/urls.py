"""Judge web addresses by many wildcard rules at once.

Every rule is a pattern with wildcards over the canonical form of an address.
All patterns are packed side by side into one long bit mask, a bit for each
position in each pattern. Reading one character moves every pattern on with a
shift and two ANDs, however many rules there are; Python's whole numbers are
as many machine words as the rules need.

The canonical form is a dot, the host in lower case, and the path as it is,
without query and fragment: ``.www.example.com/en/page``. In a pattern ``*``
stands for any characters but a slash, and ``**`` for any at all.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.llm.common import prepare_workers

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class Rule:
    """``name`` is reported; of the rules that fit, the longest name wins, then the first."""

    name: str
    pattern: str
    verdict: str


def site_rule(site: str, verdict: str) -> Rule:
    """A rule for a host with all its subdomains and the paths below: ``example.com/en/``."""
    return Rule(site, f"*.{site}**", verdict)


def word_rules(word: str, verdict: str = BLOCK) -> list[Rule]:
    """Rules for hosts with a word in their name, with and without a path. They have no name, so that any named rule is longer."""
    return [Rule("", f"*{word}*", verdict), Rule("", f"*{word}*/**", verdict)]


# Words in host names that stand for pages nobody wants in a corpus.
UNWANTED_HOSTS = ("adult", "porn", "xxx", "casino", "free-bets", "cheap-pills", "viagra", "ads-track", "spam-farm")
UNWANTED = [rule for word in UNWANTED_HOSTS for rule in word_rules(word)]


class Automaton:
    """All patterns of ``rules``, simulated together."""

    def __init__(self, rules: Sequence[Rule]):
        self.first = self.slash = self.other = 0
        self.step: dict[str, int] = {}
        ends, at = [], 0
        for rule in rules:
            self.first |= 1 << at
            rest = rule.pattern
            while rest:
                if rest.startswith("*"):  # stay at this position
                    self.other |= 1 << at
                    self.slash |= (1 << at) * rest.startswith("**")
                    rest = rest.lstrip("*")
                else:  # go on to the next
                    self.step[rest[0]] = self.step.get(rest[0], 0) | 1 << at
                    rest, at = rest[1:], at + 1
            ends.append((at, rule))
            at += 1
        # The best rule has the highest place in this list's order.
        self.ends = sorted(ends, key=lambda e: (-len(e[1].name), e[0]))

    def match(self, address: str) -> Rule | None:
        state, step, other = self.first, self.step.get, self.other
        for char in address:
            state = (state & step(char, 0)) << 1 | state & (self.slash if char == "/" else other)
            if not state:
                return None
        return next((rule for at, rule in self.ends if state >> at & 1), None)


@lru_cache(maxsize=4)
def _automaton(rules: tuple[Rule, ...]) -> Automaton:
    return Automaton(rules)


def judge(pages: DataFrame, rules: Sequence[Rule], default: str = ALLOW, id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """A row for every row of ``pages``: id, host, path, rule and verdict.

    ``rule`` is the name of the rule that decided, NULL for one without a name
    or none at all. An address that is NULL or has no ``://`` has an empty
    host and path and gets the default unless a rule fits even that.
    """
    prepare_workers()
    fixed = tuple(rules)

    @F.arrow_udf("struct<rule string, verdict string>")
    def decide(addresses: pa.Array) -> pa.Array:
        match = _automaton(fixed).match
        found = [match(a) for a in addresses.to_pylist()]
        return pa.StructArray.from_arrays([
            pa.array([(r and r.name) or None for r in found], pa.string()), pa.array([r.verdict if r else default for r in found], pa.string())],
            ["rule", "verdict"])

    url = F.coalesce(F.col(url_column), F.lit(""))
    host = F.translate(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)
    parts = pages.select(F.col(id_column).alias("id"), host.alias("host"), path.alias("path"))
    return parts.withColumn("found", decide(F.concat(F.lit("."), "host", "path"))).select("id", "host", "path", "found.rule", "found.verdict")
