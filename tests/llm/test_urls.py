"""Address rules against a plain search through all of them."""

from __future__ import annotations

import random
import re

from hourglass.llm import urls
from hourglass.llm.queries import SITE_RULES


def fits(pattern, address):
    """The pattern as a regular expression."""
    parts = re.split(r"(\*\*|\*)", pattern)
    return re.fullmatch("".join({"**": "(?s:.*)", "*": "[^/]*"}.get(p, re.escape(p)) for p in parts), address)


def test_automaton_equals_regular_expressions():
    draw = random.Random(1)
    for _ in range(200):
        rules = [urls.Rule("r" * draw.randrange(4) + str(i), "".join(draw.choices(["a", "b", "/", ".", "*", "**"], k=draw.randrange(1, 7))).replace("***", "**"), urls.BLOCK) for i in range(5)]
        automaton = urls.Automaton(rules)
        for _ in range(20):
            address = "".join(draw.choices("ab/.", k=draw.randrange(0, 8)))
            fitting = [r for r in rules if fits(re.sub(r"\*{2,}", "**", r.pattern), address)]
            found = automaton.match(address)
            assert (found is None) == (not fitting), (address, rules)
            assert not fitting or len(found.name) == max(len(r.name) for r in fitting)


def test_verdicts(spark):
    cases = [
        ("http://Example.COM/en/1?x#y", "example.com", "/en/1", "example.com/en/", "block"), ("http://www.example.com/en/1", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
        ("http://notexample.com/en/1", "notexample.com", "/en/1", "com/", "allow"), ("x://a.net/es/", "a.net", "/es/", "net/es/", "block"), ("x://a.net/esp", "a.net", "/esp", None, "allow"),
        ("http://example.com", "example.com", "", None, "allow"), ("http://casino-royal.org/a\nb", "casino-royal.org", "/a\nb", None, "block"), ("http://casino-royal.org", "casino-royal.org", "", None, "block"),
        (None, "", "", None, "allow"), ("", "", "", None, "allow"), ("no scheme.com/", "", "", None, "allow"), ("a://b://c/d", "b:", "//c/d", None, "allow")]
    pages = spark.createDataFrame([(i, c[0], "clash") for i, c in enumerate(cases)], "page_id long, url string, host string")
    rules = SITE_RULES + urls.UNWANTED
    found = urls.judge(pages, rules).orderBy("id").collect()
    assert [tuple(r)[1:] for r in found] == [c[1:] for c in cases]
    assert urls.judge(pages.limit(0), rules).count() == 0
