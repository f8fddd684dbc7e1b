"""Small document tables with odd rows, made up for the tests."""

from __future__ import annotations

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, id string, size string, label string, row string"


def documents(spark, rows):
    """Documents from (doc_id, text, source), with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", s, len(t or ""), "x", "y", "z", "r") for i, t, s in rows], DOCS)


@pytest.fixture(scope="session")
def odd_docs(spark):
    """NULLs in every place, empty and very long texts, and repeated rows."""
    long = " ".join(f"word{i % 9000}" for i in range(60_000))
    rows = [(1, "one two three four", "a"), (1, "one two three four", "a"), (2, None, "a"), (3, "", None), (None, "no id here", "b"),
            (None, None, None), (4, " \t\n", "b"), (5, long, "b"), (6, "solo", "a"), (7, "É\u00a0x \U0001f600 y", "c")]
    return documents(spark, rows).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])
