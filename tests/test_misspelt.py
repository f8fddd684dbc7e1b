"""Misspelt student names against a comparison of every name with the whole roster."""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict

from hourglass.operators.misspelt import close_names, misspelt_students
from hourglass.plans import jobs
from hourglass.schemas import PAST_ENTRIES
from hourglass.sources.tables import load_sources
from tests.helpers import table


def plain(name):
    text = "".join(c for c in unicodedata.normalize("NFD", name.lower()) if unicodedata.category(c) != "Mn")
    return re.sub(" +", " ", text.strip(" "))


def edits(a, b):
    """0 for equal names, 1 for names one edit apart, else 2."""
    if a == b:
        return 0
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    a, b = a[start:], b[start:]
    near = a[1:] == b or a == b[1:] or a[1:] == b[1:] or (a[:2] == b[:2][::-1] and len(b) > 1 and a[2:] == b[2:])
    return 1 if near else 2


def expected(entries, students):
    known = {s.student_name.strip(" ").lower() for s in students if s.student_name is not None}
    roster = defaultdict(set)
    for s in students:
        if s.student_id is not None and s.student_name is not None:
            roster[plain(s.student_name)].add(s.student_id)
    found = {}
    for e in entries:
        if e.student_first is None or e.student_last is None:
            continue
        first, last = e.student_first.strip(" "), e.student_last.strip(" ")
        full = f"{first} {last}".lower()
        if full in known or "additional hour" in full:
            continue
        if (first, last) not in found:
            ids = defaultdict(set)
            for name, own in roster.items():
                ids[min(edits(plain(f"{first} {last}"), name), edits(plain(f"{last} {first}"), name))] |= own
            best = ids[0] or ids[1]
            found[first, last] = [len(best), *best, None][:2] if len(best) == 1 else [len(best), None]
            found[first, last].append(0)
        found[first, last][2] += 1
    return {name: tuple(row) for name, row in found.items()}


def test_all_names_of_the_archive(spark, small_dir):
    s = load_sources(spark, small_dir)
    want = expected(s.past_entries.collect(), s.students.collect())
    got = {(r[0], r[1]): (r.n_candidates, r.student_id, r.n_entries) for r in jobs.recover_misspelt_students(spark, small_dir).collect()}
    assert got == want and sum(1 for w in want.values() if w[1]) > 10


def test_each_kind_of_slip(spark):
    """Made-up names: what was typed, and whom it can mean."""
    students = table(spark, "students", [("1", "Zoë  Quimby", "m", "UK"), ("2", "Zoe Quinby", "m", "UK"), ("3", "Ann Lee", "m", "UK"), ("3", "Anne Lee", "m", "UK"),
                                         ("4", "Max Moor", "m", "UK"), ("5", "Max Moor", "m", "UK"), (None, "Nobody Here", "m", "UK"), ("6", None, "m", "UK")])
    typed = {("Zoe", "Quimby"): (1, "1"), ("Zoe", "Quiby"): (2, None), ("ZOE", "Quimbyy"): (1, "1"), ("Quimby", "Zoé"): (1, "1"),
             ("An", "Lee"): (1, "3"), ("nAn", "Lee"): (1, "3"), ("Lee", "Amn"): (1, "3"), ("Max", "Mor"): (2, None), ("Xam", "Moor"): (0, None),
             ("Nobody", "Her"): (0, None), ("", ""): (0, None)}
    rows = [(i, "2026-01", f" {a}", b, "Email", "2026-01-02", "30", "0.1", "Billable", "Mentor A") for i, (a, b) in enumerate(typed)]
    rows += [(99, "2026-01", "Ann", "lee ", "x", "x", "1", "1", "x", "x"), (98, "2026-01", None, "Lee", "x", "x", "1", "1", "x", "x"),
             (97, "2026-01", "Additional", "Hours", "x", "x", "1", "1", "x", "x")]
    found = misspelt_students(spark.createDataFrame(rows * 3, PAST_ENTRIES), students).collect()
    assert {(r[0], r[1]): (r.n_candidates, r.student_id) for r in found} == typed
    assert {(r.n_entries, r.total_hours) for r in found} == {(3, 0.3)}


def test_entries_are_written_with_their_student_or_for_review(spark, small_dir, scratch):
    names = jobs.recover_misspelt_students(spark, small_dir, scratch)
    one = names.where("student_id IS NOT NULL").groupBy().sum("n_entries").first()[0]
    recovered = spark.read.parquet(f"{scratch}/recovered")
    assert recovered.count() == one and recovered.where("student_id IS NULL").count() == 0
    assert spark.read.parquet(f"{scratch}/review").count() == names.groupBy().sum("n_entries").first()[0] - one


def test_names_meet_without_a_sort(spark):
    left, right = (spark.createDataFrame([(n,) for n in names], f"{side}_name string") for side, names in {
        "left": ("ann lee", "bo"), "right": ("an lee", "ann lee", "nan lee", "bob lee")}.items())
    pairs = close_names(left, right)
    assert {tuple(r) for r in pairs.collect()} == {("ann lee", "an lee", 1), ("ann lee", "ann lee", 0), ("ann lee", "nan lee", 1)}
    assert "Sort" not in pairs._jdf.queryExecution().executedPlan().toString()
