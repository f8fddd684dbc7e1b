"""Merging repeated exports: latest export wins, copies collapse, upserts are idempotent and order-free."""

from __future__ import annotations

import datetime as dt

from hourglass.operators.exports import corrected_entries, duplicate_entries, merge_exports, upsert_export
from hourglass.schemas import TIME_ENTRIES

T1 = dt.datetime(2026, 7, 1, 6, tzinfo=dt.timezone.utc)
T2 = dt.datetime(2026, 7, 6, 6, tzinfo=dt.timezone.utc)
from hourglass.streaming.merge import apply_exports, entries_table


def _row(entry_id, minutes, exported, label="Email"):
    return (entry_id, "Ann", "Lee", label, "2026-06-03", minutes, "0.5", "Billable", "Mentor A", T1, exported)


def _df(spark, rows):
    return spark.createDataFrame(rows, TIME_ENTRIES)


ROWS = [_row(1, "30", T1), _row(1, "45", T2), _row(2, "15", T1), _row(2, "15", T1), _row(3, "10", T2)]


def _key(rows):
    return sorted((r.entry_id, r.minutes, r.exported_at) for r in rows)


def test_merge_keeps_latest_and_collapses_copies(spark):
    got = _key(merge_exports(_df(spark, ROWS)).collect())
    assert [(e, m) for e, m, _ in got] == [(1, "45"), (2, "15"), (3, "10")]


def test_upserts_in_any_order_equal_the_merge_and_are_idempotent(spark):
    first, second = _df(spark, [r for r in ROWS if r[10] == T1]), _df(spark, [r for r in ROWS if r[10] == T2])
    empty = spark.createDataFrame([], TIME_ENTRIES)
    forward = upsert_export(upsert_export(empty, first), second)
    backward = upsert_export(upsert_export(empty, second), first)
    again = upsert_export(forward, second)
    want = _key(merge_exports(_df(spark, ROWS)).collect())
    assert _key(forward.collect()) == want == _key(backward.collect()) == _key(again.collect())


def test_duplicates_and_corrections(spark):
    df = _df(spark, ROWS)
    assert [(r.entry_id, r.copies) for r in duplicate_entries(df).collect()] == [(2, 2)]
    assert [(r.entry_id, r.n_versions) for r in corrected_entries(df).collect()] == [(1, 2)]


def test_an_export_rewrites_only_the_buckets_it_touches(spark, scratch):
    """Made-up exports (entry_id, day, minutes), applied as they come."""
    def exports(*rows):
        return spark.sql("SELECT * FROM VALUES " + ", ".join(
            f"({i}L, 'Ann', 'Lee', 'Email', '2026-06-03', '{m}', '1', 'Billable', 'Mentor A', timestamp'2026-06-03', timestamp'2026-07-{d:02}')"
            for i, d, m in rows) + f" AS t({', '.join(TIME_ENTRIES.fieldNames())})")

    def current(rows):
        return sorted((r.entry_id, r.minutes) for r in apply_exports(spark, exports(*rows), scratch, 10).collect())

    table = entries_table(spark, f"{scratch}/current", 10)
    rows = [(i, 1, 5) for i in range(30)]
    assert current(rows) == [(i, "5") for i in range(30)]
    first = table.buckets()
    assert sorted(first) == [0, 1, 2]
    rows += [(12, 2, 7), (12, 2, 7), (31, 2, 8)]
    assert current(rows) == sorted([(i, "7" if i == 12 else "5") for i in range(30)] + [(31, "8")])
    second = table.buckets()
    assert sorted(b for b in second if second[b] != first.get(b)) == [1, 3]
    # Nothing new, then an old export that comes late.
    assert current(rows) and table.buckets() == second
    assert (12, "7") in current(rows + [(12, 1, 9)]) and len(table.versions()) == 3
