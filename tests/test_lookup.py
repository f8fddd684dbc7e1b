"""Lookup joins: brute-force results, NULL keys spread over tasks, broadcasts only under a row bound."""

from __future__ import annotations

from collections import Counter
from contextlib import contextmanager

from pyspark.sql import functions as F

from hourglass.operators.lookup import left_lookup, small_side
from hourglass.operators.prepare import attach_student_id


@contextmanager
def _conf(spark, **settings):
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_left_lookup_matches_brute_force(spark):
    entries = [(1, "a"), (2, "A"), (3, None), (4, "b"), (5, "zz"), (6, None), (7, "a")]
    lookup = [("a", "x1"), ("a", "x2"), ("b", "y"), (None, "never")]
    left = spark.createDataFrame(entries, "id int, name string")
    right = spark.createDataFrame(lookup, "key string, value string")
    got = left_lookup(left, F.lower("name"), right, "key").select("id", "value").collect()
    expected = []
    for i, name in entries:
        hits = [v for k, v in lookup if name is not None and k is not None and k == name.lower()]
        expected += [(i, v) for v in hits] or [(i, None)]
    assert Counter((r.id, r.value) for r in got) == Counter(expected)


def test_rows_do_not_carry_their_key_twice(spark):
    left = spark.createDataFrame([(1, "A"), (2, None)], "id int, name string")
    right = spark.createDataFrame([("a", "x")], "key string, value string")
    with _conf(spark, **{"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined = left_lookup(left, F.lower("name"), right, "key")
        assert "SortMergeJoin" in _plan(joined) and "ELSE lower(name" not in _plan(joined)
        assert sorted(joined.collect()) == [(1, "A", "x"), (2, None, None)]


def test_null_keys_do_not_meet_in_one_task(spark):
    n_null, n_keyed = 3000, 6000
    rows = [(i, None) for i in range(n_null)] + [(n_null + i, f"k{i % 100}") for i in range(n_keyed)]
    left = spark.createDataFrame(rows, "id int, name string")
    right = spark.createDataFrame([(f"k{i}", i) for i in range(100)], "key string, value int")
    with _conf(spark, **{"spark.sql.autoBroadcastJoinThreshold": "-1",
                         "spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        joined = left_lookup(left, F.col("name"), right, "key")
        assert "SortMergeJoin" in _plan(joined)
        per_task = joined.where(F.col("name").isNull()).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in per_task) == n_null
    assert len(per_task) > 1 and max(r["count"] for r in per_task) < n_null


def test_small_side_broadcasts_only_under_its_bound(spark):
    left = spark.range(50).withColumn("k", F.col("id") % 5)
    right = spark.createDataFrame([(i, f"v{i}") for i in range(5)], "k long, v string")
    with _conf(spark, **{"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        small = left.join(small_side(right, max_rows=5), "k")
        large = left.join(small_side(right, max_rows=4), "k")
        assert "BroadcastHashJoin" in _plan(small)
        assert "BroadcastHashJoin" not in _plan(large)
        assert sorted(small.collect()) == sorted(large.collect())


def test_additional_hours_do_not_meet_in_one_task(spark):
    n = 3000
    left = spark.createDataFrame([(i, "Additional Hours" if i < n else f"Name {i % 100}") for i in range(3 * n)],
                                 "id int, student_full_name string")
    roster = spark.createDataFrame([(f"Name {i}", f"S{i}") for i in range(100)], "student_name string, student_id string")
    with _conf(spark, **{"spark.sql.autoBroadcastJoinThreshold": "-1",
                         "spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        shared = attach_student_id(left, roster).where(F.col("id") < n)
        per_task = shared.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in per_task) == n
    assert len(per_task) > 1 and max(r["count"] for r in per_task) < n / 2


def test_roster_rows_named_like_additional_hours_still_multiply(spark):
    left = spark.createDataFrame([(1, "ADDITIONAL hours"), (2, "Additional hour"), (3, "Ann Lee"), (4, None)],
                                 "id int, student_full_name string")
    roster = spark.createDataFrame([(" Additional Hours", "S1"), ("additional hours ", "S2"), ("Ann Lee", "S3"), (None, "S4")],
                                   "student_name string, student_id string")
    got = attach_student_id(left, roster).select("id", "ps_number").collect()
    assert Counter(map(tuple, got)) == Counter([(1, "S1"), (1, "S2"), (2, None), (3, "S3"), (4, None)])
