"""Name variants, unusual mentor-days and the learned category model."""

from __future__ import annotations

import datetime as dt

from hourglass.operators.learning import fit_category_model, held_out_accuracy, split_known
from hourglass.operators.scoring import mentor_day_features, score_mentor_days
from hourglass.operators.variants import name_variants, variant_key
from hourglass.plans.monthly import MonthlyRun
from hourglass.schemas import TIME_ENTRIES
from tests.helpers import entries, table


def test_variant_key(spark):
    df = spark.createDataFrame([("  Zoë   Brontë ",), ("ZOE BRONTE",), ("Émile Müller",)], "n string")
    assert [r[0] for r in df.select(variant_key("n")).collect()] == ["zoe bronte", "zoe bronte", "emile muller"]


def test_name_variants_group_under_one_roster_student(spark):
    stamp = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
    rows = [(i, f, l, "Email", "2026-06-03", "30", "0.5", "Billable", "M", stamp, stamp)
            for i, (f, l) in enumerate([("Zoe", "Bronte"), ("Zoë", "Brontë"), ("ZOË", "Brontë"), ("Bo", "Kim")])]
    students = table(spark, "students", [("S1", "Zoë  Brontë", "M", "UK"), ("S2", "Bo Kim", "M", "UK"),
                                         ("S3", "Bo Kim", "M", "US")])
    got = {(r.student_full_name, r.student_id): (r.exact_match, r.n_candidates, r.recoverable)
           for r in name_variants(spark.createDataFrame(rows, TIME_ENTRIES), students).collect()}
    assert got[("Zoe Bronte", "S1")] == (False, 1, True)
    assert got[("Zoë Brontë", "S1")] == (False, 1, True)
    assert got[("Bo Kim", "S2")] == (True, 2, False) and got[("Bo Kim", "S3")] == (True, 2, False)


def test_the_extreme_day_scores_highest(spark):
    rows = [{"logged_by": "M", "entry_date": f"2026-06-0{d}", "ps_number": f"S{d}", "minutes": 60} for d in range(1, 8)]
    rows += [{"logged_by": "M", "entry_date": "2026-06-09", "ps_number": f"X{i}", "minutes": 60} for i in range(9)]
    base = entries(spark, rows)
    df = base.withColumn("is_exempt", base["minutes"].isNull())
    scored = score_mentor_days(mentor_day_features(df)).orderBy("score", ascending=False).collect()
    assert scored[0].entry_date == "2026-06-09" and scored[0].score > 2


def test_category_model_held_out_accuracy(spark, data_root):
    audited = MonthlyRun(spark, f"{data_root}/sf0.01").audited()
    training, held_out = split_known(audited)
    assert held_out_accuracy(fit_category_model(training), held_out) > 0.9
