"""Physical plans stay JVM-side and partitioned; the monthly run resumes finished stages."""

from __future__ import annotations
from hourglass.operators.prepare import normalize, prepare
from hourglass.operators.reports import mentor_payroll, part_time_workload, student_summary
from hourglass.plans import jobs
from hourglass.plans.monthly import MonthlyRun
from hourglass.plans.workspace import is_complete
from hourglass.session import shuffle_partitions_for
from hourglass.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, small_dir):
    df = normalize(read_table(spark, small_dir, "time_entries"))
    text = df._jdf.queryExecution().executedPlan().toString()
    schema = text.split("ReadSchema: ", 1)[1].split("\n", 1)[0]
    assert "logged_at" not in schema and "exported_at" not in schema and "student_first" in schema


def test_monthly_run_resumes_after_a_stop(spark, small_dir, scratch):
    clean = MonthlyRun(spark, small_dir, work_dir=f"{scratch}/clean").run()
    interrupted = MonthlyRun(spark, small_dir, work_dir=f"{scratch}/resumed")
    interrupted.write_prepared()
    assert is_complete(spark, interrupted.prepared_path)
    assert not is_complete(spark, interrupted.audited_path)
    resumed = MonthlyRun(spark, small_dir, work_dir=f"{scratch}/resumed")
    first = sorted(map(tuple, resumed.run().collect()), key=repr)
    second = sorted(map(tuple, MonthlyRun(spark, small_dir, work_dir=f"{scratch}/resumed").run().collect()),
                    key=repr)
    assert first == second == sorted(map(tuple, clean.collect()), key=repr)
    assert resumed.prepared().count() == interrupted.prepared().count()


def test_shuffle_partitions_follow_the_input_size():
    gib = 1024 ** 3
    assert shuffle_partitions_for(0) == 200
    assert shuffle_partitions_for(100 * gib) == 400
    assert shuffle_partitions_for(100 * 1024 * gib) == 409_600
    assert shuffle_partitions_for(256 * 1024 ** 2 + 1, minimum=1) == 2


def test_stage_tables_are_packed_tightly(spark, small_dir):
    files = jobs.prepare_entries(spark, small_dir).inputFiles()
    assert files and all(path.endswith(".zstd.parquet") for path in files)
