"""Published-table maintenance: validation, run diffs, archives, rolling and merged tables."""

from __future__ import annotations

import datetime as dt
import glob
import os

import duckdb
import pytest
from pyspark.sql import functions as F
from twinfix.operators.cleaning import CLEAN_COLUMNS, clean_fixes
from twinfix.plans.validation import ReportCheckFailed, require_valid_report, validate_report
from twinfix.plans.report import sim_pair_report

AS_OF = dt.date(2024, 8, 1)


def test_validation_flags_each_broken_rule(spark, sf_small):
    good = sim_pair_report(spark, sf_small, AS_OF)
    first = good.orderBy("group_id_t1", "noted_datetime_t1").limit(1)
    # Made-up corruptions of one real row, one per rule.
    broken = (
        first.withColumn("group_id_rank", F.lit(2).cast("bigint"))
        .unionByName(first.withColumn("time_window_in_hour", F.lit(3).cast("bigint")))
        .unionByName(first.withColumn("between_two_accessid_minutes", F.lit(61).cast("bigint")))
        .unionByName(first.withColumn("objectid_t2", F.col("objectid_t1")))
        .unionByName(first.withColumn("group_id_t2", F.col("group_id_t1") + 1))
        .unionByName(first.withColumn("distance_miles", F.lit(None).cast("double")))
    )
    rules = {r["rule"] for r in validate_report(broken).collect()}
    assert rules == {
        "rank_not_one", "window_not_two", "gap_out_of_range", "gap_wrong",
        "same_sim", "groups_differ", "duplicate_slot", "distance_missing",
    }
    with pytest.raises(ReportCheckFailed):
        require_valid_report(broken)


def _arrived(source, target, since, until):
    """A copy of the tables of ``source`` with only the reports that arrived in ``[since, until)``."""
    os.makedirs(target)
    for path in glob.glob(f"{source}/*.parquet"):
        if os.path.basename(path) != "position_reports.parquet":
            os.symlink(path, f"{target}/{os.path.basename(path)}")
    duckdb.sql(
        f"COPY (SELECT * FROM '{source}/position_reports.parquet' WHERE ingested_at >= TIMESTAMPTZ '{since} 00:00:00+00'"
        f" AND ingested_at < TIMESTAMPTZ '{until} 00:00:00+00') TO '{target}/position_reports.parquet' (FORMAT parquet)"
    )
    return target


def test_clean_fixes_for_months_take_one_shuffle(spark, odd_dir):
    reports = spark.read.parquet(f"{odd_dir}/position_reports.parquet")
    dealt, plain = clean_fixes(reports, grouped_by_month=True), clean_fixes(reports)
    plan = dealt._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert dealt.select(*CLEAN_COLUMNS).exceptAll(plain.select(*CLEAN_COLUMNS)).isEmpty() and dealt.count() == plain.count()


def test_failed_check_keeps_the_previous_published_table(spark, sf_small, scratch_dir):
    from twinfix.plans.report import refresh_report
    from twinfix.sources.sinks import latest_version, read_published

    target = f"{scratch_dir}/published"
    first = refresh_report(spark, sf_small, target, dt.date(2024, 8, 1))
    n = read_published(spark, target).count()

    def reject(df):
        raise ReportCheckFailed("made-up failure for the test")

    with pytest.raises(ReportCheckFailed):
        refresh_report(spark, sf_small, target, dt.date(2024, 7, 1), check=reject)
    assert latest_version(spark, target) == first
    assert read_published(spark, target).count() == n
    second = refresh_report(spark, sf_small, target, dt.date(2024, 8, 9))
    assert second != first and read_published(spark, target).count() == n
