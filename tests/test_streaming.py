"""Starting streaming jobs from the command line, on made-up reports."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

import twinfix.__main__ as cli
from twinfix.sources.schemas import POSITION_REPORTS
from twinfix.streaming import jobs
from twinfix.streaming.positions import PARTS_OF_DAY, position_stream
from twinfix.streaming.silence import PARTS


def test_counts_go_on_after_a_stop(spark, monkeypatch, scratch_dir):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    landing, output = f"{scratch_dir}/landing", f"{scratch_dir}/out"
    command = ["stream", "period-counts", "--landing", landing, "--output", output]
    command += ["--checkpoint", f"{scratch_dir}/progress", "--once"]
    at = dt.datetime(2024, 3, 5)
    for day in range(2):
        fixed = at + dt.timedelta(days=day)
        # The first report comes again on the second day.
        rows = [(7, t, 1.0, 2.0, 3.0, 4.0, fixed + dt.timedelta(hours=1)) for t in {at, fixed}]
        spark.createDataFrame(rows, POSITION_REPORTS).write.mode("append").parquet(landing)
        cli.main(command)
    counts = cli.launch.jobs.read_period_counts(spark, output).collect()
    assert [(r.accessid, r.period, r.fixes) for r in counts] == [(7, 1, 2)]


def test_silence_alerts_start_with_a_roster(spark, monkeypatch, scratch_dir, odd_dir):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    at = dt.datetime(2024, 3, 5)
    landing, output = f"{scratch_dir}/landing", f"{scratch_dir}/out"
    spark.createDataFrame([(7, at, 1.0, 2.0, 3.0, 4.0, at)], POSITION_REPORTS).write.parquet(landing)
    cli.main(["stream", "silence-alerts", "--landing", landing, "--output", output, "--source", odd_dir,
              "--checkpoint", f"{scratch_dir}/progress", "--once"])
    assert spark.read.schema("group_id long").parquet(output).count() == 0


def _land(spark, folder, sims):
    """One made-up report per SIM, all at one time."""
    at = dt.datetime(2024, 3, 5)
    spark.createDataFrame([(sim, at, 1.0, 0.0, 3.0, 4.0, at) for sim in sims], POSITION_REPORTS).write.parquet(folder)
    return position_stream(spark, folder)


def _roster(spark, groups):
    """Two SIMs for each group, numbered 2 * group and 2 * group + 1."""
    rows = [(g, str(2 * g + n), dt.datetime(2024, 1, 1)) for g in groups for n in (0, 1)]
    return spark.createDataFrame(rows, "group_id long, primary_network_name string, installed_at timestamp")


def _state_rows(query, operator):
    query.awaitTermination()
    return max(o["numRowsTotal"] for p in query.recentProgress for o in p["stateOperators"] if o["operatorName"] == operator)


def test_first_copies_are_found_in_few_groups(spark, scratch_dir):
    stream = _land(spark, f"{scratch_dir}/in", range(1, 101))
    clean, rest = jobs.start_position_ingest(stream, f"{scratch_dir}/out", f"{scratch_dir}/bad", f"{scratch_dir}/progress")
    rest.awaitTermination()
    assert _state_rows(clean, "applyInPandasWithState") <= PARTS_OF_DAY
    assert jobs.read_clean_sink(spark, f"{scratch_dir}/out").count() == 100


@pytest.mark.parametrize("start", [jobs.start_band_pairs, jobs.start_separation_alerts])
def test_pairing_keeps_only_reports_that_can_pair(spark, scratch_dir, start):
    stream = _land(spark, f"{scratch_dir}/in", range(2, 60))
    query = start(stream, _roster(spark, [1]), dt.date(2024, 8, 1), f"{scratch_dir}/out", f"{scratch_dir}/progress")
    assert _state_rows(query, "dedupe") == 1


def test_reports_are_paired_within_hours_not_periods(spark, scratch_dir):
    # Made-up reports of two SIMs around 12:00, where one stretch of hours ends, and one report days later.
    noon = dt.datetime(2024, 3, 5, 12)
    times = {2: [noon - dt.timedelta(minutes=30), noon + dt.timedelta(minutes=60)], 3: [noon, noon + dt.timedelta(days=3)]}
    rows = [(sim, at, 1.0, 0.0, 3.0, 4.0, at) for sim, ats in times.items() for at in ats]
    spark.createDataFrame(rows, POSITION_REPORTS).coalesce(1).write.parquet(f"{scratch_dir}/in")
    query = jobs.start_band_pairs(position_stream(spark, f"{scratch_dir}/in"), _roster(spark, [1]), dt.date(2024, 8, 1),
                                  f"{scratch_dir}/out", f"{scratch_dir}/progress")
    query.awaitTermination()
    pairs = spark.read.parquet(f"{scratch_dir}/out").select("noted_datetime_t1", "noted_datetime_t2").collect()
    assert sorted(map(tuple, pairs)) == [(noon, at) for at in times[2]]
    # One state entry per SIM and period would be compared with every report of the other SIM.
    (keys,) = {k for k in re.findall(r"StreamingSymmetricHashJoin \[([^]]*)\]", query._jsq.explainInternal(False))}
    assert re.sub(r"#\w+", "", keys).split(", ")[3:] == ["s1"]


def test_silence_is_watched_for_many_groups_at_once(spark, scratch_dir):
    stream = _land(spark, f"{scratch_dir}/in", range(2, 802))
    query = jobs.start_silence_alerts(stream, _roster(spark, range(1, 401)), dt.date(2024, 8, 1),
                                      f"{scratch_dir}/out", f"{scratch_dir}/progress")
    assert 0 < _state_rows(query, "applyInPandasWithState") <= PARTS


def test_a_batch_of_counts_is_computed_once(spark, scratch_dir):
    calls = spark.sparkContext.accumulator(0)

    def counted(fixes):
        calls.add(1)
        return fixes

    batch = spark.createDataFrame([(7, 1, 5, dt.datetime(2024, 3, 6), dt.date(2024, 3, 1))], jobs.COUNTS_SCHEMA)
    once = F.udf(counted, "long").asNondeterministic()
    jobs._upsert_counts(f"{scratch_dir}/counts")(batch.withColumn("fixes", once("fixes")).where("fixes > 0"), 0)
    assert calls.value == 1
    assert [r.fixes for r in jobs.read_period_counts(spark, f"{scratch_dir}/counts").collect()] == [5]


def test_counts_read_the_commit_log_once(spark, scratch_dir, monkeypatch):
    reads = []
    current = jobs.monthly.current
    monkeypatch.setattr(jobs.monthly, "current", lambda *args: reads.append(args) or current(*args))
    write = jobs._upsert_counts(f"{scratch_dir}/counts")
    for number, month in enumerate((3, 4, 3)):
        row = (7, 1, number + 1, dt.datetime(2024, month, 6), dt.date(2024, month, 1))
        write(spark.createDataFrame([row], jobs.COUNTS_SCHEMA), number)
    assert len(reads) == 1
    counts = jobs.read_period_counts(spark, f"{scratch_dir}/counts").collect()
    assert sorted((r.month_start.month, r.fixes) for r in counts) == [(3, 3), (4, 2)]
