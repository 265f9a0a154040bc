"""Separation episodes, and the runs they are made of."""

from __future__ import annotations

import bisect
import datetime as dt
import random
from itertools import groupby

import pytest

from tests.compare import assert_same_rows, duck
from twinfix.operators.sequences import HOUR_US, flagged_runs
from twinfix.plans import report, separation


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_episodes_equal_reference_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    found = separation.separation_episodes(spark, data_dir, dt.date(2024, 8, 1))
    assert assert_same_rows(found, duck(data_dir), separation.SEPARATION_EPISODES_SQL) > 0


@pytest.mark.parametrize("granule_us", [HOUR_US // 60, HOUR_US, 1000 * HOUR_US])
def test_runs_do_not_depend_on_the_granule(spark, granule_us):
    rng = random.Random(4)
    start = dt.datetime(2024, 3, 1)
    rows, want = [], []
    for key in range(6):
        minutes = sorted(rng.sample(range(3000), 200))
        series = [(start + dt.timedelta(minutes=m), rng.random() < key / 5, rng.random()) for m in minutes]
        rows += [(key, *r) for r in series]
        runs = [(flag, list(members)) for flag, members in groupby(series, key=lambda r: r[1])]
        following = [members[0][0] for _, members in runs[1:]] + [None]
        want += [
            (key, members[0][0], members[-1][0], after, len(members), max(r[2] for r in members))
            for (flag, members), after in zip(runs, following) if flag
        ]
    df = spark.createDataFrame(rows, "k long, t timestamp, away boolean, v double").repartition(4)
    found = flagged_runs(df, ["k"], "t", "away", "v", granule_us)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)


def test_summaries_answer_every_span(spark, sf_small, scratch_dir):
    """Each quantile stands within one percent of its rank; storing a month again changes no count."""
    as_of, target = dt.date(2024, 8, 1), f"{scratch_dir}/summaries"
    pairs = report.band_pair_metrics(spark, sf_small, as_of).select("month_start", "distance_miles").checkpoint()
    separation.store_summaries(pairs, [dt.date(2024, 3, 1)], target)
    found = separation.separation_sketch_history(spark, sf_small, as_of, target).collect()
    exact = [(r.month_start, r.distance_miles) for r in pairs.where("distance_miles is not null").collect()]
    assert len(found) == 21
    for row in found:
        values = sorted(v for month, v in exact if row.from_month <= month <= row.to_month)
        assert row.pairs == len(values)
        for share, value in ((0.05, row.p05_miles), (0.5, row.p50_miles), (0.95, row.p95_miles)):
            first, last = bisect.bisect_left(values, value) + 1, bisect.bisect_right(values, value)
            room = 0.01 * len(values) + 1
            assert first <= last and first - room <= share * len(values) <= last + room


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_hours_apart_equal_reference_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    found = separation.hours_apart_by_period(spark, data_dir, dt.date(2024, 8, 1))
    assert assert_same_rows(found, duck(data_dir), separation.HOURS_APART_BY_PERIOD_SQL) > 0


def test_places_at_full_hours(spark):
    """Made-up tracks: across the date line, a fix on the hour, too long a gap, and opposite points."""
    at = lambda hour, minute=0: dt.datetime(2024, 3, 1, hour, minute)
    rows = [
        (1, at(1, 30), 179.0, 0.0), (1, at(2, 30), -179.0, 0.0),
        (2, at(3), 9.0, 5.0), (2, at(3), 8.0, 7.0), (2, at(3), 8.0, 6.0), (2, at(3, 20), 50.0, 50.0),
        (3, at(4, 30), 0.0, 0.0), (3, at(10, 31), 0.0, 0.0), (3, at(10, 40), 1.0, 0.0), (3, at(16, 40), 1.0, 0.0),
        (4, at(5, 30), 10.0, 20.0), (4, at(6, 30), -170.0, -20.0),
    ]
    fixes = spark.createDataFrame(rows, "accessid long, gpsrecord_timestamp timestamp, longitude double, latitude double")
    places = separation.hourly_places(fixes.unionAll(fixes).selectExpr("1L AS group_id", "*")).collect()
    found = {(p.accessid, p.hour): (round(p.lon, 6), round(p.lat, 6)) for p in places}
    assert len(found) == len(places)
    assert abs(found.pop((1, at(2)))[0]) == 180.0
    assert found == {(2, at(3)): (8.0, 6.0), **{(3, at(h)): (1.0, 0.0) for h in range(11, 17)}}
