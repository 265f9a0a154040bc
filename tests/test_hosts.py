"""Hosts of SIMs outside the roster, and the split join they are found with."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tests.compare import assert_same_rows, duck
from twinfix.operators.proximity import brief_stays, proximity_pairs
from twinfix.plans import hosts

START = dt.datetime(2024, 3, 1)
TEN_MINUTES = dt.timedelta(minutes=10)


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_hosts_equal_reference_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    found = hosts.unlisted_sim_hosts(spark, data_dir, dt.date(2024, 8, 1))
    assert assert_same_rows(found, duck(data_dir), hosts.UNLISTED_SIM_HOSTS_SQL) > 0


def crowd(rng: random.Random, parties: int, reports: int) -> list[tuple]:
    """Made-up reports: most at exactly (0, 0), some up to two miles away, over three hours."""
    return [
        (rng.randrange(parties), START + dt.timedelta(seconds=rng.randrange(10_800)),
         0.0 if rng.random() < 0.8 else rng.uniform(-0.03, 0.03), 0.0)
        for _ in range(reports)
    ]


def test_crowded_cells_lose_and_double_no_pair(spark):
    rng = random.Random(7)
    left = spark.createDataFrame(crowd(rng, 30, 600), "a long, ts_l timestamp, lon_l double, lat_l double").distinct()
    right = spark.createDataFrame(crowd(rng, 30, 300), "b long, ts_r timestamp, lon_r double, lat_r double").distinct()
    whole = proximity_pairs(left, right, TEN_MINUTES, 1.0)
    split = proximity_pairs(left, right, TEN_MINUTES, 1.0, max_cell_rows=7)
    assert whole.count() > 1000
    assert whole.exceptAll(split).isEmpty() and split.exceptAll(whole).isEmpty()


def test_stays_meet_whenever_their_reports_do(spark):
    """Thousands of reports at (0, 0) become a few stays, which give the same days together."""
    rng = random.Random(11)
    columns = "party long, gpsrecord_timestamp timestamp, longitude double, latitude double"
    sims, groups = crowd(rng, 200, 5000), crowd(rng, 200, 400)
    # A meeting at exactly ten minutes counts, one a second longer does not.
    sims += [(900, START, 50.0, 5.0), (901, START, 60.0, 5.0)]
    groups += [(900, START + TEN_MINUTES, 50.0, 5.0), (901, START + TEN_MINUTES + dt.timedelta(seconds=1), 60.0, 5.0)]

    def stays(rows: list[tuple], key: str):
        df = spark.createDataFrame(rows, columns).withColumnRenamed("party", key)
        return df, brief_stays(df, [key], "gpsrecord_timestamp", "longitude", "latitude", TEN_MINUTES)

    (all_sims, few_sims), (all_groups, few_groups) = stays(sims, "accessid"), stays(groups, "group_id")
    found = {tuple(r) for r in hosts.days_together(few_sims, few_groups, max_cell_rows=100).collect()}
    want = {tuple(r) for r in hosts.days_together(all_sims, all_groups).collect()}
    assert found == want
    assert (900, 900, START.date()) in found and not any(sim == 901 for sim, _, _ in found)
