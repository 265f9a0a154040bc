"""Properties of the band join and shape checks of the physical plans."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import random

import pytest
from pyspark.sql import functions as F

from twinfix.operators.pairing import time_band_pairs
from twinfix.plans import movement, pair_analytics, report

AS_OF = dt.date(2024, 8, 1)


def _random_members(spark, seed: int, n: int = 600):
    rng = random.Random(seed)
    base = dt.datetime(2024, 3, 1)
    rows = []
    for _ in range(n):
        # Times on whole minutes and hour edges so that band and bucket edges are hit.
        minutes = rng.choice([rng.randrange(0, 3 * 24 * 60), rng.randrange(0, 72) * 60])
        ts = base + dt.timedelta(minutes=minutes, seconds=rng.choice([0, 0, 1, 59]))
        rows.append((rng.randrange(3), 100 + rng.randrange(4), ts, rng.uniform(-5, 5), rng.uniform(-5, 5),
                     dt.date(2024, 3, 1), 1))
    return spark.createDataFrame(
        rows,
        "group_id long, accessid long, gpsrecord_timestamp timestamp, longitude double, "
        "latitude double, month_start date, period int",
    )


def _naive(members, minutes: int):
    a = members.select([F.col(c).alias(f"a_{c}") for c in members.columns])
    b = members.select([F.col(c).alias(f"b_{c}") for c in members.columns])
    cond = (
        (F.col("a_group_id") == F.col("b_group_id"))
        & (F.col("a_month_start") == F.col("b_month_start"))
        & (F.col("a_period") == F.col("b_period"))
        & (F.col("a_accessid") != F.col("b_accessid"))
        & (F.abs(F.unix_micros("a_gpsrecord_timestamp") - F.unix_micros("b_gpsrecord_timestamp"))
           <= minutes * 60_000_000)
    )
    return a.join(b, cond).select(
        "a_group_id", "a_accessid", "a_gpsrecord_timestamp", "b_accessid", "b_gpsrecord_timestamp"
    )


@pytest.mark.parametrize("seed,minutes", [(1, 60), (2, 60), (3, 5), (4, 0)])
def test_bucketed_band_join_equals_naive_join(spark, seed, minutes):
    members = _random_members(spark, seed)
    got = time_band_pairs(members, dt.timedelta(minutes=minutes)).select(
        "group_id", "objectid_t1", "noted_datetime_t1", "objectid_t2", "noted_datetime_t2"
    )
    want = _naive(members, minutes)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_band_pairs_are_symmetric(spark):
    pairs = time_band_pairs(_random_members(spark, 5))
    swapped = pairs.select(
        "group_id", "month_start", "period",
        F.col("objectid_t2").alias("objectid_t1"), F.col("noted_datetime_t2").alias("noted_datetime_t1"),
        F.col("longitude_t2").alias("longitude_t1"), F.col("latitude_t2").alias("latitude_t1"),
        F.col("objectid_t1").alias("objectid_t2"), F.col("noted_datetime_t1").alias("noted_datetime_t2"),
        F.col("longitude_t1").alias("longitude_t2"), F.col("latitude_t1").alias("latitude_t2"),
    )
    assert pairs.exceptAll(swapped).count() == 0


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize(
    "job",
    [report.sim_pair_report, report.band_pair_metrics, pair_analytics.nearest_partner_report,
     pair_analytics.cross_group_proximity, movement.voyage_sessions],
    ids=lambda f: f.__name__,
)
def test_plans_have_no_cartesian_or_nested_loop_join(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_report_plan_limits_each_slot_before_the_shuffle(spark, sf_small):
    df = report.sim_pair_report(spark, sf_small, AS_OF)
    df.write.format("noop").mode("overwrite").save()
    plan = _plan(df)
    assert "WindowGroupLimit" in plan
    assert "PushedFilters: [IsNotNull(gpsrecord_timestamp), GreaterThanOrEqual(gpsrecord_timestamp" in plan
    assert "ReadSchema: struct<accessid:bigint,gpsrecord_timestamp:timestamp,longitude:double,latitude:double>" in plan


def _dense_members(spark, seed: int, n: int = 900):
    """Made-up reports: up to four SIMs per group, repeated times, null coordinates."""
    rng = random.Random(seed)
    base = dt.datetime(2024, 3, 1)
    rows = []
    for _ in range(n):
        minutes = rng.choice([rng.randrange(0, 2 * 24 * 60), rng.randrange(0, 48) * 60, 120])
        ts = base + dt.timedelta(minutes=minutes, seconds=rng.choice([0, 0, 30, 59]))
        lon = rng.choice([None, 1.0, 2.0, rng.uniform(-3, 3)])
        lat = rng.choice([None, 0.5, rng.uniform(-3, 3)])
        group = rng.randrange(3)
        rows.append((group, 100 + rng.randrange(1 + group + 1), ts, lon, lat, dt.date(2024, 3, 1),
                     rng.choice([1, 2])))
    return spark.createDataFrame(
        rows,
        "group_id long, accessid long, gpsrecord_timestamp timestamp, longitude double, "
        "latitude double, month_start date, period int",
    )


@pytest.mark.parametrize("seed,minutes", [(11, 60), (12, 60), (13, 1), (14, 0)])
def test_kept_pair_lookup_equals_pair_listing(spark, seed, minutes):
    from twinfix.operators.pairing import (
        PAIR_COLUMNS,
        SLOT_KEYS,
        representative_pair,
        representative_pair_of_members,
    )

    members = _dense_members(spark, seed)
    tol = dt.timedelta(minutes=minutes)
    want = representative_pair(time_band_pairs(members, tol, order=">")).select(*SLOT_KEYS, *PAIR_COLUMNS)
    got = representative_pair_of_members(members, tol).select(*SLOT_KEYS, *PAIR_COLUMNS)
    assert want.count() > 0
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_pair_counts_equal_listed_pairs(spark):
    from twinfix.operators.pairing import SLOT_KEYS, count_band_pairs

    members = _dense_members(spark, 21, 1200)
    got = {
        (r["group_id"], r["month_start"], r["period"], r["tolerance_minutes"]): r["pairs"]
        for r in count_band_pairs(members, (0, 1, 5, 60)).collect()
    }
    for minutes in (0, 1, 5, 60):
        listed = time_band_pairs(members, dt.timedelta(minutes=minutes), order=">")
        for r in listed.groupBy(*SLOT_KEYS).count().collect():
            assert got.pop((r["group_id"], r["month_start"], r["period"], minutes)) == r["count"]
    assert not got


def test_nearest_partner_lookup_equals_brute_force(spark):
    from pyspark.sql import Window

    from twinfix.operators.pairing import nearest_partners

    members = _dense_members(spark, 31, 900)
    ranks = (
        members.select("group_id", "accessid").distinct()
        .withColumn("_r", F.dense_rank().over(Window.partitionBy("group_id").orderBy("accessid")))
        .withColumn("_k", F.count(F.lit(1)).over(Window.partitionBy("group_id")))
    )
    got = nearest_partners(members.join(ranks, ["group_id", "accessid"])).select(
        "group_id", "accessid", "gpsrecord_timestamp", "longitude", "latitude",
        "partner_accessid", "partner_time", "p_lon", "p_lat",
    )
    key = ["group_id", "accessid", "gpsrecord_timestamp", "longitude", "latitude"]
    a = members.select(*key).distinct()
    b = members.select(
        F.col("group_id").alias("g"), F.col("accessid").alias("partner_accessid"),
        F.col("gpsrecord_timestamp").alias("partner_time"), F.col("longitude").alias("p_lon"),
        F.col("latitude").alias("p_lat"),
    )
    gap = F.abs(F.unix_micros("gpsrecord_timestamp") - F.unix_micros("partner_time"))
    cand = a.join(b, (F.col("group_id") == F.col("g")) & (F.col("accessid") != F.col("partner_accessid"))
                  & (gap <= 3_600_000_000), "left")
    w = Window.partitionBy(*key).orderBy(
        gap.asc_nulls_last(), F.col("partner_time").asc_nulls_last(),
        F.col("partner_accessid").asc_nulls_last(), F.col("p_lon").asc_nulls_last(),
        F.col("p_lat").asc_nulls_last(),
    )
    want = cand.withColumn("_rk", F.row_number().over(w)).where("_rk = 1").select(
        *key, "partner_accessid", "partner_time", "p_lon", "p_lat"
    )
    assert want.count() == got.count() > 0
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_proximity_join_equals_brute_force_near_poles_and_antimeridian(spark):
    from twinfix.operators.proximity import proximity_pairs

    rng = random.Random(41)
    base = dt.datetime(2024, 3, 1)
    rows = []
    for i in range(700):
        # Made-up positions clustered where cells wrap or change: the antimeridian,
        # the poles, the equator, cell edges in time.
        lat0, lon0 = rng.choice([(0.0, 179.995), (0.0, -179.995), (80.0, 10.0), (89.99, 0.0),
                                 (-79.995, 45.0), (10.0, 20.0)])
        lat = max(-90.0, min(90.0, lat0 + rng.uniform(-0.02, 0.02)))
        lon = ((lon0 + rng.uniform(-0.05, 0.05) + 180.0) % 360.0) - 180.0
        ts = base + dt.timedelta(minutes=rng.randrange(0, 60), seconds=rng.choice([0, 30, 59]))
        rows.append((i, ts, lon, lat))
    pts = spark.createDataFrame(rows, "id long, ts timestamp, lon double, lat double")
    left = pts.select(F.col("id").alias("id_l"), F.col("ts").alias("ts_l"),
                      F.col("lon").alias("lon_l"), F.col("lat").alias("lat_l"))
    right = pts.select(F.col("id").alias("id_r"), F.col("ts").alias("ts_r"),
                       F.col("lon").alias("lon_r"), F.col("lat").alias("lat_r"))
    tol = dt.timedelta(minutes=10)
    got = proximity_pairs(left, right, tol, 1.0).select("id_l", "id_r")
    from twinfix.functions.geo import distance_miles

    want = (
        left.join(right, F.abs(F.unix_micros("ts_l") - F.unix_micros("ts_r")) <= 600_000_000)
        .where(distance_miles("lon_l", "lat_l", "lon_r", "lat_r") <= 1.0)
        .select("id_l", "id_r")
    )
    assert want.count() > 700
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
