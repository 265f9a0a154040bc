"""Hand-built cases for the pairing report.

All tables here are made up for the tests: a few SIMs, plans and reports per
case, written to a scratch folder and run through the real jobs.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest

from twinfix.operators.periods import month_calendar
from twinfix.plans import report
from twinfix.sources.schemas import SCHEMAS

AS_OF = dt.date(2024, 2, 1)
JAN = dt.date(2024, 1, 1)
INSTALLED = dt.datetime(2023, 1, 1)


def sub(instance, account=1, name=None, installed=INSTALLED, status="Active", closing=1, scap=None):
    name = str(900000000000000 + instance) if name is None else name
    return (instance, account, JAN, status, closing, name, installed, scap, None, None)


def prod(instance, group, plan_id=1, plan="FB Standard"):
    return (instance, "Maritime", "Cluster", "Pack", plan_id, plan, group)


def pos(sim, when, lon=0.0, lat=0.0):
    return (900000000000000 + sim, when, lon, lat, 10.0, 90.0, when)


def build(spark, folder, subs, prods, positions, customers=((1,),)):
    tables = {
        "monthly_subscriptions": subs,
        "instance_products": prods,
        "instance_customers": [(c[0], "Made-up Shipping", "NO", INSTALLED) for c in customers],
        "position_reports": positions,
        "group_reviews": [],
    }
    for name, rows in tables.items():
        spark.createDataFrame(list(rows), SCHEMAS[name]).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet"
        )
    return folder


def two_sims(group=7):
    return [sub(1), sub(2)], [prod(1, group), prod(2, group)]


def run(spark, folder):
    return sorted(
        report.sim_pair_report(spark, folder, AS_OF).collect(),
        key=lambda r: (r["group_id_t1"], r["noted_datetime_t1"]),
    )


def at(day, hour, minute=0, second=0):
    return dt.datetime(2024, 1, day, hour, minute, second)


def test_basic_pair(spark, scratch_dir):
    subs, prods = two_sims()
    rows = run(spark, build(spark, scratch_dir, subs, prods,
                            [pos(1, at(5, 12), 0.0, 0.0), pos(2, at(5, 12, 30), 1.0, 0.0)]))
    assert len(rows) == 1
    r = rows[0]
    assert r["objectid_t1"] == 900000000000002 and r["time_window_in_hour"] == 2
    assert r["between_two_accessid_minutes"] == 30
    assert math.isclose(r["distance_miles"], 69.093287, abs_tol=1e-6)
    assert r["geopoint1"] == "POINT(1.000000 0.000000)" and r["geopoint2"] == "POINT(0.000000 0.000000)"
    assert r["minus"] == at(5, 11, 30) and r["plus"] == at(5, 13, 30) and r["group_id_rank"] == 1


def test_ties_take_the_earliest_first_report(spark, scratch_dir):
    subs, prods = two_sims()
    reports = [pos(1, at(5, 12)), pos(2, at(5, 12, 40)), pos(2, at(5, 12, 20)), pos(1, at(5, 12, 50))]
    rows = run(spark, build(spark, scratch_dir, subs, prods, reports))
    assert [(r["noted_datetime_t1"], r["noted_datetime_t2"]) for r in rows] == [(at(5, 12, 20), at(5, 12))]


def test_one_row_per_period_and_none_across_edges(spark, scratch_dir):
    subs, prods = two_sims()
    reports = [
        pos(1, at(5, 1)), pos(2, at(5, 1, 5)),
        pos(1, at(15, 1)), pos(2, at(15, 1, 5)),
        pos(1, at(25, 1)), pos(2, at(25, 1, 5)),
        pos(1, at(10, 23, 50)), pos(2, at(11, 0, 10)),  # straddles the 10th/11th edge
        pos(1, at(31, 23, 50)), pos(2, dt.datetime(2024, 2, 1, 0, 10)),  # straddles a month end
    ]
    rows = run(spark, build(spark, scratch_dir, subs, prods, reports))
    assert [r["noted_datetime_t1"].day for r in rows] == [5, 15, 25]


def test_band_edge_is_inclusive_at_sixty_minutes(spark, scratch_dir):
    subs, prods = two_sims()
    reports = [pos(2, at(3, 10)), pos(1, at(3, 11)),  # exactly 60 min: paired
               pos(2, at(13, 10)), pos(1, at(13, 11, 0, 1))]  # 60 min 1 s: not paired
    rows = run(spark, build(spark, scratch_dir, subs, prods, reports))
    assert len(rows) == 1 and rows[0]["between_two_accessid_minutes"] == 60


def test_far_apart_pairs_are_kept_and_antimeridian_is_near(spark, scratch_dir):
    subs, prods = two_sims()
    reports = [pos(1, at(5, 1), 0.0, 0.0), pos(2, at(5, 1), 180.0, 0.0),
               pos(1, at(15, 1), 179.5, 0.0), pos(2, at(15, 1), -179.5, 0.0)]
    rows = run(spark, build(spark, scratch_dir, subs, prods, reports))
    assert len(rows) == 2
    assert rows[0]["distance_miles"] > 12000
    assert math.isclose(rows[1]["distance_miles"], 69.093287, abs_tol=1e-6)


def test_invalid_coordinates_give_null_distance_and_point(spark, scratch_dir):
    subs, prods = two_sims()
    reports = [pos(1, at(5, 1), 0.0, None), pos(2, at(5, 1), 0.0, 0.0),
               pos(1, at(15, 1), 0.0, 91.0), pos(2, at(15, 1), 0.0, 0.0)]
    rows = run(spark, build(spark, scratch_dir, subs, prods, reports))
    assert len(rows) == 2
    assert all(r["distance_miles"] is None for r in rows)
    assert rows[0]["geopoint2"] is None and rows[1]["geopoint2"] is None


def test_group_size_rules(spark, scratch_dir):
    no_number = (5, 1, JAN, "Active", 1, None, INSTALLED, None, None, None)
    subs = [sub(1), sub(2), sub(3), sub(4), no_number, sub(6), sub(6), sub(7), sub(8), sub(9)]
    prods = [
        prod(1, 10),  # one SIM: out
        prod(2, 20), prod(3, 20), prod(4, 20),  # three SIMs: out
        prod(7, 30), prod(8, 30), prod(5, 30),  # two SIMs and a null: in
        prod(6, 40),  # one SIM listed twice: counts as two, cannot pair
        prod(9, 50, plan="Other"),  # plan text does not match: out
    ]
    folder = build(spark, scratch_dir, subs, prods, [pos(6, at(5, 1)), pos(6, at(5, 1, 10))])
    got = {r["group_id"] for r in report.two_sim_groups(spark, folder, AS_OF).collect()}
    assert got == {30, 40}
    assert run(spark, folder) == []


def test_sim_numbers_match_only_as_exact_text(spark, scratch_dir):
    subs = [sub(1, name="007"), sub(2, name=" 900000000000002")]
    prods = [prod(1, 7), prod(2, 7)]
    reports = [(7, at(5, 1), 0.0, 0.0, 1.0, 1.0, at(5, 1)), pos(2, at(5, 1))]
    folder = build(spark, scratch_dir, subs, prods, reports)
    assert report.member_positions(spark, folder, AS_OF).count() == 0


def test_accounts_and_installation(spark, scratch_dir):
    subs = [sub(1, account=1), sub(2, account=1), sub(3, account=2), sub(4, account=2),
            sub(5, installed=None), sub(6)]
    prods = [prod(1, 7), prod(2, 7), prod(3, 8), prod(4, 8), prod(5, 9), prod(6, 9)]
    reports = [pos(s, at(5, 1)) for s in range(1, 7)] + [pos(1, dt.datetime(2024, 1, 5, 0, 30))]
    folder = build(spark, scratch_dir, subs, prods, reports, customers=[(1,), (1,)])
    rows = run(spark, folder)
    # Group 8's account is missing; group 9's SIM 5 has no installation time;
    # the repeated account of group 7 repeats roster rows but not reports.
    assert [r["group_id_t1"] for r in rows] == [7]
    roster = report.group_roster(spark, folder, AS_OF).collect()
    assert sorted(r["group_id"] for r in roster) == [7, 7, 7, 7, 9, 9, 9, 9]


def test_report_window_is_six_full_months(spark, scratch_dir):
    subs, prods = two_sims()
    july = dt.datetime(2023, 7, 31, 12)
    aug = dt.datetime(2023, 8, 1, 12)
    feb = dt.datetime(2024, 2, 1, 12)
    reports = [pos(1, july), pos(2, july), pos(1, aug), pos(2, aug),
               pos(1, at(31, 12)), pos(2, at(31, 12)), pos(1, feb), pos(2, feb)]
    rows = run(spark, build(spark, scratch_dir, subs, prods, reports))
    assert [r["noted_datetime_t1"] for r in rows] == [aug, at(31, 12)]


def test_empty_positions_give_no_rows_and_all_columns(spark, scratch_dir):
    subs, prods = two_sims()
    df = report.sim_pair_report(spark, build(spark, scratch_dir, subs, prods, []), AS_OF)
    assert df.count() == 0 and len(df.columns) == 18


def test_calendar_ends_on_a_leap_day(spark):
    rows = month_calendar(spark, dt.date(2024, 3, 9)).collect()
    assert len(rows) == 6 and rows[-1]["month_end_date"] == dt.date(2024, 2, 29)
    assert rows[-1]["p3_start_date"] == dt.date(2024, 2, 21)


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_report_does_not_depend_on_partitioning(spark, scratch_dir, partitions):
    subs, prods = two_sims()
    reports = [pos(1 + (i % 2), at(1 + i % 28, i % 24, (7 * i) % 60), float(i % 5), float(i % 3))
               for i in range(400)]
    folder = build(spark, scratch_dir, subs, prods, reports)
    base = [tuple(r) for r in run(spark, folder)]
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        again = [tuple(r) for r in run(spark, folder)]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert again == base and len(base) <= 3
