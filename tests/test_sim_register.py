"""SIMs that change vessel groups in the register."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.compare import assert_same_rows, duck
from twinfix.plans.sim_register import (
    FITTING_MISMATCH_REPORTS_SQL,
    SIM_SWAP_TRACKING_SQL,
    fitting_mismatch_reports,
    fitting_spans,
    sim_swap_tracking,
)


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_swaps_match_reference_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(sim_swap_tracking(spark, data_dir), duck(data_dir), SIM_SWAP_TRACKING_SQL)


def test_sim_that_moves_back_gives_two_rows(spark, tmp_path):
    """A gap does not end a stay, the row fitted last counts, and repeated rows change nothing."""
    sim = "901990000000001"  # made up for the test
    day = lambda month, n=1: dt.date(2024, month, n)
    rows = [
        (day(1), sim, 10, 1, dt.datetime(2023, 5, 1)),
        (day(3, 31), f" 0{sim} ", None, 1, dt.datetime(2023, 5, 1)),
        (day(4), sim, 20, 2, dt.datetime(2024, 4, 2)),
        (day(4), sim, 20, 2, dt.datetime(2024, 4, 2)),
        (day(4), sim, 10, 1, None),
        (day(5), sim, 11, 1, dt.datetime(2024, 5, 2)),
        (day(5), "12", 11, 2, None),
        (day(6), sim, 11, None, None),
    ]
    schema = "view_month date, primary_network_name string, instance_id long, group_id long, fitted_at timestamp"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/sim_register.parquet")
    got = sorted(map(tuple, sim_swap_tracking(spark, str(tmp_path)).collect()), key=lambda r: r[5])
    assert got == [
        (sim, 1, 2, day(1), day(3), day(4), day(4), None, 20),
        (sim, 2, 1, day(4), day(4), day(5), day(5), 20, 11),
    ]


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_fitting_mismatches_match_reference_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    found = fitting_mismatch_reports(spark, data_dir, dt.date(2024, 8, 1))
    assert assert_same_rows(found, duck(data_dir), FITTING_MISMATCH_REPORTS_SQL) > 0


def test_spans_follow_each_other(spark):
    """Of two groups at one time the larger id holds; a fitting in the same group again starts no new span."""
    sim, day = "901990000000001", lambda n: dt.datetime(2024, 3, n)  # made up for the test
    rows = [(sim, day(1), 5), (f" 0{sim}", day(1), 7), (sim, day(4), 7), (sim, day(6), 5), (sim, day(6), 5),
            (sim, None, 9), (sim, day(8), None), ("12", day(2), 5), (None, day(2), 5)]
    register = spark.createDataFrame(rows, "primary_network_name string, fitted_at timestamp, group_id long")
    spans = sorted(map(tuple, fitting_spans(register).collect()), key=lambda r: r[2])
    assert spans == [(int(sim), 7, day(1), day(6)), (int(sim), 5, day(6), None)]
