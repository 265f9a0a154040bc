"""The report stages against naive reference SQL on the sample tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, duck
from twinfix.plans import report
import datetime as dt

AS_OF = dt.date(2024, 8, 1)

CASES = [
    ("active_snapshot", report.ACTIVE_SNAPSHOT_SQL),
    ("two_sim_groups", report.TWO_SIM_GROUPS_SQL),
    ("group_roster", report.GROUP_ROSTER_SQL),
    ("period_slices", report.PERIOD_SLICES_SQL),
    ("member_positions", report.MEMBER_POSITIONS_SQL),
    ("time_band_pairs", report.TIME_BAND_PAIRS_SQL),
    ("representative_pair", report.REPRESENTATIVE_PAIR_SQL),
    ("band_pair_metrics", report.BAND_PAIR_METRICS_SQL),
    ("sim_pair_report", report.SIM_PAIR_REPORT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_stage_matches_reference_sql(spark, request, which, name, sql):
    data_dir = request.getfixturevalue(which)
    df = getattr(report, name)(spark, data_dir, AS_OF)
    assert_same_rows(df, duck(data_dir), sql)
