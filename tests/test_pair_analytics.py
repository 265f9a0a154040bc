"""Pair analyses against naive reference SQL on the sample tables."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.compare import assert_same_rows, duck
from twinfix.plans import pair_analytics as pa

AS_OF = dt.date(2024, 8, 1)

CASES = [
    ("multi_sim_pair_report", pa.MULTI_SIM_PAIR_REPORT_SQL),
    ("pairing_tolerance_sweep", pa.PAIRING_TOLERANCE_SWEEP_SQL),
    ("nearest_partner_report", pa.NEAREST_PARTNER_REPORT_SQL),
    ("period_coverage", pa.PERIOD_COVERAGE_SQL),
    ("closest_pair_per_period", pa.CLOSEST_PAIR_PER_PERIOD_SQL),
    ("nearest_distance_per_period", pa.NEAREST_DISTANCE_PER_PERIOD_SQL),
    ("split_group_alerts", pa.SPLIT_GROUP_ALERTS_SQL),
    ("group_separation_summary", pa.GROUP_SEPARATION_SUMMARY_SQL),
    ("account_split_summary", pa.ACCOUNT_SPLIT_SUMMARY_SQL),
    ("period_edge_near_misses", pa.PERIOD_EDGE_NEAR_MISSES_SQL),
    ("distance_trend_by_group", pa.DISTANCE_TREND_BY_GROUP_SQL),
    ("pair_gap_histogram", pa.PAIR_GAP_HISTOGRAM_SQL),
    ("daily_group_tracks", pa.DAILY_GROUP_TRACKS_SQL),
    ("cross_group_proximity", pa.CROSS_GROUP_PROXIMITY_SQL),
    ("co_travel_components", pa.CO_TRAVEL_COMPONENTS_SQL),
    ("slot_miss_reasons", pa.SLOT_MISS_REASONS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, sql):
    data_dir = request.getfixturevalue(which)
    n = assert_same_rows(getattr(pa, name)(spark, data_dir, AS_OF), duck(data_dir), sql)
    assert n >= 0
