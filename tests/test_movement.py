"""Movement jobs against reference SQL that orders each SIM's fixes in one window."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.compare import assert_same_rows, duck
from twinfix.plans import movement as mv

AS_OF = dt.date(2024, 8, 1)

CASES = [
    ("voyage_sessions", mv.VOYAGE_SESSIONS_SQL, False),
    ("track_distance_per_sim_month", mv.TRACK_DISTANCE_PER_SIM_MONTH_SQL, False),
    ("implied_speed_outliers", mv.IMPLIED_SPEED_OUTLIERS_SQL, False),
    ("grid_density_heatmap", mv.GRID_DENSITY_HEATMAP_SQL, True),
]


@pytest.mark.parametrize("name,sql,dated", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, sql, dated):
    data_dir = request.getfixturevalue(which)
    args = (AS_OF,) if dated else ()
    assert_same_rows(getattr(mv, name)(spark, data_dir, *args), duck(data_dir), sql)


def test_sessions_cross_granule_edges(spark):
    """Made-up fixes around hour edges: gaps of exactly six hours stay in one session."""
    rows = [
        (1, dt.datetime(2024, 3, 1, 0, 59, 59)),
        (1, dt.datetime(2024, 3, 1, 6, 59, 59)),  # exactly 6 h later: same session
        (1, dt.datetime(2024, 3, 1, 13, 0, 0)),  # 6 h 0 min 1 s later: new session
        (1, dt.datetime(2024, 3, 1, 13, 0, 0)),
        (2, dt.datetime(2024, 3, 1, 1, 0, 0)),
    ]
    df = spark.createDataFrame(rows, "accessid long, gpsrecord_timestamp timestamp")
    got = sorted(tuple(r) for r in mv.sessions_of(df).collect())
    assert got == [
        (1, 1, dt.datetime(2024, 3, 1, 0, 59, 59), dt.datetime(2024, 3, 1, 6, 59, 59), 2),
        (1, 2, dt.datetime(2024, 3, 1, 13, 0, 0), dt.datetime(2024, 3, 1, 13, 0, 0), 2),
        (2, 1, dt.datetime(2024, 3, 1, 1, 0, 0), dt.datetime(2024, 3, 1, 1, 0, 0), 1),
    ]
