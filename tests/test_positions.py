"""Position ingest and quality jobs against reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.compare import assert_same_rows, duck
from twinfix.plans import position_quality as pq

AS_OF = dt.date(2024, 8, 1)

UNDATED = [
    ("position_quarantine", pq.POSITION_QUARANTINE_SQL),
    ("position_dedup", pq.POSITION_DEDUP_SQL),
    ("late_arrival_audit", pq.LATE_ARRIVAL_AUDIT_SQL),
]
DATED = [
    ("reports_per_sim_month", pq.REPORTS_PER_SIM_MONTH_SQL),
    ("top_reporting_sims", pq.TOP_REPORTING_SIMS_SQL),
    ("report_freshness", pq.REPORT_FRESHNESS_SQL),
]


@pytest.mark.parametrize("name,sql", UNDATED, ids=[c[0] for c in UNDATED])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(getattr(pq, name)(spark, data_dir), duck(data_dir), sql)


@pytest.mark.parametrize("name,sql", DATED, ids=[c[0] for c in DATED])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_dated_matches_reference_sql(spark, request, which, name, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(getattr(pq, name)(spark, data_dir, AS_OF), duck(data_dir), sql)


def test_ingest_writes_month_partitions_and_reruns_cleanly(spark, odd_dir, scratch_dir):
    first = pq.position_ingest(spark, odd_dir, scratch_dir)
    n = assert_same_rows(first, duck(odd_dir), pq.POSITION_INGEST_SQL)
    again = pq.position_ingest(spark, odd_dir, scratch_dir)
    assert again.count() == n
    import os

    from twinfix.sources.sinks import latest_version, read_published

    version = latest_version(spark, f"{scratch_dir}/clean_positions")
    folder = f"{scratch_dir}/clean_positions/versions/{version}"
    parts = [p for p in os.listdir(folder) if p.startswith("month_start=")]
    assert len(parts) >= 6
    quarantined = read_published(spark, f"{scratch_dir}/position_quarantine")
    assert quarantined.count() == pq.position_quarantine(spark, odd_dir).count()
