"""Snapshot and roster audits against reference SQL on the sample tables."""

from __future__ import annotations

import datetime as dt
import unicodedata

import pytest

from tests.compare import assert_same_rows, duck
from twinfix.plans import roster_audits as ra

AS_OF = dt.date(2024, 8, 1)

DATED = [
    ("dropped_shared_groups", ra.DROPPED_SHARED_GROUPS_SQL),
    ("group_size_census", ra.GROUP_SIZE_CENSUS_SQL),
    ("odd_size_groups", ra.ODD_SIZE_GROUPS_SQL),
    ("roster_multiplicity", ra.ROSTER_MULTIPLICITY_SQL),
    ("roster_installation_gaps", ra.ROSTER_INSTALLATION_GAPS_SQL),
    ("unmatched_position_sims", ra.UNMATCHED_POSITION_SIMS_SQL),
    ("silent_roster_sims", ra.SILENT_ROSTER_SIMS_SQL),
    ("mixed_plan_groups", ra.MIXED_PLAN_GROUPS_SQL),
    ("pre_install_positions", ra.PRE_INSTALL_POSITIONS_SQL),
    ("customer_account_gaps", ra.CUSTOMER_ACCOUNT_GAPS_SQL),
    ("monthly_roster", ra.MONTHLY_ROSTER_SQL),
    ("report_by_monthly_roster", ra.REPORT_BY_MONTHLY_ROSTER_SQL),
]
UNDATED = [
    ("subscription_snapshot_check", ra.SUBSCRIPTION_SNAPSHOT_CHECK_SQL),
    ("snapshot_dedup", ra.SNAPSHOT_DEDUP_SQL),
    ("imsi_format_audit", ra.IMSI_FORMAT_AUDIT_SQL),
    ("sim_membership_changes", ra.SIM_MEMBERSHIP_CHANGES_SQL),
]


@pytest.mark.parametrize("name,sql", DATED, ids=[c[0] for c in DATED])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_dated_audit_matches_reference_sql(spark, request, which, name, sql):
    data_dir = request.getfixturevalue(which)
    df = getattr(ra, name)(spark, data_dir, AS_OF)
    assert_same_rows(df, duck(data_dir), sql)


@pytest.mark.parametrize("name,sql", UNDATED, ids=[c[0] for c in UNDATED])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_audit_matches_reference_sql(spark, request, which, name, sql):
    data_dir = request.getfixturevalue(which)
    df = getattr(ra, name)(spark, data_dir)
    assert_same_rows(df, duck(data_dir), sql)


def test_plan_name_audit_matches_python_rules(spark, odd_dir):
    """Brute force: count names in pandas and apply the rules with plain Python."""
    products = spark.read.parquet(f"{odd_dir}/instance_products.parquet").toPandas()
    counts = products["subscription_plan_name"].value_counts(dropna=False)
    expected = {}
    for name, n in counts.items():
        name = None if not isinstance(name, str) else name
        lowered = None if name is None else name.translate(
            str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
        matched = name is not None and "fb" in lowered
        look = (not matched) and name is not None and "fb" in unicodedata.normalize("NFKC", name).lower()
        expected[name] = (matched, look, int(n))
    rows = ra.plan_name_match_audit(spark, odd_dir).collect()
    got = {r["subscription_plan_name"]: (r["matched"], r["lookalike"], r["instances"]) for r in rows}
    assert got == expected
    assert any(v[1] for v in got.values()), "the sample holds a full-width look-alike"
