"""The outcome of every vessel group against step-by-step filters."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.compare import assert_same_rows, duck
from twinfix.plans import outcome, report

AS_OF = dt.date(2024, 8, 1)


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_outcomes_equal_reference_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    found = outcome.group_report_outcome(spark, data_dir, AS_OF)
    assert assert_same_rows(found, duck(data_dir), outcome.GROUP_REPORT_OUTCOME_SQL) > 0
    shown = {r.group_id_t1 for r in report.sim_pair_report(spark, data_dir, AS_OF).select("group_id_t1").collect()}
    assert {r.group_id for r in found.where("outcome = 'reported'").collect()} == shown
