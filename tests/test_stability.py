"""Kept pairs of the run on the 1st and the run on the 9th against separate runs."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.compare import assert_same_rows, duck
from twinfix.plans import stability


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_stability_equals_separate_runs(spark, request, which):
    data_dir = request.getfixturevalue(which)
    found = stability.kept_pair_stability(spark, data_dir, dt.date(2024, 8, 1))
    assert assert_same_rows(found, duck(data_dir), stability.KEPT_PAIR_STABILITY_SQL) > 0
    assert found.where("changed > 0").count() > 0
