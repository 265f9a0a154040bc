"""The subscription history: equal to a full build however its months are added."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duck
from twinfix.plans import history
from twinfix.sources.tables import Sources


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_history_equals_reference_sql(spark, request, scratch_dir, which):
    data_dir = request.getfixturevalue(which)
    target = f"{scratch_dir}/h"
    for _ in range(2):
        found = history.subscription_history(spark, data_dir, target)
        assert assert_same_rows(found, duck(data_dir), history.SUBSCRIPTION_HISTORY_SQL) > 0


def test_newest_month_can_be_replaced(spark, odd_dir, scratch_dir):
    subs = Sources(spark, odd_dir).subscriptions
    target, june, july = f"{scratch_dir}/h", dt.date(2024, 6, 1), dt.date(2024, 7, 1)
    history.add_month(spark, subs, june, target)
    before = history.read_history(spark, target).collect()
    # A made-up first delivery of July in which all plans had another name.
    wrong = subs.withColumn("scap_subscription_plan_name", F.lit("other"))
    history.add_month(spark, wrong, july, target)
    assert history.read_history(spark, target).where("months = 2").count() == 0
    history.add_month(spark, subs, july, target)
    found = history.read_history(spark, target)
    assert found.where("scap_subscription_plan_name = 'other'").count() == 0
    assert found.where("months = 2 and is_current").count() > 0
    assert found.where("valid_from = '2024-06-01'").count() == len(before)
    with pytest.raises(ValueError):
        history.add_month(spark, subs, june, target)
