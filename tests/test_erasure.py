"""Erased accounts leave every stored table, and stay out of it."""

from __future__ import annotations

import datetime as dt

from twinfix.plans import erasure

AS_OF = dt.date(2024, 8, 1)


def same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_shared_and_miswritten_sims(spark):
    """A SIM that was also another customer's stays; numbers are made up for the test."""
    sims = [f"90199000000000{n}" for n in range(6)]
    rows = [(1, sims[0]), (1, f" 0{sims[0]}"), (None, sims[0]), (1, sims[1]), (2, f"{sims[1]} "), (3, sims[2]),
            (1, "12"), (1, None), (2, sims[3])]
    subscriptions = spark.createDataFrame(rows, "provisioning_account_id long, primary_network_name string")
    found = {r[0] for r in erasure.sims_of_accounts(subscriptions, [1, 3]).collect()}
    assert found == {int(sims[0]), int(sims[2])}
