"""Shared building blocks of the jobs: sources, run date, roster, member positions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from twinfix.operators.membership import (
    active_snapshot,
    group_roster,
    groups_of_size,
    member_positions,
)
from twinfix.operators.periods import period_slices
from twinfix.session import ensure_utc
from twinfix.sources.tables import Sources, latest_run_date

POSITION_COLUMNS = ("accessid", "gpsrecord_timestamp", "longitude", "latitude")


def open_sources(spark: SparkSession, source_dir: str, as_of: dt.date | None) -> tuple[Sources, dt.date]:
    """Sources of a job and its run date (the month after the newest snapshot if not given)."""
    ensure_utc(spark)
    src = Sources(spark, source_dir)
    return src, (as_of or latest_run_date(src.subscriptions))


def open_tables(spark: SparkSession, source_dir: str) -> Sources:
    """Sources of a job that does not depend on a run date."""
    ensure_utc(spark)
    return Sources(spark, source_dir)


def roster_for(src: Sources, as_of: dt.date, size: int = 2, at_least: bool = False,
               plan_text: str = "FB") -> DataFrame:
    """The pairing roster: snapshot rows of qualifying groups with an existing account."""
    snap = active_snapshot(src.subscriptions, src.products, as_of, plan_text)
    return group_roster(snap, src.customers, groups_of_size(snap, size, at_least))


def slices_for(src: Sources, as_of: dt.date, months: int = 6) -> DataFrame:
    return period_slices(src.positions, as_of, months)


def members_for(src: Sources, as_of: dt.date, roster: DataFrame | None = None,
                ranked: bool = False) -> DataFrame:
    """Sliced reports of rostered, installed SIMs tagged with their group.

    With ``ranked``, each row also carries its SIM's rank in the group
    (``_r``) and the group's SIM count (``_k``).
    """
    if roster is None:
        roster = roster_for(src, as_of)
    slices = period_slices(src.positions.select(*POSITION_COLUMNS), as_of)
    return member_positions(slices, roster, ranked=ranked)
