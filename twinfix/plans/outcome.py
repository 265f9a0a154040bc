"""Why a vessel group is or is not in the report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinfix.functions.calendar import add_months, snapshot_month
from twinfix.functions.text import contains_ignoring_ascii_case
from twinfix.operators.joins import broadcast_if_bounded
from twinfix.operators.membership import active_snapshot, group_roster, groups_of_size, roster_sim_keys, tag_members
from twinfix.operators.pairing import representative_pair_of_members
from twinfix.operators.periods import period_slices
from twinfix.plans.context import POSITION_COLUMNS, open_sources
from twinfix.plans.report import KEPT_SQL
from twinfix.session import checkpoint_dir

#: What stopped a group that passed this many of the report's steps.
OUTCOMES = ("no_snapshot", "not_active", "other_plan", "not_closing_base", "not_two_sims", "not_rostered",
            "not_installed", "no_reports", "no_pair", "reported")


def group_report_outcome(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """For every vessel group, whether the report shows it or which step dropped it first.

    Every table that a group can appear in says how far its rows got; a group's
    outcome is the furthest of them, found in one aggregate.
    """
    src, as_of = open_sources(spark, source_dir, as_of)
    checkpoint_dir(spark)
    month = snapshot_month(as_of)
    subs = src.subscriptions.where(
        (F.col("view_month") >= F.lit(month)) & (F.col("view_month") < F.lit(add_months(month, 1)))
    ).select("instance_id", "status", "is_closing_base")
    products = src.products.where(F.col("group_id").isNotNull()).select(
        "group_id", "instance_id", contains_ignoring_ascii_case("subscription_plan_name", "FB").alias("plan")
    )
    step = (
        F.when(F.col("status").isNull() | (F.col("status") != "Active"), 1)
        .when(~F.coalesce("plan", F.lit(False)), 2)
        .when(F.coalesce(F.col("is_closing_base") != 1, F.lit(True)), 3)
        .otherwise(4)
    )
    snapshot = products.join(subs, "instance_id").select("group_id", step.alias("step"))

    active = active_snapshot(src.subscriptions, src.products, as_of)
    two_sims = groups_of_size(active, 2).where("group_id is not null")
    roster = group_roster(active, src.customers, two_sims).checkpoint()
    installed = F.when(F.col("installed_at").isNotNull(), 7).otherwise(6)
    sims = broadcast_if_bounded(roster_sim_keys(roster, ranked=True).checkpoint(), 2_000_000)
    members = tag_members(period_slices(src.positions.select(*POSITION_COLUMNS), as_of), sims, ranked=True)
    reached = (
        products.select("group_id", F.lit(0).alias("step"))
        .unionByName(snapshot)
        .unionByName(two_sims.select("group_id", F.lit(5).alias("step")))
        .unionByName(roster.select("group_id", installed.alias("step")))
        .unionByName(members.select("group_id", F.lit(8).alias("step")))
        .unionByName(representative_pair_of_members(members).select("group_id", F.lit(9).alias("step")))
        .groupBy("group_id")
        .agg(F.max("step").alias("step"))
    )
    sizes = products.groupBy("group_id").agg(F.countDistinct("instance_id").alias("instances"))
    outcome = F.element_at(F.array(*(F.lit(o) for o in OUTCOMES)), F.col("step") + 1)
    return sizes.join(reached, "group_id").select("group_id", outcome.alias("outcome"), "instances")


# Reference SQL (DuckDB) at as_of 2024-08-01: the steps one after another.
GROUP_REPORT_OUTCOME_SQL = "WITH " + KEPT_SQL + """,
joined AS (
    SELECT p.group_id, s.status, s.is_closing_base, p.subscription_plan_name AS plan
    FROM instance_products p JOIN monthly_subscriptions s USING (instance_id)
    WHERE date_trunc('month', s.view_month) = DATE '2024-07-01'
),
active AS (SELECT * FROM joined WHERE status = 'Active'),
on_plan AS (
    SELECT * FROM active
    WHERE contains(translate(plan, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'fb')
),
closing AS (SELECT * FROM on_plan WHERE is_closing_base = 1)
SELECT group_id,
       CASE WHEN group_id NOT IN (SELECT group_id FROM joined WHERE group_id IS NOT NULL) THEN 'no_snapshot'
            WHEN group_id NOT IN (SELECT group_id FROM active WHERE group_id IS NOT NULL) THEN 'not_active'
            WHEN group_id NOT IN (SELECT group_id FROM on_plan WHERE group_id IS NOT NULL) THEN 'other_plan'
            WHEN group_id NOT IN (SELECT group_id FROM closing WHERE group_id IS NOT NULL) THEN 'not_closing_base'
            WHEN group_id NOT IN (SELECT group_id FROM two_sim WHERE group_id IS NOT NULL) THEN 'not_two_sims'
            WHEN group_id NOT IN (SELECT group_id FROM roster) THEN 'not_rostered'
            WHEN group_id NOT IN (SELECT group_id FROM roster WHERE installed_at IS NOT NULL) THEN 'not_installed'
            WHEN group_id NOT IN (SELECT group_id FROM members) THEN 'no_reports'
            WHEN group_id NOT IN (SELECT group_id FROM kept) THEN 'no_pair'
            ELSE 'reported' END AS outcome,
       count(DISTINCT instance_id) AS instances
FROM instance_products WHERE group_id IS NOT NULL GROUP BY group_id"""
