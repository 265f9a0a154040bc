"""Jobs on the monthly register of the SIMs fitted on vessels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from twinfix.functions.text import written_sim
from twinfix.operators.joins import broadcast_if_bounded
from twinfix.plans.context import members_for, open_sources, open_tables
from twinfix.plans.report import MEMBERS_SQL


def sim_swap_tracking(spark: SparkSession, source_dir: str) -> DataFrame:
    """SIM numbers that moved from one vessel group to another, with the months on each side.

    The register names one group per SIM and month: that of the row fitted last.
    Months with the same group in a row form a stay; a month that does not list
    the SIM does not end it. One row per two successive stays of a SIM, so a SIM
    that moves back gives two. Numbers are compared without white space around
    them and leading zeros; rows without a 15-digit number or a group are left out.
    """
    listed = (
        open_tables(spark, source_dir)
        .sim_register.select(written_sim("primary_network_name").alias("sim"), F.trunc("view_month", "month").alias("month"),
                             "fitted_at", "group_id", "instance_id")
        .where(F.col("sim").isNotNull() & F.col("group_id").isNotNull() & F.col("month").isNotNull())
        .groupBy("sim", "month")
        .agg(F.max(F.struct("fitted_at", "group_id", "instance_id")).alias("row"))
        .select("sim", "month", "row.group_id", "row.instance_id")
    )
    by_month = Window.partitionBy("sim").orderBy("month")
    moved = F.coalesce(F.col("group_id") != F.lag("group_id").over(by_month), F.lit(False))
    stays = (
        listed.withColumn("moved", moved.cast("int"))
        .withColumn("stay", F.sum("moved").over(by_month))
        .groupBy("sim", "stay")
        .agg(
            F.min(F.struct("month", "group_id", "instance_id")).alias("new"),
            F.max(F.struct("month", "group_id", "instance_id")).alias("last"),
        )
        .withColumn("old", F.lag(F.struct("new", "last")).over(Window.partitionBy("sim").orderBy("stay")))
    )
    return stays.where(F.col("old").isNotNull()).select(
        "sim",
        F.col("old.last.group_id").alias("old_group_id"),
        F.col("new.group_id").alias("new_group_id"),
        F.col("old.new.month").alias("old_first_month"),
        F.col("old.last.month").alias("old_last_month"),
        F.col("new.month").alias("new_first_month"),
        F.col("last.month").alias("new_last_month"),
        F.col("old.last.instance_id").alias("old_instance_id"),
        F.col("new.instance_id").alias("new_instance_id"),
    )


def fitting_spans(register: DataFrame) -> DataFrame:
    """Which vessel group carried each SIM from when to when.

    One row per SIM and fitting time, holding until the SIM's next fitting
    (``until`` is null for the last one), so the spans of a SIM never overlap.
    Of several groups fitted at one time the largest id holds. Fittings that
    repeat the group before them are merged into its span.
    """
    in_turn = Window.partitionBy("sim").orderBy("fitted_at")
    return (
        register.select(written_sim("primary_network_name").cast("bigint").alias("sim"), "fitted_at", "group_id")
        .where(F.col("sim").isNotNull() & F.col("fitted_at").isNotNull() & F.col("group_id").isNotNull())
        .groupBy("sim", "fitted_at")
        .agg(F.max("group_id").alias("fitted_group_id"))
        .withColumn("before", F.lag("fitted_group_id").over(in_turn))
        .where(~F.col("fitted_group_id").eqNullSafe(F.col("before")))
        .select("sim", "fitted_group_id", "fitted_at", F.lead("fitted_at").over(in_turn).alias("until"))
    )


def fitting_mismatch_reports(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Reports that pairing counts for one vessel group while the SIM was fitted on another.

    The roster of the last month labels all six months, so a SIM that changed
    vessels brings reports of its earlier vessel along. One row per group, SIM
    and other vessel, with the share of the SIM's reports it concerns.
    """
    src, as_of = open_sources(spark, source_dir, as_of)
    members = members_for(src, as_of).select("group_id", "accessid", "gpsrecord_timestamp")
    spans = broadcast_if_bounded(fitting_spans(src.sim_register), 2_000_000)
    fix = F.col("gpsrecord_timestamp")
    on_board = (
        (F.col("accessid") == F.col("sim"))
        & (fix >= F.col("fitted_at"))
        & (F.col("until").isNull() | (fix < F.col("until")))
    )
    per_vessel = (
        members.join(spans, on_board, "left")
        .groupBy("group_id", "accessid", "fitted_group_id")
        .agg(F.count("*").alias("reports"), F.min(fix).alias("first_fix"), F.max(fix).alias("last_fix"))
    )
    sim = Window.partitionBy("group_id", "accessid")
    return (
        per_vessel.withColumn("all_reports", F.sum("reports").over(sim))
        .where(F.col("fitted_group_id") != F.col("group_id"))
        .select("group_id", "accessid", "fitted_group_id", "reports", "all_reports", "first_fix", "last_fix")
    )


# Reference SQL (DuckDB) at as_of 2024-08-01: the vessel of every report is looked up on its own.
FITTING_MISMATCH_REPORTS_SQL = "WITH " + MEMBERS_SQL + r""",
fittings AS (
    SELECT CAST(sim AS BIGINT) AS sim, fitted_at, max(group_id) AS fitted_group_id
    FROM (SELECT ltrim(regexp_replace(primary_network_name, '^\s+|\s+$', '', 'g'), '0') AS sim, fitted_at, group_id
          FROM sim_register)
    WHERE regexp_full_match(sim, '[0-9]{15}') AND fitted_at IS NOT NULL AND group_id IS NOT NULL
    GROUP BY ALL
),
placed AS (
    SELECT m.*, f.fitted_group_id
    FROM members m ASOF LEFT JOIN fittings f ON m.accessid = f.sim AND m.gpsrecord_timestamp >= f.fitted_at
),
totals AS (SELECT group_id, accessid, count(*) AS all_reports FROM members GROUP BY ALL)
SELECT p.group_id, p.accessid, p.fitted_group_id, count(*) AS reports, any_value(t.all_reports) AS all_reports,
       min(gpsrecord_timestamp) AS first_fix, max(gpsrecord_timestamp) AS last_fix
FROM placed p JOIN totals t ON p.group_id = t.group_id AND p.accessid = t.accessid
WHERE p.fitted_group_id != p.group_id
GROUP BY ALL"""

# Reference SQL (DuckDB): stays are found as islands of equal differences of two row numbers.
SIM_SWAP_TRACKING_SQL = r"""
WITH named AS (
    SELECT ltrim(regexp_replace(primary_network_name, '^\s+|\s+$', '', 'g'), '0') AS sim,
           CAST(date_trunc('month', view_month) AS DATE) AS month, group_id, instance_id, fitted_at
    FROM sim_register WHERE group_id IS NOT NULL AND view_month IS NOT NULL
),
listed AS (
    SELECT * FROM named WHERE regexp_full_match(sim, '[0-9]{15}')
    QUALIFY row_number() OVER (PARTITION BY sim, month ORDER BY fitted_at DESC NULLS LAST,
                               group_id DESC, instance_id DESC NULLS LAST) = 1
),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY sim ORDER BY month)
              - row_number() OVER (PARTITION BY sim, group_id ORDER BY month) AS island
    FROM listed
),
stays AS (
    SELECT sim, group_id, min(month) AS first_month, max(month) AS last_month,
           first(instance_id ORDER BY month) AS first_instance,
           last(instance_id ORDER BY month) AS last_instance
    FROM islands GROUP BY sim, group_id, island
),
numbered AS (SELECT *, row_number() OVER (PARTITION BY sim ORDER BY first_month) AS n FROM stays)
SELECT o.sim, o.group_id AS old_group_id, s.group_id AS new_group_id,
       o.first_month AS old_first_month, o.last_month AS old_last_month,
       s.first_month AS new_first_month, s.last_month AS new_last_month,
       o.last_instance AS old_instance_id, s.first_instance AS new_instance_id
FROM numbered o JOIN numbered s ON s.sim = o.sim AND s.n = o.n + 1"""
