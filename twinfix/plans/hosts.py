"""Terminals on board that the pairing roster does not know."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinfix.functions.geo import valid_point
from twinfix.operators.joins import broadcast_if_bounded
from twinfix.operators.membership import roster_sim_keys
from twinfix.operators.periods import period_slices
from twinfix.operators.proximity import brief_stays, proximity_pairs
from twinfix.plans.context import POSITION_COLUMNS, open_sources, roster_for
from twinfix.plans.pair_analytics import CELL_ROWS, CLOSE_MILES, CLOSE_TIME
from twinfix.plans.report import MEMBERS_SQL, distance_sql
from twinfix.session import checkpoint_dir


def days_together(sims: DataFrame, groups: DataFrame, max_cell_rows: int = CELL_ROWS) -> DataFrame:
    """Distinct ``accessid``, ``group_id`` and ``day`` on which the SIM reported close to the group.

    Both sides hold ``gpsrecord_timestamp`` and valid coordinates; the day is
    that of the SIM's report. ``sims`` is read twice and should be stored.
    """

    def side(df: DataFrame, key: str, end: str) -> DataFrame:
        return df.select(key, F.col("gpsrecord_timestamp").alias(f"ts_{end}"), F.col("longitude").alias(f"lon_{end}"),
                         F.col("latitude").alias(f"lat_{end}"))

    close = proximity_pairs(side(sims, "accessid", "l"), side(groups, "group_id", "r"), CLOSE_TIME, CLOSE_MILES,
                            max_cell_rows=max_cell_rows)
    return close.select("accessid", "group_id", F.to_date("ts_l").alias("day")).distinct()


def unlisted_sim_hosts(spark: SparkSession, source_dir: str, as_of: dt.date | None = None,
                       min_days: int = 3) -> DataFrame:
    """For each reporting SIM outside the roster, the vessel group it travels with.

    The host is the group that the SIM was within a mile and ten minutes of on
    most days, if on at least ``min_days``.
    """
    src, as_of = open_sources(spark, source_dir, as_of)
    checkpoint_dir(spark)
    rostered = broadcast_if_bounded(roster_sim_keys(roster_for(src, as_of)), 2_000_000)
    reports = period_slices(src.positions.select(*POSITION_COLUMNS), as_of).where(valid_point("longitude", "latitude"))
    tagged = reports.join(rostered, F.col("accessid") == F.col("sim_key"), "left").withColumn(
        "accessid", F.when(F.col("group_id").isNull(), F.col("accessid"))
    )
    # One scan serves both sides: a row names either an unlisted SIM or a group.
    stays = brief_stays(tagged, ["accessid", "group_id"], "gpsrecord_timestamp", "longitude", "latitude",
                        CLOSE_TIME).checkpoint()
    days = days_together(stays.where("group_id is null"), stays.where("group_id is not null"))
    return (
        days.groupBy("accessid", "group_id")
        .agg(F.count("*").alias("days"), F.min("day").alias("first_day"), F.max("day").alias("last_day"))
        .where(F.col("days") >= min_days)
        .groupBy("accessid")
        .agg(F.min(F.struct((-F.col("days")).alias("rank"), "group_id", "days", "first_day", "last_day")).alias("host"))
        .select("accessid", F.col("host.group_id").alias("host_group_id"), F.col("host.days").alias("days_together"),
                "host.first_day", "host.last_day")
    )


# Reference SQL (DuckDB) at as_of 2024-08-01: every report is compared with every other in time.
UNLISTED_SIM_HOSTS_SQL = "WITH " + MEMBERS_SQL + f""",
listed AS (SELECT DISTINCT primary_network_name AS name FROM roster WHERE installed_at IS NOT NULL),
unlisted AS (SELECT * FROM slices WHERE CAST(accessid AS VARCHAR) NOT IN (SELECT name FROM listed WHERE name IS NOT NULL)),
together AS (
    SELECT DISTINCT u.accessid, m.group_id, CAST(u.gpsrecord_timestamp AT TIME ZONE 'UTC' AS DATE) AS day
    FROM unlisted u JOIN members m
      ON m.gpsrecord_timestamp BETWEEN u.gpsrecord_timestamp - INTERVAL 10 MINUTE
                                   AND u.gpsrecord_timestamp + INTERVAL 10 MINUTE
    WHERE {distance_sql("u.longitude", "u.latitude", "m.longitude", "m.latitude")} <= 1
),
hosts AS (
    SELECT accessid, group_id AS host_group_id, count(*) AS days_together, min(day) AS first_day, max(day) AS last_day
    FROM together GROUP BY ALL HAVING count(*) >= 3
)
SELECT * FROM hosts
QUALIFY row_number() OVER (PARTITION BY accessid ORDER BY days_together DESC, host_group_id) = 1"""
