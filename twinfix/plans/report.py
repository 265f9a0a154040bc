"""The dual-SIM pairing report and its stages.

For vessel groups with two SIMs, the report pairs position reports of the two
SIMs taken within an hour of each other, keeps one pair per group, month and
ten-day period over the six full months before the run, and publishes the time
gap and great-circle distance of that pair.

Each function here is a job step that reads the source tables under
``source_dir`` and returns a DataFrame; ``as_of`` defaults to the month after
the newest subscription snapshot.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from twinfix.functions.calendar import first_of_month
from twinfix.operators.membership import active_snapshot as snapshot_op
from twinfix.operators.membership import groups_of_size
from twinfix.operators.pairing import (
    HOUR,
    PAIR_COLUMNS,
    SLOT_KEYS,
    pair_metrics,
    report_rows,
    representative_pair_of_members,
    time_band_pairs as band_pairs_op,
)
from twinfix.plans.context import members_for, open_sources, roster_for, slices_for
from twinfix.plans.validation import require_valid_report
from twinfix.session import default_target, ensure_utc
from twinfix.sources.sinks import publish, publish_named, read_published
from twinfix.sources.tables import NamedSources, Sources, latest_run_date


def active_snapshot(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Active closing-base subscriptions of last month on plans whose name holds 'FB'."""
    src, as_of = open_sources(spark, source_dir, as_of)
    return snapshot_op(src.subscriptions, src.products, as_of)


def two_sim_groups(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Plan groups of the active snapshot holding exactly two SIM rows."""
    src, as_of = open_sources(spark, source_dir, as_of)
    return groups_of_size(snapshot_op(src.subscriptions, src.products, as_of), 2)


def group_roster(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """SIM rows of the two-SIM groups whose customer account exists."""
    src, as_of = open_sources(spark, source_dir, as_of)
    return roster_for(src, as_of)


def period_slices(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Position reports of the six run months with month and ten-day period."""
    src, as_of = open_sources(spark, source_dir, as_of)
    return slices_for(src, as_of)


def member_positions(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """In-range reports of rostered, installed SIMs tagged with their vessel group."""
    src, as_of = open_sources(spark, source_dir, as_of)
    return members_for(src, as_of)


def time_band_pairs(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """All ordered pairs of two SIMs' reports within 60 minutes in one group and period."""
    src, as_of = open_sources(spark, source_dir, as_of)
    return band_pairs_op(members_for(src, as_of), HOUR, order="!=")


def kept_pairs(src: Sources, as_of: dt.date, tolerance: dt.timedelta = HOUR,
               members: DataFrame | None = None) -> DataFrame:
    """The representative pair of each group, month and period.

    Found by a per-report lookup of the earliest partner instead of listing
    every band pair, so a SIM that reports very often does not multiply the
    work (see ``representative_pair_of_members``).
    """
    if members is None:
        members = members_for(src, as_of, ranked=True)
    return representative_pair_of_members(members, tolerance)


def representative_pair(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """One repeatable band pair per group, month and period."""
    src, as_of = open_sources(spark, source_dir, as_of)
    return kept_pairs(src, as_of).select(*SLOT_KEYS, *PAIR_COLUMNS)


def unordered_metrics(src: Sources, as_of: dt.date, members: DataFrame | None = None,
                      pairs: DataFrame | None = None) -> DataFrame:
    """Gap and distance of every band pair (or of the given ones), each unordered pair once."""
    if pairs is None:
        pairs = band_pairs_op(members_for(src, as_of) if members is None else members, HOUR, order=">")
    return pair_metrics(pairs).select(
        *SLOT_KEYS,
        "objectid_t1",
        "noted_datetime_t1",
        "objectid_t2",
        "noted_datetime_t2",
        "gap_minutes",
        "distance_miles",
    )


def band_pair_metrics(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Time gap and great-circle distance for every band pair (each unordered pair once)."""
    src, as_of = open_sources(spark, source_dir, as_of)
    return unordered_metrics(src, as_of)


def dual_sim_report(src: Sources, as_of: dt.date, tolerance: dt.timedelta = HOUR,
                    members: DataFrame | None = None) -> DataFrame:
    """The 18-column report for one run date."""
    return report_rows(kept_pairs(src, as_of, tolerance, members), tolerance)


def sim_pair_report(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """For two-SIM groups, one pair per group, month and period with gap and distance."""
    src, as_of = open_sources(spark, source_dir, as_of)
    return dual_sim_report(src, as_of)


def refresh_report(spark: SparkSession, source_dir: str, target: str,
                   run_date: dt.date | None = None,
                   check: Callable[[DataFrame], None] | None = require_valid_report) -> str:
    """Rebuild the report for ``run_date`` and replace the published table atomically.

    The run covers the six full months before the month of ``run_date``, so
    runs on the 1st and the 9th of a month publish the same rows. The new
    version is checked (schema and row invariants) before it is committed, so
    a failed check leaves the previous table in place. Returns the committed
    version.
    """
    src, as_of = open_sources(spark, source_dir, run_date)
    as_of = first_of_month(as_of)
    return publish(dual_sim_report(src, as_of), target, label=f"as_of={as_of.isoformat()}",
                   check=check)


def report_table_refresh(spark: SparkSession, source_dir: str, run_date: dt.date | None = None,
                         target: str | None = None) -> DataFrame:
    """Scheduled entry point: rebuild the report and return the published table."""
    target = target or default_target(spark, "sim_pair_report", source_dir)
    refresh_report(spark, source_dir, target, run_date)
    return read_published(spark, target)


def catalog_report_refresh(spark: SparkSession, database: str, report: str, target: str | None = None,
                           run_date: dt.date | None = None, names: Mapping[str, str] | None = None,
                           check: Callable[[DataFrame], None] = require_valid_report) -> DataFrame:
    """Rebuild the report from named tables and return what readers of the table ``report`` now get.

    The sources are the tables of ``database``, or those that ``names`` gives.
    Versions of the report are kept under ``target``. Running again for any date
    replaces all rows; a run that fails leaves the rows of the run before.
    """
    ensure_utc(spark)
    src = NamedSources(spark, database, names or {})
    as_of = first_of_month(run_date or latest_run_date(src.subscriptions))
    target = target or default_target(spark, "named_reports", report)
    publish_named(dual_sim_report(src, as_of), report, target, check)
    return spark.table(report)


# Reference SQL (DuckDB) for the stages above at as_of 2024-08-01, written
# naively, with a plain self-join for the band, so the tests also check the
# bucketed join.
SNAPSHOT_SQL = """
snapshot AS (
    SELECT s.instance_id, s.provisioning_account_id, s.view_month, s.primary_network_name,
           s.installed_at, s.scap_instance_id, s.scap_subscription_plan_id,
           s.scap_subscription_plan_name, p.product_name, p.product_cluster,
           p.package_group_name, p.subscription_plan_id, p.subscription_plan_name, p.group_id
    FROM monthly_subscriptions s
    JOIN instance_products p ON s.instance_id = p.instance_id
    WHERE date_trunc('month', s.view_month) = DATE '2024-07-01'
      AND s.status = 'Active'
      AND s.is_closing_base = 1
      AND contains(translate(p.subscription_plan_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                             'abcdefghijklmnopqrstuvwxyz'), 'fb')
)"""

GROUP_SIZES_SQL = SNAPSHOT_SQL + """,
sized AS (
    SELECT product_name, product_cluster, package_group_name, subscription_plan_id,
           subscription_plan_name, group_id, scap_instance_id, scap_subscription_plan_id,
           scap_subscription_plan_name, count(primary_network_name) AS count_imsi
    FROM snapshot
    WHERE group_id IS NOT NULL OR scap_instance_id IS NOT NULL
    GROUP BY ALL
)"""

ROSTER_SQL = GROUP_SIZES_SQL + """,
two_sim AS (SELECT * FROM sized WHERE count_imsi = 2),
roster AS (
    SELECT s.product_name, s.product_cluster, s.package_group_name, s.subscription_plan_id,
           s.subscription_plan_name, s.group_id, s.scap_instance_id,
           s.scap_subscription_plan_id, s.scap_subscription_plan_name,
           s.primary_network_name, s.installed_at
    FROM snapshot s
    JOIN instance_customers c ON s.provisioning_account_id = c.provisioning_account_id
    JOIN two_sim g ON s.group_id = g.group_id AND s.subscription_plan_id = g.subscription_plan_id
)"""

SLICES_SQL = """
slices AS (
    SELECT *,
           CAST(date_trunc('month', gpsrecord_timestamp AT TIME ZONE 'UTC') AS DATE) AS month_start,
           CAST(CASE WHEN day(gpsrecord_timestamp AT TIME ZONE 'UTC') <= 10 THEN 1
                     WHEN day(gpsrecord_timestamp AT TIME ZONE 'UTC') <= 20 THEN 2
                     ELSE 3 END AS INTEGER) AS period
    FROM position_reports
    WHERE gpsrecord_timestamp AT TIME ZONE 'UTC' >= TIMESTAMP '2024-02-01 00:00:00'
      AND gpsrecord_timestamp AT TIME ZONE 'UTC' < TIMESTAMP '2024-08-01 00:00:00'
)"""

MEMBERS_SQL = ROSTER_SQL + "," + SLICES_SQL + """,
members AS (
    SELECT k.group_id, s.accessid, s.gpsrecord_timestamp, s.longitude, s.latitude,
           s.month_start, s.period
    FROM slices s
    JOIN (SELECT DISTINCT group_id, primary_network_name FROM roster
          WHERE installed_at IS NOT NULL) k
      ON CAST(s.accessid AS VARCHAR) = k.primary_network_name
)"""

PAIRS_CTE = """
pairs AS (
    SELECT group_id, month_start, period,
           a.accessid AS objectid_t1, a.gpsrecord_timestamp AS noted_datetime_t1,
           a.longitude AS longitude_t1, a.latitude AS latitude_t1,
           b.accessid AS objectid_t2, b.gpsrecord_timestamp AS noted_datetime_t2,
           b.longitude AS longitude_t2, b.latitude AS latitude_t2
    FROM members a JOIN members b USING (group_id, month_start, period)
    WHERE a.accessid <> b.accessid
      AND abs(epoch_us(a.gpsrecord_timestamp) - epoch_us(b.gpsrecord_timestamp)) <= 3600000000
)"""
PAIRS_SQL = MEMBERS_SQL + "," + PAIRS_CTE

KEPT_CTE = """
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY group_id, month_start, period
        ORDER BY objectid_t1 DESC, noted_datetime_t1, noted_datetime_t2, objectid_t2,
                 longitude_t1 ASC NULLS LAST, latitude_t1 ASC NULLS LAST,
                 longitude_t2 ASC NULLS LAST, latitude_t2 ASC NULLS LAST) AS rk
    FROM pairs
),
kept AS (SELECT * EXCLUDE (rk) FROM ranked WHERE rk = 1)"""
KEPT_SQL = PAIRS_SQL + "," + KEPT_CTE


def _valid_sql(lon: str, lat: str) -> str:
    return f"({lat} BETWEEN -90 AND 90 AND {lon} BETWEEN -180 AND 180)"


def distance_sql(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    """Great-circle miles between two points in DuckDB SQL; null for invalid points."""
    return (
        f"CASE WHEN {_valid_sql(lon1, lat1)} AND {_valid_sql(lon2, lat2)}"
        f" THEN 2 * 6371008.8 * asin(sqrt(least(1.0,"
        f" pow(sin(radians({lat2} - {lat1}) / 2), 2)"
        f" + cos(radians({lat1})) * cos(radians({lat2}))"
        f" * pow(sin(radians({lon2} - {lon1}) / 2), 2)))) * 0.00062137 END"
    )


DISTANCE_SQL = distance_sql("longitude_t1", "latitude_t1", "longitude_t2", "latitude_t2")
GAP_MINUTES_SQL = "abs(epoch_us(noted_datetime_t1) - epoch_us(noted_datetime_t2)) // 60000000"

ACTIVE_SNAPSHOT_SQL = "WITH " + SNAPSHOT_SQL + "\nSELECT * FROM snapshot"
TWO_SIM_GROUPS_SQL = "WITH " + GROUP_SIZES_SQL + "\nSELECT * FROM sized WHERE count_imsi = 2"
GROUP_ROSTER_SQL = "WITH " + ROSTER_SQL + "\nSELECT * FROM roster"
PERIOD_SLICES_SQL = "WITH " + SLICES_SQL + "\nSELECT * FROM slices"
MEMBER_POSITIONS_SQL = "WITH " + MEMBERS_SQL + "\nSELECT * FROM members"
TIME_BAND_PAIRS_SQL = "WITH " + PAIRS_SQL + "\nSELECT * FROM pairs"
REPRESENTATIVE_PAIR_SQL = "WITH " + KEPT_SQL + "\nSELECT * FROM kept"
BAND_PAIR_METRICS_SQL = "WITH " + PAIRS_SQL + f"""
SELECT group_id, month_start, period, objectid_t1, noted_datetime_t1, objectid_t2,
       noted_datetime_t2, {GAP_MINUTES_SQL} AS gap_minutes, {DISTANCE_SQL} AS distance_miles
FROM pairs WHERE objectid_t1 > objectid_t2"""

REPORT_SELECT_SQL = f"""
SELECT CAST(2 AS BIGINT) AS time_window_in_hour,
       {GAP_MINUTES_SQL} AS between_two_accessid_minutes,
       {DISTANCE_SQL} AS distance_miles,
       CASE WHEN {_valid_sql("longitude_t1", "latitude_t1")}
            THEN printf('POINT(%.6f %.6f)', longitude_t1, latitude_t1) END AS geopoint1,
       CASE WHEN {_valid_sql("longitude_t2", "latitude_t2")}
            THEN printf('POINT(%.6f %.6f)', longitude_t2, latitude_t2) END AS geopoint2,
       group_id AS group_id_t1, objectid_t1, noted_datetime_t1, longitude_t1, latitude_t1,
       group_id AS group_id_t2, objectid_t2, noted_datetime_t2, longitude_t2, latitude_t2,
       noted_datetime_t1 - INTERVAL 60 MINUTE AS minus,
       noted_datetime_t1 + INTERVAL 60 MINUTE AS plus,
       CAST(1 AS BIGINT) AS group_id_rank
FROM kept"""

SIM_PAIR_REPORT_SQL = "WITH " + KEPT_SQL + REPORT_SELECT_SQL
