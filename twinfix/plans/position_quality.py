"""Ingest and quality jobs over the raw position reports.

The position table is the large one, so every job here is one scan followed by
aggregates that combine map-side before the shuffle; none of them joins the
raw reports to anything but small dimension lists.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from twinfix.functions.calendar import MICROS_PER_SECOND, month_start, ts_lit
from twinfix.operators.membership import roster_sim_keys
from twinfix.functions.geo import valid_point
from twinfix.operators.cleaning import CLEAN_COLUMNS, clean_fixes, quarantine, resend_counts
from twinfix.plans.context import open_sources, open_tables, roster_for, slices_for
from twinfix.plans.report import ROSTER_SQL, SLICES_SQL
from twinfix.session import default_target
from twinfix.sources.erasures import without_erased
from twinfix.sources.sinks import publish, read_published
from twinfix.sources.schemas import CLEAN_POSITIONS

HOUR_US = 3600 * MICROS_PER_SECOND
DAY_US = 24 * HOUR_US


def position_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reports that cannot be used, each with the first failing check."""
    return quarantine(open_tables(spark, source_dir).positions)


def ingest_positions(reports: DataFrame, clean_target: str, quarantine_target: str) -> None:
    """Publish the clean fix table by ``month_start`` and the quarantined rows.

    Each run writes complete new versions of both tables and commits them, so
    readers never see a half-written table and a rerun after a stop leaves
    exactly one copy of each fix.
    """
    publish(clean_fixes(reports, grouped_by_month=True).select(*CLEAN_COLUMNS), clean_target, "clean fixes",
            partition_cols=["month_start"], grouped=True)
    publish(quarantine(reports), quarantine_target, "quarantine")


def read_clean(spark: SparkSession, clean_target: str) -> DataFrame:
    return read_published(spark, clean_target, CLEAN_POSITIONS).select(*CLEAN_COLUMNS)


def position_ingest(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Load raw reports with the declared schema, drop invalid and repeated fixes, write by month.

    SIMs erased from ``target_dir`` (see ``twinfix.plans.erasure``) are left out.
    """
    src = open_tables(spark, source_dir)
    root = target_dir or default_target(spark, "positions", source_dir)
    reports = without_erased(src.positions, root, "accessid")
    ingest_positions(reports, f"{root}/clean_positions", f"{root}/position_quarantine")
    return read_clean(spark, f"{root}/clean_positions")


def position_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each fix was received, for fixes received more than once."""
    return resend_counts(open_tables(spark, source_dir).positions)


def delay_bucket(delay_us: Column) -> Column:
    """Lateness class of an arrival delay in microseconds; lower bounds are inclusive."""
    return (
        F.when(delay_us < 0, F.lit("early"))
        .when(delay_us < 5 * 60 * MICROS_PER_SECOND, F.lit("under_5m"))
        .when(delay_us < HOUR_US, F.lit("5m_to_1h"))
        .when(delay_us < DAY_US, F.lit("1h_to_1d"))
        .when(delay_us < 7 * DAY_US, F.lit("1d_to_7d"))
        .otherwise(F.lit("over_7d"))
    )


def late_arrival_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """How late reports arrive per fix month, in delay buckets, with the worst delay."""
    reports = open_tables(spark, source_dir).positions
    delay = F.unix_micros("ingested_at") - F.unix_micros("gpsrecord_timestamp")
    return (
        reports.where(F.col("gpsrecord_timestamp").isNotNull())
        .select(month_start("gpsrecord_timestamp").alias("month_start"), delay.alias("_delay"))
        .groupBy("month_start", delay_bucket(F.col("_delay")).alias("bucket"))
        .agg(F.count(F.lit(1)).alias("reports"), F.max("_delay").alias("_max"))
        .select(
            "month_start",
            "bucket",
            "reports",
            F.expr(f"_max div {MICROS_PER_SECOND}").alias("max_delay_seconds"),
        )
    )


def reports_per_sim_month(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Report volume per SIM, month and period with distinct, invalid and late counts."""
    src, as_of = open_sources(spark, source_dir, as_of)
    lag = F.unix_micros("ingested_at") - F.unix_micros("gpsrecord_timestamp")
    return slices_for(src, as_of).groupBy("accessid", "month_start", "period").agg(
        F.count(F.lit(1)).alias("reports"),
        F.countDistinct(F.struct("gpsrecord_timestamp", "longitude", "latitude")).alias(
            "distinct_fixes"
        ),
        F.count(F.when(~valid_point("longitude", "latitude"), 1)).alias("invalid"),
        F.count(F.when(lag > HOUR_US, 1)).alias("late"),
    )


def report_freshness(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """How complete the reports behind a run are when it runs on the 1st or the 9th.

    Over the run months' reports of rostered, installed SIMs: the newest fix
    and arrival, and how many of the reports arrived only on or after the 1st
    and the 9th of the run month, i.e. after a run on that day had started.
    """
    src, as_of = open_sources(spark, source_dir, as_of)
    keys = roster_sim_keys(roster_for(src, as_of)).select(F.col("sim_key").alias("accessid")).distinct()
    first = dt.datetime.combine(as_of.replace(day=1), dt.time())
    ninth = first + dt.timedelta(days=8)
    used = slices_for(src, as_of).join(keys, "accessid", "left_semi")
    return used.agg(
        F.count(F.lit(1)).alias("reports"),
        F.max("gpsrecord_timestamp").alias("newest_fix"),
        F.max("ingested_at").alias("newest_arrival"),
        F.count(F.when(F.col("ingested_at") >= ts_lit(first), 1)).alias("arrived_from_1st"),
        F.count(F.when(F.col("ingested_at") >= ts_lit(ninth), 1)).alias("arrived_from_9th"),
    ).select(F.lit(as_of).alias("as_of"), "*")


def top_reporting_sims(spark: SparkSession, source_dir: str, as_of: dt.date | None = None,
                       top: int = 10) -> DataFrame:
    """The SIMs with the most reports in the run months, with their share of all reports.

    Counts combine map-side to one row per SIM; the top ``top`` are taken
    with an ordered limit (no global sort) and the total is one scalar.
    """
    src, as_of = open_sources(spark, source_dir, as_of)
    per_sim = slices_for(src, as_of).groupBy("accessid").agg(F.count(F.lit(1)).alias("reports"))
    total = per_sim.agg(F.sum("reports").alias("total")).first()["total"] or 0
    leaders = per_sim.orderBy(F.desc("reports"), F.asc("accessid")).limit(top)
    rank = F.row_number().over(Window.orderBy(F.desc("reports"), F.asc("accessid")))
    return leaders.select(
        rank.cast("int").alias("sim_rank"),
        "accessid",
        "reports",
        (F.col("reports") / F.lit(float(total) if total else None)).alias("share"),
    )


# Reference SQL (DuckDB).
_VALID_SQL = (
    "gpsrecord_timestamp IS NOT NULL AND longitude IS NOT NULL AND latitude IS NOT NULL"
    " AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
)

POSITION_QUARANTINE_SQL = """
SELECT * FROM (
    SELECT *, CASE WHEN gpsrecord_timestamp IS NULL THEN 'null_time'
                   WHEN longitude IS NULL OR latitude IS NULL THEN 'null_coordinate'
                   WHEN NOT (latitude BETWEEN -90 AND 90) THEN 'latitude_range'
                   WHEN NOT (longitude BETWEEN -180 AND 180) THEN 'longitude_range' END AS reason
    FROM position_reports
) WHERE reason IS NOT NULL"""

POSITION_INGEST_SQL = f"""
SELECT accessid, gpsrecord_timestamp, longitude, latitude, speed_knots, course_deg, ingested_at,
       CAST(date_trunc('month', gpsrecord_timestamp AT TIME ZONE 'UTC') AS DATE) AS month_start
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY accessid, gpsrecord_timestamp, longitude, latitude
        ORDER BY ingested_at, speed_knots ASC NULLS LAST, course_deg ASC NULLS LAST) AS rk
    FROM position_reports WHERE {_VALID_SQL}
) WHERE rk = 1"""

POSITION_DEDUP_SQL = """
SELECT accessid, gpsrecord_timestamp, longitude, latitude, count(*) AS copies,
       count(DISTINCT ingested_at) AS distinct_arrivals, min(ingested_at) AS first_arrival,
       max(ingested_at) AS last_arrival
FROM position_reports GROUP BY ALL HAVING count(*) > 1"""

LATE_ARRIVAL_AUDIT_SQL = """
WITH d AS (
    SELECT CAST(date_trunc('month', gpsrecord_timestamp AT TIME ZONE 'UTC') AS DATE) AS month_start,
           epoch_us(ingested_at) - epoch_us(gpsrecord_timestamp) AS delay
    FROM position_reports WHERE gpsrecord_timestamp IS NOT NULL
)
SELECT month_start,
       CASE WHEN delay < 0 THEN 'early' WHEN delay < 300000000 THEN 'under_5m'
            WHEN delay < 3600000000 THEN '5m_to_1h' WHEN delay < 86400000000 THEN '1h_to_1d'
            WHEN delay < 604800000000 THEN '1d_to_7d' ELSE 'over_7d' END AS bucket,
       count(*) AS reports, CAST(trunc(max(delay) / 1000000) AS BIGINT) AS max_delay_seconds
FROM d GROUP BY ALL"""

REPORTS_PER_SIM_MONTH_SQL = "WITH " + SLICES_SQL + """
SELECT accessid, month_start, period, count(*) AS reports,
       count(DISTINCT (gpsrecord_timestamp, longitude, latitude)) AS distinct_fixes,
       count(*) FILTER (WHERE NOT coalesce(latitude BETWEEN -90 AND 90
                                           AND longitude BETWEEN -180 AND 180, false)) AS invalid,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(gpsrecord_timestamp) > 3600000000)
           AS late
FROM slices GROUP BY ALL"""

TOP_REPORTING_SIMS_SQL = "WITH " + SLICES_SQL + """,
per_sim AS (SELECT accessid, count(*) AS reports FROM slices GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY reports DESC, accessid) AS INTEGER) AS sim_rank,
       accessid, reports, reports / (SELECT count(*) FROM slices) AS share
FROM per_sim ORDER BY reports DESC, accessid LIMIT 10"""

REPORT_FRESHNESS_SQL = "WITH " + ROSTER_SQL + "," + SLICES_SQL + """,
used AS (
    SELECT * FROM slices WHERE CAST(accessid AS VARCHAR) IN (
        SELECT primary_network_name FROM roster
        WHERE installed_at IS NOT NULL AND primary_network_name IS NOT NULL)
)
SELECT DATE '2024-08-01' AS as_of, count(*) AS reports, max(gpsrecord_timestamp) AS newest_fix,
       max(ingested_at) AS newest_arrival,
       count(*) FILTER (WHERE ingested_at >= TIMESTAMPTZ '2024-08-01 00:00:00+00') AS arrived_from_1st,
       count(*) FILTER (WHERE ingested_at >= TIMESTAMPTZ '2024-08-09 00:00:00+00') AS arrived_from_9th
FROM used"""
