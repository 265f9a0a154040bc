"""Analyses of band pairs beyond the one kept pair per period.

How close the SIMs of a group were, how often they paired, whether a SIM
seems to sit on another hull, which groups report from the same place, and
how the pairing would change with another tolerance or roster rule.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from twinfix.functions.calendar import abs_gap_micros, abs_gap_seconds, run_months, ten_day_period
from twinfix.functions.geo import distance_miles, valid_point
from twinfix.operators.graph import connected_components
from twinfix.operators.membership import active_snapshot
from twinfix.operators.pairing import (
    HOUR,
    SLOT_KEYS,
    band_join,
    count_band_pairs,
    first_per_key,
    nearest_partners,
    pair_metrics,
    time_band_pairs,
)
from twinfix.operators.proximity import proximity_pairs
from twinfix.plans.context import members_for, open_sources, roster_for
from twinfix.plans.report import (
    DISTANCE_SQL,
    GAP_MINUTES_SQL,
    KEPT_SQL,
    MEMBERS_SQL,
    PAIRS_SQL,
    distance_sql,
    kept_pairs,
)
from twinfix.session import checkpoint_dir
from twinfix.sources.tables import Sources

FAR_MILES = 50.0


def multi_sim_pair_report(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Groups with two or more SIMs: one kept pair per SIM pair, group, month and period."""
    src, as_of = open_sources(spark, source_dir, as_of)
    members = members_for(src, as_of, roster_for(src, as_of, size=2, at_least=True))
    pairs = time_band_pairs(members, HOUR, order=">")
    order = [
        F.col("noted_datetime_t1").asc(),
        F.col("noted_datetime_t2").asc(),
        F.col("longitude_t1").asc_nulls_last(),
        F.col("latitude_t1").asc_nulls_last(),
        F.col("longitude_t2").asc_nulls_last(),
        F.col("latitude_t2").asc_nulls_last(),
    ]
    kept = first_per_key(pairs, [*SLOT_KEYS, "objectid_t1", "objectid_t2"], order)
    return pair_metrics(kept).select(
        *SLOT_KEYS,
        "objectid_t1",
        "objectid_t2",
        "noted_datetime_t1",
        "noted_datetime_t2",
        "gap_minutes",
        "distance_miles",
    )


SWEEP_MINUTES = (5, 15, 30, 60)


def pairing_tolerance_sweep(spark: SparkSession, source_dir: str, as_of: dt.date | None = None,
                            tolerances: tuple[int, ...] = SWEEP_MINUTES) -> DataFrame:
    """Pairs and paired slots per month for several time tolerances.

    Pairs are counted per slot and tolerance from minute cells in one pass
    (``count_band_pairs``), never listed.
    """
    src, as_of = open_sources(spark, source_dir, as_of)
    counts = count_band_pairs(members_for(src, as_of), tolerances)
    per_month = counts.groupBy("tolerance_minutes", "month_start").agg(
        F.count(F.lit(1)).alias("paired_slots"), F.sum("pairs").alias("pairs")
    )
    grid = spark.createDataFrame(
        [(t, m) for t in tolerances for m in run_months(as_of)],
        "tolerance_minutes int, month_start date",
    )
    return grid.join(per_month, ["tolerance_minutes", "month_start"], "left").select(
        "tolerance_minutes",
        "month_start",
        F.coalesce("paired_slots", F.lit(0)).cast("bigint").alias("paired_slots"),
        F.coalesce("pairs", F.lit(0)).cast("bigint").alias("pairs"),
    )


def nearest_partner_report(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """For each member report, the closest-in-time report of another SIM of its group.

    Candidates lie within an hour and may cross period and month edges. The
    nearest report before and after each report is looked up with running
    windows (``nearest_partners``) rather than by listing every report
    within the hour; repeated reports repeat the answer.
    """
    src, as_of = open_sources(spark, source_dir, as_of)
    found = nearest_partners(members_for(src, as_of, ranked=True))
    return found.select(
        "group_id",
        "accessid",
        "gpsrecord_timestamp",
        "partner_accessid",
        "partner_time",
        abs_gap_seconds("gpsrecord_timestamp", "partner_time").alias("gap_seconds"),
        distance_miles("longitude", "latitude", "p_lon", "p_lat").alias("distance_miles"),
        F.explode(F.array_repeat(F.lit(0), F.col("_n").cast("int"))).alias("_copy"),
    ).drop("_copy")


def period_coverage(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Reports, SIMs and band pairs of every rostered group in each of the run's slots."""
    src, as_of = open_sources(spark, source_dir, as_of)
    members = members_for(src, as_of)
    return _coverage(members, members, as_of)


def _coverage(groups: DataFrame, members: DataFrame, as_of: dt.date) -> DataFrame:
    """Coverage of every group of ``groups`` in each slot of the run, from the member reports."""
    slots = F.array(
        *(F.struct(F.lit(m).alias("month_start"), F.lit(p).alias("period"))
          for m in run_months(as_of) for p in (1, 2, 3))
    )
    grid = groups.select("group_id").distinct().select(
        "group_id", F.explode(slots).alias("s")
    ).select("group_id", "s.month_start", "s.period")
    reports = members.groupBy(*SLOT_KEYS).agg(
        F.count(F.lit(1)).alias("reports"), F.countDistinct("accessid").alias("sims")
    )
    pairs = count_band_pairs(members).select(*SLOT_KEYS, "pairs")
    out = grid.join(reports, list(SLOT_KEYS), "left").join(pairs, list(SLOT_KEYS), "left")
    return out.select(
        *SLOT_KEYS,
        F.coalesce("reports", F.lit(0)).cast("bigint").alias("reports"),
        F.coalesce("sims", F.lit(0)).cast("bigint").alias("sims"),
        F.coalesce("pairs", F.lit(0)).cast("bigint").alias("pairs"),
        (F.coalesce("pairs", F.lit(0)) > 0).alias("paired"),
    )


def closest_pair_per_period(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Per group, month and period, the band pair closest in time."""
    src, as_of = open_sources(spark, source_dir, as_of)
    pairs = time_band_pairs(members_for(src, as_of), HOUR, order=">")
    order = [
        abs_gap_micros("noted_datetime_t1", "noted_datetime_t2").asc(),
        F.col("noted_datetime_t1").asc(),
        F.col("noted_datetime_t2").asc(),
        F.col("objectid_t1").desc(),
        F.col("objectid_t2").asc(),
        F.col("longitude_t1").asc_nulls_last(),
        F.col("latitude_t1").asc_nulls_last(),
        F.col("longitude_t2").asc_nulls_last(),
        F.col("latitude_t2").asc_nulls_last(),
    ]
    kept = first_per_key(pairs, SLOT_KEYS, order)
    return kept.select(
        *SLOT_KEYS,
        "objectid_t1",
        "noted_datetime_t1",
        "objectid_t2",
        "noted_datetime_t2",
        abs_gap_seconds("noted_datetime_t1", "noted_datetime_t2").alias("gap_seconds"),
        distance_miles("longitude_t1", "latitude_t1", "longitude_t2", "latitude_t2").alias(
            "distance_miles"
        ),
    )


def nearest_distance_per_period(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Smallest and largest SIM separation among band pairs per group, month and period."""
    src, as_of = open_sources(spark, source_dir, as_of)
    metrics = pair_metrics(time_band_pairs(members_for(src, as_of), HOUR, order=">"))
    return metrics.groupBy(*SLOT_KEYS).agg(
        F.min("distance_miles").alias("min_distance_miles"),
        F.max("distance_miles").alias("max_distance_miles"),
        F.count(F.lit(1)).alias("pairs"),
        F.count("distance_miles").alias("pairs_with_distance"),
    )


def report_with_slots(src: Sources, as_of: dt.date) -> DataFrame:
    """Kept pairs with gap and distance, keyed by group, month and period."""
    return pair_metrics(kept_pairs(src, as_of))


def alerts_of(kept: DataFrame, threshold: float = FAR_MILES) -> DataFrame:
    return kept.where(F.col("distance_miles") > F.lit(threshold)).select(
        *SLOT_KEYS, "objectid_t1", "objectid_t2", "noted_datetime_t1", "distance_miles"
    )


def split_group_alerts(spark: SparkSession, source_dir: str, as_of: dt.date | None = None,
                       threshold: float = FAR_MILES) -> DataFrame:
    """Report rows whose two SIMs were more than ``threshold`` miles apart."""
    src, as_of = open_sources(spark, source_dir, as_of)
    return alerts_of(report_with_slots(src, as_of), threshold)


def group_separation_summary(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """One line per reported group: periods paired and how far apart its SIMs were."""
    src, as_of = open_sources(spark, source_dir, as_of)
    kept = report_with_slots(src, as_of)
    return kept.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("periods"),
        F.count(F.when(F.col("distance_miles") > FAR_MILES, 1)).alias("far_periods"),
        F.max("distance_miles").alias("max_distance_miles"),
        F.avg("distance_miles").alias("mean_distance_miles"),
        F.avg("gap_minutes").alias("mean_gap_minutes"),
    )


def account_split_summary(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Per customer account, its reported groups and those with far-apart SIMs."""
    src, as_of = open_sources(spark, source_dir, as_of)
    per_group = report_with_slots(src, as_of).groupBy("group_id").agg(
        F.count(F.when(F.col("distance_miles") > FAR_MILES, 1)).alias("alerts")
    )
    owners = (
        active_snapshot(src.subscriptions, src.products, as_of)
        .select("provisioning_account_id", "group_id")
        .where(F.col("provisioning_account_id").isNotNull() & F.col("group_id").isNotNull())
        .distinct()
    )
    return (
        owners.join(per_group, "group_id")
        .groupBy("provisioning_account_id")
        .agg(
            F.count(F.lit(1)).alias("groups"),
            F.count(F.when(F.col("alerts") > 0, 1)).alias("alert_groups"),
            F.sum("alerts").cast("bigint").alias("alerts"),
        )
    )


def _slot_start(ts: Column) -> Column:
    """Start of the ten-day period of ``ts`` as a timestamp."""
    day = F.dayofmonth(ts)
    first = F.date_trunc("month", ts)
    offset = F.when(day <= 10, 0).when(day <= 20, 10).otherwise(20)
    return F.timestamp_add("DAY", offset, first)


def _next_slot_start(ts: Column) -> Column:
    day = F.dayofmonth(ts)
    first = F.date_trunc("month", ts)
    return F.when(day <= 20, F.timestamp_add("DAY", F.when(day <= 10, 10).otherwise(20), first)).otherwise(
        F.timestamp_add("MONTH", F.lit(1), first)
    )


def period_edge_near_misses(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Pairs within 60 minutes that the report misses because they straddle a period edge.

    Only reports within the tolerance of their period's start or end can
    form such a pair, so both sides are cut to those before the band join.
    """
    src, as_of = open_sources(spark, source_dir, as_of)
    tol_us = 60 * 60_000_000
    ts = F.col("gpsrecord_timestamp")
    members = members_for(src, as_of).where(
        (F.unix_micros(ts) - F.unix_micros(_slot_start(ts)) <= tol_us)
        | (F.unix_micros(_next_slot_start(ts)) - F.unix_micros(ts) <= tol_us)
    )
    a = members.select(
        "group_id",
        F.col("month_start").alias("month_start"),
        F.col("period").alias("period"),
        F.col("accessid").alias("objectid_t1"),
        F.col("gpsrecord_timestamp").alias("noted_datetime_t1"),
        F.unix_micros("gpsrecord_timestamp").alias("_us_l"),
    )
    b = members.select(
        "group_id",
        F.col("month_start").alias("_m2"),
        F.col("period").alias("_p2"),
        F.col("accessid").alias("objectid_t2"),
        F.col("gpsrecord_timestamp").alias("noted_datetime_t2"),
        F.unix_micros("gpsrecord_timestamp").alias("_us_r"),
    )
    pairs = band_join(a, b, ["group_id"], HOUR).where(
        (F.col("objectid_t1") > F.col("objectid_t2"))
        & ((F.col("month_start") != F.col("_m2")) | (F.col("period") != F.col("_p2")))
    )
    return pairs.select(
        *SLOT_KEYS, "objectid_t1", "noted_datetime_t1", "objectid_t2", "noted_datetime_t2"
    )


def distance_trend_by_group(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Mean reported separation per group and month, and its change from the month before."""
    src, as_of = open_sources(spark, source_dir, as_of)
    monthly = (
        report_with_slots(src, as_of)
        .where(F.col("distance_miles").isNotNull())
        .groupBy("group_id", "month_start")
        .agg(F.avg("distance_miles").alias("mean_distance_miles"))
    )
    w = Window.partitionBy("group_id").orderBy("month_start")
    prev_month = F.lag("month_start").over(w)
    prev_mean = F.lag("mean_distance_miles").over(w)
    return monthly.select(
        "group_id",
        "month_start",
        "mean_distance_miles",
        F.when(prev_month == F.add_months("month_start", -1),
               F.col("mean_distance_miles") - prev_mean).alias("change_miles"),
    )


def pair_gap_histogram(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Report rows per month and reported gap in minutes."""
    src, as_of = open_sources(spark, source_dir, as_of)
    return (
        report_with_slots(src, as_of)
        .groupBy("month_start", "gap_minutes")
        .agg(F.count(F.lit(1)).alias("report_rows"))
    )


def daily_group_tracks(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Per group, SIM and day, the first and last valid fix for the dashboard map."""
    src, as_of = open_sources(spark, source_dir, as_of)
    members = members_for(src, as_of).where(valid_point("longitude", "latitude"))
    first = F.min(F.struct("gpsrecord_timestamp", "longitude", "latitude"))
    last = F.max(F.struct("gpsrecord_timestamp", "longitude", "latitude"))
    return (
        members.groupBy("group_id", "accessid", F.to_date("gpsrecord_timestamp").alias("fix_day"))
        .agg(F.count(F.lit(1)).alias("fixes"), first.alias("_f"), last.alias("_l"))
        .select(
            "group_id",
            "accessid",
            "fix_day",
            "fixes",
            F.col("_f.gpsrecord_timestamp").alias("first_time"),
            F.col("_f.longitude").alias("first_longitude"),
            F.col("_f.latitude").alias("first_latitude"),
            F.col("_l.gpsrecord_timestamp").alias("last_time"),
            F.col("_l.longitude").alias("last_longitude"),
            F.col("_l.latitude").alias("last_latitude"),
        )
    )


CLOSE_TIME = dt.timedelta(minutes=10)
CLOSE_MILES = 1.0
#: Reports in one cell of time and place that a task compares; crowded cells are split.
CELL_ROWS = 2_000


def _close_report_pairs(reports: DataFrame) -> DataFrame:
    """Pairs of distinct reports within ten minutes and one mile (valid points only).

    ``n`` says how many rows each report stands for; the sides carry it as
    ``w_l`` and ``w_r``. ``reports`` is stored, since crowded cells are counted first.
    """
    valid = reports.where(valid_point("longitude", "latitude")).checkpoint()

    def side(sfx: str) -> DataFrame:
        return valid.select(
            F.col("party").alias(f"id_{sfx}"),
            F.col("gpsrecord_timestamp").alias(f"ts_{sfx}"),
            F.col("longitude").alias(f"lon_{sfx}"),
            F.col("latitude").alias(f"lat_{sfx}"),
            F.col("n").alias(f"w_{sfx}"),
        )

    close = proximity_pairs(side("l"), side("r"), CLOSE_TIME, CLOSE_MILES, max_cell_rows=CELL_ROWS)
    return close.where(F.col("id_l") < F.col("id_r"))


def cross_group_proximity(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Pairs of groups whose SIMs reported within a mile and ten minutes of each other."""
    src, as_of = open_sources(spark, source_dir, as_of)
    checkpoint_dir(spark)
    # Reports of a group at one time and place meet others as one, with their number.
    reports = (
        members_for(src, as_of)
        .groupBy(F.col("group_id").alias("party"), "gpsrecord_timestamp", "longitude", "latitude")
        .agg(F.count("*").alias("n"))
    )
    pairs = _close_report_pairs(reports)
    return pairs.groupBy(F.col("id_l").alias("group_id_1"), F.col("id_r").alias("group_id_2")).agg(
        F.sum(F.col("w_l") * F.col("w_r")).alias("report_pairs"),
        F.min("ts_l").alias("first_time"),
        F.max("ts_l").alias("last_time"),
    )


def co_travel_components(spark: SparkSession, source_dir: str, as_of: dt.date | None = None,
                         min_pairs: int = 3) -> DataFrame:
    """Clusters of SIMs linked by repeatedly reporting within ten minutes and one mile."""
    src, as_of = open_sources(spark, source_dir, as_of)
    checkpoint_dir(spark)
    members = members_for(src, as_of)
    # A SIM tagged with two groups appears once per group in the member list,
    # while a repeated report row appears repeatedly in each. Links count
    # pairs of report rows, so each distinct report keeps its row multiplicity.
    reports = (
        members.groupBy("accessid", "gpsrecord_timestamp", "longitude", "latitude", "group_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("accessid", "gpsrecord_timestamp", "longitude", "latitude")
        .agg(F.max("n").alias("n"))
        .withColumnRenamed("accessid", "party")
    )
    edges = (
        _close_report_pairs(reports)
        .groupBy("id_l", "id_r")
        .agg(F.sum(F.col("w_l") * F.col("w_r")).alias("links"))
        .where(F.col("links") >= min_pairs)
    )
    labels = connected_components(edges, "id_l", "id_r")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("accessid"),
        F.col("component").alias("component_id"),
        "component_size",
    )


# Reference SQL (DuckDB) at as_of 2024-08-01, with naive self-joins.
_MONTHS_SQL = ", ".join(f"(DATE '{m.isoformat()}')" for m in run_months(dt.date(2024, 8, 1)))
_TS_GAP = "abs(epoch_us({a}) - epoch_us({b}))"
_METRICS_SQL = f"""
metrics AS (
    SELECT *, {GAP_MINUTES_SQL} AS gap_minutes, {DISTANCE_SQL} AS distance_miles
    FROM kept
)"""

MULTI_SIM_PAIR_REPORT_SQL = "WITH " + PAIRS_SQL.replace("count_imsi = 2", "count_imsi >= 2") + f"""
SELECT group_id, month_start, period, objectid_t1, objectid_t2, noted_datetime_t1,
       noted_datetime_t2, {GAP_MINUTES_SQL} AS gap_minutes, {DISTANCE_SQL} AS distance_miles
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY group_id, month_start, period, objectid_t1, objectid_t2
        ORDER BY noted_datetime_t1, noted_datetime_t2, longitude_t1 ASC NULLS LAST,
                 latitude_t1 ASC NULLS LAST, longitude_t2 ASC NULLS LAST,
                 latitude_t2 ASC NULLS LAST) AS rk
    FROM pairs WHERE objectid_t1 > objectid_t2
) WHERE rk = 1"""

PAIRING_TOLERANCE_SWEEP_SQL = "WITH " + MEMBERS_SQL + f""",
tol AS (SELECT * FROM (VALUES (5), (15), (30), (60)) v(t)),
months AS (SELECT * FROM (VALUES {_MONTHS_SQL}) v(m)),
p AS (
    SELECT tol.t, a.month_start, a.group_id, a.period
    FROM tol, members a JOIN members b
      ON a.group_id = b.group_id AND a.month_start = b.month_start AND a.period = b.period
     AND a.accessid > b.accessid
    WHERE {_TS_GAP.format(a="a.gpsrecord_timestamp", b="b.gpsrecord_timestamp")} <= CAST(tol.t AS BIGINT) * 60000000
)
SELECT CAST(tol.t AS INTEGER) AS tolerance_minutes, months.m AS month_start,
       (SELECT count(DISTINCT (group_id, period)) FROM p
        WHERE p.t = tol.t AND p.month_start = months.m) AS paired_slots,
       (SELECT count(*) FROM p WHERE p.t = tol.t AND p.month_start = months.m) AS pairs
FROM tol, months"""

NEAREST_PARTNER_REPORT_SQL = "WITH " + MEMBERS_SQL + f""",
cand AS (
    SELECT a.group_id, a.accessid, a.gpsrecord_timestamp, a.longitude, a.latitude,
           b.accessid AS p_id, b.gpsrecord_timestamp AS p_t, b.longitude AS p_lon,
           b.latitude AS p_lat,
           row_number() OVER (
               PARTITION BY a.group_id, a.accessid, a.gpsrecord_timestamp, a.longitude, a.latitude
               ORDER BY {_TS_GAP.format(a="a.gpsrecord_timestamp", b="b.gpsrecord_timestamp")},
                        b.gpsrecord_timestamp, b.accessid, b.longitude ASC NULLS LAST,
                        b.latitude ASC NULLS LAST) AS rk
    FROM (SELECT DISTINCT group_id, accessid, gpsrecord_timestamp, longitude, latitude
          FROM members) a
    JOIN members b ON a.group_id = b.group_id AND a.accessid <> b.accessid
     AND b.gpsrecord_timestamp BETWEEN a.gpsrecord_timestamp - INTERVAL 60 MINUTE
                                   AND a.gpsrecord_timestamp + INTERVAL 60 MINUTE
),
best AS (SELECT * FROM cand WHERE rk = 1)
SELECT m.group_id, m.accessid, m.gpsrecord_timestamp, b.p_id AS partner_accessid,
       b.p_t AS partner_time,
       {_TS_GAP.format(a="m.gpsrecord_timestamp", b="b.p_t")} // 1000000 AS gap_seconds,
       {distance_sql("m.longitude", "m.latitude", "b.p_lon", "b.p_lat")} AS distance_miles
FROM members m LEFT JOIN best b
  ON m.group_id = b.group_id AND m.accessid = b.accessid
 AND m.gpsrecord_timestamp = b.gpsrecord_timestamp
 AND m.longitude IS NOT DISTINCT FROM b.longitude
 AND m.latitude IS NOT DISTINCT FROM b.latitude"""

PERIOD_COVERAGE_SQL = "WITH " + PAIRS_SQL + f""",
slots AS (
    SELECT m AS month_start, CAST(p AS INTEGER) AS period
    FROM (VALUES {_MONTHS_SQL}) v(m), (VALUES (1), (2), (3)) w(p)
),
grid AS (SELECT g.group_id, s.month_start, s.period
         FROM (SELECT DISTINCT group_id FROM members) g, slots s),
r AS (SELECT group_id, month_start, period, count(*) AS reports,
             count(DISTINCT accessid) AS sims FROM members GROUP BY ALL),
pp AS (SELECT group_id, month_start, period, count(*) AS pairs FROM pairs
       WHERE objectid_t1 > objectid_t2 GROUP BY ALL)
SELECT grid.group_id, grid.month_start, grid.period,
       coalesce(r.reports, 0) AS reports, coalesce(r.sims, 0) AS sims,
       coalesce(pp.pairs, 0) AS pairs, coalesce(pp.pairs, 0) > 0 AS paired
FROM grid
LEFT JOIN r USING (group_id, month_start, period)
LEFT JOIN pp USING (group_id, month_start, period)"""

CLOSEST_PAIR_PER_PERIOD_SQL = "WITH " + PAIRS_SQL + f"""
SELECT group_id, month_start, period, objectid_t1, noted_datetime_t1, objectid_t2,
       noted_datetime_t2,
       {_TS_GAP.format(a="noted_datetime_t1", b="noted_datetime_t2")} // 1000000 AS gap_seconds,
       {DISTANCE_SQL} AS distance_miles
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY group_id, month_start, period
        ORDER BY {_TS_GAP.format(a="noted_datetime_t1", b="noted_datetime_t2")},
                 noted_datetime_t1, noted_datetime_t2, objectid_t1 DESC, objectid_t2,
                 longitude_t1 ASC NULLS LAST, latitude_t1 ASC NULLS LAST,
                 longitude_t2 ASC NULLS LAST, latitude_t2 ASC NULLS LAST) AS rk
    FROM pairs WHERE objectid_t1 > objectid_t2
) WHERE rk = 1"""

NEAREST_DISTANCE_PER_PERIOD_SQL = "WITH " + PAIRS_SQL + f""",
m AS (SELECT group_id, month_start, period, {DISTANCE_SQL} AS d FROM pairs
      WHERE objectid_t1 > objectid_t2)
SELECT group_id, month_start, period, min(d) AS min_distance_miles,
       max(d) AS max_distance_miles, count(*) AS pairs, count(d) AS pairs_with_distance
FROM m GROUP BY ALL"""

SPLIT_GROUP_ALERTS_SQL = "WITH " + KEPT_SQL + "," + _METRICS_SQL + """
SELECT group_id, month_start, period, objectid_t1, objectid_t2, noted_datetime_t1,
       distance_miles
FROM metrics WHERE distance_miles > 50"""

GROUP_SEPARATION_SUMMARY_SQL = "WITH " + KEPT_SQL + "," + _METRICS_SQL + """
SELECT group_id, count(*) AS periods, count(*) FILTER (WHERE distance_miles > 50) AS far_periods,
       max(distance_miles) AS max_distance_miles, avg(distance_miles) AS mean_distance_miles,
       avg(gap_minutes) AS mean_gap_minutes
FROM metrics GROUP BY group_id"""

ACCOUNT_SPLIT_SUMMARY_SQL = "WITH " + KEPT_SQL + "," + _METRICS_SQL + """,
rep AS (SELECT group_id, count(*) FILTER (WHERE distance_miles > 50) AS alerts
        FROM metrics GROUP BY 1),
owners AS (SELECT DISTINCT provisioning_account_id, group_id FROM snapshot
           WHERE provisioning_account_id IS NOT NULL AND group_id IS NOT NULL)
SELECT provisioning_account_id, count(*) AS groups,
       count(*) FILTER (WHERE alerts > 0) AS alert_groups, CAST(sum(alerts) AS BIGINT) AS alerts
FROM owners JOIN rep USING (group_id) GROUP BY 1"""

PERIOD_EDGE_NEAR_MISSES_SQL = "WITH " + MEMBERS_SQL + """
SELECT a.group_id, a.month_start, a.period, a.accessid AS objectid_t1,
       a.gpsrecord_timestamp AS noted_datetime_t1, b.accessid AS objectid_t2,
       b.gpsrecord_timestamp AS noted_datetime_t2
FROM members a JOIN members b
  ON a.group_id = b.group_id AND a.accessid > b.accessid
 AND b.gpsrecord_timestamp BETWEEN a.gpsrecord_timestamp - INTERVAL 60 MINUTE
                               AND a.gpsrecord_timestamp + INTERVAL 60 MINUTE
WHERE a.month_start <> b.month_start OR a.period <> b.period"""

DISTANCE_TREND_BY_GROUP_SQL = "WITH " + KEPT_SQL + "," + _METRICS_SQL + """,
monthly AS (SELECT group_id, month_start, avg(distance_miles) AS mean_distance_miles
            FROM metrics WHERE distance_miles IS NOT NULL GROUP BY ALL)
SELECT m.group_id, m.month_start, m.mean_distance_miles,
       m.mean_distance_miles - p.mean_distance_miles AS change_miles
FROM monthly m LEFT JOIN monthly p
  ON p.group_id = m.group_id AND p.month_start = CAST(m.month_start - INTERVAL 1 MONTH AS DATE)"""

PAIR_GAP_HISTOGRAM_SQL = "WITH " + KEPT_SQL + "," + _METRICS_SQL + """
SELECT month_start, gap_minutes, count(*) AS report_rows FROM metrics GROUP BY ALL"""

DAILY_GROUP_TRACKS_SQL = "WITH " + MEMBERS_SQL + """,
agg AS (
    SELECT group_id, accessid, CAST(gpsrecord_timestamp AT TIME ZONE 'UTC' AS DATE) AS fix_day,
           count(*) AS fixes,
           min({'t': gpsrecord_timestamp, 'lon': longitude, 'lat': latitude}) AS f,
           max({'t': gpsrecord_timestamp, 'lon': longitude, 'lat': latitude}) AS l
    FROM members
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    GROUP BY ALL
)
SELECT group_id, accessid, fix_day, fixes, f.t AS first_time, f.lon AS first_longitude,
       f.lat AS first_latitude, l.t AS last_time, l.lon AS last_longitude,
       l.lat AS last_latitude
FROM agg"""

_VALID_MEMBERS_SQL = """,
vm AS (SELECT * FROM members
       WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180)"""

CROSS_GROUP_PROXIMITY_SQL = "WITH " + MEMBERS_SQL + _VALID_MEMBERS_SQL + f""",
close_pairs AS (
    SELECT a.group_id AS g1, b.group_id AS g2, a.gpsrecord_timestamp AS t
    FROM vm a JOIN vm b
      ON a.group_id < b.group_id
     AND b.gpsrecord_timestamp BETWEEN a.gpsrecord_timestamp - INTERVAL 10 MINUTE
                                   AND a.gpsrecord_timestamp + INTERVAL 10 MINUTE
    WHERE {distance_sql("a.longitude", "a.latitude", "b.longitude", "b.latitude")} <= 1
)
SELECT g1 AS group_id_1, g2 AS group_id_2, count(*) AS report_pairs, min(t) AS first_time,
       max(t) AS last_time
FROM close_pairs GROUP BY ALL"""

CO_TRAVEL_COMPONENTS_SQL = "WITH RECURSIVE " + MEMBERS_SQL + _VALID_MEMBERS_SQL + f""",
rep AS (
    SELECT accessid, gpsrecord_timestamp, longitude, latitude, max(c) AS n FROM (
        SELECT accessid, gpsrecord_timestamp, longitude, latitude, group_id, count(*) AS c
        FROM vm GROUP BY ALL) GROUP BY ALL
),
edges AS (
    SELECT a.accessid AS x, b.accessid AS y FROM rep a JOIN rep b
      ON a.accessid < b.accessid
     AND b.gpsrecord_timestamp BETWEEN a.gpsrecord_timestamp - INTERVAL 10 MINUTE
                                   AND a.gpsrecord_timestamp + INTERVAL 10 MINUTE
    WHERE {distance_sql("a.longitude", "a.latitude", "b.longitude", "b.latitude")} <= 1
    GROUP BY ALL HAVING sum(a.n * b.n) >= 3
),
und AS (SELECT x, y FROM edges UNION SELECT y, x FROM edges),
reach(node, root) AS (
    SELECT DISTINCT x, x FROM und
    UNION
    SELECT und.y, reach.root FROM reach JOIN und ON reach.node = und.x
),
comp AS (SELECT node, min(root) AS component_id FROM reach GROUP BY node)
SELECT node AS accessid, component_id,
       count(*) OVER (PARTITION BY component_id) AS component_size
FROM comp"""


def slot_miss_reasons(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Why a rostered group has no kept pair in a run slot.

    One row per group of the roster and slot of the run without a band pair,
    groups that never reported included: 'no_reports' when no member SIM reported, 'one_sim_reported'
    when only one SIM did, 'edge_only' when its only reports within the hour
    of another SIM lie across the period edge, else 'never_within_hour'.
    """
    src, as_of = open_sources(spark, source_dir, as_of)
    roster = roster_for(src, as_of)
    coverage = _coverage(roster, members_for(src, as_of, roster), as_of).where(~F.col("paired"))
    misses = period_edge_near_misses(spark, source_dir, as_of)
    edge = (
        misses.select("group_id", "month_start", "period")
        .unionByName(
            misses.select(
                "group_id",
                F.trunc(F.to_date("noted_datetime_t2"), "month").alias("month_start"),
                ten_day_period("noted_datetime_t2").alias("period"),
            )
        )
        .distinct()
        .withColumn("_edge", F.lit(True))
    )
    reason = (
        F.when(F.col("reports") == 0, F.lit("no_reports"))
        .when(F.col("sims") == 1, F.lit("one_sim_reported"))
        .when(F.coalesce("_edge", F.lit(False)), F.lit("edge_only"))
        .otherwise(F.lit("never_within_hour"))
    )
    return coverage.join(edge, list(SLOT_KEYS), "left").select(
        *SLOT_KEYS, "reports", "sims", reason.alias("reason")
    )

_ROSTER_COVERAGE_SQL = PERIOD_COVERAGE_SQL.replace("DISTINCT group_id FROM members", "DISTINCT group_id FROM roster")
SLOT_MISS_REASONS_SQL = _ROSTER_COVERAGE_SQL.replace("WITH ", "WITH cov AS (WITH ", 1) + """
),
nm AS (""" + PERIOD_EDGE_NEAR_MISSES_SQL + """),
edge AS (
    SELECT DISTINCT group_id, month_start, period FROM nm
    UNION
    SELECT DISTINCT group_id, CAST(date_trunc('month', noted_datetime_t2 AT TIME ZONE 'UTC') AS DATE),
           CAST(CASE WHEN day(noted_datetime_t2 AT TIME ZONE 'UTC') <= 10 THEN 1
                     WHEN day(noted_datetime_t2 AT TIME ZONE 'UTC') <= 20 THEN 2 ELSE 3 END AS INTEGER)
    FROM nm
)
SELECT c.group_id, c.month_start, c.period, c.reports, c.sims,
       CASE WHEN c.reports = 0 THEN 'no_reports' WHEN c.sims = 1 THEN 'one_sim_reported'
            WHEN e.group_id IS NOT NULL THEN 'edge_only' ELSE 'never_within_hour' END AS reason
FROM cov c LEFT JOIN edge e
  ON c.group_id = e.group_id AND c.month_start = e.month_start AND c.period = e.period
WHERE NOT c.paired"""
