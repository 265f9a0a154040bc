"""Movement of each SIM from its clean fixes: sessions, legs, speeds, density.

All of these follow one SIM's fixes in time order. The ordering is done with
the granule operators of ``twinfix.operators.sequences`` so that a SIM that
sends a large share of all reports does not end up in a single task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinfix.functions.calendar import month_start
from twinfix.functions.geo import MILES_PER_NAUTICAL_MILE, distance_miles
from twinfix.operators.cleaning import distinct_fixes
from twinfix.operators.periods import in_run_window
from twinfix.operators.sequences import consecutive_pairs, gap_sessions
from twinfix.plans.context import open_sources, open_tables
from twinfix.plans.position_quality import POSITION_INGEST_SQL
from twinfix.plans.report import distance_sql

SESSION_GAP_US = 6 * 3_600_000_000
SPEED_LIMIT_KNOTS = 60.0


def sessions_of(fixes: DataFrame, gap_us: int = SESSION_GAP_US) -> DataFrame:
    """Split each SIM's fixes into sessions at gaps longer than ``gap_us``."""
    return gap_sessions(fixes, "accessid", "gpsrecord_timestamp", gap_us).select(
        "accessid", "session_index", "session_start", "session_end", F.col("rows").alias("fixes")
    )


def voyage_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions of each SIM's clean fixes, split at reporting gaps over six hours."""
    return sessions_of(distinct_fixes(open_tables(spark, source_dir).positions))


def legs_of(fixes: DataFrame) -> DataFrame:
    """Consecutive fix pairs of each SIM (time, then longitude, then latitude order)."""
    order = ["gpsrecord_timestamp", "longitude", "latitude"]
    pairs = consecutive_pairs(fixes, "accessid", order)
    return pairs.select(
        "accessid",
        F.col("prev_gpsrecord_timestamp").alias("previous_fix"),
        "gpsrecord_timestamp",
        month_start("gpsrecord_timestamp").alias("month_start"),
        distance_miles("prev_longitude", "prev_latitude", "longitude", "latitude").alias(
            "distance_miles"
        ),
        (F.unix_micros("gpsrecord_timestamp") - F.unix_micros("prev_gpsrecord_timestamp")).alias(
            "_dt_us"
        ),
    )


def track_distance_per_sim_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distance travelled per SIM and month, summed over consecutive clean fixes."""
    legs = legs_of(distinct_fixes(open_tables(spark, source_dir).positions))
    return legs.groupBy("accessid", "month_start").agg(
        F.count(F.lit(1)).alias("legs"), F.sum("distance_miles").alias("distance_miles")
    )


def implied_speed_outliers(spark: SparkSession, source_dir: str,
                           limit_knots: float = SPEED_LIMIT_KNOTS) -> DataFrame:
    """Legs whose implied speed exceeds ``limit_knots``, a sign of GPS glitches."""
    legs = legs_of(distinct_fixes(open_tables(spark, source_dir).positions))
    knots = F.col("distance_miles") / (F.col("_dt_us") / F.lit(3_600_000_000.0)) / F.lit(
        MILES_PER_NAUTICAL_MILE
    )
    return (
        legs.where(F.col("_dt_us") > 0)
        .withColumn("implied_knots", knots)
        .where(F.col("implied_knots") > F.lit(limit_knots))
        .select("accessid", "previous_fix", "gpsrecord_timestamp", "distance_miles", "implied_knots")
    )


def grid_density_heatmap(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Clean fixes and reporting SIMs per one-degree cell and run month."""
    src, as_of = open_sources(spark, source_dir, as_of)
    fixes = distinct_fixes(in_run_window(src.positions, as_of))
    cell_lat = F.least(F.floor("latitude"), F.lit(89)).cast("int")
    cell_lon = F.least(F.floor("longitude"), F.lit(179)).cast("int")
    return fixes.groupBy(
        "month_start", cell_lat.alias("cell_lat"), cell_lon.alias("cell_lon")
    ).agg(F.count(F.lit(1)).alias("fixes"), F.countDistinct("accessid").alias("sims"))


# Reference SQL (DuckDB), from the clean fixes of position_ingest.
_CLEAN_CTE = "clean AS (" + POSITION_INGEST_SQL + "\n)"

VOYAGE_SESSIONS_SQL = "WITH " + _CLEAN_CTE + """,
flagged AS (
    SELECT accessid, gpsrecord_timestamp,
           CASE WHEN lag(gpsrecord_timestamp) OVER w IS NULL
                  OR epoch_us(gpsrecord_timestamp) - epoch_us(lag(gpsrecord_timestamp) OVER w)
                     > 21600000000 THEN 1 ELSE 0 END AS s
    FROM clean WINDOW w AS (PARTITION BY accessid ORDER BY gpsrecord_timestamp)
),
numbered AS (
    SELECT *, sum(s) OVER (PARTITION BY accessid ORDER BY gpsrecord_timestamp
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_index
    FROM flagged
)
SELECT accessid, CAST(session_index AS BIGINT) AS session_index,
       min(gpsrecord_timestamp) AS session_start, max(gpsrecord_timestamp) AS session_end,
       count(*) AS fixes
FROM numbered GROUP BY ALL"""

_LEGS_CTE = _CLEAN_CTE + """,
legs AS (
    SELECT accessid, gpsrecord_timestamp, month_start,
           lag(gpsrecord_timestamp) OVER w AS previous_fix,
           lag(longitude) OVER w AS plon, lag(latitude) OVER w AS plat, longitude, latitude
    FROM clean WINDOW w AS (PARTITION BY accessid ORDER BY gpsrecord_timestamp, longitude, latitude)
)"""

_LEG_DISTANCE_SQL = distance_sql("plon", "plat", "longitude", "latitude")

TRACK_DISTANCE_PER_SIM_MONTH_SQL = "WITH " + _LEGS_CTE + f"""
SELECT accessid, month_start, count(*) AS legs, sum({_LEG_DISTANCE_SQL}) AS distance_miles
FROM legs WHERE previous_fix IS NOT NULL GROUP BY ALL"""

IMPLIED_SPEED_OUTLIERS_SQL = "WITH " + _LEGS_CTE + f""",
m AS (
    SELECT accessid, previous_fix, gpsrecord_timestamp, {_LEG_DISTANCE_SQL} AS distance_miles,
           epoch_us(gpsrecord_timestamp) - epoch_us(previous_fix) AS dt
    FROM legs WHERE previous_fix IS NOT NULL
)
SELECT accessid, previous_fix, gpsrecord_timestamp, distance_miles,
       distance_miles / (dt / 3600000000.0) / 1.150779 AS implied_knots
FROM m WHERE dt > 0 AND distance_miles / (dt / 3600000000.0) / 1.150779 > 60"""

GRID_DENSITY_HEATMAP_SQL = "WITH " + _CLEAN_CTE + """
SELECT month_start, CAST(least(floor(latitude), 89) AS INTEGER) AS cell_lat,
       CAST(least(floor(longitude), 179) AS INTEGER) AS cell_lon,
       count(*) AS fixes, count(DISTINCT accessid) AS sims
FROM clean
WHERE month_start >= DATE '2024-02-01' AND month_start < DATE '2024-08-01'
GROUP BY ALL"""

