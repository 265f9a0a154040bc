"""When the SIMs of a vessel group were apart, and for how long."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from twinfix.functions.calendar import month_start, run_months, ten_day_period
from twinfix.functions.geo import EARTH_RADIUS_M, distance_miles, haversine_metres, valid_point
from twinfix.operators.pairing import nearest_partners
from twinfix.operators.sequences import HOUR_US, flagged_runs
from twinfix.plans.context import members_for, open_sources
from twinfix.plans.pair_analytics import NEAREST_PARTNER_REPORT_SQL
from twinfix.plans.report import MEMBERS_SQL, distance_sql, unordered_metrics
from twinfix.session import default_target
from twinfix.sources import monthly

APART_MILES = 50.0


def moments_apart(partners: DataFrame, miles: float = APART_MILES) -> DataFrame:
    """One row per group, SIM and report time with a measured distance to the nearest partner.

    ``apart`` is true when every report of that time is more than ``miles`` away.
    """
    distance = distance_miles("longitude", "latitude", "p_lon", "p_lat")
    return (
        partners.select("group_id", "accessid", "gpsrecord_timestamp", distance.alias("miles"))
        .where(F.col("miles").isNotNull())
        .groupBy("group_id", "accessid", "gpsrecord_timestamp")
        .agg((F.min("miles") > F.lit(miles)).alias("apart"), F.max("miles").alias("miles"))
    )


def separation_episodes(spark: SparkSession, source_dir: str, as_of: dt.date | None = None,
                        miles: float = APART_MILES, granule_us: int = HOUR_US) -> DataFrame:
    """When each SIM left its group's other SIM, how far it went and when it was back.

    An episode is an unbroken run of reports with the nearest report of another
    SIM more than ``miles`` away. Reporting gaps do not end it.
    """
    src, as_of = open_sources(spark, source_dir, as_of)
    moments = moments_apart(nearest_partners(members_for(src, as_of, ranked=True)), miles)
    runs = flagged_runs(moments, ["group_id", "accessid"], "gpsrecord_timestamp", "apart", "miles", granule_us)
    return runs.select(
        "group_id",
        "accessid",
        F.col("run_start").alias("episode_start"),
        F.col("run_end").alias("episode_end"),
        F.col("next_row").alias("together_again"),
        F.col("rows").alias("moments"),
        F.col("highest").alias("max_distance_miles"),
    )


def hourly_places(fixes: DataFrame, max_gap_us: int = 6 * HOUR_US) -> DataFrame:
    """Where each SIM was at every full hour: ``group_id``, ``accessid``, ``hour``, ``lon`` and ``lat``.

    A fix at that moment counts (of several the one with the smallest longitude,
    then latitude); otherwise the place is interpolated between the fixes before
    and after, if they are at most ``max_gap_us`` apart. ``fixes`` hold valid
    coordinates; repeated ones change nothing.

    A full hour lies between the last fix of one clock hour with fixes and the
    first fix of the next, so only these two are kept of each hour, and a SIM has
    at most one row per hour of the run when its hours are put in order.
    """
    t, lon, lat = (F.col(c) for c in ("gpsrecord_timestamp", "longitude", "latitude"))
    first = F.min(F.struct(F.unix_micros(t).alias("t"), lon.alias("lon"), lat.alias("lat")))
    last = F.max(F.struct(F.unix_micros(t).alias("t"), (-lon).alias("west"), (-lat).alias("south")))
    clock = fixes.groupBy("group_id", "accessid", F.expr(f"unix_micros(gpsrecord_timestamp) div {HOUR_US}").alias("h"))
    in_turn = Window.partitionBy("group_id", "accessid").orderBy("h")
    gaps = (
        clock.agg(first.alias("b"), last.alias("last"))
        .withColumn("a", F.lag("last").over(in_turn))
        .withColumn("from_h", F.when(F.col("b.t") - F.col("a.t") <= max_gap_us, F.expr(f"a.t div {HOUR_US}") + 1))
        .select("group_id", "accessid", "a", "b", F.explode(F.sequence(F.coalesce("from_h", "h"), "h")).alias("h"))
    )
    at = F.col("h") * HOUR_US
    # A fix at the full hour is its own place: both ends are that fix.
    fixed = at == F.col("b.t")
    spans = gaps.where(fixed | (F.col("b.t") - F.col("a.t") <= max_gap_us)).select(
        "group_id",
        "accessid",
        F.timestamp_micros(at).alias("hour"),
        F.when(fixed, 1.0).otherwise((at - F.col("a.t")) / (F.col("b.t") - F.col("a.t"))).alias("share"),
        F.when(fixed, F.col("b.lon")).otherwise(-F.col("a.west")).alias("lon_a"),
        F.when(fixed, F.col("b.lat")).otherwise(-F.col("a.south")).alias("lat_a"),
        F.col("b.lon").alias("lon_b"),
        F.col("b.lat").alias("lat_b"),
    )
    return points_between(spans).select("group_id", "accessid", "hour", "lon", "lat")


def points_between(spans: DataFrame) -> DataFrame:
    """Adds ``lon`` and ``lat``: the point at ``share`` of the way from ``a`` to ``b`` on the shorter great-circle arc.

    Rows whose ends are exactly opposite drop out, since no single arc is the
    shorter one. Each step is a column of its own, so Spark computes it once.
    """
    opposite = (F.col("lat_a") == -F.col("lat_b")) & (
        (F.abs(F.col("lon_a") - F.col("lon_b")) == 180.0) | (F.abs("lat_a") == 90.0)
    )
    angle, share = F.col("angle"), F.col("share")

    def weighted(of_a: Column, of_b: Column) -> Column:
        return F.col("weight_a") * of_a + F.col("weight_b") * of_b

    def parts(end: str) -> tuple[Column, Column, Column]:
        lon, lat = F.radians(f"lon_{end}"), F.radians(f"lat_{end}")
        return F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)

    return (
        spans.where(~opposite)
        .withColumn("angle", haversine_metres("lon_a", "lat_a", "lon_b", "lat_b") / EARTH_RADIUS_M)
        .withColumns({
            "weight_a": F.when(angle == 0, 1 - share).otherwise(F.sin((1 - share) * angle) / F.sin(angle)),
            "weight_b": F.when(angle == 0, share).otherwise(F.sin(share * angle) / F.sin(angle)),
        })
        .withColumns({axis: weighted(*ends) for axis, ends in zip("xyz", zip(parts("a"), parts("b")))})
        .withColumns({
            "lon": F.degrees(F.atan2("y", "x")),
            "lat": F.degrees(F.atan2("z", F.sqrt(F.col("x") * F.col("x") + F.col("y") * F.col("y")))),
        })
    )


def hours_apart_by_period(spark: SparkSession, source_dir: str, as_of: dt.date | None = None,
                          miles: float = APART_MILES) -> DataFrame:
    """For how many hours of each period two SIMs of a group were over ``miles`` apart.

    Their places are compared at every full hour, so SIMs that never report
    within an hour of each other are covered as well.
    """
    src, as_of = open_sources(spark, source_dir, as_of)
    places = hourly_places(members_for(src, as_of).where(valid_point("longitude", "latitude")))
    one, two = (
        places.select("group_id", "hour", *(F.col(c).alias(f"{c}_{n}") for c in ("accessid", "lon", "lat")))
        for n in (1, 2)
    )
    return (
        one.join(two, ["group_id", "hour"])
        .where(F.col("accessid_1") < F.col("accessid_2"))
        .withColumn("miles", distance_miles("lon_1", "lat_1", "lon_2", "lat_2"))
        .groupBy("group_id", month_start("hour").alias("month_start"), ten_day_period("hour").alias("period"),
                 "accessid_1", "accessid_2")
        .agg(
            F.count("*").alias("hours"),
            F.count_if(F.col("miles") > miles).alias("hours_apart"),
            F.avg("miles").alias("mean_distance_miles"),
            F.max("miles").alias("max_distance_miles"),
        )
    )


#: Size of a month's quantile summary; ranks are off by about 0.2 percent, in some 50 KB.
SKETCH_SIZE = 2000
SUMMARY_SCHEMA = T.StructType(
    [T.StructField("sketch", T.BinaryType()), T.StructField("pairs", T.LongType()),
     T.StructField("month_start", T.DateType())]
)


def store_summaries(pairs: DataFrame, months: list[dt.date], target: str) -> None:
    """Summarise the distances of each of ``months`` and replace what was stored for them.

    ``pairs`` holds ``month_start`` and ``distance_miles``; null distances do not count.
    """
    spark = pairs.sparkSession
    summaries = (
        pairs.where(F.col("distance_miles").isNotNull() & F.col("month_start").isin(*months))
        .groupBy("month_start")
        .agg(F.kll_sketch_agg_double("distance_miles", SKETCH_SIZE).alias("sketch"), F.count("*").alias("pairs"))
    )
    version = monthly.new_version()
    state = monthly.current(spark, target)
    written = monthly.write_months(summaries, target, version)
    monthly.commit(spark, target, monthly.replaced(state, months, written, version), f"months {months}")


def span_quantiles(spark: SparkSession, target: str) -> DataFrame:
    """Quantiles of the distances in every span of stored months, from the summaries alone."""
    stored = monthly.read(spark, target, SUMMARY_SCHEMA)
    months = sorted(monthly.current(spark, target).months)
    spans = [(a, b) for a in months for b in months if a <= b]
    span = spark.createDataFrame(spans, "from_month date, to_month date")
    merged = (
        stored.join(F.broadcast(span), F.col("month_start").between(F.col("from_month"), F.col("to_month")))
        .groupBy("from_month", "to_month")
        .agg(F.sum("pairs").alias("pairs"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    )
    quantiles = {"p05_miles": 0.05, "p50_miles": 0.5, "p95_miles": 0.95}
    return merged.select(
        "from_month",
        "to_month",
        "pairs",
        *(F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in quantiles.items()),
    )


def separation_sketch_history(spark: SparkSession, source_dir: str, as_of: dt.date | None = None,
                              target: str | None = None) -> DataFrame:
    """Quantiles of SIM separation over any span of months, from one small stored summary a month."""
    src, as_of = open_sources(spark, source_dir, as_of)
    target = target or default_target(spark, "separation_summaries", source_dir)
    store_summaries(unordered_metrics(src, as_of), run_months(as_of), target)
    return span_quantiles(spark, target)


# Reference SQL (DuckDB) at as_of 2024-08-01.
SEPARATION_EPISODES_SQL = f"""
WITH moments AS (
    SELECT group_id, accessid, gpsrecord_timestamp AS t, min(distance_miles) > 50 AS apart,
           max(distance_miles) AS miles
    FROM ({NEAREST_PARTNER_REPORT_SQL})
    WHERE distance_miles IS NOT NULL
    GROUP BY ALL
),
numbered AS (
    SELECT *, lead(t) OVER sim AS following,
           row_number() OVER sim - row_number() OVER (PARTITION BY group_id, accessid, apart ORDER BY t) AS run
    FROM moments
    WINDOW sim AS (PARTITION BY group_id, accessid ORDER BY t)
)
SELECT group_id, accessid, min(t) AS episode_start, max(t) AS episode_end,
       arg_max(coalesce(following, 'infinity'::TIMESTAMPTZ), t) AS together_again,
       count(*) AS moments, max(miles) AS max_distance_miles
FROM numbered WHERE apart
GROUP BY group_id, accessid, run"""
SEPARATION_EPISODES_SQL = f"""
SELECT * REPLACE (CASE WHEN together_again < 'infinity'::TIMESTAMPTZ THEN together_again END AS together_again)
FROM ({SEPARATION_EPISODES_SQL})"""

# Every hour of the run is looked up among each SIM's fixes.
HOURS_APART_BY_PERIOD_SQL = "WITH " + MEMBERS_SQL + f""",
fixes AS (
    SELECT group_id, accessid, gpsrecord_timestamp AS t, longitude AS lon, latitude AS lat
    FROM members WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    QUALIFY row_number() OVER (PARTITION BY group_id, accessid, t ORDER BY lon, lat) = 1
),
asked AS (
    SELECT group_id, accessid, hour
    FROM (SELECT DISTINCT group_id, accessid FROM fixes),
         (SELECT unnest(generate_series(TIMESTAMPTZ '2024-02-01 00:00:00+00', TIMESTAMPTZ '2024-07-31 23:00:00+00',
                                        INTERVAL 1 HOUR)) AS hour)
),
around AS (
    SELECT q.*, a.t AS ta, radians(a.lon) AS xa, radians(a.lat) AS ya, b.t AS tb, radians(b.lon) AS xb,
           radians(b.lat) AS yb, a.lat = -b.lat AND (abs(a.lon - b.lon) = 180 OR abs(a.lat) = 90) AS opposite,
           {distance_sql("a.lon", "a.lat", "b.lon", "b.lat")} / 0.00062137 / 6371008.8 AS w,
           (epoch_us(hour) - epoch_us(a.t)) / greatest(epoch_us(b.t) - epoch_us(a.t), 1) AS f
    FROM asked q
    ASOF JOIN fixes a ON q.group_id = a.group_id AND q.accessid = a.accessid AND q.hour >= a.t
    ASOF JOIN fixes b ON q.group_id = b.group_id AND q.accessid = b.accessid AND q.hour <= b.t
),
weighed AS (
    SELECT *, CASE WHEN w = 0 THEN 1 - f ELSE sin((1 - f) * w) / sin(w) END AS wa,
           CASE WHEN w = 0 THEN f ELSE sin(f * w) / sin(w) END AS wb
    FROM around WHERE epoch_us(tb) - epoch_us(ta) <= 21600000000 AND NOT opposite
),
vectors AS (
    SELECT *, wa * cos(ya) * cos(xa) + wb * cos(yb) * cos(xb) AS x,
           wa * cos(ya) * sin(xa) + wb * cos(yb) * sin(xb) AS y, wa * sin(ya) + wb * sin(yb) AS z
    FROM weighed
),
places AS (
    SELECT group_id, accessid, hour, degrees(atan2(y, x)) AS lon, degrees(atan2(z, sqrt(x * x + y * y))) AS lat
    FROM vectors
),
met AS (
    SELECT a.group_id, a.hour AT TIME ZONE 'UTC' AS hour, a.accessid AS accessid_1, b.accessid AS accessid_2,
           {distance_sql("a.lon", "a.lat", "b.lon", "b.lat")} AS miles
    FROM places a JOIN places b ON a.group_id = b.group_id AND a.hour = b.hour AND a.accessid < b.accessid
)
SELECT group_id, CAST(date_trunc('month', hour) AS DATE) AS month_start,
       CAST(CASE WHEN day(hour) <= 10 THEN 1 WHEN day(hour) <= 20 THEN 2 ELSE 3 END AS INTEGER) AS period,
       accessid_1, accessid_2, count(*) AS hours, count(*) FILTER (WHERE miles > 50) AS hours_apart,
       avg(miles) AS mean_distance_miles, max(miles) AS max_distance_miles
FROM met GROUP BY ALL"""
