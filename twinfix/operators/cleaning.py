"""Validity rules and deduplication of raw position reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinfix.functions.calendar import month_start
from twinfix.functions.geo import valid_latitude, valid_longitude
from twinfix.operators.pairing import first_per_key

FIX_KEY = ("accessid", "gpsrecord_timestamp", "longitude", "latitude")
RAW_COLUMNS = (
    "accessid",
    "gpsrecord_timestamp",
    "longitude",
    "latitude",
    "speed_knots",
    "course_deg",
    "ingested_at",
)
CLEAN_COLUMNS = RAW_COLUMNS + ("month_start",)


def rejection_reason(df: DataFrame | None = None) -> Column:
    """The first failed check of a report, or null for a usable one.

    Checks in order: missing fix time, missing coordinate, latitude outside
    [-90, 90], longitude outside [-180, 180]. (0, 0) is a valid fix.
    """
    ts, lon, lat = F.col("gpsrecord_timestamp"), F.col("longitude"), F.col("latitude")
    return (
        F.when(ts.isNull(), F.lit("null_time"))
        .when(lon.isNull() | lat.isNull(), F.lit("null_coordinate"))
        .when(~valid_latitude(lat), F.lit("latitude_range"))
        .when(~valid_longitude(lon), F.lit("longitude_range"))
    )


def quarantine(reports: DataFrame) -> DataFrame:
    """Reports that fail a check, each with its first failing reason; repeats kept."""
    return reports.select(*RAW_COLUMNS, rejection_reason().alias("reason")).where(
        F.col("reason").isNotNull()
    )


def valid_reports(reports: DataFrame) -> DataFrame:
    return reports.where(rejection_reason().isNull())


def earliest_copy_order() -> list[Column]:
    """Which copy of a fix is kept: earliest arrival, then smallest speed and course."""
    return [
        F.col("ingested_at").asc(),
        F.col("speed_knots").asc_nulls_last(),
        F.col("course_deg").asc_nulls_last(),
    ]


#: Parts that a month's fixes are dealt to when they are to be written by month.
PARTS_OF_MONTH = 32


def clean_fixes(reports: DataFrame, grouped_by_month: bool = False) -> DataFrame:
    """One row per distinct valid fix, holding its earliest-arriving copy.

    The window is keyed by the fix itself (SIM, time and coordinates), so a
    SIM that sends a large share of all reports still spreads over many keys;
    only resends of one fix meet in one group.

    With ``grouped_by_month``, the shuffle that brings copies together also deals
    each month to ``PARTS_OF_MONTH`` parts, so the rows can be written by month
    without another one.
    """
    valid = valid_reports(reports).select(*RAW_COLUMNS)
    if grouped_by_month:
        part = F.pmod(F.xxhash64("accessid", "gpsrecord_timestamp"), F.lit(PARTS_OF_MONTH))
        dealt = valid.withColumns({"month_start": month_start("gpsrecord_timestamp"), "_part": part})
        keys = ("month_start", "_part", *FIX_KEY)
        return first_per_key(dealt.repartition("month_start", "_part"), keys, earliest_copy_order()).drop("_rank", "_part")
    return (
        first_per_key(valid, FIX_KEY, earliest_copy_order())
        .drop("_rank")
        .withColumn("month_start", month_start("gpsrecord_timestamp"))
    )


def distinct_fixes(reports: DataFrame) -> DataFrame:
    """The key columns of the clean fixes, with ``month_start``.

    Same rows as ``clean_fixes`` projected to the fix key, computed with a
    map-side combined ``distinct`` instead of choosing a copy per fix: jobs
    that only follow positions in time need no more.
    """
    return (
        valid_reports(reports)
        .select(*FIX_KEY)
        .distinct()
        .withColumn("month_start", month_start("gpsrecord_timestamp"))
    )


def resend_counts(reports: DataFrame) -> DataFrame:
    """Fixes received more than once, with copy counts and first and last arrival."""
    return (
        reports.groupBy(*FIX_KEY)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.countDistinct("ingested_at").alias("distinct_arrivals"),
            F.min("ingested_at").alias("first_arrival"),
            F.max("ingested_at").alias("last_arrival"),
        )
        .where(F.col("copies") > 1)
    )
