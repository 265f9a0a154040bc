"""Invariants of the published report table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from twinfix.functions.calendar import abs_gap_minutes, month_start, ten_day_period
from twinfix.functions.geo import valid_point

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("time_window_in_hour", T.LongType()),
        T.StructField("between_two_accessid_minutes", T.LongType()),
        T.StructField("distance_miles", T.DoubleType()),
        T.StructField("geopoint1", T.StringType()),
        T.StructField("geopoint2", T.StringType()),
        T.StructField("group_id_t1", T.LongType()),
        T.StructField("objectid_t1", T.LongType()),
        T.StructField("noted_datetime_t1", T.TimestampType()),
        T.StructField("longitude_t1", T.DoubleType()),
        T.StructField("latitude_t1", T.DoubleType()),
        T.StructField("group_id_t2", T.LongType()),
        T.StructField("objectid_t2", T.LongType()),
        T.StructField("noted_datetime_t2", T.TimestampType()),
        T.StructField("longitude_t2", T.DoubleType()),
        T.StructField("latitude_t2", T.DoubleType()),
        T.StructField("minus", T.TimestampType()),
        T.StructField("plus", T.TimestampType()),
        T.StructField("group_id_rank", T.LongType()),
    ]
)


class ReportCheckFailed(ValueError):
    """A report table broke its schema or one of its row invariants."""


def check_report_schema(df: DataFrame) -> None:
    got = [(f.name, f.dataType) for f in df.schema.fields]
    want = [(f.name, f.dataType) for f in REPORT_SCHEMA.fields]
    if got != want:
        raise ReportCheckFailed(f"report columns {got} differ from {want}")


def validate_report(report: DataFrame) -> DataFrame:
    """One row per report row and broken rule; empty for a correct report."""
    t1, t2 = F.col("noted_datetime_t1"), F.col("noted_datetime_t2")
    gap = F.col("between_two_accessid_minutes")
    slot = Window.partitionBy("group_id_t1", month_start(t1), ten_day_period(t1))
    all_valid = valid_point("longitude_t1", "latitude_t1") & valid_point("longitude_t2", "latitude_t2")
    rules = F.array(
        F.when(~F.coalesce(F.col("group_id_rank") == 1, F.lit(False)), F.lit("rank_not_one")),
        F.when(~F.coalesce(F.col("time_window_in_hour") == 2, F.lit(False)), F.lit("window_not_two")),
        F.when(~F.coalesce(gap.between(0, 60), F.lit(False)), F.lit("gap_out_of_range")),
        F.when(~gap.eqNullSafe(abs_gap_minutes(t1, t2)), F.lit("gap_wrong")),
        F.when(F.coalesce(F.col("objectid_t1") == F.col("objectid_t2"), F.lit(False)), F.lit("same_sim")),
        F.when(~F.col("group_id_t1").eqNullSafe(F.col("group_id_t2")), F.lit("groups_differ")),
        F.when(F.col("_slot_rows") > 1, F.lit("duplicate_slot")),
        F.when(F.col("distance_miles").isNull() & all_valid, F.lit("distance_missing")),
    )
    return report.withColumn("_slot_rows", F.count(F.lit(1)).over(slot)).select(
        "group_id_t1", "noted_datetime_t1", F.explode(F.array_compact(rules)).alias("rule")
    )


def require_valid_report(report: DataFrame) -> None:
    """Raise unless the report has the published schema and breaks no rule."""
    check_report_schema(report)
    broken = validate_report(report).limit(20).collect()
    if broken:
        raise ReportCheckFailed(f"report breaks its invariants: {[tuple(r) for r in broken]}")
