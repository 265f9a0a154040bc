"""Run months and ten-day periods."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinfix.functions.calendar import month_start, run_months, run_window, ten_day_period, ts_lit


def month_calendar(spark: SparkSession, as_of: dt.date, months: int = 6) -> DataFrame:
    """One row per full month before ``as_of`` with the edges of its three periods."""
    first, last = run_months(as_of, months)[0], run_months(as_of, months)[-1]
    m = F.col("month_start")
    return (
        spark.range(1)
        .select(
            F.explode(
                F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH"))
            ).alias("month_start")
        )
        .select(
            m,
            F.date_add(m, 9).alias("p1_end_date"),
            F.date_add(m, 10).alias("p2_start_date"),
            F.date_add(m, 19).alias("p2_end_date"),
            F.date_add(m, 20).alias("p3_start_date"),
            F.last_day(m).alias("month_end_date"),
        )
    )


def period_slots(spark: SparkSession, as_of: dt.date, months: int = 6) -> DataFrame:
    """The ``3 * months`` (month_start, period) slots of a run."""
    return month_calendar(spark, as_of, months).select(
        "month_start", F.explode(F.array(F.lit(1), F.lit(2), F.lit(3))).alias("period")
    )


def in_run_window(positions: DataFrame, as_of: dt.date, months: int = 6,
                  ts: str = "gpsrecord_timestamp") -> DataFrame:
    """Rows whose fix time lies in the run's half-open UTC range; null times are out.

    The filter is a plain range on the raw column, which Parquet can use for
    row-group skipping and which prunes month partitions of a clean table.
    """
    start, end = run_window(as_of, months)
    return positions.where((F.col(ts) >= ts_lit(start)) & (F.col(ts) < ts_lit(end)))


def with_slot(df: DataFrame, ts: str = "gpsrecord_timestamp") -> DataFrame:
    """Add ``month_start`` and ``period`` of the fix time."""
    return df.withColumn("month_start", month_start(ts)).withColumn("period", ten_day_period(ts))


def period_slices(positions: DataFrame, as_of: dt.date, months: int = 6) -> DataFrame:
    """Position reports of the run months, labelled with month and ten-day period."""
    return with_slot(in_run_window(positions, as_of, months))
