"""Streaming jobs over the position report stream.

Every job writes to a sink with exactly-once semantics and keeps its progress
in a checkpoint folder, so it can be stopped and started again at any point:

* ``start_position_ingest``: clean fixes appended to a month-partitioned
  table, invalid reports to a quarantine table.
* ``start_band_pairs``: band pairs of rostered SIMs as soon as both reports
  have arrived, from a stream-stream join whose state is dropped once no
  partner can arrive any more.
* ``start_separation_alerts``: hourly alerts for pairs more than 50 miles
  apart, each emitted once when its hour is final.
* ``start_silence_alerts``: one alert for each time that a SIM of a group falls
  silent for a week while another SIM of the group still reports.
* ``start_period_counts``: running fix counts per SIM, month and period,
  written in update mode to a table keyed by those columns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from twinfix.functions.calendar import run_window, ten_day_period, ts_lit
from twinfix.functions.geo import distance_miles
from twinfix.operators.cleaning import CLEAN_COLUMNS
from twinfix.operators.membership import roster_sim_keys
from twinfix.operators.joins import broadcast_if_bounded
from twinfix.session import checkpoint_dir as checkpoint_folder
from twinfix.sources import monthly
from twinfix.sources.schemas import CLEAN_POSITIONS
from twinfix.streaming.positions import first_copies, quarantine_stream, valid_stream
from twinfix.streaming.silence import silence_alerts

# Fixes whose first copy arrives later than this after the fix are not paired.
PAIR_LATENESS = dt.timedelta(hours=24)
# Event-time watermark delay of the pairing stream: the lateness limit plus
# room for receiver clocks running ahead, so no accepted fix is ever dropped
# as late by the watermark.
PAIR_WATERMARK = "26 hours"
# Length of the stretches of time by which reports meet in the pairing stream.
# Longer ones compare more reports, shorter ones copy more of them.
PAIR_STRETCH_HOURS = 4
ALERT_MILES = 50.0


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


def _start(writer, available_now: bool, state_partitions: int | None,
           spark: SparkSession) -> StreamingQuery:
    """Start a query; ``state_partitions`` fixes its number of state partitions.

    A stateful query keeps the partition count it first ran with (it is stored
    in the checkpoint), so it is set only while the query starts and the
    session's own setting is restored afterwards.
    """
    if state_partitions is None:
        return _trigger(writer, available_now).start()
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return _trigger(writer, available_now).start()
    finally:
        spark.conf.set(key, before)


def start_position_ingest(stream: DataFrame, clean_dir: str, quarantine_dir: str,
                          checkpoint_dir: str, available_now: bool = True,
                          state_partitions: int | None = None) -> list[StreamingQuery]:
    """Append clean, deduplicated fixes by ``month_start``; quarantine invalid reports."""
    clean = (
        first_copies(valid_stream(stream))
        .writeStream.outputMode("append")
        .format("parquet")
        .partitionBy("month_start")
        .option("path", clean_dir)
        .option("checkpointLocation", f"{checkpoint_dir}/clean")
    )
    quarantined = (
        quarantine_stream(stream)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", quarantine_dir)
        .option("checkpointLocation", f"{checkpoint_dir}/quarantine")
    )
    return [_start(clean, available_now, state_partitions, stream.sparkSession),
            _start(quarantined, available_now, state_partitions, stream.sparkSession)]


def read_clean_sink(spark: SparkSession, clean_dir: str) -> DataFrame:
    return spark.read.schema(CLEAN_POSITIONS).parquet(clean_dir).select(*CLEAN_COLUMNS)


def accepted_fixes(stream: DataFrame, keys: DataFrame, as_of: dt.date,
                   lateness: dt.timedelta = PAIR_LATENESS) -> DataFrame:
    """Timely fixes of the SIMs in ``keys`` in the run's months, each once, with a watermark.

    The arrival test runs before deduplication, so a fix is accepted exactly
    when its first copy arrived in time (later copies arrive later still).
    Deduplication comes last, so its state holds only fixes that can pair. Its
    keys include the fix time, so state is dropped once the watermark has passed the fix.
    """
    columns = ["group_id", "accessid", "gpsrecord_timestamp", "longitude", "latitude"]
    return member_fixes(stream, keys, as_of, lateness).select(*columns).dropDuplicates(columns)


def member_fixes(stream: DataFrame, keys: DataFrame, as_of: dt.date,
                 lateness: dt.timedelta = PAIR_LATENESS) -> DataFrame:
    """Copies of timely fixes in the run's months, with the group of their SIM in ``keys``."""
    start, end = run_window(as_of)
    at = F.col("gpsrecord_timestamp")
    fixes = timely_fixes(stream, lateness).where((at >= ts_lit(start)) & (at < ts_lit(end)))
    return fixes.join(keys, F.col("accessid") == F.col("sim_key"))


def timely_fixes(stream: DataFrame, lateness: dt.timedelta = PAIR_LATENESS) -> DataFrame:
    """Copies of valid fixes that arrived within ``lateness``, with a watermark on the fix time."""
    delay_us = F.unix_micros("ingested_at") - F.unix_micros("gpsrecord_timestamp")
    limit_us = int(lateness.total_seconds() * 1_000_000)
    return (
        valid_stream(stream)
        .where(delay_us <= F.lit(limit_us))
        .withWatermark("gpsrecord_timestamp", PAIR_WATERMARK)
    )


def band_pair_stream(stream: DataFrame, roster: DataFrame, as_of: dt.date,
                     max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """Band pairs (larger SIM id first) of rostered SIMs, each emitted once.

    Reports meet by group and stretch of a few hours, so a report is compared with
    those near its own time and not with all of its group's period. The second
    report is copied to the next stretch if a partner within the hour may lie there.
    """
    checkpoint_folder(stream.sparkSession)
    # Each micro-batch reads the roster again; a checkpoint leaves it a few rows and no plan.
    keys = roster_sim_keys(roster, ranked=True).checkpoint()

    def members(side: Column) -> DataFrame:
        sims = broadcast_if_bounded(keys.where(side), max_broadcast_rows)
        return accepted_fixes(stream, sims, as_of).withColumns({
            "month_start": F.trunc(F.to_date("gpsrecord_timestamp"), "month"),
            "period": ten_day_period("gpsrecord_timestamp"),
        })

    # The smallest SIM of a group is never first in a pair, the largest never second.
    hour = F.expr("INTERVAL 60 MINUTES")

    def stretch(at: Column) -> Column:
        return F.floor(F.unix_seconds(at) / (3600 * PAIR_STRETCH_HOURS))

    at = F.col("gpsrecord_timestamp")
    a = members(F.col("_r") > 1).select(
        F.col("group_id"), F.col("month_start"), F.col("period"), stretch(at).alias("s1"),
        F.col("accessid").alias("objectid_t1"),
        F.col("gpsrecord_timestamp").alias("noted_datetime_t1"),
        F.col("longitude").alias("longitude_t1"),
        F.col("latitude").alias("latitude_t1"),
    )
    b = members(F.col("_r") < F.col("_k")).select(
        F.col("group_id").alias("g2"), F.col("month_start").alias("m2"), F.col("period").alias("p2"),
        F.explode(F.sequence(stretch(at - hour), stretch(at + hour))).alias("s2"),
        F.col("accessid").alias("objectid_t2"),
        F.col("gpsrecord_timestamp").alias("noted_datetime_t2"),
        F.col("longitude").alias("longitude_t2"),
        F.col("latitude").alias("latitude_t2"),
    )
    cond = (
        (F.col("group_id") == F.col("g2"))
        & (F.col("month_start") == F.col("m2"))
        & (F.col("period") == F.col("p2"))
        & (F.col("s1") == F.col("s2"))
        & (F.col("objectid_t1") > F.col("objectid_t2"))
        & (F.col("noted_datetime_t2") >= F.col("noted_datetime_t1") - hour)
        & (F.col("noted_datetime_t2") <= F.col("noted_datetime_t1") + hour)
    )
    return a.join(b, cond).drop("g2", "m2", "p2", "s1", "s2")


def start_band_pairs(stream: DataFrame, roster: DataFrame, as_of: dt.date, out_dir: str,
                     checkpoint_dir: str, available_now: bool = True,
                     state_partitions: int | None = None) -> StreamingQuery:
    writer = (
        band_pair_stream(stream, roster, as_of)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    return _start(writer, available_now, state_partitions, stream.sparkSession)


def alert_stream(pairs: DataFrame, miles: float = ALERT_MILES) -> DataFrame:
    """Hourly alerts per group for pairs farther apart than ``miles``.

    Append mode emits each (group, hour) once, when the watermark has passed
    the end of the hour, so an alert is never revised or retracted.
    """
    far = pairs.withColumn(
        "distance_miles",
        distance_miles("longitude_t1", "latitude_t1", "longitude_t2", "latitude_t2"),
    ).where(F.col("distance_miles") > F.lit(miles))
    return (
        far.groupBy("group_id", F.window("noted_datetime_t1", "1 hour").alias("w"))
        .agg(F.max("distance_miles").alias("max_distance_miles"), F.count(F.lit(1)).alias("pairs"))
        .select("group_id", F.col("w.start").alias("hour_start"), "max_distance_miles", "pairs")
    )


def start_separation_alerts(stream: DataFrame, roster: DataFrame, as_of: dt.date, out_dir: str,
                            checkpoint_dir: str, available_now: bool = True,
                            state_partitions: int | None = None) -> StreamingQuery:
    writer = (
        alert_stream(band_pair_stream(stream, roster, as_of))
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    return _start(writer, available_now, state_partitions, stream.sparkSession)


def start_silence_alerts(stream: DataFrame, roster: DataFrame, as_of: dt.date, out_dir: str,
                         checkpoint_dir: str, available_now: bool = True,
                         state_partitions: int | None = None) -> StreamingQuery:
    checkpoint_folder(stream.sparkSession)
    # Each micro-batch reads the roster again; a checkpoint leaves it a few rows and no plan.
    keys = broadcast_if_bounded(roster_sim_keys(roster).checkpoint(), 2_000_000)
    writer = (
        silence_alerts(member_fixes(stream, keys, as_of))
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    return _start(writer, available_now, state_partitions, stream.sparkSession)


COUNT_COLUMNS = ("accessid", "month_start", "period", "fixes", "last_arrival")


def period_count_stream(stream: DataFrame) -> DataFrame:
    """Running clean-fix counts per SIM, month and period (update mode)."""
    fixes = first_copies(valid_stream(stream)).withColumn(
        "period", ten_day_period("gpsrecord_timestamp")
    )
    return fixes.groupBy("accessid", "month_start", "period").agg(
        F.count(F.lit(1)).alias("fixes"), F.max("ingested_at").alias("last_arrival")
    )


COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("accessid", T.LongType()),
        T.StructField("period", T.IntegerType()),
        T.StructField("fixes", T.LongType()),
        T.StructField("last_arrival", T.TimestampType()),
        T.StructField("month_start", T.DateType()),
    ]
)


def _upsert_counts(target: str):
    """A micro-batch writer that replaces the updated keys in the keyed table.

    Each updated row carries the full running total of its key, so writing
    a replayed micro-batch again gives the same table. Only the months with
    updated keys are rewritten. The table's state is read for the first
    micro-batch only, as each commit returns the next one's.
    """
    state: monthly.Manifest | None = None

    def write(batch: DataFrame, batch_id: int) -> None:
        nonlocal state
        spark = batch.sparkSession
        # Kept, since every further use of the batch would run its stateful steps again.
        updates = batch.select("accessid", "period", "fixes", "last_arrival", "month_start").persist()
        try:
            touched = [r["month_start"] for r in updates.select("month_start").distinct().collect()]
            if not touched:
                return
            state = state or monthly.current(spark, target)
            old = monthly.read(spark, target, COUNTS_SCHEMA, state, touched)
            keys = ["accessid", "month_start", "period"]
            merged = old.join(updates.select(*keys), keys, "left_anti").unionByName(updates)
            version = monthly.new_version()
            written = monthly.write_months(merged, target, version)
            after = monthly.replaced(state, touched, written, version)
            state = monthly.commit(spark, target, after, f"batch {batch_id}")
        finally:
            updates.unpersist()

    return write


def start_period_counts(stream: DataFrame, target: str, checkpoint_dir: str,
                        available_now: bool = True,
                        state_partitions: int | None = None) -> StreamingQuery:
    writer = (
        period_count_stream(stream)
        .writeStream.outputMode("update")
        .foreachBatch(_upsert_counts(target))
        .option("checkpointLocation", checkpoint_dir)
    )
    return _start(writer, available_now, state_partitions, stream.sparkSession)


def read_period_counts(spark: SparkSession, target: str) -> DataFrame:
    return monthly.read(spark, target, COUNTS_SCHEMA).select(*COUNT_COLUMNS)
