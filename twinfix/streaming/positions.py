"""Position reports as a stream: source, validity, and first-copy deduplication.

The receiver drops Parquet files of reports into a landing folder in arrival
order; ``position_stream`` reads that folder as a stream with the declared
schema. ``first_copies`` keeps, for every fix, only its first-arriving copy,
whenever its resends arrive: the identities of the fixes seen live in the state
store and are checkpointed, so a restart neither loses nor repeats a fix.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinfix.functions.calendar import month_start
from twinfix.operators.cleaning import CLEAN_COLUMNS, RAW_COLUMNS, rejection_reason
from twinfix.session import ensure_utc
from twinfix.sources.schemas import POSITION_REPORTS

RAW_DDL = (
    "accessid long, gpsrecord_timestamp timestamp, longitude double, latitude double, "
    "speed_knots double, course_deg double, ingested_at timestamp"
)


def position_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Reports from the landing folder (and its subfolders) as a stream, oldest files first.

    Pins the session to UTC, as fix days, months and periods are UTC.
    """
    ensure_utc(spark)
    return (
        spark.readStream.schema(POSITION_REPORTS)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(landing_dir)
    )


def valid_stream(stream: DataFrame) -> DataFrame:
    return stream.where(rejection_reason().isNull())


def quarantine_stream(stream: DataFrame) -> DataFrame:
    return stream.select(*RAW_COLUMNS, rejection_reason().alias("reason")).where(
        F.col("reason").isNotNull()
    )


#: Groups that the fixes of one day are dealt to by ``first_copies``. Late reports touch weeks of
#: days in every micro-batch, and each group costs tens of milliseconds however few fixes it has.
PARTS_OF_DAY = 4


def first_copies(valid: DataFrame) -> DataFrame:
    """One row per fix: its earliest copy, emitted once (append mode).

    Fixes are grouped by their UTC day and a hash of SIM and time, so the
    vectorised pandas function is called a few times per day however many SIMs
    report, and a busy SIM spreads over all groups of a day. Within a micro-batch
    the copies of a fix are compared (earliest arrival, then smallest speed and
    course); copies arriving in later micro-batches arrived later and are dropped
    by the group's state.
    """
    columns = list(RAW_COLUMNS)

    # Defined here so that it travels to the Python workers with the plan and
    # needs nothing there but pandas.
    def first_copies_of_group(key, batches, state):
        """New fixes of one group, each as its earliest copy.

        The state holds the identities of the group's fixes already emitted, four
        64-bit numbers each: SIM, time in microseconds and the bits of both
        coordinates. Copies of those are dropped whenever they arrive.
        """
        rows = pd.concat(list(batches), ignore_index=True)
        rows = rows.sort_values(
            ["ingested_at", "speed_knots", "course_deg"], na_position="last", kind="mergesort"
        )
        ids = np.column_stack([
            rows["accessid"].to_numpy("int64"),
            rows["gpsrecord_timestamp"].astype("datetime64[us]").to_numpy().astype("int64"),
            # Adding zero makes -0.0 the same coordinate as 0.0.
            (rows["longitude"].to_numpy("float64") + 0.0).view("int64"),
            (rows["latitude"].to_numpy("float64") + 0.0).view("int64"),
        ])
        seen = np.frombuffer(state.get[0] if state.exists else b"", dtype="int64").reshape(-1, 4)
        known = pd.DataFrame(np.concatenate([seen, ids])).duplicated(keep="first").to_numpy()
        fresh = ~known[len(seen):]
        if fresh.any():
            state.update((np.concatenate([seen, ids[fresh]]).tobytes(),))
            yield rows.loc[fresh, columns]

    keyed = valid.select(*RAW_COLUMNS).withColumns({
        "_day": F.to_date("gpsrecord_timestamp"),
        "_part": F.pmod(F.xxhash64("accessid", "gpsrecord_timestamp"), F.lit(PARTS_OF_DAY)),
    })
    firsts = keyed.groupBy("_day", "_part").applyInPandasWithState(
        first_copies_of_group, RAW_DDL, "seen binary", "append", "NoTimeout"
    )
    return firsts.withColumn("month_start", month_start("gpsrecord_timestamp")).select(*CLEAN_COLUMNS)
