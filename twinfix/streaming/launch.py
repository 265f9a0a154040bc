"""Starting a streaming job by name, as the command line does."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from twinfix.plans.context import open_sources, roster_for
from twinfix.streaming import jobs
from twinfix.streaming.positions import position_stream

#: Jobs on rostered SIMs; they also need the tables that the roster is made from.
ROSTER_JOBS = {
    "band-pairs": jobs.start_band_pairs,
    "separation-alerts": jobs.start_separation_alerts,
    "silence-alerts": jobs.start_silence_alerts,
}
JOBS = ("position-ingest", "period-counts", *ROSTER_JOBS)


def start(spark: SparkSession, job: str, landing: str, output: str, checkpoint: str, source: str | None = None,
          as_of: dt.date | None = None, available_now: bool = True, files_per_trigger: int = 100) -> list[StreamingQuery]:
    """Start ``job`` on the reports that land in ``landing``; progress is kept in ``checkpoint``.

    With ``available_now`` the job ends once it has read all files there are,
    and a later start goes on from there; otherwise it keeps waiting for more.
    The roster is the one of ``as_of``: start the job again when it changes.
    """
    stream = position_stream(spark, landing, files_per_trigger)
    if job == "position-ingest":
        return jobs.start_position_ingest(stream, f"{output}/clean", f"{output}/quarantine", checkpoint, available_now)
    if job == "period-counts":
        return [jobs.start_period_counts(stream, output, checkpoint, available_now)]
    if source is None:
        raise ValueError(f"{job} needs the source tables for its roster")
    src, as_of = open_sources(spark, source, as_of)
    return [ROSTER_JOBS[job](stream, roster_for(src, as_of), as_of, output, checkpoint, available_now)]
