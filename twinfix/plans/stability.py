"""How much the report still moves between the run on the 1st and the run on the 9th.

Both runs of a month cover the same six months; the later one knows eight more
days of arrivals. Positions are read once for all run months. The later run's pair
is the earlier one or a better one within an hour of a late report, so only those
hours are paired a second time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinfix.functions.calendar import add_months, first_of_month
from twinfix.functions.geo import distance_miles
from twinfix.operators.joins import broadcast_if_bounded
from twinfix.operators.membership import group_roster, groups_of_size, monthly_snapshot, roster_sim_keys
from twinfix.operators.pairing import PAIR_COLUMNS, SLOT_KEYS, representative_pair, representative_pair_of_members
from twinfix.operators.periods import period_slices
from twinfix.plans.context import POSITION_COLUMNS, open_sources
from twinfix.plans.maintenance import report_sql_at
from twinfix.sources.tables import Sources

RUNS = 7
HISTORY_MONTHS = 6
#: The later run's date within its month.
LATER_DAY = 9
RUN_SLOT = ("run_month", *SLOT_KEYS)


def run_members(src: Sources, last_run: dt.date, runs: int = RUNS) -> DataFrame:
    """Member reports of each run month that the later run knows; ``late`` marks those the earlier run did not.

    Every run month has the roster of the month before it.
    """
    first_run = add_months(last_run, 1 - runs)
    month = ("month_start",)
    snapshot = monthly_snapshot(src.subscriptions, src.products, add_months(first_run, -1), last_run)
    roster = group_roster(snapshot, src.customers, groups_of_size(snapshot, 2, extra_keys=month), month)
    sims = roster_sim_keys(roster, True, month, ranked=True).select(
        F.to_date(F.add_months("month_start", 1)).alias("run_month"), "sim_key", "group_id", "_r", "_k"
    )
    sims = broadcast_if_bounded(sims, 2_000_000)
    reports = period_slices(src.positions.select(*POSITION_COLUMNS, "ingested_at"), last_run, runs - 1 + HISTORY_MONTHS)
    covered = (F.col("month_start") < F.col("run_month")) & (
        F.col("month_start") >= F.add_months("run_month", -HISTORY_MONTHS)
    )
    known = F.col("ingested_at") <= F.date_add("run_month", LATER_DAY - 1).cast("timestamp")
    return reports.join(sims, (F.col("accessid") == F.col("sim_key")) & covered & known).select(
        *RUN_SLOT, *POSITION_COLUMNS, "_r", "_k",
        (F.col("ingested_at") > F.col("run_month").cast("timestamp")).alias("late"),
    )


def kept_pair_stability(spark: SparkSession, source_dir: str, last_run: dt.date | None = None) -> DataFrame:
    """Per run month and slot: kept pairs added or changed by the run on the 9th, and how far they moved."""
    src, last_run = open_sources(spark, source_dir, last_run)
    members = run_members(src, first_of_month(last_run))
    before = representative_pair_of_members(members.where(~F.col("late")), keys=RUN_SLOT)
    hour = F.expr("unix_micros(gpsrecord_timestamp) div 3600000000")
    busy = members.where("late").select(
        "run_month", "group_id", F.explode(F.array(hour - 1, hour, hour + 1)).alias("hour")
    ).distinct()
    near = members.withColumn("hour", hour).join(busy, ["run_month", "group_id", "hour"], "left_semi")
    brought = representative_pair_of_members(near, keys=RUN_SLOT)
    after = representative_pair(before.unionByName(brought), RUN_SLOT)

    def miles(side: str):
        return distance_miles(*(F.col(f"{side}.{c}") for c in ("longitude_t1", "latitude_t1", "longitude_t2", "latitude_t2")))

    same = F.lit(True)
    for c in PAIR_COLUMNS:
        same = same & F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
    added = F.col("b.objectid_t1").isNull()
    moved = F.when(~added & ~same, F.abs(miles("a") - miles("b")))
    return (
        after.alias("a")
        .join(before.alias("b"), list(RUN_SLOT), "left")
        .select("run_month", "month_start", "period", added.alias("added"), (~added & ~same).alias("changed"),
                moved.alias("moved"))
        .groupBy("run_month", "month_start", "period")
        .agg(
            F.count("*").alias("slots"),
            F.count_if("added").alias("added"),
            F.count_if("changed").alias("changed"),
            F.avg("moved").alias("mean_move_miles"),
            F.max("moved").alias("max_move_miles"),
        )
    )


# Reference SQL (DuckDB) for the runs of February to August 2024, each run by itself.
def _run_sql(month: int, day: int) -> str:
    known = f"(SELECT * FROM position_reports WHERE ingested_at <= TIMESTAMPTZ '2024-{month:02}-{day:02} 00:00:00+00')"
    return f"""SELECT DATE '2024-{month:02}-01' AS run_month, group_id_t1,
        CAST(date_trunc('month', noted_datetime_t1 AT TIME ZONE 'UTC') AS DATE) AS month_start,
        CAST(least(3, (day(noted_datetime_t1 AT TIME ZONE 'UTC') + 9) // 10) AS INTEGER) AS period,
        distance_miles, (objectid_t1, noted_datetime_t1, longitude_t1, latitude_t1,
                         objectid_t2, noted_datetime_t2, longitude_t2, latitude_t2) AS pair
    FROM ({report_sql_at(dt.date(2024, month, 1), known)})"""


KEPT_PAIR_STABILITY_SQL = f"""
WITH earlier AS ({" UNION ALL ".join(_run_sql(m, 1) for m in range(2, 9))}),
later AS ({" UNION ALL ".join(_run_sql(m, 9) for m in range(2, 9))}),
compared AS (
    SELECT l.run_month, l.month_start, l.period, e.group_id_t1 IS NULL AS is_new,
           e.group_id_t1 IS NOT NULL AND e.pair IS DISTINCT FROM l.pair AS is_other,
           abs(l.distance_miles - e.distance_miles) AS moved
    FROM later l LEFT JOIN earlier e USING (run_month, group_id_t1, month_start, period)
)
SELECT run_month, month_start, period, count(*) AS slots, count(*) FILTER (is_new) AS added,
       count(*) FILTER (is_other) AS changed, avg(moved) FILTER (is_other) AS mean_move_miles,
       max(moved) FILTER (is_other) AS max_move_miles
FROM compared GROUP BY ALL"""
