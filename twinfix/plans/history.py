"""Which details of a subscription held from which month to which.

The history grows month by month. Intervals are stored by their last month, so
a new month only meets the intervals that were still open in the month before;
everything older stays as it is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from twinfix.functions.calendar import add_months
from twinfix.plans.context import open_tables
from twinfix.plans.roster_audits import SNAPSHOT_DEDUP_SQL, latest_views
from twinfix.session import default_target
from twinfix.sources import monthly
from twinfix.sources.schemas import MONTHLY_SUBSCRIPTIONS

DETAILS = (
    "provisioning_account_id", "status", "is_closing_base", "primary_network_name", "installed_at",
    "scap_instance_id", "scap_subscription_plan_id", "scap_subscription_plan_name",
)
HISTORY_SCHEMA = T.StructType(
    [T.StructField("instance_id", T.LongType()), T.StructField("valid_from", T.DateType()),
     T.StructField("valid_to", T.DateType())]
    + [MONTHLY_SUBSCRIPTIONS[c] for c in DETAILS]
)


def add_month(spark: SparkSession, subscriptions: DataFrame, month: dt.date, target: str,
              state: monthly.Manifest | None = None) -> monthly.Manifest:
    """Add the snapshot of ``month`` to the history, or replace it if it is the newest month.

    An instance whose details are those of the month before has its interval
    extended; any other starts a new one. When the newest month is loaded again,
    its intervals are first taken back by one month, so nothing is counted twice.
    Months must come in order.
    """
    state = state or monthly.current(spark, target)
    newest = max(state.months, default=None)
    if newest is not None and month < newest:
        raise ValueError(f"the history already reaches {newest}; {month} can no longer be added")
    before = add_months(month, -1)
    still_open = monthly.read(spark, target, HISTORY_SCHEMA, state, [before], "valid_to")
    if month == newest:
        again = monthly.read(spark, target, HISTORY_SCHEMA, state, [month], "valid_to")
        still_open = still_open.unionByName(
            again.where(F.col("valid_from") < F.lit(month)).withColumn("valid_to", F.lit(before))
        )
    in_month = (F.col("view_month") >= F.lit(month)) & (F.col("view_month") < F.lit(add_months(month, 1)))
    views = latest_views(subscriptions.where(in_month)).select("instance_id", *DETAILS)
    same = F.col("v.instance_id") == F.col("o.instance_id")
    for c in DETAILS:
        same = same & F.col(f"v.{c}").eqNullSafe(F.col(f"o.{c}"))
    held = views.alias("v").join(still_open.alias("o"), same, "left").select(
        "v.*", F.coalesce("o.valid_from", F.lit(month)).alias("valid_from"), F.lit(month).alias("valid_to")
    )
    ended = still_open.alias("o").join(views.alias("v"), same, "left_anti")
    version = monthly.new_version()
    written = monthly.write_months(held.unionByName(ended), target, version, "valid_to")
    after = monthly.replaced(state, [before, month], written, version)
    return monthly.commit(spark, target, after, f"snapshot {month}")


def read_history(spark: SparkSession, target: str) -> DataFrame:
    state = monthly.current(spark, target)
    rows = monthly.read(spark, target, HISTORY_SCHEMA, state, column="valid_to")
    months = F.months_between("valid_to", "valid_from").cast("bigint") + 1
    return rows.select(
        "instance_id",
        "valid_from",
        "valid_to",
        months.alias("months"),
        (F.col("valid_to") == F.lit(max(state.months, default=None))).alias("is_current"),
        *DETAILS,
    )


def subscription_history(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Add the months that the history lacks, and the newest one again, and return the history."""
    subscriptions = open_tables(spark, source_dir).subscriptions
    target = target or default_target(spark, "subscription_history", source_dir)
    state = monthly.current(spark, target)
    newest = max(state.months, default=dt.date.min)
    # A few calendar months, whatever the number of subscriptions.
    found = subscriptions.select(F.trunc("view_month", "month").alias("m")).distinct().collect()
    for month in sorted(r["m"] for r in found if r["m"] >= newest):
        state = add_month(spark, subscriptions, month, target, state)
    return read_history(spark, target)


# Reference SQL (DuckDB).
SUBSCRIPTION_HISTORY_SQL = f"""
WITH views AS (
    SELECT *, date_diff('month', DATE '2000-01-01', view_month) - row_number() OVER (
        PARTITION BY instance_id, {", ".join(DETAILS)} ORDER BY view_month) AS run
    FROM ({SNAPSHOT_DEDUP_SQL})
)
SELECT instance_id, min(view_month) AS valid_from, max(view_month) AS valid_to, count(*) AS months,
       max(view_month) = (SELECT max(view_month) FROM views) AS is_current, {", ".join(DETAILS)}
FROM views GROUP BY instance_id, run, {", ".join(DETAILS)}"""
