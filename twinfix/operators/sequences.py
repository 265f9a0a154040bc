"""Ordered per-key sequences (consecutive pairs, gap sessions, runs) without per-key skew.

A plain ``Window.partitionBy(sim).orderBy(ts)`` sends every fix of a SIM to
one task; a SIM that sends a large share of all reports then becomes one huge
task. Here time is cut into granules (one hour by default):

* inside a granule, rows are ordered by a window partitioned by
  ``(key, granule)``, so even the busiest SIM spreads over thousands of tasks;
* across granules, only one summary row per ``(key, granule)`` (its first and
  last row and its count, built by a map-side combined aggregate) is ordered
  by ``key``; that table has at most one row per key and hour.

Consecutive pairs are the pairs inside granules plus one pair at each granule
edge, read off the summaries; no per-row result is joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_US = 3_600_000_000


def _granule(ts: str, granule_us: int) -> Column:
    return F.expr(f"unix_micros({ts}) div {granule_us}")


def granule_summaries(df: DataFrame, key: str, order: Sequence[str],
                      granule_us: int = HOUR_US) -> DataFrame:
    """Per ``(key, granule)``: the first and last row in ``order`` (as structs) and the count.

    ``order[0]`` is the timestamp; the order columns must be non-null so that
    the first and last rows are the minimum and maximum of their struct.
    """
    if len(order) == 1:
        # One column: plain min and max keep the aggregate hash-based.
        c = order[0]
        first, last = F.struct(F.min(c).alias(c)), F.struct(F.max(c).alias(c))
    else:
        first, last = F.min(F.struct(*order)), F.max(F.struct(*order))
    return df.groupBy(key, _granule(order[0], granule_us).alias("_g")).agg(
        first.alias("_first"), last.alias("_last"), F.count(F.lit(1)).alias("_n")
    )


def consecutive_pairs(df: DataFrame, key: str, order: Sequence[str],
                      granule_us: int = HOUR_US) -> DataFrame:
    """Every pair of consecutive rows of a key in ``order``.

    Returns ``key`` and, for each order column ``c``, ``prev_c`` and ``c``.
    Rows equal in all order columns are consecutive to each other in turn.
    """
    w_in = Window.partitionBy(key, "_g").orderBy(*order)
    inner = (
        df.select(key, *order)
        .withColumn("_g", _granule(order[0], granule_us))
        .select(key, *(F.lag(c).over(w_in).alias(f"prev_{c}") for c in order), *order)
        .where(F.col(f"prev_{order[0]}").isNotNull())
    )
    w_g = Window.partitionBy(key).orderBy("_g")
    edges = (
        granule_summaries(df, key, order, granule_us)
        .select(key, F.lag("_last").over(w_g).alias("_prev"), "_first")
        .where(F.col("_prev").isNotNull())
        .select(key, *(F.col(f"_prev.{c}").alias(f"prev_{c}") for c in order),
                *(F.col(f"_first.{c}").alias(c) for c in order))
    )
    return inner.unionByName(edges)


def gap_sessions(df: DataFrame, key: str, ts: str, gap_us: int,
                 granule_us: int = HOUR_US) -> DataFrame:
    """Sessions of each key: a new one starts after a gap longer than ``gap_us``.

    With granules no longer than the gap, two rows more than the gap apart
    never share a granule, so a session can only start at the first row of a
    granule. Sessions are therefore built from granule summaries alone:
    a granule starts a session when the gap from the previous granule's last
    row exceeds ``gap_us``. Returns ``key``, ``session_index`` (from 1),
    ``session_start``, ``session_end`` and ``rows``.
    """
    granule_us = min(granule_us, gap_us)
    sums = granule_summaries(df, key, [ts], granule_us).select(
        key, "_g", F.col(f"_first.{ts}").alias("_start"), F.col(f"_last.{ts}").alias("_end"), "_n"
    )
    w_g = Window.partitionBy(key).orderBy("_g")
    prev_end = F.lag("_end").over(w_g)
    starts = sums.withColumn(
        "_new",
        F.when(prev_end.isNull() | (F.unix_micros("_start") - F.unix_micros(prev_end) > F.lit(gap_us)), 1)
        .otherwise(0),
    )
    numbered = starts.withColumn(
        "session_index",
        F.sum("_new").over(w_g.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("bigint"),
    )
    return numbered.groupBy(key, "session_index").agg(
        F.min("_start").alias("session_start"),
        F.max("_end").alias("session_end"),
        F.sum("_n").cast("bigint").alias("rows"),
    )


def flagged_runs(df: DataFrame, keys: Sequence[str], ts: str, flag: str, value: str,
                 granule_us: int = HOUR_US) -> DataFrame:
    """Longest runs of successive rows with a true ``flag``, in time order per ``keys``.

    ``ts`` must be unique per key. Runs are formed inside granules first. Only a
    granule's first and last run can go on in its neighbours, so at most two rows
    per key and granule are ordered by key alone; the runs between them are
    complete. The result does not depend on the granule length. Returns
    ``keys``, ``run_start``, ``run_end``, ``next_row`` (the time of the row after
    the run, null at the end), ``rows`` and ``highest`` (the largest ``value``).
    """
    inside = Window.partitionBy(*keys, "_g").orderBy(ts)
    begins = F.when(F.lag(flag).over(inside) == F.col(flag), 0).otherwise(1)
    runs = (
        df.select(*keys, ts, flag, value, _granule(ts, granule_us).alias("_g"))
        .withColumn("_begins", begins)
        .withColumn("_run", F.sum("_begins").over(inside))
        .groupBy(*keys, "_g", "_run")
        .agg(F.first(flag).alias("_flag"), F.min(ts).alias("run_start"), F.max(ts).alias("run_end"),
             F.count(F.lit(1)).alias("rows"), F.max(value).alias("highest"))
    )
    granule = Window.partitionBy(*keys, "_g")
    runs = runs.withColumn("next_row", F.lead("run_start").over(granule.orderBy("_run"))).withColumn(
        "_last", F.col("_run") == F.max("_run").over(granule)
    )
    result = [*keys, "run_start", "run_end", "next_row", "rows", "highest"]
    at_edge = (F.col("_run") == 1) | F.col("_last")
    complete = runs.where(~at_edge & F.col("_flag")).select(*result)

    order = Window.partitionBy(*keys).orderBy("run_start")
    goes_on = (F.col("_run") == 1) & F.col("_flag") & F.lag("_flag").over(order)
    merged = (
        runs.where(at_edge)
        .withColumn("next_row", F.coalesce("next_row", F.lead("run_start").over(order)))
        .withColumn("_new", F.when(goes_on, 0).otherwise(1))
        .withColumn("_id", F.sum("_new").over(order))
        .where("_flag")
        .groupBy(*keys, "_id")
        .agg(F.min("run_start").alias("run_start"), F.max("run_end").alias("run_end"),
             F.max_by("next_row", "run_start").alias("next_row"), F.sum("rows").alias("rows"),
             F.max("highest").alias("highest"))
    )
    return complete.unionByName(merged.select(*result))
