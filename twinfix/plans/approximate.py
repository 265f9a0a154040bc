"""Cheap estimates for full-scale dashboards.

Each job answers within a stated error and avoids the expensive plan:
HyperLogLog++ for distinct counts, quantile summaries for percentiles,
minute-cell counts instead of listing band pairs, a frequent-items sketch for
heavy hitters, and a repeatable Bernoulli sample of pairs.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from twinfix.operators.pairing import HOUR, PAIR_COLUMNS, SLOT_KEYS, count_band_pairs, time_band_pairs
from twinfix.plans.context import POSITION_COLUMNS, members_for, open_sources, open_tables, slices_for
from twinfix.plans.report import PAIRS_SQL, unordered_metrics

# Relative standard deviation of the distinct-SIM estimate: 0.5 %, so a 2 %
# error is four standard deviations away.
DISTINCT_RSD = 0.005
# Rank accuracy of the quantile summaries: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20240801


def approx_distinct_reporting_sims(spark: SparkSession, source_dir: str,
                                   as_of: dt.date | None = None) -> DataFrame:
    """Estimated distinct reporting SIMs per month and period (HyperLogLog++)."""
    src, as_of = open_sources(spark, source_dir, as_of)
    return slices_for(src, as_of).groupBy("month_start", "period").agg(
        F.approx_count_distinct("accessid", rsd=DISTINCT_RSD).alias("sims")
    )


def approx_distance_quantiles(spark: SparkSession, source_dir: str,
                              as_of: dt.date | None = None) -> DataFrame:
    """Approximate median and 95th percentile of band-pair separation per month."""
    src, as_of = open_sources(spark, source_dir, as_of)
    q = F.percentile_approx("distance_miles", [0.5, 0.95], QUANTILE_ACCURACY)
    return (
        unordered_metrics(src, as_of)
        .where(F.col("distance_miles").isNotNull())
        .groupBy("month_start")
        .agg(q.alias("_q"))
        .select("month_start", F.col("_q")[0].alias("p50_miles"), F.col("_q")[1].alias("p95_miles"))
    )


def approx_band_pair_count(spark: SparkSession, source_dir: str,
                           as_of: dt.date | None = None) -> DataFrame:
    """Band pairs per group and period, counted from one-minute cells.

    Reports are first counted per (group, slot, SIM, minute), so a SIM that
    sends many reports a minute collapses to one cell; only cells exactly an
    hour apart are paired report by report (``count_band_pairs``). The pair
    list is never built, yet the count is exact.
    """
    src, as_of = open_sources(spark, source_dir, as_of)
    return count_band_pairs(members_for(src, as_of)).select(*SLOT_KEYS, "pairs")


HEAVY_SHARE = 0.01


#: SIMs tracked at a time; a SIM's count can be off by the reports over this number.
TRACKED_SIMS = 10_000


def approx_heavy_hitter_sims(spark: SparkSession, source_dir: str,
                             min_share: float = HEAVY_SHARE) -> DataFrame:
    """SIMs sending at least ``min_share`` of all position reports, in one scan.

    A frequent-items sketch of fixed size takes the place of a counter per SIM.
    At most ``1 / min_share`` SIMs can reach the share, so no more are asked for.
    """
    top = F.expr(f"approx_top_k(accessid, {math.ceil(1 / min_share)}, {TRACKED_SIMS})")
    found = open_tables(spark, source_dir).positions.agg(F.count(F.lit(1)).alias("n"), top.alias("top"))
    return (
        found.select("n", F.inline("top"))
        .select(F.col("item").alias("accessid"), (F.col("count") / F.col("n")).alias("share"))
        .where(F.col("share") >= F.lit(min_share))
    )


def sampled_band_pairs(spark: SparkSession, source_dir: str, as_of: dt.date | None = None,
                       fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> DataFrame:
    """A Bernoulli sample (about one percent) of band pairs with their metrics.

    Each pair is kept or not by a hash of the seed and its reports, so a seed
    gives the same sample however Spark deals out the rows. Repeated reports
    are numbered before pairing, so their pairs are kept independently.
    """
    src, as_of = open_sources(spark, source_dir, as_of)
    members = members_for(src, as_of)
    copies = Window.partitionBy(*SLOT_KEYS, *POSITION_COLUMNS).orderBy(F.lit(1))
    numbered = members.withColumn("copy", F.row_number().over(copies))
    pairs = time_band_pairs(numbered, HOUR, order=">", carry=["copy"])
    steps = 1 << 30
    drawn = F.pmod(F.xxhash64(F.lit(seed), *SLOT_KEYS, *PAIR_COLUMNS, "copy_t1", "copy_t2"), F.lit(steps))
    return unordered_metrics(src, as_of, pairs=pairs.where(drawn < int(fraction * steps)))


# Reference SQL (DuckDB) for the two estimates that are exact here.
APPROX_BAND_PAIR_COUNT_SQL = "WITH " + PAIRS_SQL + """
SELECT group_id, month_start, period, count(*) AS pairs FROM pairs
WHERE objectid_t1 > objectid_t2 GROUP BY ALL"""

APPROX_HEAVY_HITTER_SIMS_SQL = """
SELECT accessid, count(*) / (SELECT count(*) FROM position_reports) AS share
FROM position_reports GROUP BY accessid
HAVING count(*) / (SELECT count(*) FROM position_reports) >= 0.01"""
