"""Pairs of reports close in both time and space.

The join key is a cell in time, latitude and longitude. Each cell is two
tolerances wide, so the interval ``value ± tolerance`` of a report touches at
most two cells per dimension: one side is keyed by its own cell and the other
side is copied only to the cells its intervals touch (usually one or two per
dimension, never more than eight in all). Every pair within both limits then
meets exactly once, and the exact time and great-circle tests run as a
residual. Longitude cells wrap around the antimeridian.

A longitude cell of fixed width in degrees is only safe up to a latitude
where that width still covers the distance limit, so reports beyond 80
degrees are paired by a second join keyed by time and latitude alone.

Some cells are crowded: receivers without a fix all report (0, 0), and ports
hold many vessels. ``split_crowded`` deals the rows of such a cell out among
several join keys, and ``brief_stays`` keeps two reports at most for ten minutes
at one spot where it only matters whether two parties met.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinfix.functions.geo import distance_miles
from twinfix.operators.joins import broadcast_if_bounded

# Miles per degree of latitude is about 69.09 on the sphere used for
# distances, so limit/69 degrees always covers the limit.
_MILES_PER_DEGREE_FLOOR = 69.0
# Longitude cells are sized for this latitude; reports nearer the poles take
# the second join.
POLAR_LATITUDE = 80.0
_CELL_LATITUDE = 81.0


def _micros(delta: dt.timedelta) -> int:
    return delta.days * 86_400_000_000 + delta.seconds * 1_000_000 + delta.microseconds


def _touched(value: Column, reach: float, width: float) -> Column:
    """Distinct cell indexes touched by ``[value - reach, value + reach]``."""
    return F.array_distinct(F.array(
        F.floor((value - F.lit(reach)) / F.lit(width)).cast("bigint"),
        F.floor((value + F.lit(reach)) / F.lit(width)).cast("bigint"),
    ))


def _lon_cell(lon: Column, width: float, cells: int) -> Column:
    """Longitude cell in ``[0, cells)``, wrapping; the last cell takes the remainder."""
    wrapped = F.pmod(lon + F.lit(180.0), F.lit(360.0))
    return F.least(F.floor(wrapped / F.lit(width)).cast("bigint"), F.lit(cells - 1))


def split_crowded(left: DataFrame, right: DataFrame, cell: Sequence[str],
                  max_rows: int) -> tuple[DataFrame, DataFrame]:
    """Both sides of a join on ``cell`` with a further key ``_part`` that splits crowded cells.

    A cell with n rows on the left gets ``n / max_rows`` parts: each left row falls
    in one of them by its hash, and the right rows are copied to all, so every
    pair still meets once. Cells of up to ``max_rows`` rows keep a single part.
    ``left`` is read twice and should be stored.
    """
    crowded = (
        left.groupBy(*cell)
        .agg(F.ceil(F.count("*") / max_rows).alias("_parts"))
        .where(F.col("_parts") > 1)
    )
    crowded = broadcast_if_bounded(crowded, 1_000_000)
    parts = F.coalesce("_parts", F.lit(1).cast("bigint"))
    dealt = left.join(crowded, list(cell), "left").withColumn("_part", F.pmod(F.xxhash64(*left.columns), parts))
    copied = right.join(crowded, list(cell), "left").withColumn(
        "_part", F.explode(F.sequence(F.lit(0).cast("bigint"), parts - 1))
    )
    return dealt.drop("_parts"), copied.drop("_parts")


def brief_stays(reports: DataFrame, party: Sequence[str], ts: str, lon: str, lat: str,
                tolerance: dt.timedelta) -> DataFrame:
    """The first and last report of each ``party``, exact spot and time cell of one tolerance.

    They tell exactly whether two parties ever came within ``tolerance`` and a
    distance of each other: reports of one cell always lie within the tolerance, and
    of neighbouring cells the last of one and the first of the other come closest.
    """
    cell = F.floor(F.unix_micros(ts) / _micros(tolerance))
    ends = reports.groupBy(*party, lon, lat, cell.alias("_cell")).agg(F.min(ts).alias("_from"), F.max(ts).alias("_to"))
    return ends.select(*party, lon, lat, F.explode(F.array_distinct(F.array("_from", "_to"))).alias(ts))


def proximity_pairs(
    left: DataFrame,
    right: DataFrame,
    tolerance: dt.timedelta,
    max_miles: float,
    keys: Sequence[str] = (),
    max_cell_rows: int | None = None,
) -> DataFrame:
    """Pairs with ``|t_l - t_r| <= tolerance`` and distance ``<= max_miles``.

    ``left`` holds ``ts_l``, ``lon_l``, ``lat_l`` and ``right`` holds ``ts_r``,
    ``lon_r``, ``lat_r`` (valid coordinates), plus any other columns with
    distinct names; ``keys`` are extra equality keys present on both sides.
    Adds ``distance_miles``. With ``max_cell_rows``, cells with more reports on
    the left are split among tasks; ``left`` is then read twice.
    """
    tol = _micros(tolerance)
    t_width = max(2 * tol, 1)
    lat_reach = max_miles / _MILES_PER_DEGREE_FLOOR
    lat_width = 2 * lat_reach
    lon_reach = lat_reach / math.cos(math.radians(_CELL_LATITUDE))
    lon_width = 2 * lon_reach
    lon_cells = max(int(360.0 // lon_width), 1)

    lt = left.withColumn("_us_l", F.unix_micros("ts_l")).withColumn(
        "_tc", F.expr(f"_us_l div {t_width}")
    ).withColumn("_ac", F.floor(F.col("lat_l") / F.lit(lat_width)).cast("bigint"))
    rt = right.withColumn("_us_r", F.unix_micros("ts_r"))
    rt = rt.withColumn("_tc", F.explode(F.array_distinct(F.array(
        F.expr(f"(_us_r - {tol}) div {t_width}"), F.expr(f"(_us_r + {tol}) div {t_width}")
    ))))
    rt = rt.withColumn("_ac", F.explode(_touched(F.col("lat_r"), lat_reach, lat_width)))

    def exact(joined: DataFrame) -> DataFrame:
        dist = distance_miles("lon_l", "lat_l", "lon_r", "lat_r")
        return (
            joined.where(F.abs(F.col("_us_l") - F.col("_us_r")) <= F.lit(tol))
            .withColumn("distance_miles", dist)
            .where(F.col("distance_miles") <= F.lit(max_miles))
        )

    # Both reports within the latitude where longitude cells are safe.
    inner_l = lt.where(F.abs("lat_l") <= POLAR_LATITUDE).withColumn(
        "_oc", _lon_cell(F.col("lon_l"), lon_width, lon_cells)
    )
    inner_r = rt.where(F.abs("lat_r") <= POLAR_LATITUDE).withColumn(
        "_oc",
        F.explode(F.array_distinct(F.array(
            _lon_cell(F.col("lon_r") - F.lit(lon_reach), lon_width, lon_cells),
            _lon_cell(F.col("lon_r") + F.lit(lon_reach), lon_width, lon_cells),
        ))),
    )
    cell = [*keys, "_tc", "_ac", "_oc"]
    if max_cell_rows is not None:
        inner_l, inner_r = split_crowded(inner_l, inner_r, cell, max_cell_rows)
        cell = [*cell, "_part"]
    inner = exact(inner_l.join(inner_r, cell)).drop("_oc", "_part")

    # At least one report beyond it: its partner is within a mile, so both lie
    # beyond POLAR_LATITUDE - lat_reach; no longitude key.
    near_pole = POLAR_LATITUDE - lat_reach
    polar_l = lt.where(F.abs("lat_l") > near_pole)
    polar_r = rt.where(F.abs("lat_r") > near_pole)
    polar = exact(polar_l.join(polar_r, [*keys, "_tc", "_ac"])).where(
        F.greatest(F.abs("lat_l"), F.abs("lat_r")) > POLAR_LATITUDE
    )
    return inner.unionByName(polar).drop("_tc", "_ac", "_us_l", "_us_r")
