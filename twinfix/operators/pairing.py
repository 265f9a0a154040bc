"""Pairing reports of different SIMs of one group that lie close in time.

The band condition ``|t1 - t2| <= tolerance`` is not an equality, so a plain
self-join on the group key would compare every report of a group with every
other one: quadratic in the size of the busiest group, and all of that group
in one task. Three ways around it, by what a job needs:

* The pairs themselves (``time_band_pairs``): each report gets a time bucket
  of the tolerance's width; one side keeps its bucket and the other is copied
  to the neighbouring buckets -1, 0 and +1, so the equi-join on ``(keys,
  bucket)`` finds every pair exactly once and the exact test runs as a
  residual. A busy group is spread over many ``(group, slot, bucket)`` tasks.
* One pair per slot or per report (``representative_pair_of_members``,
  ``nearest_partners``): running ``last(ignorenulls)`` windows look up each
  report's earliest, latest or nearest partner, in time linear in the
  reports, without listing pairs.
* Pair counts (``count_band_pairs``): reports are counted per minute cell and
  cell counts multiplied; only cells exactly at the tolerance are paired row
  by row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twinfix.functions.calendar import abs_gap_minutes
from twinfix.functions.geo import distance_miles, wkt_point

SLOT_KEYS = ("group_id", "month_start", "period")
PAIR_COLUMNS = (
    "objectid_t1",
    "noted_datetime_t1",
    "longitude_t1",
    "latitude_t1",
    "objectid_t2",
    "noted_datetime_t2",
    "longitude_t2",
    "latitude_t2",
)

HOUR = dt.timedelta(minutes=60)


def _micros(delta: dt.timedelta) -> int:
    return delta.days * 86_400_000_000 + delta.seconds * 1_000_000 + delta.microseconds


def band_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    tolerance: dt.timedelta,
) -> DataFrame:
    """Equi-join on ``keys`` plus ``|_us_l - _us_r| <= tolerance`` (inclusive).

    ``left`` carries its time as epoch microseconds in ``_us_l`` and ``right``
    in ``_us_r``; apart from ``keys`` the two sides must not share column
    names. The right side is the one copied to three buckets.
    """
    tol = _micros(tolerance)
    if tol > 0:
        # Integer division is monotone in time and every bucket is at least
        # the tolerance wide, so band partners are never more than one apart.
        lt = left.withColumn("_bucket", F.expr(f"_us_l div {tol}"))
        rb = F.expr(f"_us_r div {tol}")
        rt = right.withColumn("_bucket", F.explode(F.array(rb - 1, rb, rb + 1)))
    else:
        lt = left.withColumn("_bucket", F.col("_us_l"))
        rt = right.withColumn("_bucket", F.col("_us_r"))
    joined = lt.join(rt, [*keys, "_bucket"])
    return joined.where(F.abs(F.col("_us_l") - F.col("_us_r")) <= F.lit(tol)).drop("_bucket")


def time_band_pairs(
    members: DataFrame,
    tolerance: dt.timedelta = HOUR,
    keys: Sequence[str] = SLOT_KEYS,
    order: str = "!=",
    member: str = "accessid",
    ts: str = "gpsrecord_timestamp",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Ordered pairs of reports of different members within ``tolerance`` of each other.

    Pairs are formed inside ``keys`` only (by default group, month and
    period, so pairs never cross a period edge). With ``order='!='`` each pair
    appears in both orders; with ``order='>'`` only the order with the larger
    member id first, which is all a search for the largest first id needs.
    Columns named in ``carry`` come along from both reports, ending in _t1 and _t2.
    """
    a = members.select(
        *keys,
        F.col(member).alias("objectid_t1"),
        F.col(ts).alias("noted_datetime_t1"),
        F.col("longitude").alias("longitude_t1"),
        F.col("latitude").alias("latitude_t1"),
        *(F.col(c).alias(f"{c}_t1") for c in carry),
    )
    b = members.select(
        *keys,
        F.col(member).alias("objectid_t2"),
        F.col(ts).alias("noted_datetime_t2"),
        F.col("longitude").alias("longitude_t2"),
        F.col("latitude").alias("latitude_t2"),
        *(F.col(c).alias(f"{c}_t2") for c in carry),
    )
    a = a.withColumn("_us_l", F.unix_micros("noted_datetime_t1"))
    b = b.withColumn("_us_r", F.unix_micros("noted_datetime_t2"))
    pairs = band_join(a, b, keys, tolerance)
    if order == "!=":
        pairs = pairs.where(F.col("objectid_t1") != F.col("objectid_t2"))
    elif order == ">":
        pairs = pairs.where(F.col("objectid_t1") > F.col("objectid_t2"))
    else:
        raise ValueError(f"order must be '!=' or '>', not {order!r}")
    return pairs.select(*keys, *PAIR_COLUMNS, *(f"{c}_{side}" for c in carry for side in ("t1", "t2")))


def _nulls_last(name: str) -> Column:
    return F.col(name).asc_nulls_last()


def representative_order() -> list[Column]:
    """Order that picks the kept pair: largest first id, then the earliest
    times, the smallest second id and the smallest coordinates, nulls last."""
    return [
        F.col("objectid_t1").desc(),
        F.col("noted_datetime_t1").asc(),
        F.col("noted_datetime_t2").asc(),
        F.col("objectid_t2").asc(),
        _nulls_last("longitude_t1"),
        _nulls_last("latitude_t1"),
        _nulls_last("longitude_t2"),
        _nulls_last("latitude_t2"),
    ]


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                  rank_col: str = "_rank") -> DataFrame:
    """The first row per ``keys`` under ``order``.

    A ``row_number`` filtered to 1 directly above the window is planned as a
    window group limit, which also trims each partition before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) == 1)


def representative_pair(pairs: DataFrame, keys: Sequence[str] = SLOT_KEYS) -> DataFrame:
    """One repeatable pair per group, month and period, independent of input order."""
    return first_per_key(pairs, keys, representative_order()).drop("_rank")


def pair_metrics(pairs: DataFrame) -> DataFrame:
    """Gap in whole minutes and great-circle distance in miles for each pair."""
    return pairs.withColumn(
        "gap_minutes", abs_gap_minutes("noted_datetime_t1", "noted_datetime_t2")
    ).withColumn(
        "distance_miles",
        distance_miles("longitude_t1", "latitude_t1", "longitude_t2", "latitude_t2"),
    )


REPORT_COLUMNS = (
    "time_window_in_hour",
    "between_two_accessid_minutes",
    "distance_miles",
    "geopoint1",
    "geopoint2",
    "group_id_t1",
    "objectid_t1",
    "noted_datetime_t1",
    "longitude_t1",
    "latitude_t1",
    "group_id_t2",
    "objectid_t2",
    "noted_datetime_t2",
    "longitude_t2",
    "latitude_t2",
    "minus",
    "plus",
    "group_id_rank",
)


def report_rows(kept: DataFrame, tolerance: dt.timedelta = HOUR) -> DataFrame:
    """The published 18-column layout of kept pairs, in the published order."""
    tol_min = int(tolerance.total_seconds() // 60)
    band = F.expr(f"INTERVAL {tol_min} MINUTES")
    return kept.select(
        F.lit((2 * tol_min) // 60).cast("bigint").alias("time_window_in_hour"),
        abs_gap_minutes("noted_datetime_t1", "noted_datetime_t2").alias(
            "between_two_accessid_minutes"
        ),
        distance_miles("longitude_t1", "latitude_t1", "longitude_t2", "latitude_t2").alias(
            "distance_miles"
        ),
        wkt_point("longitude_t1", "latitude_t1").alias("geopoint1"),
        wkt_point("longitude_t2", "latitude_t2").alias("geopoint2"),
        F.col("group_id").alias("group_id_t1"),
        "objectid_t1",
        "noted_datetime_t1",
        "longitude_t1",
        "latitude_t1",
        F.col("group_id").alias("group_id_t2"),
        "objectid_t2",
        "noted_datetime_t2",
        "longitude_t2",
        "latitude_t2",
        (F.col("noted_datetime_t1") - band).alias("minus"),
        (F.col("noted_datetime_t1") + band).alias("plus"),
        F.lit(1).cast("bigint").alias("group_id_rank"),
    )


def representative_pair_of_members(
    members: DataFrame,
    tolerance: dt.timedelta = HOUR,
    keys: Sequence[str] = SLOT_KEYS,
    member: str = "accessid",
    ts: str = "gpsrecord_timestamp",
) -> DataFrame:
    """The representative pair of every slot, found without listing pairs.

    Gives the same rows as ``representative_pair(time_band_pairs(members))``
    in time and memory linear in the reports, however densely a SIM reports:

    1. SIMs are ranked by number within their group (``_r`` of ``_k``; taken
       from the members when the roster side already ranked them). A report
       of rank ``q`` may pair with any report of a lower rank, so each report
       is offered to every higher rank of its group (one offer for the usual
       two SIMs) and, if its rank is above one, also looks for a partner.
    2. A report's partner is the earliest report (then smallest SIM number,
       then smallest coordinates) of a lower rank at or after ``time -
       tolerance``: a running ``last(ignorenulls)`` window over offers in
       descending time order finds it. The window is keyed by ``(slot, rank,
       bucket)``, so a busy slot spreads over many tasks. Each offer goes to the
       buckets whose lookups can reach it. Buckets are twelve tolerances wide, so
       that is one for most offers and two for one in six.
    3. Reports whose partner lies within the tolerance compete; per slot the
       largest SIM number, then the earliest time, then the smallest
       coordinates win.

    Probe and offer entries come from one pass over the members, so the
    reports are read once and shuffled once for the lookup.
    """
    tol = _micros(tolerance)
    width = max(12 * tol, 1)
    rows = members.select(
        *keys,
        F.col(member).alias("_id"),
        F.col(ts).alias("_t"),
        F.col("longitude").alias("_lon"),
        F.col("latitude").alias("_lat"),
        *(c for c in ("_r", "_k") if c in members.columns),
    )
    if "_r" not in rows.columns:
        ranks = (
            rows.select(*keys, "_id")
            .distinct()
            .withColumn("_r", F.dense_rank().over(Window.partitionBy(*keys).orderBy("_id")))
            .withColumn("_k", F.max("_r").over(Window.partitionBy(*keys)))
        )
        rows = rows.join(ranks, [*keys, "_id"])
    rows = rows.withColumn("_us", F.unix_micros("_t"))
    low = F.expr(f"(_us - {2 * tol}) div {width}")
    high = F.expr(f"_us div {width}")
    entry = "struct<_q:int,_bucket:bigint,_time:bigint,_role:int>"
    probe = F.when(
        F.col("_r") >= 2,
        F.array(F.struct(
            F.col("_r").cast("int").alias("_q"),
            F.expr(f"(_us - {tol}) div {width}").alias("_bucket"),
            (F.col("_us") - F.lit(tol)).alias("_time"),
            F.lit(1).alias("_role"),
        )),
    ).otherwise(F.array().cast(f"array<{entry}>"))
    buckets = F.array_distinct(F.array(low, high))
    offers = F.when(
        F.col("_r") < F.col("_k"),
        F.flatten(F.transform(
            F.sequence(F.col("_r").cast("int") + 1, F.col("_k").cast("int")),
            lambda q: F.transform(buckets, lambda b: F.struct(
                q.alias("_q"), b.alias("_bucket"), F.col("_us").alias("_time"), F.lit(0).alias("_role")
            )),
        )),
    ).otherwise(F.array().cast(f"array<{entry}>"))
    entries = rows.select(
        *keys, "_id", "_t", "_lon", "_lat",
        F.explode(F.concat(probe.cast(f"array<{entry}>"), offers.cast(f"array<{entry}>"))).alias("_e"),
    ).select(*keys, "_id", "_t", "_lon", "_lat", "_e.*")
    offer = F.when(F.col("_role") == 0, F.struct("_t", "_id", "_lon", "_lat"))
    w = (
        Window.partitionBy(*keys, "_q", "_bucket")
        .orderBy(
            F.col("_time").desc(),
            F.col("_role").asc(),
            F.col("_id").desc(),
            F.col("_lon").desc_nulls_first(),
            F.col("_lat").desc_nulls_first(),
        )
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matched = (
        entries.withColumn("_p", F.last(offer, ignorenulls=True).over(w))
        .where((F.col("_role") == 1) & F.col("_p").isNotNull()
               & (F.unix_micros("_p._t") <= F.unix_micros("_t") + F.lit(tol)))
    )
    best = first_per_key(
        matched,
        keys,
        [F.col("_id").desc(), F.col("_t").asc(), F.col("_lon").asc_nulls_last(),
         F.col("_lat").asc_nulls_last()],
    )
    return best.select(
        *keys,
        F.col("_id").alias("objectid_t1"),
        F.col("_t").alias("noted_datetime_t1"),
        F.col("_lon").alias("longitude_t1"),
        F.col("_lat").alias("latitude_t1"),
        F.col("_p._id").alias("objectid_t2"),
        F.col("_p._t").alias("noted_datetime_t2"),
        F.col("_p._lon").alias("longitude_t2"),
        F.col("_p._lat").alias("latitude_t2"),
    )


CELL_US = 60_000_000


def count_band_pairs(
    members: DataFrame,
    tolerance_minutes: Sequence[int] = (60,),
    keys: Sequence[str] = SLOT_KEYS,
    member: str = "accessid",
    ts: str = "gpsrecord_timestamp",
) -> DataFrame:
    """Exact number of band pairs (larger SIM id first) per slot and tolerance, without listing them.

    Reports are counted per (slot, SIM, minute). Two minute cells of
    different SIMs whose minutes differ by less than the tolerance hold only
    pairs within it, so their pairs are the product of the two counts; cells
    exactly the tolerance apart hold pairs on both sides of the limit, and
    only their reports are paired and tested. One cell join at the widest
    tolerance serves every tolerance. Returns ``keys``,
    ``tolerance_minutes`` and ``pairs`` for the slots with pairs.
    """
    widest = max(tolerance_minutes)
    cell = F.expr(f"unix_micros({ts}) div {CELL_US}")
    rows = members.select(*keys, F.col(member).alias("_id"), F.unix_micros(ts).alias("_us"),
                          cell.alias("_cell"))
    cells = rows.groupBy(*keys, "_id", "_cell").agg(F.count(F.lit(1)).alias("_n"))
    a = cells.select(*keys, F.col("_id").alias("_id_a"), F.col("_n").alias("_n_a"),
                     (F.col("_cell") * CELL_US).alias("_us_l"))
    b = cells.select(*keys, F.col("_id").alias("_id_b"), F.col("_n").alias("_n_b"),
                     (F.col("_cell") * CELL_US).alias("_us_r"))
    span = F.abs(F.col("_us_l") - F.col("_us_r")) / F.lit(CELL_US)
    inner = (
        band_join(a, b, keys, dt.timedelta(minutes=widest - 1) if widest > 0 else dt.timedelta(0))
        .where(F.col("_id_a") > F.col("_id_b"))
        .select(*keys, span.alias("_span"), (F.col("_n_a") * F.col("_n_b")).alias("_w"))
        .withColumn("tolerance_minutes", F.explode(F.array(*(F.lit(t) for t in tolerance_minutes))))
        .where(F.col("_span") < F.col("tolerance_minutes"))
        .groupBy(*keys, "tolerance_minutes")
        .agg(F.sum("_w").alias("pairs"))
    )
    ra = rows.select(*keys, F.col("_id").alias("_id_a"), F.col("_us").alias("_ua"), "_cell")
    offsets = F.array(*(F.struct(F.lit(o).alias("o"), F.lit(t).alias("t"))
                        for o, t in sorted({(s * t, t) for t in tolerance_minutes for s in (-1, 1)})))
    rb = (
        rows.select(*keys, F.col("_id").alias("_id_b"), F.col("_us").alias("_ub"), "_cell",
                    F.explode(offsets).alias("_off"))
        .select(*keys, "_id_b", "_ub", (F.col("_cell") + F.col("_off.o")).alias("_cell"),
                F.col("_off.t").alias("tolerance_minutes"))
    )
    edge = (
        ra.join(rb, [*keys, "_cell"])
        .where((F.col("_id_a") > F.col("_id_b"))
               & (F.abs(F.col("_ua") - F.col("_ub")) <= F.col("tolerance_minutes").cast("long") * F.lit(CELL_US)))
        .groupBy(*keys, "tolerance_minutes")
        .agg(F.count(F.lit(1)).alias("pairs"))
    )
    return (
        inner.unionByName(edge)
        .groupBy(*keys, "tolerance_minutes")
        .agg(F.sum("pairs").cast("bigint").alias("pairs"))
        .where(F.col("pairs") > 0)
    )


def nearest_partners(
    members: DataFrame,
    tolerance: dt.timedelta = HOUR,
    group: str = "group_id",
    member: str = "accessid",
    ts: str = "gpsrecord_timestamp",
) -> DataFrame:
    """For every distinct report, the closest-in-time report of another SIM of its group.

    Closest means the smallest time difference within ``tolerance`` (across
    period edges), then the earlier time, the smaller SIM number and the
    smaller coordinates (nulls last). Only two reports can win: the latest
    report of another SIM at or before the report's time and the earliest
    at or after it. Both come from running ``last(ignorenulls)`` windows
    (one ascending, one descending in time) keyed by ``(group, SIM rank,
    bucket)``, where each report is offered to every other SIM of its group
    and copied to the buckets whose reports can reach it.

    ``members`` must carry ``_r`` and ``_k`` (the SIM's rank in its group and
    the group's SIM count). Returns one row per distinct ``(group, SIM, time,
    longitude, latitude)`` with ``_n`` (its number of copies) and the partner
    columns ``partner_accessid``, ``partner_time``, ``p_lon``, ``p_lat``
    (null without a partner).
    """
    tol = _micros(tolerance)
    width = max(2 * tol, 1)
    rows = (
        members.groupBy(group, member, ts, "longitude", "latitude", "_r", "_k")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_us", F.unix_micros(ts))
    )
    entry = "struct<_q:int,_bucket:bigint,_role:int>"
    probe = F.array(F.struct(
        F.col("_r").cast("int").alias("_q"), F.expr(f"_us div {width}").alias("_bucket"),
        F.lit(1).alias("_role"),
    )).cast(f"array<{entry}>")
    buckets = F.array_distinct(F.array(F.expr(f"(_us - {tol}) div {width}"),
                                       F.expr(f"(_us + {tol}) div {width}")))
    targets = F.filter(F.sequence(F.lit(1), F.col("_k").cast("int")), lambda q: q != F.col("_r"))
    offers = F.flatten(F.transform(
        targets,
        lambda q: F.transform(buckets, lambda b: F.struct(q.alias("_q"), b.alias("_bucket"),
                                                          F.lit(0).alias("_role"))),
    )).cast(f"array<{entry}>")
    entries = rows.select(
        "*", F.explode(F.concat(probe, offers)).alias("_e")
    ).select("*", "_e.*").drop("_e")
    offer = F.when(F.col("_role") == 0, F.struct(
        F.col(member).alias("id"), F.col(ts).alias("t"), F.col("longitude").alias("lon"),
        F.col("latitude").alias("lat"), F.col("_us").alias("us"),
    ))
    part = Window.partitionBy(group, "_q", "_bucket")
    tie = [F.col(member).desc(), F.col("longitude").desc_nulls_first(), F.col("latitude").desc_nulls_first()]
    upto = Window.unboundedPreceding, Window.currentRow
    before_w = part.orderBy(F.col("_us").asc(), F.col("_role").asc(), *tie).rowsBetween(*upto)
    after_w = part.orderBy(F.col("_us").desc(), F.col("_role").asc(), *tie).rowsBetween(*upto)
    found = (
        entries.withColumn("_before", F.last(offer, ignorenulls=True).over(before_w))
        .withColumn("_after", F.last(offer, ignorenulls=True).over(after_w))
        .where(F.col("_role") == 1)
    )
    d_before = F.col("_us") - F.col("_before.us")
    d_after = F.col("_after.us") - F.col("_us")
    ok_before = F.col("_before").isNotNull() & (d_before <= F.lit(tol))
    ok_after = F.col("_after").isNotNull() & (d_after <= F.lit(tol))
    # On equal distance the earlier report wins; at distance zero both are the
    # same time, where the smaller SIM number and coordinates decide.
    prefer_before = ok_before & (~ok_after | (d_before < d_after) | (
        (d_before == d_after) & (d_before > 0)
    ) | ((d_before == 0) & (d_after == 0) & (F.struct(
        F.col("_before.id"), F.col("_before.lon").isNull(), F.col("_before.lon"),
        F.col("_before.lat").isNull(), F.col("_before.lat"),
    ) <= F.struct(
        F.col("_after.id"), F.col("_after.lon").isNull(), F.col("_after.lon"),
        F.col("_after.lat").isNull(), F.col("_after.lat"),
    ))))
    partner = F.when(prefer_before, F.col("_before")).when(ok_after, F.col("_after"))
    return found.select(
        group, member, ts, "longitude", "latitude", "_n",
        partner.getField("id").alias("partner_accessid"),
        partner.getField("t").alias("partner_time"),
        partner.getField("lon").alias("p_lon"),
        partner.getField("lat").alias("p_lat"),
    )
