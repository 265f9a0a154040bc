"""Who belongs to which vessel group: snapshot, group sizes, roster, tagging.

The subscription snapshot and product dimension are small next to the
position reports (one row per SIM and month against one row per fix), so the
roster is reduced to a distinct ``(sim key, group)`` list before it meets the
positions. That list is broadcast only after its row count has been checked
against a bound; above the bound the join falls back to a shuffle join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from twinfix.functions.calendar import add_months, snapshot_month
from twinfix.functions.text import contains_ignoring_ascii_case, sim_key
from twinfix.operators.joins import broadcast_if_bounded

# The nine columns that identify a plan group in the snapshot.
GROUP_KEYS = (
    "product_name",
    "product_cluster",
    "package_group_name",
    "subscription_plan_id",
    "subscription_plan_name",
    "group_id",
    "scap_instance_id",
    "scap_subscription_plan_id",
    "scap_subscription_plan_name",
)

SNAPSHOT_COLUMNS = (
    "instance_id",
    "provisioning_account_id",
    "view_month",
    "primary_network_name",
    "installed_at",
    "scap_instance_id",
    "scap_subscription_plan_id",
    "scap_subscription_plan_name",
)
PRODUCT_COLUMNS = (
    "product_name",
    "product_cluster",
    "package_group_name",
    "subscription_plan_id",
    "subscription_plan_name",
    "group_id",
)

ROSTER_COLUMNS = GROUP_KEYS + ("primary_network_name", "installed_at")


def snapshot_rows(
    subscriptions: DataFrame,
    products: DataFrame,
    month: dt.date,
    plan_text: str = "FB",
    status: str | None = "Active",
    closing_base_only: bool = True,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Snapshot rows of one month joined to their products, filtered by plan text.

    ``view_month`` is compared as a half-open date range so the filter reaches
    the Parquet scan; the status must match exactly (case and spaces count).
    """
    nxt = add_months(month, 1)
    subs = subscriptions.where(
        (F.col("view_month") >= F.lit(month)) & (F.col("view_month") < F.lit(nxt))
    )
    if status is not None:
        subs = subs.where(F.col("status") == F.lit(status))
    if closing_base_only:
        subs = subs.where(F.col("is_closing_base") == 1)
    subs = subs.select(*SNAPSHOT_COLUMNS, *extra_columns)
    prods = products.select("instance_id", *PRODUCT_COLUMNS)
    if plan_text is not None:
        prods = prods.where(contains_ignoring_ascii_case("subscription_plan_name", plan_text))
    return subs.join(prods, "instance_id")


def active_snapshot(
    subscriptions: DataFrame, products: DataFrame, as_of: dt.date, plan_text: str = "FB"
) -> DataFrame:
    """Active closing-base subscriptions of the month before ``as_of`` on matching plans.

    Every matching pair of snapshot and product rows gives one row, so repeated
    rows on either side repeat the output, as a plain inner join does.
    """
    return snapshot_rows(subscriptions, products, snapshot_month(as_of), plan_text)


def group_sizes(snapshot: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """SIM rows per nine-key plan group, among rows with a group or shared instance.

    Nulls in a key group together (``groupBy`` semantics); ``count_imsi``
    counts non-null SIM numbers, so one SIM listed twice counts twice.
    ``extra_keys`` (such as ``month_start``) are prepended to the nine keys.
    """
    return (
        snapshot.where(F.col("group_id").isNotNull() | F.col("scap_instance_id").isNotNull())
        .groupBy(*extra_keys, *GROUP_KEYS)
        .agg(F.count("primary_network_name").alias("count_imsi"))
    )


def groups_of_size(snapshot: DataFrame, size: int = 2, at_least: bool = False,
                   extra_keys: Sequence[str] = ()) -> DataFrame:
    """Plan groups holding exactly ``size`` SIM rows (or at least, if ``at_least``)."""
    sizes = group_sizes(snapshot, extra_keys)
    test = F.col("count_imsi") >= size if at_least else F.col("count_imsi") == size
    return sizes.where(test)


def group_roster(snapshot: DataFrame, customers: DataFrame, groups: DataFrame,
                 extra_keys: Sequence[str] = ()) -> DataFrame:
    """Member rows of the qualifying groups whose customer account exists.

    Both joins are plain inner joins, so a missing account drops a row, an
    account listed k times repeats it k times, a null ``group_id`` never
    matches and a SIM can appear once per matching group row.
    """
    accounts = customers.select("provisioning_account_id")
    keys = groups.select(*extra_keys, "group_id", "subscription_plan_id")
    return (
        snapshot.join(accounts, "provisioning_account_id")
        .join(keys, [*extra_keys, "group_id", "subscription_plan_id"])
        .select(*extra_keys, *ROSTER_COLUMNS)
    )


def monthly_snapshot(
    subscriptions: DataFrame,
    products: DataFrame,
    first: dt.date,
    end: dt.date,
    plan_text: str = "FB",
) -> DataFrame:
    """``active_snapshot`` for every month in ``[first, end)`` at once, keyed by ``month_start``.

    Each month's rows keep their own month key, so group sizes and rosters
    computed with ``extra_keys=('month_start',)`` are those of that month.
    """
    subs = subscriptions.where(
        (F.col("view_month") >= F.lit(first)) & (F.col("view_month") < F.lit(end))
        & (F.col("status") == F.lit("Active")) & (F.col("is_closing_base") == 1)
    ).select(F.trunc("view_month", "month").alias("month_start"), *SNAPSHOT_COLUMNS)
    prods = products.select("instance_id", *PRODUCT_COLUMNS)
    if plan_text is not None:
        prods = prods.where(contains_ignoring_ascii_case("subscription_plan_name", plan_text))
    return subs.join(prods, "instance_id")


def roster_sim_keys(roster: DataFrame, installed_only: bool = True,
                    extra_keys: Sequence[str] = (), ranked: bool = False) -> DataFrame:
    """Distinct ``(sim_key, group_id)`` of the roster, ready to meet the positions.

    ``sim_key`` is the SIM number parsed as a long, kept only when the text is
    the exact decimal form; rows that can never match a report drop out here.
    With ``ranked``, ``_r`` is the SIM's rank by number within its group and
    ``_k`` the group's number of SIMs, computed here on the small roster side.
    """
    rows = roster
    if installed_only:
        rows = rows.where(F.col("installed_at").isNotNull())
    keys = (
        rows.select(*extra_keys, sim_key("primary_network_name").alias("sim_key"), "group_id")
        .where(F.col("sim_key").isNotNull() & F.col("group_id").isNotNull())
        .distinct()
    )
    if ranked:
        group = Window.partitionBy(*extra_keys, "group_id")
        keys = keys.withColumn("_r", F.dense_rank().over(group.orderBy("sim_key"))).withColumn(
            "_k", F.count(F.lit(1)).over(group)
        )
    return keys


MEMBER_COLUMNS = (
    "group_id",
    "accessid",
    "gpsrecord_timestamp",
    "longitude",
    "latitude",
    "month_start",
    "period",
)


def member_positions(
    slices: DataFrame,
    roster: DataFrame,
    max_broadcast_rows: int = 2_000_000,
    extra_keys: Sequence[str] = (),
    ranked: bool = False,
) -> DataFrame:
    """Tag each sliced position report with the group of its rostered, installed SIM.

    One row per report row and distinct matching group: roster repeats do not
    multiply reports, repeated reports stay repeated. The installation time is
    only tested for presence, as in the published report. With
    ``extra_keys=('month_start',)`` a report only meets roster rows of its
    own month.
    """
    keys = broadcast_if_bounded(roster_sim_keys(roster, True, extra_keys, ranked), max_broadcast_rows)
    return tag_members(slices, keys, extra_keys, ranked)


def tag_members(slices: DataFrame, keys: DataFrame, extra_keys: Sequence[str] = (),
                ranked: bool = False) -> DataFrame:
    """``member_positions`` for SIM keys that are already at hand (see ``roster_sim_keys``)."""
    cond = slices["accessid"] == keys["sim_key"]
    for k in extra_keys:
        cond = cond & (slices[k] == keys[k])
    extra = ["_r", "_k"] if ranked else []
    return slices.join(keys, cond).select(*(slices[c] if c in extra_keys else F.col(c)
                                           for c in MEMBER_COLUMNS), *extra)
