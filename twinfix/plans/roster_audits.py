"""Audits of the subscription snapshot and the pairing roster.

These jobs explain why a vessel group or SIM is in or out of the report:
groups of the wrong size, shared-plan groups without a group id, SIM numbers
in a form that can never match a position report, missing or repeated
customer accounts, rosters that change from month to month. The snapshot
tables are small; wherever the position reports take part they are first
reduced to one row per SIM (a partial aggregate before the shuffle) and only
then meet the roster.
"""

from __future__ import annotations

import datetime as dt
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twinfix.functions.calendar import add_months, run_window, snapshot_month
from twinfix.functions.text import contains_ignoring_ascii_case, sim_key
from twinfix.operators.membership import (
    GROUP_KEYS,
    active_snapshot,
    group_roster as roster_op,
    group_sizes,
    groups_of_size,
    member_positions as members_op,
    monthly_snapshot,
)
from twinfix.operators.pairing import first_per_key, report_rows, representative_pair_of_members
from twinfix.operators.periods import period_slices as slices_op
from twinfix.plans.report import (
    GROUP_SIZES_SQL,
    KEPT_CTE,
    MEMBERS_SQL,
    PAIRS_CTE,
    REPORT_SELECT_SQL,
    ROSTER_SQL,
    SLICES_SQL,
    SNAPSHOT_SQL,
)
from twinfix.plans.context import (
    POSITION_COLUMNS,
    members_for,
    open_sources,
    open_tables,
    roster_for,
    slices_for,
)


def dropped_shared_groups(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Two-SIM groups known only by a shared plan instance; the report drops them."""
    src, as_of = open_sources(spark, source_dir, as_of)
    groups = groups_of_size(active_snapshot(src.subscriptions, src.products, as_of), 2)
    return groups.where(F.col("group_id").isNull()).select(
        *(k for k in GROUP_KEYS if k != "group_id")
    )


def group_size_census(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Number of plan groups per plan and SIM-row count (one, two, three or more)."""
    src, as_of = open_sources(spark, source_dir, as_of)
    sizes = group_sizes(active_snapshot(src.subscriptions, src.products, as_of))
    return sizes.groupBy("subscription_plan_id", F.col("count_imsi").alias("sims")).agg(
        F.count(F.lit(1)).alias("groups")
    )


def odd_size_groups(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Vessel groups whose active snapshot holds other than two SIM rows."""
    src, as_of = open_sources(spark, source_dir, as_of)
    snap = active_snapshot(src.subscriptions, src.products, as_of)
    return (
        snap.where(F.col("group_id").isNotNull())
        .groupBy("group_id")
        .agg(
            F.count("primary_network_name").alias("sim_rows"),
            F.countDistinct("primary_network_name").alias("distinct_sims"),
            F.countDistinct("subscription_plan_id").alias("plans"),
        )
        .where(F.col("sim_rows") != 2)
    )


def roster_multiplicity(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """SIMs listed more than once in the pairing roster (join fan-out)."""
    src, as_of = open_sources(spark, source_dir, as_of)
    return (
        roster_for(src, as_of)
        .groupBy("group_id", "primary_network_name")
        .agg(F.count(F.lit(1)).alias("roster_rows"))
        .where(F.col("roster_rows") > 1)
    )


def _reports_per_sim(slices: DataFrame) -> DataFrame:
    """One row per reporting SIM: report count and first and last fix."""
    return slices.groupBy("accessid").agg(
        F.count(F.lit(1)).alias("reports"),
        F.min("gpsrecord_timestamp").alias("first_fix"),
        F.max("gpsrecord_timestamp").alias("last_fix"),
    )


def roster_installation_gaps(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Rostered SIMs with no installation time, and the reports lost to pairing."""
    src, as_of = open_sources(spark, source_dir, as_of)
    gaps = (
        roster_for(src, as_of)
        .where(F.col("primary_network_name").isNotNull())
        .groupBy("group_id", "primary_network_name")
        .agg(F.max("installed_at").alias("_installed"))
        .where(F.col("_installed").isNull())
        .withColumn("_key", sim_key("primary_network_name"))
    )
    per_sim = _reports_per_sim(
        slices_for(src, as_of).select("accessid", "gpsrecord_timestamp")
        .join(gaps.select(F.col("_key").alias("accessid")).distinct(), "accessid", "left_semi")
    )
    return gaps.join(per_sim, gaps["_key"] == per_sim["accessid"], "left").select(
        "group_id",
        "primary_network_name",
        F.coalesce(per_sim["reports"], F.lit(0)).cast("bigint").alias("reports"),
    )


def unmatched_position_sims(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """SIMs that report positions in the run months but are not in the roster, by volume."""
    src, as_of = open_sources(spark, source_dir, as_of)
    rostered = (
        roster_for(src, as_of)
        .where(F.col("installed_at").isNotNull())
        .select(sim_key("primary_network_name").alias("accessid"))
        .where(F.col("accessid").isNotNull())
        .distinct()
    )
    subscribed = (
        src.subscriptions.select(sim_key("primary_network_name").alias("accessid"))
        .where(F.col("accessid").isNotNull())
        .distinct()
        .withColumn("subscribed", F.lit(True))
    )
    per_sim = _reports_per_sim(slices_for(src, as_of).select("accessid", "gpsrecord_timestamp"))
    return (
        per_sim.join(rostered, "accessid", "left_anti")
        .join(subscribed, "accessid", "left")
        .select(
            "accessid",
            "reports",
            "first_fix",
            "last_fix",
            F.coalesce("subscribed", F.lit(False)).alias("subscribed"),
        )
    )


def silent_roster_sims(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Rostered SIMs without any position report in the run months."""
    src, as_of = open_sources(spark, source_dir, as_of)
    sims = (
        roster_for(src, as_of)
        .groupBy("group_id", "primary_network_name")
        .agg(F.max(F.col("installed_at").isNotNull()).alias("installed"))
        .withColumn("_key", sim_key("primary_network_name"))
    )
    reporting = slices_for(src, as_of).select("accessid").distinct()
    return sims.join(reporting, sims["_key"] == reporting["accessid"], "left_anti").select(
        "group_id", "primary_network_name", "installed"
    )


def mixed_plan_groups(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Vessel groups whose SIMs sit on two or more plans, and whether they are rostered."""
    src, as_of = open_sources(spark, source_dir, as_of)
    snap = active_snapshot(src.subscriptions, src.products, as_of)
    rostered = (
        roster_op(snap, src.customers, groups_of_size(snap, 2))
        .select("group_id")
        .distinct()
        .withColumn("in_roster", F.lit(True))
    )
    return (
        snap.where(F.col("group_id").isNotNull())
        .groupBy("group_id")
        .agg(
            F.countDistinct("subscription_plan_id").alias("plans"),
            F.sort_array(F.collect_set("subscription_plan_name")).alias("plan_names"),
        )
        .where(F.col("plans") >= 2)
        .join(rostered, "group_id", "left")
        .select("group_id", "plans", "plan_names",
                F.coalesce("in_roster", F.lit(False)).alias("in_roster"))
    )


def pre_install_positions(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Reports of rostered SIMs taken before the terminal's recorded installation."""
    src, as_of = open_sources(spark, source_dir, as_of)
    roster = roster_for(src, as_of)
    installed = (
        roster.where(F.col("installed_at").isNotNull())
        .select(sim_key("primary_network_name").alias("accessid"), "installed_at")
        .where(F.col("accessid").isNotNull())
        .groupBy("accessid")
        .agg(F.min("installed_at").alias("installed_at"))
    )
    members = members_for(src, as_of, roster)
    return (
        members.join(installed, "accessid")
        .groupBy("group_id", "accessid")
        .agg(
            F.min("installed_at").alias("installed_at"),
            F.count(F.when(F.col("gpsrecord_timestamp") < F.col("installed_at"), 1)).alias(
                "early_reports"
            ),
            F.min("gpsrecord_timestamp").alias("first_fix"),
        )
        .where(F.col("early_reports") > 0)
        .select("group_id", "accessid", "installed_at", "early_reports", "first_fix")
    )


def plan_name_match_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which plan names the 'FB' rule takes or leaves, with look-alikes it misses.

    Names are first reduced to one row each, so the Unicode normalisation (a
    vectorised pandas function, as Spark has no NFKC built-in) only runs over
    distinct names.
    """
    src = open_tables(spark, source_dir)
    names = src.products.groupBy("subscription_plan_name").agg(
        F.count(F.lit(1)).alias("instances")
    )
    matched = F.coalesce(contains_ignoring_ascii_case("subscription_plan_name", "FB"), F.lit(False))

    # Defined here so that it travels to the Python workers with the plan.
    def nfkc_contains_fb(plan_names: pd.Series) -> pd.Series:
        """True when the NFKC-normalised, lower-cased name contains 'fb'."""
        return plan_names.map(
            lambda s: None if s is None else "fb" in unicodedata.normalize("NFKC", s).lower()
        )

    lookalike = F.pandas_udf(nfkc_contains_fb, "boolean")
    return names.select(
        "subscription_plan_name",
        matched.alias("matched"),
        (~matched & F.coalesce(lookalike("subscription_plan_name"), F.lit(False))).alias(
            "lookalike"
        ),
        "instances",
    )


def _clean_sim_text(name: Column) -> Column:
    stripped = F.regexp_replace(F.regexp_replace(name, r"^\s+|\s+$", ""), "^0+", "")
    return F.when(stripped.rlike(r"\A[0-9]{15}\z"), stripped)


def imsi_format_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """SIM numbers whose text form cannot match a position report, with a cleaned form."""
    src = open_tables(spark, source_dir)
    bad = (
        src.subscriptions.where(
            F.col("primary_network_name").isNotNull()
            & ~F.col("primary_network_name").rlike(r"\A[1-9][0-9]{14}\z")
        )
        .groupBy("primary_network_name")
        .agg(F.count(F.lit(1)).alias("snapshot_rows"))
        .withColumn("cleaned", _clean_sim_text(F.col("primary_network_name")))
        .withColumn("_key", F.col("cleaned").cast("bigint"))
    )
    reporting = (
        src.positions.select("accessid")
        .join(bad.select(F.col("_key").alias("accessid")).where(F.col("accessid").isNotNull()).distinct(),
              "accessid", "left_semi")
        .distinct()
        .withColumn("_hit", F.lit(True))
    )
    return bad.join(reporting, bad["_key"] == reporting["accessid"], "left").select(
        "primary_network_name",
        "cleaned",
        "snapshot_rows",
        F.coalesce("_hit", F.lit(False)).alias("matches_reports"),
    )


SNAPSHOT_STATUSES = ("Active", "Suspended", "Barred", "Terminated")
SUBSCRIPTION_COLUMNS = (
    "instance_id",
    "provisioning_account_id",
    "view_month",
    "status",
    "is_closing_base",
    "primary_network_name",
    "installed_at",
    "scap_instance_id",
    "scap_subscription_plan_id",
    "scap_subscription_plan_name",
)


def subscription_snapshot_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every rule each snapshot row breaks, one row per row and rule; repeats kept.

    Row rules are checked in one pass; repeated rows are found by grouping on
    all columns (nulls equal), and every copy after the first is reported.
    """
    subs = open_tables(spark, source_dir).subscriptions
    rules = F.array(
        F.when(~F.coalesce(F.col("status").isin(*SNAPSHOT_STATUSES), F.lit(False)),
               F.lit("status_unknown")),
        F.when(~F.coalesce(F.col("is_closing_base").isin(0, 1), F.lit(False)),
               F.lit("closing_base_unknown")),
        F.when(~F.coalesce(F.col("primary_network_name").rlike(r"\A[0-9]{15}\z"), F.lit(False)),
               F.lit("imsi_invalid")),
        F.when(F.dayofmonth("view_month") != 1, F.lit("view_month_not_first")),
        F.when(F.col("installed_at").isNull(), F.lit("installed_missing")),
    )
    per_row = subs.select(
        "instance_id", "view_month", F.explode(F.array_compact(rules)).alias("rule")
    )
    repeats = (
        subs.groupBy(*SUBSCRIPTION_COLUMNS)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select(
            "instance_id",
            "view_month",
            F.explode(F.array_repeat(F.lit("repeated_row"), (F.col("_n") - 1).cast("int"))).alias("rule"),
        )
    )
    return per_row.unionByName(repeats)


def normalised_status(col: Column) -> Column:
    """Status trimmed of surrounding white space, first letter upper, the rest lower."""
    trimmed = F.regexp_replace(col, r"^\s+|\s+$", "")
    return F.concat(F.upper(F.substring(trimmed, 1, 1)), F.lower(F.substring(trimmed, 2, 1 << 30)))


def snapshot_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """One clean row per instance and snapshot month (the latest view of the month)."""
    return latest_views(open_tables(spark, source_dir).subscriptions)


def latest_views(subscriptions: DataFrame) -> DataFrame:
    """The latest view of each instance and month, with the first of the month and a clean status."""
    subs = subscriptions.withColumn("_month", F.trunc("view_month", "month"))
    order = [F.col("view_month").desc()] + [
        F.col(c).asc_nulls_last() for c in SUBSCRIPTION_COLUMNS if c not in ("instance_id", "view_month")
    ]
    latest = first_per_key(subs, ["instance_id", "_month"], order)
    return latest.select(
        "instance_id",
        "provisioning_account_id",
        F.col("_month").alias("view_month"),
        normalised_status(F.col("status")).alias("status"),
        *SUBSCRIPTION_COLUMNS[4:],
    )


def customer_account_gaps(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Accounts of last month's subscriptions missing from, or repeated in, the customers."""
    src, as_of = open_sources(spark, source_dir, as_of)
    month = snapshot_month(as_of)
    used = (
        src.subscriptions.where(
            (F.col("view_month") >= F.lit(month))
            & (F.col("view_month") < F.lit(add_months(month, 1)))
            & F.col("provisioning_account_id").isNotNull()
        )
        .groupBy("provisioning_account_id")
        .agg(F.count(F.lit(1)).alias("subscription_rows"))
    )
    listed = src.customers.groupBy("provisioning_account_id").agg(
        F.count(F.lit(1)).alias("customer_rows")
    )
    return (
        used.join(listed, "provisioning_account_id", "left")
        .select(
            "provisioning_account_id",
            F.coalesce("customer_rows", F.lit(0)).cast("bigint").alias("customer_rows"),
            "subscription_rows",
        )
        .where(F.col("customer_rows") != 1)
    )


def monthly_roster_rows(src, as_of: dt.date, months: int = 6) -> DataFrame:
    """The two-SIM roster of every run month, from that month's own snapshot."""
    first, end = run_window(as_of, months)
    snap = monthly_snapshot(src.subscriptions, src.products, first, end)
    keys = ("month_start",)
    return roster_op(snap, src.customers, groups_of_size(snap, 2, extra_keys=keys), keys)


def monthly_roster(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Roster of each run month rebuilt from that month's snapshot."""
    src, as_of = open_sources(spark, source_dir, as_of)
    return monthly_roster_rows(src, as_of).select(
        "month_start", "group_id", "subscription_plan_id", "primary_network_name", "installed_at"
    )


def report_by_monthly_roster(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """The pair report where each month pairs the SIMs of that month's roster."""
    src, as_of = open_sources(spark, source_dir, as_of)
    slices = slices_op(src.positions.select(*POSITION_COLUMNS), as_of)
    members = members_op(slices, monthly_roster_rows(src, as_of), extra_keys=("month_start",),
                         ranked=True)
    return report_rows(representative_pair_of_members(members))


def sim_membership_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """SIMs that joined or left a vessel group between consecutive snapshot months."""
    src = open_tables(spark, source_dir)
    subs = src.subscriptions.select(
        F.trunc("view_month", "month").alias("month_start"),
        "instance_id",
        "status",
        "primary_network_name",
    )
    members = (
        subs.where(F.col("status") == "Active")
        .join(src.products.select("instance_id", "group_id"), "instance_id")
        .where(F.col("group_id").isNotNull() & F.col("primary_network_name").isNotNull())
        .select("month_start", "group_id", "primary_network_name")
        .distinct()
    )
    months = subs.select("month_start").distinct()
    steps = months.select(
        F.col("month_start").alias("later"),
        F.add_months("month_start", -1).alias("earlier"),
    ).join(months.select(F.col("month_start").alias("earlier")), "earlier")
    keys = ["group_id", "primary_network_name"]
    now = members.join(steps, members["month_start"] == steps["later"]).select("later", "earlier", *keys)
    before = members.join(steps, members["month_start"] == steps["earlier"]).select(
        "later", "earlier", *keys
    )
    joined = now.join(before, ["later", "earlier", *keys], "left_anti").withColumn(
        "change", F.lit("joined")
    )
    left = before.join(now, ["later", "earlier", *keys], "left_anti").withColumn(
        "change", F.lit("left")
    )
    return joined.unionByName(left).select(
        F.col("later").alias("month_start"), *keys, "change"
    )


# Reference SQL (DuckDB) for the audits above at as_of 2024-08-01.
DROPPED_SHARED_GROUPS_SQL = "WITH " + GROUP_SIZES_SQL + """
SELECT product_name, product_cluster, package_group_name, subscription_plan_id,
       subscription_plan_name, scap_instance_id, scap_subscription_plan_id,
       scap_subscription_plan_name
FROM sized WHERE count_imsi = 2 AND group_id IS NULL"""

GROUP_SIZE_CENSUS_SQL = "WITH " + GROUP_SIZES_SQL + """
SELECT subscription_plan_id, count_imsi AS sims, count(*) AS groups FROM sized GROUP BY ALL"""

ODD_SIZE_GROUPS_SQL = "WITH " + SNAPSHOT_SQL + """
SELECT group_id, count(primary_network_name) AS sim_rows,
       count(DISTINCT primary_network_name) AS distinct_sims,
       count(DISTINCT subscription_plan_id) AS plans
FROM snapshot WHERE group_id IS NOT NULL
GROUP BY group_id HAVING count(primary_network_name) <> 2"""

ROSTER_MULTIPLICITY_SQL = "WITH " + ROSTER_SQL + """
SELECT group_id, primary_network_name, count(*) AS roster_rows
FROM roster GROUP BY ALL HAVING count(*) > 1"""

ROSTER_INSTALLATION_GAPS_SQL = "WITH " + ROSTER_SQL + "," + SLICES_SQL + """,
gaps AS (
    SELECT group_id, primary_network_name FROM roster
    WHERE primary_network_name IS NOT NULL
    GROUP BY ALL HAVING max(installed_at) IS NULL
)
SELECT g.group_id, g.primary_network_name,
       (SELECT count(*) FROM slices s
        WHERE CAST(s.accessid AS VARCHAR) = g.primary_network_name) AS reports
FROM gaps g"""

UNMATCHED_POSITION_SIMS_SQL = "WITH " + ROSTER_SQL + "," + SLICES_SQL + """,
per_sim AS (
    SELECT accessid, count(*) AS reports, min(gpsrecord_timestamp) AS first_fix,
           max(gpsrecord_timestamp) AS last_fix
    FROM slices
    WHERE CAST(accessid AS VARCHAR) NOT IN (
        SELECT primary_network_name FROM roster
        WHERE installed_at IS NOT NULL AND primary_network_name IS NOT NULL)
    GROUP BY accessid
)
SELECT accessid, reports, first_fix, last_fix,
       CAST(accessid AS VARCHAR) IN (
           SELECT primary_network_name FROM monthly_subscriptions
           WHERE primary_network_name IS NOT NULL) AS subscribed
FROM per_sim"""

SILENT_ROSTER_SIMS_SQL = "WITH " + ROSTER_SQL + "," + SLICES_SQL + """
SELECT group_id, primary_network_name, bool_or(installed_at IS NOT NULL) AS installed
FROM roster r
WHERE NOT EXISTS (SELECT 1 FROM slices s
                  WHERE CAST(s.accessid AS VARCHAR) = r.primary_network_name)
GROUP BY ALL"""

MIXED_PLAN_GROUPS_SQL = "WITH " + ROSTER_SQL + """
SELECT group_id, count(DISTINCT subscription_plan_id) AS plans,
       coalesce(list_sort(list_distinct(list(subscription_plan_name)
                FILTER (WHERE subscription_plan_name IS NOT NULL))), []) AS plan_names,
       group_id IN (SELECT group_id FROM roster) AS in_roster
FROM snapshot WHERE group_id IS NOT NULL
GROUP BY group_id HAVING count(DISTINCT subscription_plan_id) >= 2"""

PRE_INSTALL_POSITIONS_SQL = "WITH " + MEMBERS_SQL + """,
inst AS (
    SELECT primary_network_name, min(installed_at) AS installed_at FROM roster
    WHERE installed_at IS NOT NULL GROUP BY 1
),
agg AS (
    SELECT m.group_id, m.accessid, i.installed_at,
           count(*) FILTER (WHERE m.gpsrecord_timestamp < i.installed_at) AS early_reports,
           min(m.gpsrecord_timestamp) AS first_fix
    FROM members m JOIN inst i ON CAST(m.accessid AS VARCHAR) = i.primary_network_name
    GROUP BY m.group_id, m.accessid, i.installed_at
)
SELECT * FROM agg WHERE early_reports > 0"""

IMSI_FORMAT_AUDIT_SQL = r"""
WITH bad AS (
    SELECT primary_network_name, count(*) AS snapshot_rows FROM monthly_subscriptions
    WHERE primary_network_name IS NOT NULL
      AND NOT regexp_full_match(primary_network_name, '[1-9][0-9]{14}')
    GROUP BY 1
),
stripped AS (
    SELECT *, ltrim(regexp_replace(primary_network_name, '^\s+|\s+$', '', 'g'), '0') AS s
    FROM bad
),
cleaned AS (
    SELECT primary_network_name, snapshot_rows,
           CASE WHEN regexp_full_match(s, '[0-9]{15}') THEN s END AS cleaned
    FROM stripped
)
SELECT primary_network_name, cleaned, snapshot_rows,
       coalesce(cleaned IN (SELECT CAST(accessid AS VARCHAR) FROM position_reports), false)
           AS matches_reports
FROM cleaned"""

CUSTOMER_ACCOUNT_GAPS_SQL = """
WITH used AS (
    SELECT provisioning_account_id, count(*) AS subscription_rows FROM monthly_subscriptions
    WHERE date_trunc('month', view_month) = DATE '2024-07-01'
      AND provisioning_account_id IS NOT NULL
    GROUP BY 1
),
listed AS (
    SELECT provisioning_account_id, count(*) AS customer_rows FROM instance_customers GROUP BY 1
)
SELECT u.provisioning_account_id, coalesce(l.customer_rows, 0) AS customer_rows,
       u.subscription_rows
FROM used u LEFT JOIN listed l USING (provisioning_account_id)
WHERE coalesce(l.customer_rows, 0) <> 1"""

MONTHLY_ROSTER_CTE = """
msnap AS (
    SELECT CAST(date_trunc('month', s.view_month) AS DATE) AS month_start,
           s.provisioning_account_id, s.primary_network_name, s.installed_at,
           s.scap_instance_id, s.scap_subscription_plan_id, s.scap_subscription_plan_name,
           p.product_name, p.product_cluster, p.package_group_name, p.subscription_plan_id,
           p.subscription_plan_name, p.group_id
    FROM monthly_subscriptions s
    JOIN instance_products p ON s.instance_id = p.instance_id
    WHERE s.view_month >= DATE '2024-02-01' AND s.view_month < DATE '2024-08-01'
      AND s.status = 'Active' AND s.is_closing_base = 1
      AND contains(translate(p.subscription_plan_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                             'abcdefghijklmnopqrstuvwxyz'), 'fb')
),
msized AS (
    SELECT month_start, product_name, product_cluster, package_group_name,
           subscription_plan_id, subscription_plan_name, group_id, scap_instance_id,
           scap_subscription_plan_id, scap_subscription_plan_name,
           count(primary_network_name) AS count_imsi
    FROM msnap WHERE group_id IS NOT NULL OR scap_instance_id IS NOT NULL
    GROUP BY ALL
),
mroster AS (
    SELECT s.month_start, s.group_id, s.subscription_plan_id, s.primary_network_name,
           s.installed_at
    FROM msnap s
    JOIN instance_customers c ON s.provisioning_account_id = c.provisioning_account_id
    JOIN (SELECT * FROM msized WHERE count_imsi = 2) g
      ON s.month_start = g.month_start AND s.group_id = g.group_id
     AND s.subscription_plan_id = g.subscription_plan_id
)"""

MONTHLY_ROSTER_SQL = "WITH " + MONTHLY_ROSTER_CTE + "\nSELECT * FROM mroster"

REPORT_BY_MONTHLY_ROSTER_SQL = "WITH " + MONTHLY_ROSTER_CTE + "," + SLICES_SQL + """,
members AS (
    SELECT k.group_id, s.accessid, s.gpsrecord_timestamp, s.longitude, s.latitude,
           s.month_start, s.period
    FROM slices s
    JOIN (SELECT DISTINCT month_start, group_id, primary_network_name FROM mroster
          WHERE installed_at IS NOT NULL) k
      ON CAST(s.accessid AS VARCHAR) = k.primary_network_name
     AND s.month_start = k.month_start
),""" + PAIRS_CTE + "," + KEPT_CTE + REPORT_SELECT_SQL

SIM_MEMBERSHIP_CHANGES_SQL = """
WITH mem AS (
    SELECT DISTINCT CAST(date_trunc('month', s.view_month) AS DATE) AS month_start,
           p.group_id, s.primary_network_name
    FROM monthly_subscriptions s JOIN instance_products p ON s.instance_id = p.instance_id
    WHERE s.status = 'Active' AND p.group_id IS NOT NULL
      AND s.primary_network_name IS NOT NULL
),
months AS (
    SELECT DISTINCT CAST(date_trunc('month', view_month) AS DATE) AS m
    FROM monthly_subscriptions
),
steps AS (
    SELECT a.m AS later, b.m AS earlier FROM months a
    JOIN months b ON b.m = CAST(a.m - INTERVAL 1 MONTH AS DATE)
)
SELECT st.later AS month_start, n.group_id, n.primary_network_name, 'joined' AS change
FROM steps st JOIN mem n ON n.month_start = st.later
WHERE NOT EXISTS (SELECT 1 FROM mem o WHERE o.month_start = st.earlier
                  AND o.group_id = n.group_id
                  AND o.primary_network_name = n.primary_network_name)
UNION ALL
SELECT st.later, o.group_id, o.primary_network_name, 'left'
FROM steps st JOIN mem o ON o.month_start = st.earlier
WHERE NOT EXISTS (SELECT 1 FROM mem n WHERE n.month_start = st.later
                  AND n.group_id = o.group_id
                  AND n.primary_network_name = o.primary_network_name)"""

SUBSCRIPTION_SNAPSHOT_CHECK_SQL = r"""
SELECT instance_id, view_month, 'status_unknown' AS rule FROM monthly_subscriptions
WHERE NOT coalesce(status IN ('Active', 'Suspended', 'Barred', 'Terminated'), false)
UNION ALL
SELECT instance_id, view_month, 'closing_base_unknown' FROM monthly_subscriptions
WHERE NOT coalesce(is_closing_base IN (0, 1), false)
UNION ALL
SELECT instance_id, view_month, 'imsi_invalid' FROM monthly_subscriptions
WHERE NOT coalesce(regexp_full_match(primary_network_name, '[0-9]{15}'), false)
UNION ALL
SELECT instance_id, view_month, 'view_month_not_first' FROM monthly_subscriptions
WHERE day(view_month) <> 1
UNION ALL
SELECT instance_id, view_month, 'installed_missing' FROM monthly_subscriptions
WHERE installed_at IS NULL
UNION ALL
SELECT instance_id, view_month, 'repeated_row' FROM (
    SELECT instance_id, view_month, row_number() OVER (
        PARTITION BY instance_id, provisioning_account_id, view_month, status, is_closing_base,
                     primary_network_name, installed_at, scap_instance_id,
                     scap_subscription_plan_id, scap_subscription_plan_name) AS rn
    FROM monthly_subscriptions
) WHERE rn > 1"""

SNAPSHOT_DEDUP_SQL = r"""
SELECT instance_id, provisioning_account_id, CAST(date_trunc('month', view_month) AS DATE) AS view_month,
       CASE WHEN status IS NULL THEN NULL ELSE
            upper(substring(regexp_replace(status, '^\s+|\s+$', '', 'g'), 1, 1))
            || lower(substring(regexp_replace(status, '^\s+|\s+$', '', 'g'), 2)) END AS status,
       is_closing_base, primary_network_name, installed_at, scap_instance_id,
       scap_subscription_plan_id, scap_subscription_plan_name
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY instance_id, date_trunc('month', view_month)
        ORDER BY view_month DESC, status ASC NULLS LAST, is_closing_base ASC NULLS LAST,
                 primary_network_name ASC NULLS LAST, installed_at ASC NULLS LAST,
                 scap_instance_id ASC NULLS LAST, scap_subscription_plan_id ASC NULLS LAST,
                 scap_subscription_plan_name ASC NULLS LAST, provisioning_account_id ASC NULLS LAST) AS rn
    FROM monthly_subscriptions
) WHERE rn = 1"""
