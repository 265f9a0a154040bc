"""Declared schemas of the source tables.

Tables are always read with these schemas, never with an inferred one, so a
file with a drifted column type fails at read time instead of silently
changing join keys.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONTHLY_SUBSCRIPTIONS = T.StructType(
    [
        T.StructField("instance_id", T.LongType()),
        T.StructField("provisioning_account_id", T.LongType()),
        T.StructField("view_month", T.DateType()),
        T.StructField("status", T.StringType()),
        T.StructField("is_closing_base", T.LongType()),
        T.StructField("primary_network_name", T.StringType()),
        T.StructField("installed_at", T.TimestampType()),
        T.StructField("scap_instance_id", T.LongType()),
        T.StructField("scap_subscription_plan_id", T.LongType()),
        T.StructField("scap_subscription_plan_name", T.StringType()),
    ]
)

INSTANCE_PRODUCTS = T.StructType(
    [
        T.StructField("instance_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("product_cluster", T.StringType()),
        T.StructField("package_group_name", T.StringType()),
        T.StructField("subscription_plan_id", T.LongType()),
        T.StructField("subscription_plan_name", T.StringType()),
        T.StructField("group_id", T.LongType()),
    ]
)

INSTANCE_CUSTOMERS = T.StructType(
    [
        T.StructField("provisioning_account_id", T.LongType()),
        T.StructField("account_name", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

POSITION_REPORTS = T.StructType(
    [
        T.StructField("accessid", T.LongType()),
        T.StructField("gpsrecord_timestamp", T.TimestampType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("speed_knots", T.DoubleType()),
        T.StructField("course_deg", T.DoubleType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

GROUP_REVIEWS = T.StructType(
    [
        T.StructField("group_id", T.LongType()),
        T.StructField("reviewed_at", T.TimestampType()),
        T.StructField("verdict", T.StringType()),
        T.StructField("reviewer", T.StringType()),
        T.StructField("note", T.StringType()),
    ]
)

SIM_REGISTER = T.StructType(
    [
        T.StructField("view_month", T.DateType()),
        T.StructField("primary_network_name", T.StringType()),
        T.StructField("instance_id", T.LongType()),
        T.StructField("group_id", T.LongType()),
        T.StructField("fitted_at", T.TimestampType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "monthly_subscriptions": MONTHLY_SUBSCRIPTIONS,
    "instance_products": INSTANCE_PRODUCTS,
    "instance_customers": INSTANCE_CUSTOMERS,
    "position_reports": POSITION_REPORTS,
    "group_reviews": GROUP_REVIEWS,
    "sim_register": SIM_REGISTER,
}

# Columns of the clean, deduplicated position table.
CLEAN_POSITIONS = T.StructType(
    list(POSITION_REPORTS.fields) + [T.StructField("month_start", T.DateType())]
)
