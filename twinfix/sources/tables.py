"""Reading the source tables.

``Sources`` reads Parquet tables (a file or a folder of files) named after the
table under one root folder; ``NamedSources`` reads tables by name. Reads use the declared schemas in
``twinfix.sources.schemas``; Catalyst prunes columns and pushes filters into
the Parquet scan, so callers simply select and filter what they need.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinfix.functions.calendar import add_months, first_of_month
from twinfix.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


@dataclass(frozen=True)
class Sources:
    """The source tables of one deployment, read lazily from one root folder."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def subscriptions(self) -> DataFrame:
        return self.table("monthly_subscriptions")

    @property
    def products(self) -> DataFrame:
        return self.table("instance_products")

    @property
    def customers(self) -> DataFrame:
        return self.table("instance_customers")

    @property
    def positions(self) -> DataFrame:
        return self.table("position_reports")

    @property
    def reviews(self) -> DataFrame:
        return self.table("group_reviews")

    @property
    def sim_register(self) -> DataFrame:
        return self.table("sim_register")


@dataclass(frozen=True)
class NamedSources(Sources):
    """The source tables by their names in the session's catalog.

    ``names`` maps a source to its table name; a source that is not listed has
    its own name, in the database (or catalog and database) ``root``. Columns
    are brought to the declared types, which costs nothing where they already
    have them, so filters still reach the scan.
    """

    names: Mapping[str, str] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        stored = self.spark.table(self.names.get(name, f"{self.root}.{name}" if self.root else name))
        return stored.select(*(F.col(c.name).cast(c.dataType).alias(c.name) for c in SCHEMAS[name].fields))


def latest_run_date(subscriptions: DataFrame) -> dt.date:
    """First day of the month after the newest snapshot month.

    A run on the 1st or the 9th of a month reports on the snapshot of the month
    before, which is the newest one loaded; this gives the run date that
    matches the data instead of the wall clock. It reads one column and
    returns one row.
    """
    newest = subscriptions.agg(F.max("view_month").alias("m")).first()["m"]
    if newest is None:
        raise ValueError("the subscription snapshot is empty; pass as_of explicitly")
    return add_months(first_of_month(newest), 1)
