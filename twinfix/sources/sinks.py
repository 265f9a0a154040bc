"""Writing result tables.

``publish`` replaces a table atomically for readers: each run writes a new
version folder and then appends a one-line commit record. Readers take the
newest committed version, so a run that stops part way leaves the previous
table in place, and a rerun simply commits a new complete version. Nothing is
ever appended to a version after its commit.

``publish_named`` does the same for a table that is known by its name alone:
the name is switched to the new version in one catalog change, after the check.

Tables maintained piece by piece (month by month, run by run) use
``twinfix.sources.monthly`` instead. Nothing here deletes data: old versions
stay until an operator's retention policy removes them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("version", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("label", T.StringType()),
    ]
)


def _version_name() -> str:
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:12]}"


def _write_checked(df: DataFrame, target: str, check: Callable[[DataFrame], None] | None,
                   partition_cols: Sequence[str] = (), grouped: bool = False) -> str:
    """Write ``df`` to a new version folder of ``target`` and run ``check`` on what was written.

    Rows are first brought together by ``partition_cols``, where adaptive execution
    splits a large partition among tasks, unless they come ``grouped`` already.
    """
    version = _version_name()
    writer = df.write.mode("errorifexists")
    if partition_cols:
        rows = df if grouped else df.hint("rebalance", *partition_cols)
        writer = rows.write.mode("errorifexists").partitionBy(*partition_cols)
    writer.parquet(f"{target}/versions/{version}")
    if check is not None:
        check(df.sparkSession.read.parquet(f"{target}/versions/{version}"))
    return version


def publish(df: DataFrame, target: str, label: str = "",
            check: Callable[[DataFrame], None] | None = None,
            partition_cols: Sequence[str] = (), grouped: bool = False) -> str:
    """Write ``df`` as a new version of ``target`` and commit it; returns the version.

    ``grouped`` says that the rows of a partition lie together already, as after
    reading them from a table with the same ``partition_cols``.

    ``check`` runs on the written version before the commit; if it raises,
    the version is never committed and readers keep the previous table.
    """
    spark = df.sparkSession
    version = _write_checked(df, target, check, partition_cols, grouped)
    record = spark.createDataFrame(
        [(version, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), label)],
        "version string, committed_at timestamp, label string",
    )
    record.coalesce(1).write.mode("append").json(f"{target}/_commits")
    return version


def publish_named(df: DataFrame, name: str, target: str,
                  check: Callable[[DataFrame], None] | None = None) -> str:
    """Write ``df`` as a new version under ``target`` and let the table ``name`` show it.

    ``name`` is a view of one version folder, so readers need nothing but the
    name, and replacing the view is the single step that switches them over. A
    run that stops earlier, or whose ``check`` raises, leaves the name on its
    previous version, complete. Returns the new version.
    """
    version = _write_checked(df, target, check)
    path = f"{target}/versions/{version}".replace("`", "``")
    df.sparkSession.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{path}`")
    return version


def committed_versions(spark: SparkSession, target: str) -> DataFrame:
    """The commit log of a published table, newest first."""
    return (
        spark.read.schema(COMMIT_SCHEMA)
        .json(f"{target}/_commits")
        .orderBy(F.desc("committed_at"), F.desc("version"))
    )


def latest_version(spark: SparkSession, target: str) -> str | None:
    try:
        row = committed_versions(spark, target).select("version").first()
    except Exception as exc:  # no commit log yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    return None if row is None else row["version"]


def read_published(spark: SparkSession, target: str, schema: T.StructType | None = None) -> DataFrame:
    """The newest committed version of a published table."""
    version = latest_version(spark, target)
    if version is None:
        raise FileNotFoundError(f"no committed version under {target}")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{target}/versions/{version}")
