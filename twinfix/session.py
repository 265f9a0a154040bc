"""Session settings and the shared folders a job writes to."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def build_session(app_name: str = "twinfix", master: str | None = None) -> SparkSession:
    """A session configured for the jobs: UTC, adaptive execution, no web UI.

    On a cluster, leave ``master`` unset and let ``spark-submit`` supply it;
    shuffle partition counts and memory come from the cluster configuration.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    spark = builder.getOrCreate()
    checkpoint_dir(spark)
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC: month edges and day numbers are UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def warehouse_dir(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Default folder for the tables the jobs publish: ``<warehouse>/twinfix``."""
    return f"{warehouse_dir(spark)}/twinfix"


def default_target(spark: SparkSession, name: str, source_dir: str) -> str:
    """Default location of a maintained table built from ``source_dir``.

    The folder is keyed by the source location, so tables built from
    different sources never share state.
    """
    tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{output_root(spark)}/{name}/{tag}"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, taken from the session.

    ``spark.checkpoint.dir`` names the folder on shared storage that every
    executor can reach. Only when the session has none is one set, inside the
    warehouse folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir")
    path = (configured or f"{warehouse_dir(spark)}/_checkpoints").rstrip("/")
    sc.setCheckpointDir(path)
    return path
