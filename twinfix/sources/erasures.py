"""SIMs whose position data customers had removed, kept beside the tables they must stay out of.

The list is a published table in the folder of the tables it guards. Jobs that
load these tables pass their rows through ``without_erased``, so a SIM that was
erased once does not come back with the next load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from twinfix.operators.joins import broadcast_if_bounded
from twinfix.sources.sinks import latest_version, publish, read_published

ERASED_SCHEMA = T.StructType([T.StructField("erased_sim", T.LongType())])


def _list_path(folder: str) -> str:
    return f"{folder}/erased_sims"


def erased_sims(spark: SparkSession, folder: str) -> DataFrame | None:
    """The SIM numbers to keep out of the tables in ``folder`` (``erased_sim``), or None without a list."""
    if latest_version(spark, _list_path(folder)) is None:
        return None
    return read_published(spark, _list_path(folder), ERASED_SCHEMA)


def record_erased(sims: DataFrame, folder: str) -> None:
    """Add ``sims`` (one column of SIM numbers) to the list of ``folder``."""
    known = erased_sims(sims.sparkSession, folder)
    added = sims.toDF("erased_sim")
    publish((added if known is None else added.union(known)).distinct(), _list_path(folder), "erasure")


def without_erased(rows: DataFrame, folder: str, *columns: str) -> DataFrame:
    """``rows`` except those that name an erased SIM of ``folder`` in one of ``columns``."""
    erased = erased_sims(rows.sparkSession, folder)
    if erased is None:
        return rows
    erased = broadcast_if_bounded(erased, 2_000_000)
    for column in columns:
        rows = rows.join(erased, F.col(column) == F.col("erased_sim"), "left_anti")
    return rows
