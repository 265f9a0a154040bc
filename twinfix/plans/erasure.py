"""Removing the position data of customers who ask for it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinfix.functions.text import written_sim
from twinfix.operators.cleaning import CLEAN_COLUMNS
from twinfix.plans.context import open_tables
from twinfix.plans.maintenance import ARCHIVE_SCHEMA
from twinfix.plans.position_quality import read_clean
from twinfix.sources import monthly
from twinfix.sources.erasures import record_erased, without_erased
from twinfix.sources.sinks import publish, read_published


def sims_of_accounts(subscriptions: DataFrame, accounts: Sequence[int]) -> DataFrame:
    """SIM numbers (``accessid``) that only the given accounts ever had, in whatever month and status."""
    return (
        subscriptions.where(F.col("provisioning_account_id").isNotNull())
        .select(written_sim("primary_network_name").cast("bigint").alias("accessid"),
                F.col("provisioning_account_id").isin(*accounts).alias("asked"))
        .where(F.col("accessid").isNotNull())
        .groupBy("accessid")
        .agg(F.bool_and("asked").alias("asked"))
        .where("asked")
        .select("accessid")
    )


def erase_from_history(spark: SparkSession, history: str) -> None:
    """Rewrite the run dates of the report history whose rows name an erased SIM."""
    state = monthly.current(spark, history)
    rows = monthly.read(spark, history, ARCHIVE_SCHEMA, state, column="as_of")
    kept = without_erased(rows, history, "objectid_t1", "objectid_t2")
    counts = rows.groupBy("as_of").count().exceptAll(kept.groupBy("as_of").count())
    touched = [r["as_of"] for r in counts.select("as_of").collect()]
    if touched:
        version = monthly.new_version()
        written = monthly.write_months(kept.where(F.col("as_of").isin(*touched)), history, version, column="as_of")
        monthly.commit(spark, history, monthly.replaced(state, touched, written, version), "erasure")


def erase_accounts(spark: SparkSession, source_dir: str, accounts: Sequence[int], positions: str,
                   history: str) -> DataFrame:
    """Remove the SIMs of ``accounts`` from the stored positions and the report history.

    ``positions`` is the folder that ``position_ingest`` writes (clean and
    quarantined reports) and ``history`` that of ``report_run_archive``. A SIM
    that was also another customer's stays. The SIMs are listed in both folders
    first, which keeps them out of later loads; running again, also after a
    stop part way, changes nothing more. Returns the clean reports left.

    Readers see the new versions only. The folders of earlier versions still hold the
    erased rows until your retention policy removes them.
    """
    sims = sims_of_accounts(open_tables(spark, source_dir).subscriptions, accounts)
    for folder in (positions, history):
        record_erased(sims, folder)
    clean, quarantined = f"{positions}/clean_positions", f"{positions}/position_quarantine"
    publish(without_erased(read_clean(spark, clean), positions, "accessid").select(*CLEAN_COLUMNS), clean, "erasure",
            partition_cols=["month_start"], grouped=True)
    publish(without_erased(read_published(spark, quarantined), positions, "accessid"), quarantined, "erasure")
    erase_from_history(spark, history)
    return read_clean(spark, clean)
