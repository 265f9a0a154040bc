"""Removal of boilerplate lines, found by how many distinct sites carry them.

Sites per line are counted with mergeable HyperLogLog sketches. Only lines whose
estimate lies near the threshold are counted exactly. Copies of whole documents
share all their lines without being boilerplate, so a line must also stand in
as many different documents, where near copies count as one document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinfix.llm.common import read_table
from twinfix.llm.shingle_join import similar_documents

#: A line on this many sites, in as many documents, is boilerplate.
MIN_SITES = 10
#: log2 of a sketch's registers; the standard error is 1.04 / sqrt(2 ** LOG_REGISTERS).
LOG_REGISTERS = 8
#: Estimates within this many standard errors of the threshold are counted exactly.
NEAR = 4
_BLANK = " \t\x0b\x0c\r"
_KEY = ["line_hash", "line_check"]


def text_lines(docs: DataFrame, site: str) -> DataFrame:
    """One row per line with more than white space: doc_id, text_hash, place, share of the text, site and the line's key."""
    lines = docs.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        F.length("text").alias("size"),
        F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"),
        F.posexplode(F.split("text", "\n")).alias("place", "line"),
    )
    line = F.trim("line", F.lit(_BLANK))
    return lines.where(line != "").select(
        "doc_id",
        "text_hash",
        "site",
        "place",
        (F.length("line") / F.col("size")).alias("share"),
        F.xxhash64(line).alias("line_hash"),
        F.hash(line).alias("line_check"),
    )


def widespread_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Keys of lines found on at least `min_sites` distinct sites, exactly."""
    error = NEAR * 1.04 / 2 ** (LOG_REGISTERS / 2)
    spread = (
        lines.groupBy(*_KEY)
        .agg(F.count("*").alias("copies"), F.hll_sketch_agg("site", F.lit(LOG_REGISTERS)).alias("sites"))
        .where(F.col("copies") >= min_sites)
        .select(*_KEY, F.hll_sketch_estimate("sites").alias("sites"))
        .where(F.col("sites") >= min_sites * (1 - error))
        .checkpoint()
    )
    clear = F.col("sites") > min_sites * (1 + error)
    near = (
        lines.join(spread.where(~clear).select(*_KEY), _KEY, "left_semi")
        .select(*_KEY, "site")
        .distinct()
        .groupBy(*_KEY)
        .count()
        .where(F.col("count") >= min_sites)
    )
    return spread.where(clear).select(*_KEY).unionByName(near.select(*_KEY))


def lines_of_many_documents(docs: DataFrame, lines: DataFrame, least: int) -> DataFrame:
    """Keys of those `lines` of `docs` that stand in at least `least` documents.

    Equal texts are one document. So are near copies, as `similar_documents` finds
    them, among the texts that consist of these lines by over half.
    """
    mostly = (
        lines.select("text_hash", "place", "share").distinct().groupBy("text_hash").agg(F.sum("share").alias("share"))
    ).where("share > 0.5")
    texts = (
        docs.select(F.xxhash64("text").alias("doc_id"), "text")
        .join(mostly.select(F.col("text_hash").alias("doc_id")), "doc_id", "left_semi")
        .dropDuplicates(["doc_id"])
        .checkpoint()
    )
    copies = similar_documents(texts).select(F.col("doc_id").alias("text_hash"), "component_id")
    return (
        lines.select(*_KEY, "text_hash")
        .distinct()
        .join(copies, "text_hash", "left")
        .select(*_KEY, F.coalesce("component_id", "text_hash").alias("document"))
        .distinct()
        .groupBy(*_KEY)
        .count()
        .where(F.col("count") >= least)
        .select(*_KEY)
    )


def remove_boilerplate(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """The documents, all columns, without lines that stand on `min_sites` sites and in as many documents or more.

    `n_lines_removed` (long) is added. Lines compare without white space at
    their ends. A text of nothing but such lines becomes empty. Null texts stay null; rows without a site count as one site together;
    repeated rows are treated alike. An empty table stays empty.
    """
    lines = text_lines(docs, site)
    lines = lines.join(widespread_lines(lines, min_sites), _KEY, "left_semi").checkpoint()
    drops = (
        lines.join(lines_of_many_documents(docs, lines, min_sites), _KEY, "left_semi")
        .groupBy("doc_id", "text_hash")
        .agg(F.array_sort(F.collect_set("place")).alias("_drop"))
        .withColumnsRenamed({"doc_id": "_doc", "text_hash": "_text"})
    )
    # What stays are the stretches between dropped lines.
    before = lambda i: F.when(i > 0, F.get(F.col("_drop"), F.greatest(i - 1, F.lit(0)))).otherwise(F.lit(-1))
    stretches = F.transform(
        F.concat("_drop", F.array(F.size("_lines"))),
        lambda drop, i: F.slice("_lines", before(i) + 2, drop - before(i) - 1),
    )
    marked = docs.join(
        drops, docs["doc_id"].eqNullSafe(F.col("_doc")) & (F.xxhash64(docs["text"]) == F.col("_text")), "left"
    ).withColumn("_lines", F.when(F.col("_drop").isNotNull(), F.split("text", "\n")))
    return marked.withColumns(
        {
            "text": F.coalesce(F.array_join(F.flatten(stretches), "\n"), "text"),
            "n_lines_removed": F.when(F.col("_drop").isNotNull(), F.size("_drop")).otherwise(0).cast("long"),
        }
    ).select(*docs.columns, "n_lines_removed")


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, text without boilerplate and the number of lines removed, for a folder of tables."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    return remove_boilerplate(docs).select("doc_id", "text", "n_lines_removed")
