"""Balanced shards by longest-processing-time scheduling.

Documents with equal texts form a group that stays in one shard. Groups are
placed from the largest down, each on the least-loaded shard. Only a bounded
number of items reaches the scheduler: large groups one by one, small ones in
bundles. A group larger than a whole shard's share is cut into parts.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from twinfix.llm.common import read_table

SHARDS = 8
#: Small groups are scheduled in so many bundles.
BUNDLES = 8192
#: A group of more than 1/LARGE of all bytes is scheduled by itself.
LARGE = 2048
#: Rows numbered by one task.
BLOCK_ROWS = 50_000


def least_loaded(sizes: list[tuple[object, int]], shards: int) -> dict:
    """The shard of every item: the largest first, each to the shard with the least so far."""
    loads = [(0, shard) for shard in range(shards)]
    placed = {}
    for item, size in sorted(sizes, key=lambda x: (-x[1], str(x[0]))):
        load, shard = heapq.heappop(loads)
        placed[item] = shard
        heapq.heappush(loads, (load + size, shard))
    return placed


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot for every row of (doc_id, text).

    size is the text's UTF-8 bytes plus one; a null text counts as empty. Shards
    hold nearly equal bytes. Slots number a shard's rows from 0 without gaps, in
    no promised order. Repeated rows each get a slot. An empty table gives none.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.xxhash64(text).alias("group_id"),
        F.xxhash64("doc_id").alias("spread"),
    ).checkpoint()
    spark = docs.sparkSession
    total, count = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    groups = rows.groupBy("group_id").agg(F.sum("size").alias("bytes"))
    large = groups.where(F.col("bytes") * LARGE > total).collect()
    bundle = F.pmod("group_id", F.lit(BUNDLES))
    small = groups.where(F.col("bytes") * LARGE <= total).groupBy(bundle.alias("bundle")).agg(F.sum("bytes")).collect()

    parts = {g.group_id: -(-g.bytes * shards // total) for g in large}
    items = [((g.group_id, part), g.bytes // parts[g.group_id]) for g in large for part in range(parts[g.group_id])]
    placed = least_loaded(items + [((None, b), size) for b, size in small], shards)
    # Both tables are bounded: BUNDLES rows, and fewer than LARGE.
    bundles = spark.createDataFrame(
        [(b, placed[None, b]) for b, _ in small], "bundle long, bundle_shard int"
    )
    own = spark.createDataFrame(
        [(g, [placed[g, part] for part in range(n)]) for g, n in parts.items()], "group_id long, own_shards array<int>"
    )
    own_shard = F.get("own_shards", F.pmod("spread", F.size("own_shards")).cast("int"))
    placed_rows = (
        rows.withColumn("bundle", bundle)
        .join(F.broadcast(own), "group_id", "left")
        .join(F.broadcast(bundles), "bundle", "left")
        .select("doc_id", "size", "text_crc32", "spread", F.coalesce(own_shard, "bundle_shard").alias("shard"))
    )
    return with_slots(placed_rows.withColumn("block", F.pmod("spread", F.lit(1 + count // BLOCK_ROWS))))


def with_slots(rows: DataFrame) -> DataFrame:
    """Number each shard's rows from 0 without gaps; tasks number one block of one shard each."""
    blocks = rows.groupBy("shard", "block").count()
    earlier = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("shard", "block", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("first"))
    place = F.row_number().over(Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32"))
    return (
        rows.withColumn("place", place)
        .join(starts, ["shard", "block"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("place") - 1).alias("slot"))
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of nearly equal bytes for the documents of a folder of tables."""
    placed = assign_shards(read_table(spark, folder, "documents"))
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
