"""A manifest that proves which documents a published dataset holds.

Every document becomes a leaf digest. Leaves of one source, in doc_id order, are
hashed in runs of three until one digest is left; the digests of all sources are
hashed in the same way into one root. A document is checked against that root
with its siblings alone, without reading the rest of the dataset.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twinfix.session import checkpoint_dir

#: Neighbouring nodes under one parent.
ARITY = 3
#: Nodes whose siblings one task looks up; a multiple of ARITY, so that no run is cut.
SPAN = ARITY**7
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*values: str | Column) -> Column:
    """Lowercase hex sha256 of the strings one after another."""
    return F.sha2(F.concat(*values), 256)


def document_digest(**changed: Column) -> Column:
    """The leaf of a document: each field with its length in bytes, `-` for null.

    `changed` puts other values in the place of fields, such as those of a received copy.
    """
    parts = []
    for name in FIELDS:
        value = changed.get(name, F.col(name)).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return digest(*parts)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and the siblings on its way up."""
    return F.aggregate(proof, leaf, lambda node, level: digest(level["left"], node, level["right"]))


def proof_digest(proof: Column) -> Column:
    """One digest of all siblings, level by level from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["left"], level["right"])), ""), 256)


@dataclass
class Forest:
    """One tree for each `tree` key: nodes with their siblings by level, and the top digest of each tree."""

    levels: list[DataFrame]
    tops: DataFrame


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Add each row's place in its tree, from 0, and the size of that tree.

    Rows are dealt by ranges of (tree, order), so a large tree is numbered by many tasks.
    """
    dealt = rows.repartitionByRange("tree", *order).withColumn("range_id", F.spark_partition_id()).checkpoint()
    sizes = dealt.groupBy("tree", "range_id").count()
    whole = Window.partitionBy("tree")
    earlier = whole.orderBy("range_id").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        "tree",
        "range_id",
        F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("first"),
        F.sum("count").over(whole).alias("size"),
    )
    within = F.row_number().over(Window.partitionBy("tree", "range_id").orderBy(*order))
    return (
        dealt.withColumn("within", within)
        .join(starts, ["tree", "range_id"])
        .withColumn("place", F.col("first") + F.col("within") - 1)
        .drop("within", "first", "range_id")
    )


def with_siblings(nodes: DataFrame) -> DataFrame:
    """Add the joined digests of a node's siblings to its left and to its right.

    Neighbours come from lag and lead at fixed offsets. A node's slot in its run and
    the run's length tell which of them are siblings.
    """
    near = Window.partitionBy("tree", F.floor(F.col("place") / SPAN)).orderBy("place")
    slot = F.col("place") % ARITY
    run_length = F.least(F.lit(ARITY), F.col("size") - F.col("place") + slot)
    none = F.lit("")
    left = [F.when(slot >= k, F.lag("hash", k).over(near)).otherwise(none) for k in range(ARITY - 1, 0, -1)]
    right = [F.when(slot + k < run_length, F.lead("hash", k).over(near)).otherwise(none) for k in range(1, ARITY)]
    return nodes.withColumn("left", F.concat(*left)).withColumn("right", F.concat(*right))


def grow(leaves: DataFrame) -> Forest:
    """Hash runs of (tree, place, size, hash) into parents until each tree has one node left."""
    levels, tops = [], []
    height = 0
    nodes = leaves
    largest = nodes.agg(F.max("size")).first()[0] or 0
    while True:
        tops.append(nodes.where("size = 1").select("tree", "hash", F.lit(height).alias("height")))
        if largest <= 1:
            break
        level = with_siblings(nodes.where("size > 1")).checkpoint()
        levels.append(level)
        nodes = level.where(F.col("place") % ARITY == 0).select(
            "tree",
            F.floor(F.col("place") / ARITY).alias("place"),
            F.ceil(F.col("size") / ARITY).alias("size"),
            digest("hash", "right").alias("hash"),
        )
        largest = -(-largest // ARITY)
        height += 1
    found = tops[0]
    for more in tops[1:]:
        found = found.unionByName(more)
    return Forest(levels, found.checkpoint())


def prove(forest: Forest, tops: DataFrame) -> DataFrame:
    """Hand (proof, top) of each tree down to its leaves, adding the siblings of every level.

    `tops` holds tree, height, top and the proof that continues above the tree. Only a
    node's parent is joined to it, so no large tree meets in one task.
    """
    above = None
    for height in range(len(forest.levels), -1, -1):
        here = tops.where(F.col("height") == height).select("tree", F.lit(0).cast("long").alias("place"), "top", "proof")
        if above is not None:
            parents = above.withColumnRenamed("place", "parent")
            nodes = forest.levels[height].withColumn("parent", F.floor(F.col("place") / ARITY))
            step = F.array(F.struct("left", "right"))
            joined = nodes.join(parents, ["tree", "parent"])
            here = here.unionByName(joined.select("tree", "place", "top", F.concat(step, "proof").alias("proof")))
        above = here
    return above


def merkle_manifest(docs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, leaf, subroot, root, proof and the columns of `carry` for every document.

    `docs` needs the columns of FIELDS; others are ignored unless carried. Documents
    without a source form a source of their own, which comes first. Repeated rows are
    leaves of their own; equal doc_ids are ordered by leaf. A null doc_id comes first.
    An empty table gives no rows.
    """
    checkpoint_dir(docs.sparkSession)
    # An equals sign before each name keeps the order and sets an empty name apart from none.
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    own = F.struct(*carry) if carry else F.lit(None).cast("string")
    rows = docs.select(tree.alias("tree"), "doc_id", document_digest().alias("hash"), own.alias("own"))
    leaves = numbered(rows, "doc_id", "hash").checkpoint()
    sources = grow(leaves.select("tree", "place", "size", "hash"))

    subroots = sources.tops.select(F.lit("").alias("tree"), F.col("tree").alias("source_key"), "hash", "height")
    ranked = numbered(subroots, "source_key").checkpoint()
    dataset = grow(ranked.select("tree", "place", "size", "hash"))
    nothing = F.array().cast("array<struct<left:string,right:string>>")
    roots = prove(dataset, dataset.tops.select("tree", "height", F.col("hash").alias("top"), nothing.alias("proof")))
    tops = ranked.join(roots.select("place", F.col("top").alias("root"), "proof"), "place").select(
        F.col("source_key").alias("tree"), "height", F.struct(F.col("hash").alias("subroot"), "root").alias("top"), "proof"
    )
    proven = prove(sources, tops.checkpoint())
    return leaves.join(proven, ["tree", "place"]).select(
        "doc_id", F.col("hash").alias("leaf"), "top.subroot", "top.root", "proof", *(F.col("own")[c].alias(c) for c in carry)
    )


def verified_copy(manifest: DataFrame, received_leaf: str) -> DataFrame:
    """Add folded_root and verified: whether a received document's leaf leads to the manifest's root."""
    root = folded(F.col(received_leaf), F.col("proof"))
    return manifest.withColumn("folded_root", root).withColumn("verified", F.col("folded_root") == F.col("root"))
