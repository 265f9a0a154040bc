"""Similarity join of documents on their five-word shingles, by parity sketches.

The hashes of a set's shingles are dealt into buckets and XORed there. Equal
buckets of two sets have equal words, and every shingle that only one set has
spoils one bucket at most. So sets with fewer differences than buckets agree in
some bucket. Sets meet per size band under these words; a finer sketch, whose
Hamming distance never exceeds the number of differences, rules most candidates
out; the shingles themselves decide about the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from twinfix.llm.common import BASE, BY_SPACE, mixed, read_table, sequence_hashes, stored, text_slices, with_ids, word_hashes
from twinfix.operators.graph import connected_components

WORDS = 5
#: Sets link when 100 * intersection >= PERCENT * union.
PERCENT = 80
#: Bucket words per set and band. The least similar sets that link agree in each with a chance of over a third,
#: so they miss each other with a chance below one in a billion.
BUCKET_WORDS = 48
#: 64-bit words of the sketch that rules candidates out.
SKETCH_WORDS = 16


def _band_edges() -> list[int]:
    edges = [1]
    while edges[-1] < 1 << 40:
        edges.append(edges[-1] * 3 // 2 + 1)
    return edges


#: The least set size of each band.
BAND_EDGES = np.array(_band_edges())


def shingle_sets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every distinct shingle, in order of text.

    A text of one to four words has one shingle, all its words; one without
    words has none.
    """
    owner, words = word_hashes(texts, BY_SPACE)
    count = np.bincount(owner, minlength=len(texts))
    runs = sequence_hashes(words, WORDS)
    whole = owner[: len(runs)] == owner[WORDS - 1 :] if len(runs) else np.zeros(0, dtype=bool)
    owners, hashes = [owner[: len(runs)][whole]], [runs[whole]]
    first = np.cumsum(count) - count
    for length in range(1, WORDS):
        short = np.flatnonzero(count == length)
        owners.append(short)
        total = np.full(len(short), length, dtype=np.uint64)
        for k in range(length):
            total = mixed(total * np.uint64(BASE) + words[first[short] + k])
        hashes.append(total)
    owner, hashes = np.concatenate(owners), np.concatenate(hashes)
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    fresh = np.ones(len(owner), dtype=bool)
    fresh[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
    return owner[fresh], hashes[fresh]


def _xor_by(group: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct groups and the XOR of their values."""
    order = np.argsort(group, kind="stable")
    group, values = group[order], values[order]
    first = np.flatnonzero(np.diff(group, prepend=-1))
    return group[first], np.bitwise_xor.reduceat(values, first) if len(first) else values


def bucket_words(owner: np.ndarray, hashes: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and 64-bit join key of every filled bucket, for a text's own band and, near its end, the next."""
    own_band = np.searchsorted(BAND_EDGES, size, side="right") - 1
    owners, keys = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.uint64)]
    for step in (0, 1):
        band = own_band + step
        meets = (size > 0) & ((step == 0) | (100 * size >= PERCENT * BAND_EDGES[band]))
        # Two sets below the band's end that link differ in at most this many shingles.
        differences = 2 * (BAND_EDGES[band + 1] - 1) * (100 - PERCENT) // (100 + PERCENT)
        buckets = differences + 1
        rounds = np.where(meets, -(-BUCKET_WORDS // buckets), 0)
        for deal in range(int(rounds.max(initial=0))):
            used = deal < rounds[owner]
            text, value = owner[used], mixed(hashes[used] + np.uint64(deal * BASE % (1 << 64)))
            bucket = (value % buckets[text].astype(np.uint64)).astype(np.int64)
            kept = bucket < BUCKET_WORDS
            group, word = _xor_by(text[kept] * BUCKET_WORDS + bucket[kept], mixed(value[kept]))
            text, bucket = group // BUCKET_WORDS, group % BUCKET_WORDS
            place = (band[text] * BUCKET_WORDS + bucket) * BUCKET_WORDS + deal
            owners.append(text)
            keys.append(mixed(word + place.astype(np.uint64) * np.uint64(BASE)))
    return np.concatenate(owners), np.concatenate(keys)


def set_profiles(docs: DataFrame) -> DataFrame:
    """Per row of (doc_id, text): n_shingles, a 128-bit fingerprint of the set, its sketch and its join keys."""
    sketch_names = [f"sketch_{i}" for i in range(SKETCH_WORDS)]
    bits = 64 * SKETCH_WORDS

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            owner, hashes = shingle_sets(texts)
            size = np.bincount(owner, minlength=len(texts))
            prints = np.zeros((2, len(texts)), dtype=np.uint64)
            for k in (0, 1):
                group, word = _xor_by(owner, mixed(hashes + np.uint64(k + 1)))
                prints[k, group] = word
            ones = np.bincount(owner * bits + (hashes % np.uint64(bits)).astype(np.int64), minlength=len(texts) * bits)
            sketch = np.packbits((ones & 1).astype(bool).reshape(-1, bits), axis=1).view(np.int64)
            text, keys = bucket_words(owner, hashes, size)
            order = np.argsort(text, kind="stable")
            ends = np.searchsorted(text[order], np.arange(len(texts) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").cast(pa.int64()), pa.array(size, pa.int64()),
                 *(pa.array(p.view(np.int64)) for p in prints), *(pa.array(s) for s in sketch.T.copy()),
                 pa.ListArray.from_arrays(ends, keys[order].view(np.int64))],
                ["doc_id", "n_shingles", "print_a", "print_b", *sketch_names, "keys"],
            )

    columns = ["doc_id", "n_shingles", "print_a", "print_b", *sketch_names]
    schema = ", ".join(f"{name} long" for name in columns) + ", keys array<long>"
    return docs.select("doc_id", "text").mapInArrow(profile, schema)


def _may_link() -> Column:
    """Sizes and sketches of a and b leave room for a link."""
    apart = reduce(
        Column.__add__,
        (F.bit_count(F.col(f"a.sketch_{i}").bitwiseXOR(F.col(f"b.sketch_{i}"))) for i in range(SKETCH_WORDS)),
    )
    sizes = F.col("a.n_shingles") + F.col("b.n_shingles")
    near_size = 100 * F.least("a.n_shingles", "b.n_shingles") >= PERCENT * F.greatest("a.n_shingles", "b.n_shingles")
    return near_size & ((100 + PERCENT) * apart <= (100 - PERCENT) * sizes)


def linked_pairs(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) of doc_ids whose shingle sets are similar enough, decided on the sets themselves."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            owner, hashes = shingle_sets(texts)
            ends = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").cast(pa.int64()), pa.ListArray.from_arrays(ends, hashes.view(np.int64))],
                ["doc_id", "shingles"],
            )

    shingles = with_ids(docs, wanted).mapInArrow(sets, "doc_id long, shingles array<long>").checkpoint()
    both = pairs.join(shingles.toDF("a", "set_a"), "a").join(shingles.toDF("b", "set_b"), "b")
    common = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - common
    return both.where(100 * common >= PERCENT * union).select("a", "b")


def similar_documents(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id for every row of (doc_id, text).

    component_id is the smallest doc_id reachable over links, the document's own
    included. Texts without words, null ones too, link with nothing. Rows that
    repeat a doc_id share its component. An empty table gives no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    profiles = set_profiles(docs).checkpoint()
    same_set = ["n_shingles", "print_a", "print_b"]
    classes = profiles.where("n_shingles > 0").groupBy(same_set).agg(F.min("doc_id").alias("first_id")).checkpoint()
    # One document speaks for all with its set.
    firsts = with_ids(profiles, classes.select(F.col("first_id").alias("doc_id")))
    sketches = firsts.drop("keys", "print_a", "print_b")
    keys = firsts.select("doc_id", F.explode("keys").alias("key"))

    # First each set against the ends of its groups. That joins groups of near copies without listing their pairs.
    groups = keys.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    met = stored(keys.join(groups, "key"), "met-sets")
    ends = (
        met.select("doc_id", F.explode(F.array("low", "high")).alias("end"))
        .where("doc_id != end")
        .select(F.least("doc_id", "end").alias("a"), F.greatest("doc_id", "end").alias("b"))
        .distinct()
    )
    candidates = (
        ends.join(sketches.alias("a"), F.col("a") == F.col("a.doc_id"))
        .join(sketches.alias("b"), F.col("b") == F.col("b.doc_id"))
        .where(_may_link())
        .select("a", "b")
        .checkpoint()
    )
    links = linked_pairs(candidates, docs).checkpoint()
    parts = connected_components(links, "a", "b").toDF("doc_id", "part")

    # What is left are pairs that share a group but no component yet.
    placed = met.join(parts, "doc_id", "left").select("key", "doc_id", F.coalesce("part", "doc_id").alias("part"))
    mixed_groups = placed.groupBy("key").agg(F.min("part").alias("x"), F.max("part").alias("y")).where("x < y")
    open_sets = placed.join(mixed_groups.select("key"), "key", "left_semi").join(sketches, "doc_id")
    open_sets = stored(open_sets, "open-sets")
    other_part = (F.col("a.key") == F.col("b.key")) & (F.col("a.part") < F.col("b.part"))
    across = (
        open_sets.alias("a")
        .join(open_sets.alias("b"), other_part & _may_link())
        .select(
            F.least("a.doc_id", "b.doc_id").alias("a"), F.greatest("a.doc_id", "b.doc_id").alias("b")
        )
        .distinct()
        .join(candidates, ["a", "b"], "left_anti")
        .checkpoint()
    )
    links = links.unionByName(linked_pairs(across, docs)).checkpoint()
    parts = connected_components(links, "a", "b").toDF("first_id", "part")
    members = classes.join(parts, "first_id", "left").select(*same_set, F.coalesce("part", "first_id").alias("part"))
    return profiles.join(members, same_set, "left").select(
        "doc_id", "n_shingles", F.coalesce("part", "doc_id").alias("component_id")
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents, all columns, without those that link to one with a smaller doc_id, over others or directly."""
    extra = similar_documents(docs).where("doc_id != component_id").select("doc_id")
    return with_ids(docs, extra, "left_anti")


def document_similarity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of all documents in a folder of tables."""
    return similar_documents(read_table(spark, folder, "documents"))
