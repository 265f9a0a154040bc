"""Removal of byte strings that stand anywhere else in the collection.

Every string of MATCH bytes has an anchor, its shortest-hashed run of GRAM bytes,
so equal strings have equal anchors at equal distances. Only anchors that occur
again are followed up. Their surroundings, lined up on the anchor, are sorted
column by column: each step inserts one symbol per surrounding and updates their
order (the column's Burrows-Wheeler transform) and what neighbours have in common
so far. Neighbours that agree in MATCH columns are the repeats. The surroundings
arrive as sorted shuffle files, which tasks read once from start to end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinfix.llm.common import BASE, mixed, prefix_hashes, read_table, text_slices

MATCH = 200
GRAM = 50
#: Bytes on either side of an anchor that a string with this anchor can reach.
REACH = MATCH - GRAM
WIDTH = 2 * REACH + GRAM
#: Surroundings sorted together; one anchor's stay together.
BATCH = 20_000
#: An anchor with more different surroundings than this is settled by counting its strings instead.
MOST_TOGETHER = 100_000
_ABSENT = 256


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """pick over values[i : i + width], for each i where that fits."""
    done = 1
    while 2 * done <= width:
        values = pick(values[:-done], values[done:])
        done *= 2
    rest = width - done
    return pick(values[: len(values) - rest], values[rest:]) if rest else values


def anchors(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, place, hash, and hash of the surroundings of every anchor of a string of MATCH bytes."""
    texts = [t if len(t) >= MATCH else b"" for t in texts]
    size = np.array([len(t) for t in texts])
    if size.sum() < MATCH:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    ends = np.cumsum(size)
    begins = ends - size
    owner = np.repeat(np.arange(len(texts)), size)
    sums, align = prefix_hashes(np.frombuffer(b"".join(texts), dtype=np.uint8))
    count = len(owner) - GRAM + 1
    grams = mixed((sums[GRAM:] - sums[:count]) * align[:count]) | np.uint64(1)
    least = _sliding(grams, REACH + 1, np.minimum)
    least[ends[owner[: len(least)]] - np.arange(len(least)) < MATCH] = 0
    # An anchor is the least of some string that holds it; none of these is greater than it.
    edge = np.zeros(REACH, dtype=np.uint64)
    at = np.flatnonzero(_sliding(np.concatenate([edge, least, edge]), REACH + 1, np.maximum) == grams)
    text = owner[at]
    first = np.maximum(at - REACH, begins[text])
    last = np.minimum(at + GRAM + REACH, ends[text])
    around = mixed((sums[last] - sums[first]) * align[first] + (at - first).astype(np.uint64) * np.uint64(BASE))
    return text, at - begins[text], grams[at], around


def anchor_rows(docs: DataFrame) -> DataFrame:
    """row_key, place, anchor and around for every anchor of rows of (row_key, text)."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            text, place, anchor, around = anchors(texts)
            yield pa.RecordBatch.from_arrays(
                [rows.column("row_key").take(pa.array(text)), pa.array(place.astype(np.int32)),
                 pa.array(anchor.view(np.int64)), pa.array(around.view(np.int64))],
                ["row_key", "place", "anchor", "around"],
            )

    return docs.select("row_key", "text").mapInArrow(find, "row_key long, place int, anchor long, around long")


def common_stretches(columns: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last (exclusive) column that each member shares, in strings of MATCH, with another of its group.

    `columns` has one row per column and one symbol per member, _ABSENT beyond a
    text's end; `group` is ascending. Members without such a string get 0, 0.
    """
    members = len(group)
    order = np.arange(members)
    #: The column since which a member equals the one before it in order.
    since = np.zeros(members, dtype=np.int64)
    first, last = np.full(members, WIDTH), np.zeros(members, dtype=np.int64)
    for column in range(WIDTH):
        if not REACH <= column < REACH + GRAM:
            symbols = columns[column][order]
            keys = group[order] * (_ABSENT + 1) + symbols
            step = np.argsort(keys, kind="stable")
            same = np.flatnonzero((keys[step][1:] == keys[step][:-1]) & (symbols[step][1:] != _ABSENT))
            fresh = np.full(members, column + 1)
            if len(same):
                between = np.stack([step[same] + 1, step[same + 1] + 1], axis=1).ravel()
                fresh[same + 1] = np.maximum.reduceat(np.append(since, 0), between)[::2]
            order, since = order[step], fresh
        end = column + 1
        if end >= MATCH:
            before = since <= end - MATCH
            # The first of a group has no neighbour before it.
            before[0] = False
            before[1:] &= group[order][1:] == group[order][:-1]
            found = order[before | np.append(before[1:], False)]
            first[found] = np.minimum(first[found], end - MATCH)
            last[found] = end
    return np.where(last > 0, first, 0), last


def _columns(around: list[bytes], left: np.ndarray) -> np.ndarray:
    """Surroundings as columns, lined up on their anchors."""
    table = np.full((len(around), WIDTH), _ABSENT, dtype=np.int16)
    for row, (text, before) in enumerate(zip(around, left)):
        table[row, REACH - before : REACH - before + len(text)] = np.frombuffer(text, dtype=np.uint8)
    return np.ascontiguousarray(table.T)


STRETCH = "anchor long, around long, first int, last int"


def sorted_stretches(surroundings: DataFrame) -> DataFrame:
    """anchor, around and the shared columns, from rows of (anchor, around, reach_left, bytes)."""

    def settle(rows: list[tuple]) -> pa.RecordBatch:
        anchor, around, left, data = zip(*rows)
        group = np.cumsum(np.diff(np.array(anchor), prepend=anchor[0]) != 0)
        first, last = common_stretches(_columns(data, np.array(left)), group)
        hit = np.flatnonzero(last)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.array(anchor)[hit]), pa.array(np.array(around)[hit]),
             pa.array((first[hit] - REACH).astype(np.int32)), pa.array((last[hit] - REACH).astype(np.int32))],
            ["anchor", "around", "first", "last"],
        )

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple] = []
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if len(waiting) >= BATCH and row[0] != waiting[-1][0]:
                    yield settle(waiting)
                    waiting = []
                waiting.append(row)
        if waiting:
            yield settle(waiting)

    ordered = surroundings.repartition("anchor").sortWithinPartitions("anchor")
    return ordered.select("anchor", "around", "reach_left", "bytes").mapInArrow(sweep, STRETCH)


def counted_stretches(surroundings: DataFrame) -> DataFrame:
    """The same as `sorted_stretches`, for anchors with too many surroundings for one task."""

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchor, around, left, data in zip(*(column.to_pylist() for column in batch.columns)):
                sums, align = prefix_hashes(np.frombuffer(data, dtype=np.uint8))
                starts = np.arange(len(data) - MATCH + 1)
                hashes = mixed((sums[MATCH:] - sums[: len(starts)]) * align[: len(starts)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([anchor] * len(starts), pa.int64()), pa.array([around] * len(starts), pa.int64()),
                     pa.array((starts - left).astype(np.int32)), pa.array(hashes.view(np.int64))],
                    ["anchor", "around", "first", "string"],
                )

    rows = surroundings.select("anchor", "around", "reach_left", "bytes").mapInArrow(
        strings, "anchor long, around long, first int, string long"
    )
    same = ["anchor", "first", "string"]
    again = rows.groupBy(same).count().where("count > 1").select(same)
    return (
        rows.join(again, same, "left_semi")
        .groupBy("anchor", "around")
        .agg(F.min("first").alias("first"), (F.max("first") + MATCH).cast("int").alias("last"))
    )


def _surroundings(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Cut the bytes around each of the wanted (row_key, place, anchor, around) out of its text."""
    by_text = wanted.groupBy("row_key").agg(F.collect_list(F.struct("place", "anchor", "around")).alias("cuts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.schema([("anchor", pa.int64()), ("around", pa.int64()), ("reach_left", pa.int32()), ("bytes", pa.binary())])
        for rows, texts in text_slices(batches):
            found = []
            for text, cuts in zip(texts, rows.column("cuts").to_pylist()):
                for x in cuts:
                    first = max(0, x["place"] - REACH)
                    data = text[first : x["place"] + GRAM + REACH]
                    found.append((x["anchor"], x["around"], x["place"] - first, data))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind.type) for column, kind in zip(zip(*found), kinds)], schema=kinds
            )

    return docs.join(by_text, "row_key").mapInArrow(cut, "anchor long, around long, reach_left int, bytes binary")


def repeated_spans(docs: DataFrame, most_together: int = MOST_TOGETHER) -> DataFrame:
    """row_key and spans: the byte ranges of rows of (row_key, text) that repeated strings cover, possibly overlapping."""
    found = anchor_rows(docs)
    again = found.groupBy("anchor").count().where("count > 1").select("anchor")
    found = found.join(again, "anchor", "left_semi").checkpoint()
    kinds = found.groupBy("anchor", "around").agg(
        F.count("*").alias("copies"), F.min(F.struct("row_key", "place")).alias("one")
    ).checkpoint()
    # Equal surroundings cover each other from end to end.
    whole = kinds.where("copies > 1").select(
        "anchor", "around", F.lit(-REACH).alias("first"), F.lit(GRAM + REACH).alias("last")
    )
    several = kinds.groupBy("anchor").count().where("count > 1")
    wanted = kinds.join(several, "anchor").select(
        "one.row_key", "one.place", "anchor", "around", "count"
    )
    # No checkpoint from here on: the caller's join with the texts then shares their shuffle with these.
    few = F.col("count") <= most_together
    stretches = (
        sorted_stretches(_surroundings(docs, wanted.where(few)))
        .unionByName(counted_stretches(_surroundings(docs, wanted.where(~few))))
        .unionByName(whole)
        .groupBy("anchor", "around")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
    )
    spans = found.join(stretches, ["anchor", "around"]).select(
        "row_key", F.struct((F.col("place") + F.col("first")).alias("first"), (F.col("place") + F.col("last")).alias("last")).alias("span")
    )
    return spans.groupBy("row_key").agg(F.collect_set("span").alias("spans"))


def remove_repeats(docs: DataFrame, most_together: int = MOST_TOGETHER) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans, kept_sha256 and kept (the bytes left) for every row of (doc_id, text).

    Each byte goes that lies in a string of MATCH bytes found at another place
    too, in the same text or another; what repeats is judged on the whole input.
    Null texts count as empty. Repeated rows are copies of each other like any
    equal texts. An empty table gives no rows.
    """
    rows = docs.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("doc_id", "text").alias("row_key")
    )
    marked = rows.join(repeated_spans(rows, most_together), "row_key", "left")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                           ("n_spans", pa.int64()), ("kept_sha256", pa.string()), ("kept", pa.binary())])
        for batch, texts in text_slices(batches):
            out = []
            for doc_id, text, spans in zip(batch.column("doc_id").to_pylist(), texts, batch.column("spans").to_pylist()):
                removed = runs = end = 0
                left = []
                for first, last in sorted((max(0, s["first"]), min(len(text), s["last"])) for s in spans or ()):
                    if first > end or not runs:
                        left.append(text[end:first])
                        runs += 1
                    removed += max(0, last - max(first, end))
                    end = max(end, last)
                kept = b"".join([*left, text[end:]])
                out.append((doc_id, len(text), removed, runs, hashlib.sha256(kept).hexdigest(), kept))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind.type) for column, kind in zip(zip(*out), kinds)], schema=kinds
            )

    return marked.select("doc_id", "text", "spans").mapInArrow(
        keep, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document in a folder of tables, as counts and a digest."""
    return remove_repeats(read_table(spark, folder, "documents")).drop("kept")
