"""Benchmark decontamination with suffix arrays over the training documents.

Every slice of documents gets a word-level suffix array. Each suffix of each
benchmark item, cut after ten words, is looked up in it by binary search. That
finds every verbatim match of ten words, or of a whole shorter item; matches that
overlap are merged, whichever items they come from. Documents are never moved: the benchmark
items, in blocks of bounded size, travel to them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinfix.llm.common import BASE, BY_LETTER, mixed, read_table, text_slices, with_ids, word_hashes

WINDOW = 10
#: Benchmark items held in a task's memory at a time.
BLOCK_ITEMS = 20_000
#: Bytes of text under one suffix array.
SHARD_BYTES = 8 << 20

MATCH_SCHEMA = "doc_id long, text_hash long, n_words long, runs array<struct<first:long,last:long>>, item_ids array<string>"


def _keys(words: np.ndarray, owner: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The WINDOW words from each position as one sortable value; zeros follow a text's last word."""
    padded = np.concatenate([words, np.zeros(WINDOW, np.uint64)])
    owners = np.concatenate([owner, np.full(WINDOW, -1)])
    columns = np.empty((len(at), WINDOW), dtype=">u8")
    for k in range(WINDOW):
        columns[:, k] = np.where(owners[at + k] == owner[at], padded[at + k], 0)
    return np.ascontiguousarray(columns).view(f"V{8 * WINDOW}").ravel()


def _starts(words: np.ndarray, following: np.ndarray) -> np.ndarray:
    return mixed(words * np.uint64(BASE) + following)


def _among(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Whether each value stands in a sorted table."""
    if not len(table):
        return np.zeros(len(values), dtype=bool)
    return table[np.minimum(np.searchsorted(table, values), len(table) - 1)] == values


class TestSuffixes:
    """Suffixes of benchmark items, cut after WINDOW words, each distinct one once.

    `shortest` holds how many words of a suffix must match: WINDOW, or all words
    of an item that has fewer. Other suffixes cannot be matched in full.
    """

    __test__ = False

    def __init__(self, items: list[tuple[str, str]]):
        owner, words = word_hashes([text.encode() for _, text in items], BY_LETTER)
        words = np.maximum(words, np.uint64(1))
        size = np.bincount(owner, minlength=len(items))
        first = np.cumsum(size) - size
        left = (first + size)[owner] - np.arange(len(words))
        whole = (left == size[owner]) & (left < WINDOW)
        at = np.flatnonzero((left >= WINDOW) | whole)
        keys, group = np.unique(_keys(words, owner, at), return_inverse=True)
        self.low = keys
        self.shortest = np.zeros(len(keys), dtype=np.int64)
        self.shortest[group] = np.minimum(left[at], WINDOW)
        single = self.shortest == 1
        columns = keys.view(">u8").reshape(-1, WINDOW).astype(np.uint64)
        self.starts = np.unique(_starts(columns[~single, 0], columns[~single, 1]))
        self.single_words = np.unique(columns[single, 0])
        high = keys.view(">u8").reshape(-1, WINDOW).copy()
        high[np.arange(WINDOW) >= self.shortest[:, None]] = np.iinfo(np.uint64).max
        self.high = high.view(keys.dtype).ravel()
        order = np.lexsort((owner[at], group))
        self.items = np.array([item for item, _ in items], dtype=object)[owner[at]][order]
        self.items_from = np.searchsorted(group[order], np.arange(len(keys) + 1))


def _order(keys: np.ndarray) -> np.ndarray:
    """Suffix order: words compared one by one from the first."""
    columns = keys.view(">u8").reshape(-1, WINDOW).astype(np.uint64)
    return np.lexsort(columns.T[::-1])


def _find(keys: np.ndarray, wanted: np.ndarray, side: str) -> np.ndarray:
    """Binary search of every wanted suffix at once, word by word where words are equal."""
    table = keys.view(">u8").reshape(-1, WINDOW)
    sought = wanted.view(">u8").reshape(-1, WINDOW)
    low, high = np.zeros(len(wanted), np.int64), np.full(len(wanted), len(keys), np.int64)
    while (open_ := low < high).any():
        middle = (low + high) // 2
        rows = table[np.minimum(middle, len(keys) - 1)]
        differs = rows != sought
        column = differs.argmax(axis=1)
        here = np.arange(len(wanted))
        below = rows[here, column] < sought[here, column]
        if side == "right":
            below |= ~differs.any(axis=1)
        low = np.where(open_ & below, middle + 1, low)
        high = np.where(open_ & ~below, middle, high)
    return low


def shard_matches(texts: list[bytes], tests: TestSuffixes) -> tuple[np.ndarray, list, list]:
    """Per text: its number of words, the word runs that test suffixes cover, and their items."""
    owner, words = word_hashes(texts, BY_LETTER)
    words = np.maximum(words, np.uint64(1))
    size = np.bincount(owner, minlength=len(texts))
    runs: list = [[] for _ in texts]
    items: list = [[] for _ in texts]
    # A suffix that begins like no test suffix matches nothing, so the array leaves it out.
    starts = _starts(words, np.concatenate([words[1:], words[:1]]))
    at = np.flatnonzero(_among(starts, tests.starts) | _among(words, tests.single_words))
    if not len(at):
        return size, runs, items
    keys = _keys(words, owner, at)
    order = _order(keys)
    suffixes, keys = at[order], keys[order]
    low, high = _find(keys, tests.low, "left"), _find(keys, tests.high, "right")
    found = high - low
    test = np.repeat(np.arange(len(found)), found)
    place = suffixes[np.arange(found.sum()) - np.repeat(np.cumsum(found) - found, found) + low[test]]
    cover = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(cover, place, 1)
    np.add.at(cover, place + tests.shortest[test], -1)
    hit = np.cumsum(cover[:-1]) > 0
    joined = hit[1:] & hit[:-1] & (owner[1:] == owner[:-1])
    begins = hit & ~np.concatenate([[False], joined])
    ends = hit & ~np.concatenate([joined, [False]])
    base = np.cumsum(size) - size
    for a, b in zip(np.flatnonzero(begins), np.flatnonzero(ends)):
        text = owner[a]
        runs[text].append({"first": int(a - base[text]), "last": int(b - base[text])})
    for text, t in np.unique(np.stack([owner[place], test], axis=1), axis=0):
        items[text].extend(tests.items[tests.items_from[t] : tests.items_from[t + 1]])
    return size, runs, [sorted(set(x)) for x in items]


def verbatim_matches(docs: DataFrame, items: list[tuple[str, str]]) -> DataFrame:
    """One row per document: its words, the runs of words that `items` cover, and the items found."""
    tests = TestSuffixes(items)
    schema = pa.schema(
        [
            ("doc_id", pa.int64()),
            ("text_hash", pa.int64()),
            ("n_words", pa.int64()),
            ("runs", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
            ("item_ids", pa.list_(pa.string())),
        ]
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, limit=SHARD_BYTES):
            size, runs, found = shard_matches(texts, tests)
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id").cast(pa.int64()),
                    rows.column("text_hash"),
                    pa.array(size, pa.int64()),
                    pa.array(runs, schema.field("runs").type),
                    pa.array(found, schema.field("item_ids").type),
                ],
                schema=schema,
            )

    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(search, MATCH_SCHEMA)


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """How much of each document (doc_id, text) repeats benchmark items (item_id, text).

    A window is WINDOW consecutive words of an item, or all words of a shorter
    item. Columns: doc_id, n_words, n_hit (words inside any occurrence of a
    window), n_items, items_sha256 (of the sorted item ids, comma-joined),
    contaminated, item_ids, runs (word positions). Null and empty texts have no
    words and match nothing; items without an id or without words are ignored;
    repeated items count once. Other columns of either table are not used.
    """
    items = benchmark.where("item_id is not null and text is not null").select(
        F.col("item_id").cast("string").alias("item_id"), "text"
    )
    blocks = max(1, -(-items.count() // block_items))
    parts = []
    for block in range(blocks):
        here = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        parts.append(verbatim_matches(docs, [tuple(r) for r in here.distinct().collect()]))
    matches = parts[0]
    if blocks > 1:
        matches = (
            reduce(DataFrame.unionAll, parts)
            .groupBy("doc_id", "text_hash")
            .agg(
                F.expr(f"sequence(1, count(*) div {blocks})").alias("copies"),
                F.max("n_words").alias("n_words"),
                F.array_sort(F.flatten(F.collect_list("runs"))).alias("runs"),
                F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("item_ids"),
            )
            .withColumn("copies", F.explode("copies"))
        )
    # Runs are in order; each adds the words beyond the last one seen.
    hit = F.aggregate(
        "runs",
        F.struct(F.lit(0).cast("long").alias("hit"), F.lit(-1).cast("long").alias("last")),
        lambda seen, run: F.struct(
            (seen.hit + F.greatest(F.lit(0), run.last - F.greatest(seen.last, run.first - 1))).alias("hit"),
            F.greatest(seen.last, run.last).alias("last"),
        ),
        lambda seen: seen.hit,
    )
    return matches.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("runs") > 0).alias("contaminated"),
        "item_ids",
        "runs",
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, all columns, that repeat no window of any benchmark item."""
    found = benchmark_overlap(docs, benchmark).where("contaminated").select("doc_id")
    return with_ids(docs, found, "left_anti")


def document_benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark overlap of every document in a folder of tables."""
    return benchmark_overlap(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
