"""Reading tables, cutting Arrow batches to size, and hashing words in bulk."""

from __future__ import annotations

from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Text worked on at a time; some steps take 40 bytes of memory for each of these.
SLICE_BYTES = 512 << 10
#: Ids that may be broadcast, some 50 MB.
FEW_IDS = 2_000_000
#: Odd multipliers of the 64-bit hashes below.
BASE = 0x9E3779B97F4A7C15
MIX = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def with_ids(docs: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """The documents whose doc_id is among `ids`, or, with left_anti, those whose is not.

    Up to FEW_IDS ids are broadcast, so that the texts stay where they are; only
    for more are the texts shuffled.
    """
    ids = ids.select("doc_id").distinct().checkpoint()
    return docs.join(F.broadcast(ids) if ids.count() <= FEW_IDS else ids, "doc_id", how).select(docs.columns)


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new path in the folder that the driver and all executors share."""
    shared = spark.conf.get("spark.checkpoint.dir", None) or f"{spark.conf.get('spark.sql.warehouse.dir')}/_shared"
    return f"{shared}/{name}-{uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows as a new table in the shared folder: like a checkpoint, but compressed."""
    path = shared_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that close values give unrelated ones."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(MIX[0])
    x = (x ^ (x >> np.uint64(27))) * np.uint64(MIX[1])
    return x ^ (x >> np.uint64(31))


def text_groups(lengths: list[int], limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges [first, last) of neighbouring texts of about `limit` in length; a longer text stands alone."""
    first = size = 0
    for i, length in enumerate(lengths):
        if size and size + length > limit:
            yield first, i
            first, size = i, 0
        size += length + 1
    if lengths:
        yield first, len(lengths)


def text_slices(
    batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Rows in order with their texts as bytes (null: empty), about `limit` bytes at a time."""
    for batch in batches:
        texts = batch.column(column).cast(pa.binary())
        lengths = pc.fill_null(pc.binary_length(texts), 0).to_pylist()
        for first, last in text_groups(lengths, limit):
            yield batch.slice(first, last - first), [t or b"" for t in texts[first:last].to_pylist()]
        # Arrow would keep freed memory for itself, over 100 MB in each of an executor's workers.
        pa.default_memory_pool().release_unused()


def byte_class(apart: bytes) -> np.ndarray:
    """A table that tells, per byte, whether it belongs to a word; `apart` are those that do not."""
    table = np.ones(256, dtype=bool)
    table[list(apart)] = False
    return table


#: Words that white space parts.
BY_SPACE = byte_class(b" \t\n\x0b\x0c\r")
#: Words of letters and digits; every character beyond ASCII counts as a letter.
BY_LETTER = byte_class(bytes(b for b in range(128) if not chr(b).isalnum()))
LOWER = np.frombuffer(bytes(range(256)).lower(), dtype=np.uint8)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE ** i and its inverse modulo 2 ** 64, for i below n."""
    both = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        run = np.full(n, base, dtype=np.uint64)
        run[:1] = 1
        both.append(np.multiply.accumulate(run))
    return both[0], both[1]


def prefix_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running polynomial sums of bytes, one longer than the data, and the factors that align them.

    The string [s, e) has the hash mixed((sums[e] - sums[s]) * align[s]).
    """
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:-1], out=sums[1:])
    return sums, down


def word_hashes(texts: list[bytes], is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text number and the 64-bit hash of every word, in order; A-Z count as a-z."""
    owners, hashes = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.uint64)]
    for first, last in text_groups(list(map(len, texts))):
        owner, found = _word_hashes(texts[first:last], is_word)
        owners.append(owner + first)
        hashes.append(found)
    return np.concatenate(owners), np.concatenate(hashes)


def _word_hashes(texts: list[bytes], is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    data = LOWER[np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)]
    edges = np.flatnonzero(np.diff(is_word[data], prepend=False))
    starts, ends = edges[::2], edges[1::2]
    sums, align = prefix_hashes(data)
    hashes = mixed((sums[ends] - sums[starts]) * align[starts])
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    return np.searchsorted(text_ends, starts, side="right"), hashes


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of `length` values; there are len(hashes) - length + 1."""
    n = len(hashes) - length + 1
    total = np.full(max(n, 0), length, dtype=np.uint64)
    for k in range(length if n > 0 else 0):
        total = mixed(total * np.uint64(BASE) + hashes[k : k + n])
    return total

