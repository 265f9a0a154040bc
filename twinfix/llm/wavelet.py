"""Token files that answer queries while compressed: one wavelet matrix per shard.

A wavelet matrix holds one bit-plane per bit of an id. Ranks over the planes give
any token, the number of times an id occurs before a place, and the place of its
k-th occurrence. Shards are rows of a Parquet folder, in ascending doc_id order.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from twinfix.llm.common import read_table, shared_folder, text_slices
from twinfix.llm.tokens import BATCH, END_ID, WordTokenizer

#: Tokens after which a shard ends with its current document.
SHARD_TOKENS = 2_000_000
FILE_SCHEMA = (
    "shard long, n_tokens long, doc_ids array<long>, lengths array<long>, zeros array<long>, planes array<binary>"
)


class WaveletMatrix:
    """Access, rank and select over a sequence of ids, all on arrays of arguments at once."""

    def __init__(self, n: int, zeros: list[int], planes: list[bytes]):
        self.n, self.zeros = n, zeros
        self.bits = [np.frombuffer(plane, dtype="<u8") for plane in planes]
        self.before = [np.concatenate([[0], np.cumsum(np.bitwise_count(b), dtype=np.int64)]) for b in self.bits]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        zeros, planes = [], []
        for level in reversed(range(int(ids.max(initial=1)).bit_length())):
            ones = (ids >> level & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little").tobytes()
            planes.append(packed + bytes(-len(packed) % 8 + 8))
            ids = np.concatenate([ids[~ones], ids[ones]])
            zeros.append(len(ids) - int(np.count_nonzero(ones)))
        return cls(len(ids), zeros, planes)

    def planes(self) -> list[bytes]:
        return [bits.tobytes() for bits in self.bits]

    def _ones_before(self, level: int, at: np.ndarray) -> np.ndarray:
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        below = self.bits[level][word] & ((np.uint64(1) << bit) - np.uint64(1))
        return self.before[level][word] + np.bitwise_count(below)

    def access(self, at: np.ndarray) -> np.ndarray:
        """The ids at the places `at`."""
        at = np.asarray(at, dtype=np.int64)
        ids = np.zeros(len(at), dtype=np.int64)
        for level, zeros in enumerate(self.zeros):
            one = self.bits[level][at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1) == 1
            ones = self._ones_before(level, at)
            at = np.where(one, zeros + ones, at - ones)
            ids = ids << 1 | one
        return ids

    def rank(self, ids: np.ndarray, before: np.ndarray) -> np.ndarray:
        """How often each id stands before its place."""
        ids = np.asarray(ids, dtype=np.int64)
        last = np.asarray(before, dtype=np.int64)
        first = np.zeros_like(last)
        for level, zeros in enumerate(self.zeros):
            one = ids >> (len(self.zeros) - 1 - level) & 1 == 1
            a, b = self._ones_before(level, first), self._ones_before(level, last)
            first, last = np.where(one, zeros + a, first - a), np.where(one, zeros + b, last - b)
        return np.where(ids >> len(self.zeros) == 0, last - first, 0)

    def select(self, ids: np.ndarray, k: np.ndarray) -> np.ndarray:
        """The place of the k-th occurrence (from 0) of each id; n where there is none."""
        k = np.asarray(k, dtype=np.int64)
        low, high = np.zeros_like(k), np.full_like(k, self.n)
        while (low < high).any():
            middle = (low + high) // 2
            reached = self.rank(ids, np.minimum(middle + 1, self.n)) > k
            low, high = np.where(reached | (low >= high), low, middle + 1), np.where(reached, middle, high)
        return low

    def decode(self) -> np.ndarray:
        """The whole sequence, undoing one plane after the other."""
        ids = np.zeros(self.n, dtype=np.uint32)
        for depth, (zeros, bits) in enumerate(zip(reversed(self.zeros), reversed(self.bits))):
            ones = np.unpackbits(bits.view(np.uint8), count=self.n, bitorder="little").astype(bool)
            upper = np.empty_like(ids)
            upper[~ones], upper[ones] = ids[:zeros], ids[zeros:] | np.uint32(1 << depth)
            ids = upper
        return ids


def write_token_shards(docs: DataFrame, tokenizer_file: str, path: str) -> None:
    """Write the ids of every row of (doc_id, text), each text ended by END_ID, as wavelet matrices.

    Null and empty texts have the end id only. Rows without a doc_id come first;
    repeated rows are written as often as they occur.
    """
    tokenizer = WordTokenizer(tokenizer_file)

    def shard(number: int, doc_ids: list, texts: list[bytes]) -> dict:
        matrix = WaveletMatrix.build(np.frombuffer(b"".join(texts), dtype="<u4"))
        return {
            "shard": (TaskContext.get().partitionId() << 32) + number,
            "n_tokens": matrix.n,
            "doc_ids": doc_ids,
            "lengths": [len(t) // 4 for t in texts],
            "zeros": matrix.zeros,
            "planes": matrix.planes(),
        }

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([END_ID], dtype="<u4").tobytes()
        kinds = pa.schema(
            [("shard", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
             ("lengths", pa.list_(pa.int64())), ("zeros", pa.list_(pa.int64())), ("planes", pa.list_(pa.binary()))]
        )
        doc_ids, encoded, number = [], [], 0
        for rows, texts in text_slices(batches, limit=BATCH):
            doc_ids += rows.column("doc_id").to_pylist()
            encoded += [ids + end for ids in tokenizer.encode([t.decode() for t in texts])]
            if sum(map(len, encoded)) >= 4 * SHARD_TOKENS:
                yield pa.RecordBatch.from_pylist([shard(number, doc_ids, encoded)], schema=kinds)
                doc_ids, encoded, number = [], [], number + 1
        if doc_ids:
            yield pa.RecordBatch.from_pylist([shard(number, doc_ids, encoded)], schema=kinds)

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(build, FILE_SCHEMA).write.option("compression", "zstd").parquet(path)


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids_crc32, decoded from the files."""
    shards = spark.read.schema(FILE_SCHEMA).parquet(path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                x = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                data = memoryview(WaveletMatrix(x["n_tokens"], x["zeros"], x["planes"]).decode().tobytes())
                ends = np.cumsum(x["lengths"])
                starts = ends - x["lengths"]
                checks = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(starts, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x["shard"]] * len(ends), pa.int64()), pa.array(x["doc_ids"], pa.int64()),
                     pa.array(starts), pa.array(x["lengths"], pa.int64()), pa.array(checks, pa.int64())],
                    ["shard", "doc_id", "place", "n_tokens", "ids_crc32"],
                )

    decoded = shards.mapInArrow(decode, "shard long, doc_id long, place long, n_tokens long, ids_crc32 long")
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("shard", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("first"))
    return decoded.join(starts, "shard").select(
        "doc_id", (F.col("first") + F.col("place")).alias("start"), "n_tokens", "ids_crc32"
    )


def document_token_files(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Write the token files of a folder's documents to the shared folder and read them back."""
    tokenizer_folder = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    path = shared_folder(spark, "token-shards")
    write_token_shards(read_table(spark, folder, "documents"), f"{tokenizer_folder}/word_bpe_49k.json", path)
    return read_token_shards(spark, path)
