"""Vectors of whole numbers, blocks of queries, and the best rows per query.

Searches compare one bounded block of queries with every row. The block is
broadcast; each task keeps the best rows it has seen and returns only those.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Components are multiplied by this and rounded down before they are compared.
SCALE = 256
#: Size of the query vectors that are broadcast at once.
BLOCK_BYTES = 16 << 20


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a vector of finite components."""
    broken = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~broken)


def blocks(queries: DataFrame) -> Iterator[DataFrame]:
    """The queries in parts of about BLOCK_BYTES each, by a hash of their id."""
    size = queries.agg(F.sum(F.size("embedding") * 8 + 64)).first()[0] or 0
    count = 1 + size // BLOCK_BYTES
    for number in range(count if size else 0):
        yield queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(count)) == number)


def whole_numbers(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length of vector, the rows that have it and their scaled components."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False).astype(np.int64)
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE).astype(np.int64)
    starts = np.cumsum(lengths) - lengths
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield rows, values[starts[rows][:, None] + np.arange(length)]


def exact(vectors: np.ndarray) -> np.ndarray:
    """The same whole numbers as floats, which multiply faster, where all inner products stay exact."""
    largest = float(np.abs(vectors).max(initial=0))
    return vectors.astype(np.float64) if largest * largest * vectors.shape[1] < 2**52 else vectors


def leaders(query: np.ndarray, score: np.ndarray, vec_id: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's k highest scores, ties by smaller vec_id; grouped by query, best first."""
    order = np.lexsort((vec_id, -score, query))
    ordered = query[order]
    first = np.searchsorted(ordered, ordered)
    return order[np.arange(len(order)) - first < k]


def ranked(found: DataFrame, k: int, *query: str) -> DataFrame:
    """The k best of all tasks' rows per query, with their rank from 1."""
    best_first = Window.partitionBy(*query).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
