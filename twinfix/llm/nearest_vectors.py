"""Exact nearest vectors by multi-resolution segment statistics.

A vector is cut into segments, each summed up by its mean and deviation. The
distance between two such summaries never exceeds the distance of the vectors,
so it rules rows out cheaply: first with few segments, then with more. Only rows
that no summary rules out are compared in full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinfix.llm.common import read_table
from twinfix.llm.vectors import blocks, leaders, ranked, usable, whole_numbers

#: Components in a segment, from the coarsest summary to the finest.
SEGMENT_LENGTHS = (16, 4, 2)
#: Pairs of query and row that are judged at once, and components that are multiplied at once.
PAIRS = 1 << 21
COMPONENTS = 1 << 22
#: Room for rounding in the bounds, as a share of the two vectors' norms.
SLACK = 1e-9
#: Rows that are compared first, to have scores that rule out others; each further part is twice as large.
FIRST_ROWS = 16
FOUND = "query_id long, vec_id long, score long"


def summary(vectors: np.ndarray, length: int) -> np.ndarray:
    """Means and deviations of segments of `length`, weighted by the root of that length.

    With these weights a summary is as long as its vector. The squared distance of two
    summaries is a lower bound for that of the vectors, and so their inner product is an
    upper bound for the vectors' inner product.
    """
    parts = []
    for start in range(0, vectors.shape[1], length):
        segment = vectors[:, start : start + length].astype(np.float64)
        weight = np.sqrt(segment.shape[1])
        parts += [segment.mean(axis=1) * weight, segment.std(axis=1) * weight]
    return np.stack(parts, axis=1) if parts else np.zeros((len(vectors), 1))


class Queries:
    """Queries of one vector length with the best rows found for each so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.summaries = [summary(vectors, length) for length in SEGMENT_LENGTHS]
        self.norms = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))
        self.floor = np.full(len(ids), -np.inf)
        self.query = self.score = self.vec_id = np.zeros(0, dtype=np.int64)

    def see(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Take over those of the rows that are among a query's k best."""
        norms = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))
        needed = self.floor[:, None] - SLACK * (1 + self.norms[:, None] * norms)
        alive = self.ids[:, None] != ids
        for length, own in zip(SEGMENT_LENGTHS, self.summaries):
            alive &= own @ summary(vectors, length).T >= needed
            left = alive.any(axis=0)
            if not left.all():
                ids, vectors, needed, alive = ids[left], vectors[left], needed[:, left], alive[:, left]
        query, row = np.nonzero(alive)
        score = np.zeros(len(query), dtype=np.int64)
        step = max(1, COMPONENTS // max(1, vectors.shape[1]))
        for first in range(0, len(query), step):
            part = slice(first, first + step)
            score[part] = np.einsum("ij,ij->i", self.vectors[query[part]], vectors[row[part]])
        near = score >= self.floor[query]
        query, row, score = query[near], row[near], score[near]
        self.query = np.concatenate([self.query, query])
        self.score = np.concatenate([self.score, score])
        self.vec_id = np.concatenate([self.vec_id, ids[row]])
        best = leaders(self.query, self.score, self.vec_id, self.k)
        self.query, self.score, self.vec_id = self.query[best], self.score[best], self.vec_id[best]
        counts = np.bincount(self.query, minlength=len(self.ids))
        full = counts == self.k
        self.floor[full] = self.score[np.cumsum(counts)[full] - 1]


def searcher(queries, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task that finds the k best of its rows for each of the broadcast `queries`."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = queries.value
        ids = table.column("vec_id").to_numpy()
        groups = {v.shape[1]: Queries(ids[rows], v, k) for rows, v in whole_numbers(table.column("embedding"))}
        for batch in batches:
            vec_ids = batch.column("vec_id").to_numpy(zero_copy_only=False)
            for rows, vectors in whole_numbers(batch.column("embedding")):
                group, first, step = groups.get(vectors.shape[1]), 0, FIRST_ROWS
                while group and first < len(rows):
                    part = slice(first, first + step)
                    group.see(vec_ids[rows[part]], vectors[part])
                    first, step = first + step, max(1, min(2 * step, PAIRS // len(group.ids)))
        for group in groups.values():
            columns = [group.ids[group.query], group.vec_id, group.score]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    return search


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """query_id, rank, vec_id and score of the k highest integer inner products per query.

    Both tables hold vec_id and embedding; other columns are ignored. Components are
    scaled and rounded down first. Ties go to the smaller vec_id. Rows without an id or
    with a null or non-finite component take no part. A row is never its own answer;
    vectors are compared only with those of the same length. Repeated rows are answers of
    their own, while a repeated query asks once, with its least vector. Scores must fit 64
    bits. An empty table gives no rows. The rows are read once for each block of queries.
    """
    spark = vectors.sparkSession
    rows = usable(vectors).select("vec_id", "embedding")
    asked = usable(queries).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    found = [
        rows.mapInArrow(searcher(spark.sparkContext.broadcast(block.toArrow()), k), FOUND) for block in blocks(asked)
    ]
    every = reduce(DataFrame.unionByName, found, spark.createDataFrame([], FOUND))
    return ranked(every, k, "query_id").select("query_id", "rank", "vec_id", "score")


def nearest_of_every_fiftieth(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every row whose vec_id is divisible by 50."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 50 == 0))
