"""Hard negatives by Fagin's threshold algorithm.

For contrastive training each anchor gets its nearest rows of the same label
(positives) and, for each of them, rows of other labels that score nearly as high.
Rows are held in one sorted list per dimension. An anchor reads each list from the
end that its sign favours, scores every row it meets, and stops once no unread row
can beat what it has.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinfix.llm.vectors import blocks, exact, leaders, ranked, usable, whole_numbers

#: Entries of every list that are read before the stopping rule is tested again, as a share of the list.
STEP = 1 / 8
FOUND = "anchor_id long, window long, positive_id long, positive_score long, vec_id long, score long"


class Anchor(NamedTuple):
    """An anchor and its windows: the scores from `low` to `high` that are wanted, each for one positive."""

    vec_id: int
    label: int
    vector: np.ndarray
    low: np.ndarray
    high: np.ndarray
    positive_id: np.ndarray
    positive_score: np.ndarray


class SortedLists:
    """Rows with one list per dimension, sorted by that component."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, exact(vectors)
        self.ascending = np.argsort(vectors.T, axis=1).astype(np.int32)

    def windows(self, anchor: Anchor, wanted: np.ndarray, floor: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
        """Window, row and score of the k best wanted rows in each of the anchor's windows.

        `floor` holds the kth score that each window has from other rows.
        """
        rising, falling = np.flatnonzero(anchor.vector < 0), np.flatnonzero(anchor.vector > 0)
        size, step = len(self.ids), max(32, int(len(self.ids) * STEP))
        unread, weights = wanted.copy(), anchor.vector.astype(self.vectors.dtype)
        window = row = score = np.zeros(0, dtype=np.int64)
        floor = np.maximum(floor, anchor.low)
        for depth in range(step, size + step, step):
            depth = min(depth, size)
            met = np.zeros(size, dtype=bool)
            # Lists are read to `depth` from the end where the anchor's sign gives high products.
            met[self.ascending[rising, max(0, depth - step) : depth]] = True
            met[self.ascending[falling, size - depth : size - max(0, depth - step)]] = True
            new = np.flatnonzero(met & unread) if depth < size else np.flatnonzero(unread)
            unread[new] = False
            # Picking out most of the rows would take longer than scoring all.
            most = 2 * len(new) > size
            scores = ((self.vectors @ weights)[new] if most else self.vectors[new] @ weights).astype(np.int64)
            at, which = np.nonzero((scores >= floor[:, None]) & (scores <= anchor.high[:, None]))
            window, row = np.concatenate([window, at]), np.concatenate([row, new[which]])
            score = np.concatenate([score, scores[which]])
            threshold = weights[rising] @ self.vectors[self.ascending[rising, depth - 1], rising]
            threshold += weights[falling] @ self.vectors[self.ascending[falling, size - depth], falling]
            if threshold < anchor.high.max():
                best = leaders(window, score, self.ids[row], k)
                window, row, score = window[best], row[best], score[best]
                floor = raised(floor, window, score, k)
                if (threshold < floor).all():
                    break
        best = leaders(window, score, self.ids[row], k)
        return window[best], row[best], score[best]


def raised(floor: np.ndarray, window: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """The floors after windows got these scores, best first: the kth of them, where there are k."""
    counts = np.bincount(window, minlength=len(floor))
    full = counts == k
    kth = floor.copy()
    kth[full] = score[np.cumsum(counts)[full] - 1]
    return np.maximum(floor, kth)


def searcher(anchors, k: int, same_label: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task that fills the windows of the broadcast anchors from its rows, batch by batch."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        given = anchors.value
        floors = [np.full(len(a.low), np.iinfo(np.int64).min) for a in given]
        by_shape = defaultdict(list)
        for number, anchor in enumerate(given):
            by_shape[len(anchor.vector), anchor.label if same_label else None].append(number)
        for batch in batches:
            ids, labels = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("vec_id", "label"))
            for rows, vectors in whole_numbers(batch.column("embedding")):
                for label in np.unique(labels[rows]) if same_label else [None]:
                    own = np.flatnonzero(labels[rows] == label) if same_label else np.arange(len(rows))
                    lists = SortedLists(ids[rows[own]], labels[rows[own]], vectors[own])
                    found = [np.zeros((0, 6), dtype=np.int64)]
                    for number in by_shape[vectors.shape[1], label]:
                        anchor = given[number]
                        wanted = lists.ids != anchor.vec_id
                        if not same_label:
                            wanted &= lists.labels != anchor.label
                        window, row, score = lists.windows(anchor, wanted, floors[number], k)
                        floors[number] = raised(floors[number], window, score, k)
                        columns = [np.full(len(row), anchor.vec_id), window, anchor.positive_id[window]]
                        columns += [anchor.positive_score[window], lists.ids[row], score]
                        found.append(np.stack(columns, axis=1))
                    table = np.concatenate(found)
                    names = ["anchor_id", "window", "positive_id", "positive_score", "vec_id", "score"]
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in table.T], names)

    return search


def share_of(percent: int, scores: np.ndarray, up: bool) -> np.ndarray:
    """`percent` hundredths of whole scores, rounded up or down."""
    return -(-scores * percent // 100) if up else scores * percent // 100


def mine_hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, percent: tuple[int, int] = (50, 95)
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    Both tables hold vec_id, embedding and label; other columns are ignored. An anchor's
    positives are its nearest other rows of the same label; its negatives are the nearest
    rows of other labels whose score lies within `percent` of the positive's. Scores are
    integer inner products of scaled components, ties go to the smaller vec_id. Rows with a
    null id, label, vector or component, or a non-finite one, take no part, nor are vectors
    of different length compared. Repeated rows count each, as positives and as negatives; a repeated anchor asks
    once, with its least vector and label.
    Scores must fit 64 bits with room for a factor of 100. An empty table gives no rows.
    """
    spark = vectors.sparkSession
    rows = usable(vectors).where("label is not null").select("vec_id", "embedding", F.col("label").cast("long"))
    asked = usable(anchors).where("label is not null").groupBy("vec_id")
    asked = asked.agg(F.min(F.struct("embedding", F.col("label").cast("long").alias("label"))).alias("first"))
    parts = []
    for block in blocks(asked.select("vec_id", "first.*")):
        table = block.toArrow()
        ids, labels = table.column("vec_id").to_numpy(), table.column("label").to_numpy()
        none, one = np.zeros(1, dtype=np.int64), np.iinfo(np.int64)
        given = {
            ids[row]: Anchor(int(ids[row]), int(labels[row]), vector, none + one.min, none + one.max, none, none)
            for found, matrix in whole_numbers(table.column("embedding"))
            for row, vector in zip(found, matrix)
        }
        near = rows.mapInArrow(searcher(spark.sparkContext.broadcast(list(given.values())), positives, True), FOUND)
        chosen = defaultdict(list)
        # At most `positives` rows for each anchor of the block.
        for r in ranked(near, positives, "anchor_id").collect():
            chosen[r.anchor_id].append((r.vec_id, r.score))
        windows = []
        for anchor_id, pairs in chosen.items():
            positive_id, score = np.array(pairs, dtype=np.int64).T
            low, high = share_of(percent[0], score, True), share_of(percent[1], score, False)
            windows.append(given[anchor_id]._replace(low=low, high=high, positive_id=positive_id, positive_score=score))
        parts.append(rows.mapInArrow(searcher(spark.sparkContext.broadcast(windows), negatives, False), FOUND))
    every = reduce(DataFrame.unionByName, parts, spark.createDataFrame([], FOUND))
    return ranked(every, negatives, "anchor_id", "window").select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("vec_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
