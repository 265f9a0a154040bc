"""Quality scores from document statistics: kernel ridge by random features, then calibration.

Random Fourier features approximate a Gaussian kernel over the statistics. Tasks
add up their parts of the normal equations, whose sum has a fixed size however
many documents are labelled. Isotonic regression turns ridge scores into
probabilities on labelled documents that the ridge has not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinfix.llm.common import BY_SPACE, mixed, read_table, sequence_hashes, text_slices, word_hashes

FEATURES = 128
#: Width of the Gaussian kernel over standardised statistics.
WIDTH = 3.0
RIDGE = 1e-3
#: Ridge scores are calibrated in so many equal steps.
STEPS = 500
THRESHOLD = 0.7

_KINDS = ("lower", "upper", "digit", "space", "stop", "mark", "other")
_KIND_OF = np.full(256, 6, dtype=np.int64)
for _kind, _bytes in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789",
                                b" \t\n\x0b\x0c\r", b".,;:?'\"()-", b"#*$%&|<>!@^~_={}[]/\\+`")):
    _KIND_OF[list(_bytes)] = _kind
STATISTICS = (
    "log_words", "word_length", "distinct_words", "repeated_runs", "line_words",
    *(f"{kind}_share" for kind in _KINDS),
)


def _distinct(owner: np.ndarray, values: np.ndarray, texts: int) -> np.ndarray:
    """Distinct values per text."""
    keys = np.sort(mixed(values + owner.astype(np.uint64)) >> np.uint64(24) | owner.astype(np.uint64) << np.uint64(40))
    first = np.diff(keys, prepend=keys[:1] + np.uint64(1)) != 0
    return np.bincount((keys[first] >> np.uint64(40)).astype(np.int64), minlength=texts)


def statistics(texts: list[bytes]) -> np.ndarray:
    """One row of STATISTICS per text; an empty text has zeros."""
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    size = np.array([len(t) for t in texts])
    owner = np.repeat(np.arange(len(texts)), size)
    kinds = np.bincount(owner * len(_KINDS) + _KIND_OF[data], minlength=len(texts) * len(_KINDS))
    shares = kinds.reshape(-1, len(_KINDS)) / np.maximum(size, 1)[:, None]
    lines = np.bincount(owner[data == 10], minlength=len(texts)) + 1
    word_owner, words = word_hashes(texts, BY_SPACE)
    count = np.bincount(word_owner, minlength=len(texts))
    some = np.maximum(count, 1)
    runs = sequence_hashes(words, 3)
    inside = word_owner[: len(runs)] == word_owner[2:] if len(runs) else np.zeros(0, bool)
    run_owner = word_owner[: len(runs)][inside]
    run_count = np.bincount(run_owner, minlength=len(texts))
    repeated = run_count - _distinct(run_owner, runs[inside], len(texts))
    return np.column_stack([
        np.log1p(count), (size - shares[:, 3] * size) / some / 10, _distinct(word_owner, words, len(texts)) / some,
        repeated / np.maximum(run_count, 1), np.log1p(count / lines), shares,
    ])


def document_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and stats (array of doubles) for every row of (doc_id, text); a null text counts as empty."""
    schema = pa.schema([("doc_id", pa.int64()), ("stats", pa.list_(pa.float64()))])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            table = statistics(texts)
            ends = np.arange(len(texts) + 1, dtype=np.int32) * len(STATISTICS)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").cast(pa.int64()), pa.ListArray.from_arrays(ends, table.ravel())], schema=schema
            )

    return docs.select("doc_id", "text").mapInArrow(measure, "doc_id long, stats array<double>")


@dataclass
class Scorer:
    """A fitted model: standardisation, random directions, ridge weights and calibration steps."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray | None = None
    steps: tuple[np.ndarray, np.ndarray] | None = None

    def features(self, stats: np.ndarray) -> np.ndarray:
        draw = np.random.default_rng(11)
        directions = draw.normal(size=(stats.shape[1], FEATURES)) / WIDTH
        phases = draw.uniform(0, 2 * np.pi, FEATURES)
        waves = np.cos(np.clip((stats - self.mean) / self.scale, -8, 8) @ directions + phases)
        return np.column_stack([np.ones(len(stats)), waves * np.sqrt(2 / FEATURES)])

    def ridge(self, stats: np.ndarray) -> np.ndarray:
        return np.clip(self.features(stats) @ self.weights, 0, 1)

    def probability(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.ridge(stats), *self.steps)


def _stats_of(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("stats").flatten().to_numpy().reshape(-1, len(STATISTICS))


def fit_ridge(rows: DataFrame, scorer: Scorer) -> np.ndarray:
    """Ridge weights from rows of (stats, label); every task adds up its own part of the equations."""

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            x = scorer.features(_stats_of(batch))
            total += x.T @ np.column_stack([x, batch.column("label").to_numpy()])
        yield pa.RecordBatch.from_pydict({"cell": np.arange(total.size), "value": total.ravel()})

    sums = rows.select("stats", "label").mapInArrow(equations, "cell long, value double")
    cells = sums.groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
    total = np.zeros((FEATURES + 1) * (FEATURES + 2))
    total[cells.cell] = cells.value
    total = total.reshape(FEATURES + 1, FEATURES + 2)
    gram = total[:, :-1] + RIDGE * max(total[0, 0], 1) * np.eye(FEATURES + 1)
    return np.linalg.solve(gram, total[:, -1])


def isotonic(score: np.ndarray, label_sum: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pool adjacent steps until the label rate never falls; gives points to interpolate between."""
    pools: list[list[float]] = []
    for x, total, n in zip(score, label_sum, count):
        pools.append([x * n, total, n])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    points = np.array(pools)
    return points[:, 0] / points[:, 2], points[:, 1] / points[:, 2]


def fit(stats: DataFrame, labels: DataFrame) -> Scorer | float:
    """A scorer from (doc_id, stats) and (doc_id, label); the label rate itself if one kind or none is there.

    A quarter of the labelled documents, chosen by hash, serves calibration only.
    """
    rows = stats.join(labels.where("label in (0, 1)").select("doc_id", F.col("label").cast("double")), "doc_id")
    rows = rows.checkpoint()
    moments = rows.select("label", *(F.get("stats", i).alias(f"s{i}") for i in range(len(STATISTICS))))
    names = moments.columns
    row = moments.agg(*(f(c) for f in (F.avg, F.stddev_pop) for c in names)).first()
    if not row[len(names)]:
        return 0.5 if row[0] is None else row[0]
    scale = np.array(row[len(names) + 1 :])
    scorer = Scorer(np.array(row[1 : len(names)]), np.where(scale > 1e-9, scale, 1.0))
    kept_back = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    scorer.weights = fit_ridge(rows.where(~kept_back), scorer)

    def raw_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = np.round(scorer.ridge(_stats_of(batch)) * STEPS).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(step), batch.column("label")], ["step", "label"])

    steps = rows.where(kept_back).select("stats", "label").mapInArrow(raw_scores, "step long, label double")
    steps = steps.groupBy("step").agg(F.sum("label").alias("total"), F.count("*").alias("n")).toPandas().sort_values("step")
    if steps.empty:
        scorer.steps = np.array([0.0, 1.0]), np.array([0.0, 1.0])
    else:
        scorer.steps = isotonic(steps.step.to_numpy() / STEPS, steps.total.to_numpy(), steps.n.to_numpy())
    return scorer


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id and score (0 to 1, likelihood of label 1) for every row of (doc_id, text).

    `labels` has (doc_id, label); null labels are ignored. Null and empty texts
    are scored alike. With labels of one kind, every score is that kind; with
    none it is 0.5. Only the text enters a score.
    """
    stats = document_statistics(docs).checkpoint()
    scorer = fit(stats, labels)
    if not isinstance(scorer, Scorer):
        return stats.select("doc_id", F.lit(float(scorer)).alias("score"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = scorer.probability(_stats_of(batch))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return stats.mapInArrow(score, "doc_id long, score double")


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents in a folder of tables; a quarter of the labels is never learned from."""
    remainder = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4))
    labels = read_table(spark, folder, "labels").where(remainder != 2).select("doc_id", F.col("quality").alias("label"))
    scores = score_documents(read_table(spark, folder, "documents"), labels)
    return scores.select(
        "doc_id",
        (remainder == 2).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
