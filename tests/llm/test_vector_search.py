"""Nearest vectors and hard negatives against brute force, on made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from twinfix.llm import hard_negatives, nearest_vectors, vectors

SCHEMA = "vec_id long, embedding array<float>, label int, score string"
NAN, INF = float("nan"), float("inf")


def rows_of_kind(kind: str) -> list[tuple]:
    rng = np.random.default_rng(3)
    if kind == "ties":
        points = rng.integers(-2, 3, (150, 5)) / 256
    elif kind == "segments":
        points = np.repeat(rng.normal(size=(150, 3)), 16, axis=1) + rng.normal(size=(150, 48)) / 50
    else:
        points = rng.normal(size=(150, 7))
    rows = [(i, [float(x) for x in np.float32(p)], i % 4, "x") for i, p in enumerate(points)]
    broken = [None, [], [None] * 5, [NAN] * 5, [1.0, INF], [0.5] * 3, [0.25] * 3]
    rows += [(1000 + 10 * i, v, 1, "x") for i, v in enumerate(broken)]
    return rows + [(None, rows[0][1], 0, "x"), (2000, rows[1][1], None, "x")] + [rows[21], rows[21], rows[33]]


def usable_rows(rows: list[tuple]) -> list[tuple]:
    fine = [r for r in rows if r[0] is not None and r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    return [(i, [math.floor(256 * x) for x in v], label) for i, v, label, _ in fine]


def best(query: tuple, rows: list[tuple], fits) -> list[tuple]:
    scored = [
        (-sum(a * b for a, b in zip(query[1], v)), i) for i, v, label in rows if i != query[0] and len(v) == len(query[1]) and fits(label)
    ]
    return [(i, -score) for score, i in sorted(scored)]


@pytest.fixture(params=["ties", "segments", "plain"])
def kind(request):
    return request.param


@pytest.mark.parametrize("block", [vectors.BLOCK_BYTES, 500])
def test_nearest_vectors_equal_brute_force(spark, monkeypatch, kind, block):
    monkeypatch.setattr(vectors, "BLOCK_BYTES", block)
    rows = rows_of_kind(kind)
    usable = usable_rows(rows)
    want = [
        (q[0], rank, i, score)
        for q in {r[0]: r for r in usable if r[0] % 10 == 0}.values()
        for rank, (i, score) in enumerate(best(q, usable, lambda _: True)[:5], 1)
    ]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = nearest_vectors.nearest_vectors(table, table.where("vec_id % 10 = 0"))
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_hard_negatives_equal_brute_force(spark, kind):
    rows = rows_of_kind(kind)
    usable = [r for r in usable_rows(rows) if r[2] is not None]
    want = []
    for anchor in {r[0]: r for r in usable if r[0] % 10 == 0}.values():
        for positive, score in best(anchor, usable, lambda label: label == anchor[2])[:5]:
            others = best(anchor, usable, lambda label: label != anchor[2])
            near = [x for x in others if 50 * score <= 100 * x[1] <= 95 * score][:3]
            want += [(anchor[0], positive, rank, i, score, s) for rank, (i, s) in enumerate(near, 1)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = hard_negatives.mine_hard_negatives(table, table.where("vec_id % 10 = 0"))
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_summaries_never_rule_out_a_nearer_row():
    points = np.random.default_rng(5).integers(-300, 300, (80, 21))
    for length in nearest_vectors.SEGMENT_LENGTHS:
        own = nearest_vectors.summary(points, length)
        assert (own @ own.T >= points @ points.T - 1e-6).all()


def test_empty_tables_give_no_rows(spark):
    table = spark.createDataFrame([], SCHEMA)
    assert nearest_vectors.nearest_vectors(table, table).count() == 0
    assert hard_negatives.mine_hard_negatives(table, table).count() == 0
