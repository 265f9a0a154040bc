"""The dataset manifest against a plain recomputation, on made-up documents."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from twinfix.llm import merkle

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: dict) -> str:
    values = [row[f] for f in FIELDS]
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The top digest, and for each node the joined siblings of every level."""
    below, paths = [[i] for i in range(len(nodes))], [[] for _ in nodes]
    while len(nodes) > 1:
        runs = range(0, len(nodes), 3)
        for start in runs:
            for slot in range(start, min(start + 3, len(nodes))):
                siblings = "".join(nodes[k] for k in range(start, min(start + 3, len(nodes))) if k != slot)
                for i in below[slot]:
                    paths[i].append(siblings)
        nodes, below = [sha(*nodes[k : k + 3]) for k in runs], [sum(below[k : k + 3], []) for k in runs]
    return nodes[0], paths


def expected(rows: list[dict]) -> list[tuple]:
    sources = {}
    for row in rows:
        sources.setdefault(row["source"], []).append(row)
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    grown = []
    for source in order:
        members = sorted(sources[source], key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, leaf(r)))
        grown.append((members, *tree([leaf(r) for r in members])))
    root, upper = tree([subroot for _, subroot, _ in grown])
    return [
        (r["doc_id"], leaf(r), subroot, root, sha(*path, *rest))
        for (members, subroot, paths), rest in zip(grown, upper)
        for r, path in zip(members, paths)
    ]


def made_up(sizes: dict) -> list[dict]:
    rows = [
        {"doc_id": i * 7, "source": source, "lang": None if i % 5 == 0 else "en", "n_chars": i, "text": f"é line\n{i}"}
        for source, size in sizes.items()
        for i in range(size)
    ]
    odd = {"lang": "", "n_chars": None, "source": "big"}
    rows += [{"doc_id": 7, "text": None, **odd}] * 2 + [{"doc_id": None, "text": "", **odd}]
    return [r | {"root": "of another kind", "tree": 1} for r in rows]


SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, root string, tree int"


@pytest.mark.parametrize("span", [3, merkle.SPAN])
@pytest.mark.parametrize("sizes", [{"big": 100, None: 3, "": 1, "ü": 4, "z": 27}, {"big": 0}])
def test_manifest_equals_recomputation(spark, monkeypatch, sizes, span):
    monkeypatch.setattr(merkle, "SPAN", span)
    rows = made_up(sizes)
    manifest = merkle.merkle_manifest(spark.createDataFrame(rows, SCHEMA).repartition(5))
    found = manifest.select("doc_id", "leaf", "subroot", "root", merkle.proof_digest(F.col("proof")))
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected(rows)))


def test_single_document_is_its_own_root(spark):
    docs = spark.createDataFrame([(1, None, "en", 1, "x", "", 0)], SCHEMA)
    row = merkle.merkle_manifest(docs).first()
    assert row.leaf == row.subroot == row.root and row.proof == []
    assert merkle.merkle_manifest(docs.where("false")).count() == 0


def test_changed_documents_are_found(spark):
    docs = spark.createDataFrame(made_up({"big": 20, None: 2}), SCHEMA).where("text is not null")
    changed = F.col("n_chars") % 4 == 1
    text = F.when(changed, F.concat("text", F.lit(" "))).otherwise(F.col("text"))
    docs = docs.withColumn("copy", merkle.document_digest(text=text)).withColumn("changed", F.coalesce(changed, F.lit(False)))
    checked = merkle.verified_copy(merkle.merkle_manifest(docs, ("copy", "changed")), "copy")
    assert checked.where("verified = changed").count() == 0 and checked.where("changed").count() > 0
