"""The whole pipeline on made-up documents: what each stage removes is gone at the end."""

from __future__ import annotations

import random

import corpus_pipeline


def test_pipeline_keeps_clean_documents_once(spark, scratch_dir):
    rng = random.Random(1)

    def prose(words: int) -> str:
        return " ".join(f"{rng.choice('bcdfgh')}{rng.randrange(5000)}" for _ in range(words))

    notice = "this line stands on every site of the made up corpus"
    clean = {i: prose(120) + "\n" + prose(80) for i in range(40)}
    question = prose(30)
    texts = {i: text + "\n" + notice for i, text in clean.items()}
    texts |= {100: texts[3], 101: texts[4].replace(" ", "  ", 5), 102: prose(60) + " " + question, 103: "too short", 104: None}
    rows = [(i, text, "en", f"site{i % 20}", len(text or "")) for i, text in texts.items()]
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, columns).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")

    pieces = corpus_pipeline.run(spark, scratch_dir).collect()
    assert {p.doc_id for p in pieces} == set(clean)
    tokens = {i: sum(p.length for p in pieces if p.doc_id == i) for i in clean}
    assert all(tokens[p.doc_id] == p.doc_tokens for p in pieces)
