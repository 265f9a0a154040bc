"""Every corpus operator against a brute-force version, a round trip or held-out labels.

All texts here are made up for the tests; some are deliberately odd.
"""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from twinfix.llm import (
    decontamination,
    line_dedup,
    packing,
    quality_classifier,
    quality_rules,
    repeats,
    sharding,
    shingle_join,
    url_filter,
    wavelet,
)

BASE = " ".join(f"word{i}" for i in range(60))
TEXTS = [
    (1, BASE),
    (2, BASE),
    (3, BASE.replace("word30", "other")),
    (4, None),
    (5, ""),
    (6, "one two"),
    (7, "One  TWO"),
    (8, "é" * 300 + "\n" + "ab " * 200),
    (9, "short line\n\nshort line\n \t"),
    (9, "short line\n\nshort line\n \t"),
    (10, "x " * 3000 + BASE + " end"),
    (11, "prefix " + BASE.upper()),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, f"site{i % 3}" if i % 4 else None, "extra") for i, text in TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, shard string")


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("doc_id < 0")


def rows_of(df, *columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_benchmark_overlap_equals_brute_force(spark, docs, none):
    items = [("a", " ".join(BASE.split()[5:20])), ("b", "one two"), ("c", None), (None, "x x"), ("d", "absent words")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    want = Counter()
    for doc_id, text in TEXTS:
        words, hit, found = word.findall(lowered(text)), set(), set()
        for item, passage in items:
            tokens = word.findall(lowered(passage)) if item else []
            n = min(10, len(tokens))
            for k in range(len(tokens) - n + 1 if n else 0):
                for at in range(len(words) - n + 1):
                    if words[at : at + n] == tokens[k : k + n]:
                        hit.update(range(at, at + n))
                        found.add(item)
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        want[doc_id, len(words), len(hit), len(found), digest, bool(hit)] += 1
    columns = ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    for block in (decontamination.BLOCK_ITEMS, 2):
        assert rows_of(decontamination.benchmark_overlap(docs, benchmark, block), *columns) == want
    kept = {r.doc_id for r in decontamination.decontaminate(docs, benchmark).collect()}
    assert kept == {4, 5, 8, 9}
    assert decontamination.benchmark_overlap(none, benchmark).count() == 0
    assert decontamination.benchmark_overlap(docs, benchmark.where("false")).where("contaminated").count() == 0


def test_text_measures_equal_brute_force(docs, none):
    want = Counter()
    for doc_id, text in TEXTS:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        often, repeated = Counter(windows), set()
        for k, window in enumerate(windows):
            if often[window] > 1:
                repeated.update(range(k, k + 5))
        lines = [line for line in text.split("\n") if line.strip(" \t\n\x0b\x0c\r")]
        want[doc_id, len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated)] += 1
    judged = quality_rules.judge_documents(docs)
    assert rows_of(judged, "doc_id", "n_words", "word_chars", "n_dup_lines", "n_repeat_words") == want
    assert not {r.doc_id for r in judged.where("kept").collect()} & {4, 5, 6, 7, 9}
    assert quality_rules.judge_documents(none).count() == 0


def test_a_failing_host_takes_its_documents_along(spark):
    rows = [(i, BASE if i % 20 == 0 else "bad", "poor") for i in range(200)]
    rows += [(1000 + i, BASE if i else "bad", "good") for i in range(200)]
    judged = quality_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    kept = {r.doc_id for r in judged.where("kept").collect()}
    assert kept == {1000 + i for i in range(1, 200)}


def test_texts_of_repeated_lines_fail(spark):
    lines = [f"line{k} ends" for k in range(12)]
    repeated = "\n".join(x for k, line in enumerate(lines) for x in (line, "more", f"own{k} words{k} here{k}"))
    refrain = "\n".join(["la la", "one two three four five", "la la", "six seven eight nine ten", "la la"])
    rows = [(0, repeated, "site"), (1, refrain, "site")] + [(2 + i, BASE, "site") for i in range(20)]
    judged = quality_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r.doc_id for r in judged.where("not kept").collect()} == {0}
    assert not judged.where("base_failed").count()


def test_similar_documents_equal_brute_force(docs, none):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
        return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    sets = {doc_id: shingles(text) for doc_id, text in TEXTS}
    group = {doc_id: doc_id for doc_id in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    group[a] = min(group[a], group[b])
    found = {(r.doc_id, r.n_shingles, r.component_id) for r in shingle_join.similar_documents(docs).collect()}
    assert found == {(i, len(s), group[i]) for i, s in sets.items()}
    assert shingle_join.similar_documents(none).count() == 0


@pytest.mark.parametrize("most_together", [repeats.MOST_TOGETHER, 1])
def test_repeats_equal_brute_force(docs, most_together):
    size, seen = repeats.MATCH, Counter()
    data = [(doc_id, (text or "").encode()) for doc_id, text in TEXTS]
    for _, text in data:
        seen.update(text[i : i + size] for i in range(len(text) - size + 1))
    want = Counter()
    for doc_id, text in data:
        gone = np.zeros(len(text) + 1, dtype=bool)
        for i in range(len(text) - size + 1):
            if seen[text[i : i + size]] > 1:
                gone[i : i + size] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        runs = int((gone[:-1] & ~np.concatenate([[False], gone[:-1]])[: len(text)]).sum())
        want[doc_id, len(text), int(gone.sum()), runs, kept] += 1
    found = repeats.remove_repeats(docs, most_together)
    assert Counter((r[0], r[1], r[2], r[3], bytes(r[4])) for r in found.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept").collect()) == want


def test_lines_of_many_sites_go(spark, none):
    rows = [(i, f"Own text number {i} about nothing else\nCookie notice ", f"site{i}") for i in range(12)]
    rows += [(100 + i, f"Another text {i}\nSeen on three sites", f"site{i % 3}") for i in range(12)]
    rows += [(200, "Cookie notice", "site1"), (201, None, None)]
    found = line_dedup.remove_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    want = {i: text.split("\n")[0] if i < 100 else text for i, text, _ in rows} | {200: ""}
    assert {r.doc_id: r.text for r in found.collect()} == want
    assert line_dedup.remove_boilerplate(none).count() == 0


def test_lines_go_whatever_their_share_but_copies_stay(spark):
    notice = " ".join(f"term{k}" for k in range(60))
    parts = [" ".join(f"part{k}word{i}" for i in range(30)) for k in range(8)]
    rows = [(i, " ".join(f"own{i}word{k}" for k in range(20)) + "\n" + notice, f"site{i}") for i in range(12)]
    rows += [(100 + i, "\n".join(parts), f"site{i}") for i in range(12)]
    rows += [(200 + i, "\n".join([*parts[:7], parts[7] + f" edit{i}"]), f"site{i}") for i in range(12)]
    found = line_dedup.remove_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    want = {i: text.split("\n")[0] if i < 100 else text for i, text, _ in rows}
    assert {r.doc_id: r.text for r in found.collect()} == want


def test_shards_are_even_gapless_and_keep_copies_together(spark, none):
    rows = [(i, "copy" * 10 if i < 300 else "t" * (i % 97) + str(i)) for i in range(6000)] + [(7000, None)]
    found = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string")).toPandas()
    loads = found.groupby("shard")["size"].sum()
    assert len(found) == len(rows) and loads.max() - loads.min() < 0.01 * loads.mean()
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in found.groupby("shard").slot)
    assert found[found.doc_id < 300].shard.nunique() == 1
    assert sharding.assign_shards(none).count() == 0


def test_url_rules_and_learned_hosts(spark):
    urls = ["http://a.org/x", "https://EXAMPLE.org/es/1", "http://b.com/fr/?q", "http://b.com/de/", None, "no host", "http://a.org"]
    urls += [f"http://{'casino-x' if i % 2 else 'quiet'}.example.net/{i}" for i in range(60)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r for r in url_filter.judge_urls(pages, url_filter.label_by_host_words(pages)).collect()}
    assert [found[i].rule for i in range(7)] == ["org/", "example.org/es/", "com/fr/", "com/de/", None, None, None]
    assert [found[i].verdict for i in range(4)] == ["allow", "block", "allow", "block"]
    assert (found[1].host, found[2].path, found[4].host, found[5].path, found[6].path) == ("example.org", "/fr/", "", "", "")
    assert all(found[7 + i].verdict == ("block" if i % 2 else "allow") for i in range(60))


def test_quality_scores_hold_out(spark, sf_small, docs):
    found = quality_classifier.document_quality_scores(spark, sf_small).toPandas()
    labelled = found.merge(spark.read.parquet(f"{sf_small}/labels.parquet").toPandas(), on="doc_id")
    held_out = labelled[labelled.held_out]
    assert found.score.between(0, 1).all() and (held_out.predicted == held_out.quality).mean() > 0.95
    no_labels = spark.createDataFrame([], "doc_id long, label int")
    assert {r.score for r in quality_classifier.score_documents(docs, no_labels).collect()} == {0.5}


def token_ids(name):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{name}")
    return [np.array([*e.ids, 1], dtype="<u4") for e in tokenizer.encode_batch([t or "" for _, t in TEXTS], add_special_tokens=False)]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_token_files_give_the_ids_back(spark, docs, scratch_dir):
    wavelet.write_token_shards(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", f"{scratch_dir}/ids")
    ids, want, start = token_ids("word_bpe_49k.json"), Counter(), 0
    for (doc_id, _), x in zip(TEXTS, ids):
        want[doc_id, start, len(x), zlib.crc32(x.tobytes())] += 1
        start += len(x)
    assert rows_of(wavelet.read_token_shards(spark, f"{scratch_dir}/ids"), "doc_id", "start", "n_tokens", "ids_crc32") == want


def test_wavelet_matrix_answers():
    ids = np.random.default_rng(3).integers(0, 40, 2000).astype("<u4")
    matrix = wavelet.WaveletMatrix.build(ids)
    assert (matrix.decode() == ids).all() and (matrix.access(np.arange(2000)) == ids).all()
    assert matrix.rank([7, 7, 99], [0, 1500, 2000]).tolist() == [0, int((ids[:1500] == 7).sum()), 0]
    assert matrix.select([7, 7], [3, 5000]).tolist() == [int(np.flatnonzero(ids == 7)[3]), 2000]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_packed_pieces_cover_every_id_once(docs, none):
    file = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    found = packing.pack_documents(docs, file, window=256).toPandas()
    ids = {doc_id: x for (doc_id, _), x in zip(TEXTS, token_ids("byte_bpe_50k.json"))}
    assert found.length.sum() == sum(map(len, token_ids("byte_bpe_50k.json")))
    for r in found.itertuples():
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes())
    for _, pieces in found.sort_values("offset").groupby("sequence_id"):
        assert (pieces.offset == pieces.length.cumsum() - pieces.length).all() and pieces.length.sum() <= 256
    assert packing.pack_documents(none, file).count() == 0


def test_neighbours_are_ranked_by_all_words():
    random = np.random.default_rng(5)
    words = [[f"w{k}" for k in random.zipf(1.3, random.integers(5, 200)) % 400] for _ in range(80)] + [[]]
    holders = Counter(w for text in words for w in set(text))
    mean, k1, b = sum(map(len, words)) / len(words), packing.K1, packing.B

    def score(seed, text):
        often = Counter(words[text])
        norm = k1 * (1 - b + b * len(words[text]) / mean)
        return sum(
            np.log1p((len(words) - holders[w] + 0.5) / (holders[w] + 0.5)) * often[w] * (k1 + 1) / (often[w] + norm)
            for w in set(words[seed]) & set(often)
        )

    index = packing.BM25Index([" ".join(text).encode() for text in words])
    unused = np.ones(len(words), dtype=bool)
    for seed in range(len(words)):
        unused[seed] = False
        found = index.neighbours(seed, unused).tolist()
        want = {t: score(seed, t) for t in np.flatnonzero(unused).tolist()}
        assert sorted(found) == [t for t in want if want[t] > 0]
        assert np.allclose([want[t] for t in found], sorted((x for x in want.values() if x > 0), reverse=True), rtol=1e-5)
