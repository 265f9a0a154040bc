"""Packing of documents into fixed windows next to lexically similar ones.

Each shard of documents has a BM25 inverted index. The document that starts a
window asks it for its nearest unused neighbours, which fill the window. What
does not fit starts the next window, so only a shard's last window has padding.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from twinfix.llm.common import BY_LETTER, read_table, text_slices, word_hashes
from twinfix.llm.tokens import END_ID, WordTokenizer

WINDOW = 2048
#: Bytes of text under one index.
SHARD_BYTES = 8 << 20
K1, B = 1.2, 0.75

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)


class BM25Index:
    """Postings of the words of a shard's texts, with their BM25 weights."""

    def __init__(self, texts: list[bytes]):
        self.texts = len(texts)
        owner, keys = word_hashes(texts, BY_LETTER)
        length = np.bincount(owner, minlength=len(texts))
        # One value per word, its hash above and its text below, sorts faster than two columns.
        keys >>= np.uint64(24)
        keys <<= np.uint64(24)
        keys |= owner.astype(np.uint64)
        del owner
        keys.sort()
        first = np.flatnonzero(np.diff(keys, prepend=keys[:1] + np.uint64(1)) != 0)
        often = np.diff(first, append=len(keys)).astype(np.int32)
        keys = keys[first]
        words = keys >> np.uint64(24)
        holders = np.diff(np.flatnonzero(np.diff(words, prepend=words[:1] + np.uint64(1)) != 0), append=len(words))
        del first, words
        # A word of one text only finds nothing.
        shared = np.repeat(holders > 1, holders)
        holders, often = holders[holders > 1], often[shared]
        self.owner = (keys[shared] & np.uint64((1 << 24) - 1)).astype(np.int32)
        self.starts = np.append(0, np.cumsum(holders))
        norm = (K1 * (1 - B + B * length / max(length.mean(), 1))).astype(np.float32)
        rarity = np.log1p((len(texts) - holders + 0.5) / (holders + 0.5)).astype(np.float32)
        self.weight = np.repeat(rarity, holders) * often * np.float32(K1 + 1) / (often + norm[self.owner])
        # Each text's words.
        small = np.uint16 if len(texts) <= 1 << 16 else np.int32
        by_text = np.argsort(self.owner.astype(small), kind="stable")
        self.terms = np.repeat(np.arange(len(holders), dtype=np.int32), holders)[by_text]
        self.terms_from = np.append(0, np.cumsum(np.bincount(self.owner, minlength=len(texts))))
        self.listed = len(texts)

    def neighbours(self, text: int, unused: np.ndarray) -> np.ndarray:
        """The unused texts that share a word with `text`, by their BM25 score for all its words, the best first.

        A text that is used must stay so, since its postings are dropped in time.
        """
        if 4 * np.count_nonzero(unused) < 3 * self.listed:
            self._drop_used(unused)
        terms = self.terms[self.terms_from[text] : self.terms_from[text + 1]]
        ends = self.starts[terms + 1]
        holders = ends - self.starts[terms]
        rows = np.repeat(ends - np.cumsum(holders), holders)
        rows += np.arange(len(rows))
        scores = np.bincount(self.owner[rows], self.weight[rows], self.texts) * unused
        found = np.flatnonzero(scores)
        return found[np.argsort(-scores[found], kind="stable")]

    def _drop_used(self, unused: np.ndarray) -> None:
        left = unused[self.owner]
        self.starts = np.append(0, np.cumsum(left))[self.starts]
        self.owner, self.weight = self.owner[left], self.weight[left]
        self.listed = np.count_nonzero(unused)


def pack(lengths: list[int], index: BM25Index, window: int = WINDOW) -> list[tuple[int, int, int, int, int]]:
    """Pieces (text, start, length, sequence, offset) that fill windows one after another."""
    unused = np.ones(len(lengths), dtype=bool)
    pieces, sequence, offset, upcoming = [], 0, 0, 0
    near: Iterator[int] = iter(())
    for _ in lengths:
        text = next((t for t in near if unused[t]), None)
        if text is None:
            while not unused[upcoming]:
                upcoming += 1
            text = upcoming
        unused[text] = False
        start, starts_window = 0, offset == 0
        while start < lengths[text]:
            length = min(lengths[text] - start, window - offset)
            pieces.append((text, start, length, sequence, offset))
            start, offset = start + length, offset + length
            if offset == window:
                sequence, offset, starts_window = sequence + 1, 0, True
        if starts_window:
            near = iter(index.neighbours(text, unused).tolist())
    return pieces


def pack_documents(docs: DataFrame, tokenizer_file: str, window: int = WINDOW) -> DataFrame:
    """Pieces of every row of (doc_id, text): doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset.

    A document's ids are its text's and then END_ID, so null and empty texts have
    one id. Pieces may end anywhere; every id lies in one piece. Repeated rows are
    packed as often as they occur. Shards follow the input's partitions, so no
    text is shuffled and a lost task gives the same pieces again.
    """
    tokenizer = WordTokenizer(tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([END_ID], dtype="<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 40
        for rows, texts in text_slices(batches, limit=SHARD_BYTES):
            ids = [found + end for found in tokenizer.encode([t.decode() for t in texts])]
            pieces = pack([len(x) // 4 for x in ids], BM25Index(texts), window)
            text, start, length, window_no, offset = np.array(pieces, dtype=np.int64).T
            checks = [zlib.crc32(memoryview(ids[t])[4 * a : 4 * (a + n)]) for t, a, n, _, _ in pieces]
            tokens = np.array([len(x) // 4 for x in ids], dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").cast(pa.int64()).take(pa.array(text)), pa.array(start), pa.array(length),
                 pa.array(checks, pa.int64()), pa.array(tokens[text]), pa.array(sequence + window_no), pa.array(offset)],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"],
            )
            sequence += int(window_no[-1]) + 1

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)


def document_sequences(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Training sequences of all documents in a folder of tables."""
    tokenizer_folder = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    return pack_documents(read_table(spark, folder, "documents"), f"{tokenizer_folder}/byte_bpe_50k.json")
