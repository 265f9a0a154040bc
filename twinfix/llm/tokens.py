"""Token ids of whole texts, with each distinct word tokenized once per worker."""

from __future__ import annotations

import os
import re
import sys
from collections.abc import Iterator
from itertools import chain
from string import punctuation
from types import SimpleNamespace

import numpy as np

from twinfix.llm.common import mixed, prefix_hashes, text_groups

#: Words remembered by one Python worker, some 30 bytes each; later ones are tokenized again in each batch.
REMEMBERED = 1_500_000
#: Characters of text cut into words at a time.
BATCH = 2 << 20
END_ID = 1
#: A character whose id no other text has.
MARK = "\x01"
#: Longer pieces are seldom met again.
LONGEST = 64
#: New words tokenized at a time; the tokenizer takes over 100 bytes for each of their ids.
TOGETHER = 20_000
#: Pieces hashed at a time, so that they stay in the processor's cache.
HASHED = 1 << 16

#: Words of Latin letters, whatever the space before them. The capital I with a dot has no single small letter.
_PLAIN = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-įı-ɏ]+").fullmatch
_WIDE_SPACE = re.compile(r"[^\S\x00-\x7f]")
_BYTES = np.arange(256, dtype=np.uint8)
_PUNCTUATION = np.isin(_BYTES, list(punctuation.encode()))
_ALNUM = np.array([chr(b).isalnum() and b < 128 for b in range(256)])


class WordTokenizer:
    """Ids as the tokenizers library gives them for the whole text, as little-endian unsigned 32-bit integers.

    `tokenizer_file` is a tokenizer's JSON file, read on first use. Both of its
    kinds here, byte-level BPE and BPE with word ends, split texts at white space
    before they merge. So a text whose words are parted by single spaces has the
    ids of its words, each with the space before it. Other texts go to the
    tokenizer whole. Both kinds also split a letter or digit from punctuation
    behind it, so that punctuation is a word of its own here. Strings of
    special tokens in a text are ordinary text.
    """

    def __init__(self, tokenizer_file: str):
        self.file = tokenizer_file

    def state(self) -> SimpleNamespace:
        """The tokenizer and its known words, kept for the life of the Python process.

        Known words are sorted by `keys`, their hashes; a word has the `count` ids from `first` on.
        """
        kept = sys.modules.setdefault("_word_tokenizers", SimpleNamespace(files={}))
        if self.file not in kept.files:
            from tokenizers import Tokenizer

            # Tasks run side by side already; threads of the tokenizer would only take more memory.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            tokenizer = Tokenizer.from_file(self.file)
            tokenizer.encode_special_tokens = True
            fold = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
            (lead, _), *_ = tokenizer.pre_tokenizer.pre_tokenize_str(" a")
            kept.files[self.file] = SimpleNamespace(
                tokenizer=tokenizer,
                model=tokenizer.model,
                # What the model sees of a character; of a space, what stands before a word.
                letters={ord(" "): lead[:-1]},
                lower=fold("A") == "a",
                keys=np.zeros(0, dtype=np.uint64),
                first=np.zeros(0, dtype=np.int32),
                count=np.zeros(0, dtype=np.int32),
                ids=np.zeros(0, dtype="<u4"),
            )
        return kept.files[self.file]

    def encode(self, texts: list[str]) -> list[bytes]:
        groups = text_groups(list(map(len, texts)), BATCH)
        return [ids for first, last in groups for ids in self._encode(texts[first:last])]

    def _encode(self, texts: list[str]) -> list[bytes]:
        parts = [text.encode() for text in texts]
        data = b"\n".join(parts) + b"\n"
        ends = np.cumsum([len(part) + 1 for part in parts]) - 1
        begins = np.append(0, ends[:-1] + 1)
        wide = [i for i, text in enumerate(texts) if not text.isascii() and _WIDE_SPACE.search(text)]
        edges = _piece_edges(np.frombuffer(data, dtype=np.uint8), begins, ends, wide)
        keys, place = np.unique(_piece_keys(data, edges), return_inverse=True)
        first, count, ids = self._ids_of(keys, place, data, edges)
        # Every piece's ids, one piece after the other.
        count = count[place]
        after = np.append(0, np.cumsum(count))
        at = np.repeat(first[place] - after[:-1], count)
        at += np.arange(len(at))
        encoded = ids[at].tobytes()
        bounds = 4 * after[np.searchsorted(edges, [begins, ends])]
        return [encoded[a:b] for a, b in bounds.T.tolist()]

    def _ids_of(
        self, keys: np.ndarray, place: np.ndarray, data: bytes, edges: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where the ids of each distinct piece start, their number, and the ids; new pieces are tokenized."""
        known = self.state()
        at = np.searchsorted(known.keys, keys)
        new = np.append(known.keys, np.uint64(0))[at] != keys
        new |= at == len(known.keys)
        first, count = np.zeros(len(keys), dtype=np.int64), np.zeros(len(keys), dtype=np.int64)
        first[~new], count[~new] = known.first[at[~new]], known.count[at[~new]]
        sample = np.zeros(len(keys), dtype=np.int64)
        sample[place] = np.arange(len(place))
        begin, end = edges[sample], edges[sample + 1]
        # Long pieces come last, as they are not remembered.
        long = end - begin > LONGEST
        short, new = np.flatnonzero(new & ~long), np.append(np.flatnonzero(new & ~long), np.flatnonzero(new & long))
        pieces = [data[a:b].decode() for a, b in zip(begin[new].tolist(), end[new].tolist())]
        tokenized = dict(self._tokenized(pieces))
        found = [tokenized[piece] for piece in pieces]
        count[new] = list(map(len, found))
        first[new] = len(known.ids) + np.cumsum(count[new]) - count[new]
        ids = np.concatenate([known.ids, np.fromiter(chain.from_iterable(found), dtype="<u4")])
        if len(short) and len(known.keys) + len(short) <= REMEMBERED:
            known.ids = ids[: len(known.ids) + count[short].sum()].copy()
            known.keys = np.insert(known.keys, at[short], keys[short])
            known.first = np.insert(known.first, at[short], first[short])
            known.count = np.insert(known.count, at[short], count[short])
        return first, count, ids

    def _tokenized(self, pieces: list[str]) -> Iterator[tuple[str, list[int]]]:
        """Each piece and its ids. The model takes plain words as they are; the rest needs the whole tokenizer."""
        state = self.state()
        plain, spaced, others = [], [], []
        for piece in pieces:
            if _PLAIN(piece):
                plain.append(piece)
            elif piece[:1] == " " and MARK not in piece and piece != " ":
                spaced.append(piece)
            else:
                others.append(piece)
        seen = "\n".join(plain)
        seen = seen.lower() if state.lower else seen
        for letter in set(seen).difference("\n", map(chr, state.letters)):
            ((state.letters[ord(letter)], _),) = state.tokenizer.pre_tokenizer.pre_tokenize_str(letter)
        tokenize = state.model.tokenize
        for piece, word in zip(plain, seen.translate(state.letters).split("\n")):
            yield piece, [token.id for token in tokenize(word)]
        yield from self._tokenized_together(spaced)
        encoded = state.tokenizer.encode_batch_fast(others, add_special_tokens=False)
        yield from zip(others, (e.ids for e in encoded))

    def _tokenized_together(self, words: list[str]) -> Iterator[tuple[str, list[int]]]:
        """Each word and its ids. Many words, each with a space before it, are one text for the tokenizer, parted by marks."""
        encode = self.state().tokenizer.encode_batch_fast
        for i in range(0, len(words), TOGETHER):
            some = words[i : i + TOGETHER]
            mark, joined = (
                e.ids for e in encode([f" {MARK}", "".join(f"{word} {MARK}" for word in some)], add_special_tokens=False)
            )
            start = 0
            for word, end in zip(some, (np.flatnonzero(np.array(joined) == mark[-1]) + 1).tolist()):
                yield word, joined[start : end - len(mark)]
                start = end


def _piece_edges(data: np.ndarray, begins: np.ndarray, ends: np.ndarray, whole: list[int]) -> np.ndarray:
    """Where pieces start, and the end of the data; `data` holds texts with a line end behind each.

    A piece is a word with the space before it, punctuation behind a word, or a
    line end. Texts in `whole`, and those with control characters or where white
    space meets white space, are not cut at white space.
    """
    line_end = data == 10
    edge = line_end | (data == 32)
    odd = (data < 32) & ~line_end
    odd[1:] |= edge[1:] & edge[:-1]
    odd[0] |= edge[0]
    edge[0] = True
    edge[1:] |= line_end[:-1]
    for text in {*whole, *np.searchsorted(ends, np.flatnonzero(odd)).tolist()}:
        edge[begins[text] + 1 : ends[text]] = False
    # Up to eight punctuation marks at the end of a word.
    at = np.flatnonzero(edge[1:] & _PUNCTUATION[data[:-1]])
    for _ in range(8):
        before = data[at - 1]
        edge[at[_ALNUM[before]]] = True
        at = at[_PUNCTUATION[before]] - 1
    return np.append(np.flatnonzero(edge), len(data))


def _piece_keys(data: bytes, edges: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each piece."""
    values = np.frombuffer(data, dtype=np.uint8)
    keys = np.empty(len(edges) - 1, dtype=np.uint64)
    for i in range(0, len(keys), HASHED):
        near = edges[i : i + HASHED + 1]
        sums, align = prefix_hashes(values[near[0] : near[-1]])
        at = near - near[0]
        keys[i : i + HASHED] = mixed((sums[at[1:]] - sums[at[:-1]]) * align[at[:-1]])
    for i in np.flatnonzero(np.diff(edges) > LONGEST).tolist():
        keys[i] = hash(data[edges[i] : edges[i + 1]]) % (1 << 64)
    return keys

