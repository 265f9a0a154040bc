"""Remembered words give the ids that the tokenizer gives for whole texts."""

from __future__ import annotations

import os
import random
import subprocess
import sys

import numpy as np
import pytest

from twinfix.llm import tokens

#: Characters at which tokenizers cut differently. The texts made of them are made up and deliberately odd.
ODD = [" ", " ", "  ", "\n", "\t", "\0", "\x01", "\x1c", "́", "̸", "a", "B", "é", "ß", "Σ", "中", "1", "²", "Ⅳ",
       "٣", ".", ",", "'", "<", "=", "$", "_", "—", "…", "s", "t", "re", "ll", "<|endoftext|>"]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("remembered", [0, tokens.REMEMBERED])
def test_ids_equal_those_of_whole_texts(name, remembered, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED", remembered)
    draw = random.Random(5)
    words = ["".join(draw.choices(ODD[4:], k=draw.randrange(1, 5))) for _ in range(3000)]
    texts = ["".join(draw.choices(ODD, k=draw.randrange(12))) for _ in range(5000)]
    texts += [" ".join(draw.choices(words, k=6)) for _ in range(5000)]
    tokenizer = tokens.WordTokenizer(f"{os.environ['TOKENIZER_DIR']}/{name}")
    for _ in range(2):
        found = [np.frombuffer(ids, dtype="<u4").tolist() for ids in tokenizer.encode(texts)]
        whole = tokenizer.state().tokenizer.encode_batch(texts, add_special_tokens=False)
        assert found == [encoding.ids for encoding in whole]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_known_words_take_little_memory_and_no_threads():
    program = """
import os, sys
from twinfix.llm.tokens import WordTokenizer

tokenizer = WordTokenizer(sys.argv[1])
state = tokenizer.state()
threads = len(os.listdir("/proc/self/task"))
tokenizer.encode([" ".join(f"w{i:x}" for i in range(k, k + 500)) for k in range(0, 20_000, 500)])
print(len(os.listdir("/proc/self/task")) - threads)
print(len(state.keys), sum(x.nbytes for x in (state.keys, state.first, state.count, state.ids)))
"""
    env = {name: value for name, value in os.environ.items() if name != "TOKENIZERS_PARALLELISM"}
    file = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    run = subprocess.run([sys.executable, "-c", program, file], env=env, capture_output=True, text=True, check=True)
    threads, words, size = map(int, run.stdout.split())
    assert threads == 0
    assert words >= 20_000 and size < 50 * words
