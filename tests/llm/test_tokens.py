"""Token pieces against the tokenizer run on whole texts."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from keelhouse.llm import jobs, packing


def brute_force(tokenizer, rows, capacity):
    out = []
    for doc_id, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        for piece, start in enumerate(range(0, len(ids), capacity)):
            own = ids[start : start + capacity]
            out.append((doc_id, piece, start, len(own), zlib.crc32(own.tobytes())))
    return sorted(out)


def test_pieces_equal_whole_text_encoding(spark):
    draw = random.Random(2)
    letters = ["İ", "ı", "ß", "ẞ", "Σ", "ς", "é", "é", "Å", "ﬁ", "日", "ع", "\U0001f600", "‍", "\xa0", "　", "\x85", "\x1c", "\x00", "﻿", "a", "B", "z", "9", "_"]
    marks = [".", ",", "!", "*", "&", "$", "%", "#", "...", "'s", "-", "(", "̇", "。", " ", "\t", "\n", "\r\n"]
    odd = lambda n: "".join(draw.choice(draw.choice([letters, marks])) for _ in range(n))
    fixed = ["BELEDİYESİ.", "İ!", "Σ.", "ΟΔΟΣ. Σ", None, "", " ", "word", "Word, WORD! word... (word)", "x" * 5000, "a b " * 4000]
    rows = list(enumerate([*fixed, *(odd(draw.choice([3, 20, 200])) for _ in range(400)), odd(20_000)]))
    path = jobs.tokenizer_path()
    got = packing.tokenized_pieces(spark.createDataFrame(rows, "doc_id bigint, text string"), path, capacity=2048)
    assert os.path.exists(path)
    assert sorted(map(tuple, got.collect())) == brute_force(Tokenizer.from_file(path), rows, 2048)


def test_words_that_come_up_once_are_not_kept():
    tokenizer = packing.WordTokenizer(jobs.tokenizer_path())
    texts = [f"Été été, word{'abcdefghij'[i % 10] * (i // 10 + 1)} again!".encode() for i in range(100)]
    whole = [np.array(tokenizer.tokenizer.encode(t.decode(), add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert [ids for t in texts for ids in tokenizer.ids([t])] == whole
    assert set(tokenizer.known) == {"Été".encode(), "été,".encode(), b"again!"}
