"""Phrase mining against counts of every phrase, on small made-up texts."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from keelhouse.llm import phrases

LOWER = {upper: upper + 32 for upper in range(65, 91)}


def brute_force(docs, least, best):
    found, totals = defaultdict(Counter), Counter()
    for text, lang in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 6):
                found[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, counts in found.items():
        n, rows = totals[lang], []
        able = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, f in able.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and f >= able.get(p[i:j], 0)}
        for p, a in able.items():
            if p not in inside:
                score, k = min((1000 * a * n // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        out += [(lang, rank, p.decode(), -a, l, r, n, -s) for rank, (s, a, p, l, r) in enumerate(sorted(rows)[:best], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def docs():
    draw = random.Random(11)
    vocabulary = ["the", "of", "New", "york", "é\u0085", "日本", "x\x00", "a\xa0b", *(f"w{n}" for n in range(30))]
    fixed = ["in the city of new", "once upon a time", "w1 w1 w1 w1 w1 w1"]
    word = lambda: draw.choice(fixed) if draw.random() < 0.1 else draw.choices(vocabulary, weights=range(len(vocabulary), 0, -1))[0]
    text = lambda n: "".join(word() + draw.choices([" ", "\t ", ", ", "\n", ".", " ?! "], weights=[30, 2, 1, 1, 1, 1])[0] for _ in range(n))
    rows = [(text(draw.choice([0, 1, 5, 200])), draw.choice(["en", "en", "en", "fr", None, "und"])) for _ in range(250)]
    return [*rows, rows[3], (None, "en"), ("", None), ("...", "de"), ("once upon a time " * 3000, "en")]


@pytest.mark.parametrize("group_rows", [300, 1_000_000])
def test_phrases_per_language(spark, docs, monkeypatch, group_rows):
    monkeypatch.setattr(phrases, "GROUP_ROWS", group_rows)
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "text string, lang string, f int, words string").repartition(5)
    got = phrases.collocations(table, least=9, best=60)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    want = brute_force(docs, 9, 60)
    assert len(want) > 90  # one language reaches the limit
    assert sorted(map(tuple, got.collect())) == want


def test_scores_beyond_64_bits(spark):
    row = spark.createDataFrame([(9 * 10**12, 7 * 10**14, 9 * 10**12 + 1, 10**13)], "a bigint, n bigint, l bigint, r bigint")
    assert row.select(phrases._score(row.a, row.n, row.l, row.r)).first()[0] == 1000 * 9 * 10**12 * 7 * 10**14 // ((9 * 10**12 + 1) * 10**13)


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).isEmpty()


def test_long_batches_take_little_memory():
    draw = random.Random(5)  # made-up words, nearly all suffixes differ
    texts = [" ".join(f"w{draw.randrange(5000)}" for _ in range(2000)).encode() for _ in range(500)]
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * len(texts), "text": texts})
    every, none = np.full(4096, 255, np.uint8), np.zeros(4096, np.uint8)
    find, rows = phrases._suffixes(every, every, none, 5), 0
    list(find(iter([batch])))  # fills the tables that word hashes keep
    tracemalloc.start()
    for part in find(iter([batch])):
        assert len(part) <= 200_000
        rows += len(part)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert 990_000 < rows < 1_000_000
    assert peak < 110 * rows


def test_bit_map_size_follows_its_values(spark):
    assert len(phrases._bit_map(spark.range(5))) == 4096
    assert len(phrases._bit_map(spark.range(100_000))) == 1 << 19
