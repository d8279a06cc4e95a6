"""Ranked search against a score worked out document by document, on small made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from keelhouse.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {upper: upper + 32 for upper in range(65, 91)}


def terms(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate(LOWER))


def brute_force(docs, items, k):
    held = [(i, Counter(terms(t))) for i, t in docs if i is not None and terms(t)]
    count, total = len(held), sum(sum(c.values()) for _, c in held)
    wanted: dict = {}
    for i, t in items:
        wanted.setdefault(i, set()).update(terms(t))
    out = []
    for item, its in wanted.items():
        weight = {t: math.floor(1000 * math.log((2 * count + 2) / (2 * sum(t in c for _, c in held) + 1))) for t in its}
        scored = []
        for i, c in held:
            m = 50 + 50 * sum(c.values()) * count // total
            score = sum(weight[t] * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m)) for t in its if c[t])
            if score > 0:
                scored.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def docs():
    draw = random.Random(3)
    vocabulary = [f"w{n}" for n in range(60)] + ["Éa", "éa", "日本", "x9"]
    text = lambda n: draw.choice([" ", ", ", "-"]).join(draw.choices(vocabulary, weights=range(1, 65), k=n))
    rows = [(i, text(draw.choice([1, 2, 3, 8, 8, 8, 40, 300]))) for i in range(700)]
    return [*rows, rows[5], rows[6], (5, "other text with an id in use w1"), (900, None), (901, ""), (902, " ;\x00\t"), (None, "w1 w2"), (903, "w1 " * 5000)]


@pytest.mark.parametrize("shard", [400, 2_000_000])
def test_best_documents_per_item(spark, docs, monkeypatch, shard):
    monkeypatch.setattr(ranked_search, "SHARD", shard)
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", 20)
    items = [(1, "w1 W2 w2, w59"), (2, "w63 日本 éa"), (3, "unknown"), (4, None), (5, ""), (6, " ".join(t for _, t in docs[:40])), (7, "w50"), (7, "w51"), (None, "x9")]
    table = spark.createDataFrame([(i, t, "m", 1) for i, t in docs], "doc_id bigint, text string, m string, score int").repartition(5)
    index = ranked_search.LengthIndex.build(table)
    found = index.search(spark.createDataFrame(items, "item_id bigint, text string"), k=12)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == brute_force(docs, items, 12)


def test_empty_tables(spark, docs):
    nothing = spark.createDataFrame([], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "w1")], "item_id bigint, text string")
    assert ranked_search.LengthIndex.build(nothing).search(items).isEmpty()
    index = ranked_search.LengthIndex.build(spark.createDataFrame(docs[:9], "doc_id bigint, text string"))
    assert index.search(items.limit(0)).isEmpty()


def test_index_is_read_in_small_pieces(spark, monkeypatch):
    """However much text a task indexes, its file is read a small part at a time."""
    monkeypatch.setattr(ranked_search, "ROW_GROUP", 1 << 20)
    monkeypatch.setattr(ranked_search, "STRATUM_POSTINGS", 1000)
    words = F.expr("concat_ws(' ', transform(sequence(1, 300), i -> concat('w', id * 300 + i)))")
    index = ranked_search.LengthIndex.build(spark.range(0, 2000, 1, 1).select(F.col("id").alias("doc_id"), words.alias("text")))
    (file,) = [pq.ParquetFile(unquote(urlparse(f).path)).metadata for f in index.strata.inputFiles()]
    assert max(file.row_group(i).total_byte_size for i in range(file.num_row_groups)) < 3 << 20
    assert index.strata.agg(F.max(F.size("terms"))).first()[0] <= 1000
