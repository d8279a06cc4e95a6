"""Each stage of the corpus pipeline, and the chain, on small made-up documents."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
STAGES = dict(corpus_pipeline.STAGES)
DIGITS, COPY, SECRET, NULL = 500, 501, 502, 503


@pytest.fixture(scope="module")
def rows():
    """Clean texts in two made-up languages, toxic ones, and one odd case of each kind."""
    draw = random.Random(13)
    kinds = {"aa": ["velo", "karu", "mesti", "onda", "pilar", "sorti"], "bb": ["gruk", "stof", "zwent", "hylm", "drik", "vram"]}
    syllables = "ta re mo li su".split()
    word = lambda lang: draw.choice(kinds[lang]) + draw.choice(syllables)
    text = lambda lang, *marks: " ".join([*(word(lang) for _ in range(80)), *marks])
    out = [(i, text("aa" if i % 3 else "bb", *(["zork", "vexil", "grompf"] if i % 10 == 0 else [])), "aa" if i % 3 else "bb", f"s{i % 4}") for i in range(200)]
    copied = out[7][1] + " last"
    secret = text("aa", "password=abcdefgh12345")  # a made-up credential
    out += [(DIGITS, "12 345 !!", "aa", "s0"), (COPY, copied, "aa", "s1"), (SECRET, secret, "aa", "s1"), (NULL, None, "aa", "s1"), (NULL + 1, "", None, None)]
    return [(*r, len(r[1] or "")) for r in out]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    labels = [(i, 1, int(i % 10 == 0)) for i in range(200)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def after(spark, docs, folder, stage):
    kept = STAGES[stage](spark, docs, folder)
    assert kept.columns == docs.columns
    return {r.doc_id: tuple(r) for r in kept.collect()}


def test_only_texts_without_a_language_go(spark, docs, folder, rows):
    assert after(spark, docs, folder, "language_id") == {r[0]: r for r in rows if r[0] not in (DIGITS, NULL, NULL + 1)}


def test_one_of_each_group_stays(spark, docs, folder, rows):
    twice = docs.union(docs.where("doc_id = 9"))
    assert after(spark, twice, folder, "near_dedup") == {r[0]: r for r in rows if r[0] != COPY}
    assert STAGES["near_dedup"](spark, twice, folder).count() == len(rows) - 1


def test_secrets_are_replaced(spark, docs, folder, rows):
    got, before = after(spark, docs, folder, "secret_scan"), {r[0]: r for r in rows}
    text = got.pop(SECRET)[1]
    assert "abcdefgh12345" not in text and text.startswith(before.pop(SECRET)[1][:300])
    assert got == before


def test_toxic_texts_are_thinned_out(spark, docs, folder, rows):
    got = after(spark, docs, folder, "mixing")
    clean, toxic = ({r[0] for r in rows[:200] if (r[0] % 10 == 0) == kind} for kind in (False, True))
    assert clean <= set(got) and len(toxic & set(got)) <= 8


def test_the_chain_packs_what_the_stages_keep(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    of = {r.doc_id for r in packed.collect()}
    assert not of & {DIGITS, COPY, NULL, NULL + 1} and len(of & {i for i in range(200) if i % 10}) == 180
    ends = packed.groupBy("sequence_id").agg(F.sum("length").alias("filled"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert all(r.filled == r.end <= 2048 for r in ends.collect())


@pytest.mark.parametrize("stage", STAGES)
def test_empty_tables(spark, docs, folder, stage):
    got = STAGES[stage](spark, docs.limit(0), folder)
    assert got.isEmpty() and (stage == "packing" or got.columns == docs.columns)
