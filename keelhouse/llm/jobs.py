"""Runnable corpus jobs: each takes (spark, tables_dir) and returns a DataFrame.

They read `documents`, `labels`, `pages` and `embeddings` whole.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelhouse.llm import (
    language_id,
    mixing,
    near_dedup,
    packing,
    phrases,
    quality_model,
    quality_rules,
    ranked_search,
    secret_scan,
    substring_dedup,
    top_k_search,
    vector_dedup,
    warc,
)
from keelhouse.storage import new_workspace, stored

#: Token shares that the mixed corpus should have, by domain.
DOMAIN_WEIGHTS = {"clean": 0.97, "low_quality": 0.02, "toxic": 0.01}
#: Labelled documents of each domain that the domain classifier learns from, about at most.
LABELLED_ROWS = 20_000


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _remainder(parts: int) -> Column:
    """Fold of a document: CRC-32 of its id's digits, modulo `parts`."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts, F.lit(-1))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents that share 85% of their five-word shingles."""
    return near_dedup.near_duplicates(table(spark, tables_dir, "documents"), threshold_pct=85)


def labelled_domains(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """text, domain and weight of a sample of labelled documents, bounded for each
    domain, so that a rare one is learnt from all its labels.

    Toxic wins over quality; an id with several labels counts as the worse.
    """
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "low_quality").otherwise("clean")
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(
        F.min("quality").alias("quality"), F.max("toxic").alias("toxic")
    ).select("doc_id", domain.alias("domain"))
    weight = F.lit(1.0)
    for r in known.groupBy("domain").count().collect():
        weight = F.when(F.col("domain") == r["domain"], max(1.0, r["count"] / LABELLED_ROWS)).otherwise(weight)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / (1 << 40)
    sample = known.withColumn("weight", weight).where(draw * F.col("weight") < 1)
    return docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")


def domain_model(docs: DataFrame, labelled: DataFrame, weights: dict[str, float]) -> mixing.DomainClassifier:
    """Learn the domains of `labelled` (text, domain).  Without documents there
    is nothing to learn or to tell apart; documents without any label raise an error."""
    return mixing.DomainClassifier.unlearnt(list(weights)) if docs.isEmpty() else mixing.DomainClassifier.fit(labelled)


def domain_mix(
    spark: SparkSession, tables_dir: str, labelled: DataFrame | None = None, weights: dict[str, float] = DOMAIN_WEIGHTS
) -> DataFrame:
    """Rate at which to use each document so that the token shares of domains meet `weights`.

    `labelled` (text, domain) says what the domains are: by default the classes
    of `labels`; texts with their source as domain balance sources.  An empty
    `documents` table gives an empty result; one without labels is an error.
    """
    docs = table(spark, tables_dir, "documents")
    if labelled is None:
        labelled = labelled_domains(docs, table(spark, tables_dir, "labels"))
    model = domain_model(docs, labelled, weights)
    members = mixing.members(docs, model)
    rate = mixing.fit_rates(members, [weights.get(d, 0.0) for d in model.domains]).rate
    shares = [F.get("posteriors", F.lit(k)).alias(f"p_{d}") for k, d in enumerate(model.domains)]
    return members.select("doc_id", "tokens", *shares, rate.alias("rate")).withColumn("copies", mixing.copies(F.col("rate"), F.col("doc_id")))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place all documents in sequences of 2048 tokens."""
    return packing.pack(packing.tokenized_pieces(table(spark, tables_dir, "documents"), tokenizer_path()))


def remaining_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digest of what stays of each document without passages of 50 words that an earlier one holds."""
    docs = table(spark, tables_dir, "documents")
    kept = substring_dedup.without_passages(docs, substring_dedup.repeated_passages(docs))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; one fold of four is held out from learning."""
    docs = table(spark, tables_dir, "documents").withColumn("held_out", _remainder(4) == 2)
    known = table(spark, tables_dir, "labels").where(_remainder(4) != 2)
    machine = quality_model.learn_quality(docs, known, metadata=("n_chars",))
    scored = quality_model.score_quality(docs, machine, columns=("doc_id", "held_out"), metadata=("n_chars",))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as WARC records and read them back through the index."""
    pages = table(spark, tables_dir, "pages")
    folder = new_workspace(spark, "warc")
    records = warc.read_records(warc.write_archives(pages, folder), folder)
    read = stored(records.withColumn("payload_bytes", F.length("payload").cast("bigint")).drop("payload"), "warc_records")
    sizes = read.where("record_type = 'response' and page_id is not null").groupBy("page_id").agg(F.max("payload_bytes").alias("size"))
    of_others = sizes.select(F.col("page_id").alias("refers_to"), "size")
    return read.join(of_others, "refers_to", "left").select(
        "page_id", F.coalesce("payload_bytes", "size").alias("payload_bytes"), "payload_digest", "record_type", "refers_to"
    )


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language; one fold of three is held out from learning."""
    docs = table(spark, tables_dir, "documents").withColumn("held_out", _remainder(3) == 1)
    known = language_id.learn_languages(docs.where(~F.col("held_out")))
    return language_id.identify_languages(docs.select("doc_id", "held_out", "text"), known)


def host_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure all documents and judge them by their own and their host's failures."""
    return quality_rules.judge_documents(table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = top_k_search.quantised(table(spark, tables_dir, "embeddings"))
    return top_k_search.top_k(vectors, vectors.where("vec_id % 50 = 0"))


def secrets(spark: SparkSession, tables_dir: str, ledger: str | None = None) -> DataFrame:
    """All secrets in all documents, scanned once per distinct text.

    With the `ledger` folder of earlier scans only new texts are scanned."""
    found = secret_scan.SecretLedger(spark, ledger or new_workspace(spark, "ledger")).scan(table(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("bigint")
    return found.select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(secret_scan.spans_text(F.col("spans"), kinds=3), 256).alias("base_sha256"),
        secret_scan.spans_text(F.col("spans")).alias("spans"),
    )


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifty best documents for each benchmark item, by its terms."""
    index = ranked_search.LengthIndex.build(table(spark, tables_dir, "documents"))
    return index.search(table(spark, tables_dir, "benchmark"))


def near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group vectors of one label whose cosine is at least 0.93."""
    return vector_dedup.near_duplicate_vectors(table(spark, tables_dir, "embeddings"), threshold=0.93)


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return phrases.collocations(table(spark, tables_dir, "documents"))
