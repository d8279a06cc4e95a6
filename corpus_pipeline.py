"""A training corpus from raw documents, in five stages.

Each stage takes (spark, docs, tables_dir), where docs has the columns of
the `documents` table and is what the stage before kept.  All but the last
return those columns again; the last returns the packed sequences.  Every stage
takes null and empty texts, repeated rows and empty tables, for which it returns
an empty table with the same columns.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelhouse.llm import jobs, language_id, mixing, near_dedup, packing, secret_scan
from keelhouse.llm.tables import row_key
from keelhouse.storage import new_workspace, stored

LOG = logging.getLogger(__name__)


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    dictionaries = language_id.learn_languages(docs)
    rows = docs.select(F.struct("*").alias("row"), "text")
    return language_id.identify_languages(rows, dictionaries).where("not rejected").select("row.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the
    smallest doc_id, a row without an id only if its group has no other."""
    groups = near_dedup.near_duplicates(docs)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).getField("row_key")
    chosen = groups.where(F.col("group").isNotNull()).groupBy("group").agg(first.alias("key")).select("key")
    alone = groups.where(F.col("group").isNull()).select(F.col("row_key").alias("key")).distinct()
    rows = docs.select(row_key().alias("key"), F.struct("*").alias("row"))
    return rows.join(chosen.union(alone), "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace every secret in the texts by a mark."""
    found = secret_scan.SecretLedger(spark, new_workspace(spark, "ledger")).scan(docs)
    found = found.where(F.size("spans") > 0).groupBy(F.col("row_key").alias("key")).agg(F.first("spans").alias("spans"))
    rows = docs.select(row_key().alias("key"), F.struct("*").alias("row"), "text").join(found, "key", "left")
    clean = F.when(F.col("spans").isNull(), F.col("text")).otherwise(secret_scan.redacted(F.col("text"), F.col("spans")))
    changed = {"text": F.col("clean"), "n_chars": F.when(F.col("spans").isNull(), F.col("row.n_chars")).otherwise(F.length("clean"))}
    columns = [changed[c].cast(docs.schema[c].dataType).alias(c) if c in changed else F.col("row").getField(c).alias(c) for c in docs.columns]
    return rows.select("row", "spans", clean.alias("clean")).select(*columns)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Use each document at the rate that brings domains to their target shares.

    Documents are used once at most, so a scarce domain can stay below its share
    and a common one above it; the log tells what each one reached.  An empty
    table stays empty; documents without any label raise an error.
    """
    labelled = jobs.labelled_domains(docs, jobs.table(spark, tables_dir, "labels"))
    model = jobs.domain_model(docs, labelled, jobs.DOMAIN_WEIGHTS)
    members = mixing.members(docs, model)
    weights = [jobs.DOMAIN_WEIGHTS.get(d, 0.0) for d in model.domains]
    fitted = mixing.fit_rates(members, weights, max_rate=1.0, ridge=1e-5)
    for domain, weight, share in zip(model.domains, weights, fitted.shares(), strict=True):
        LOG.info("%s: %.2f%% of the mix, target %.2f%%", domain, 100 * share, 100 * weight)
    used = members.select("row_key", "doc_id", fitted.rate.alias("rate")).where(mixing.copies(F.col("rate"), F.col("doc_id")) > 0)
    rows = docs.select(row_key().alias("row_key"), F.struct("*").alias("row"))
    return rows.join(used.select("row_key").distinct(), "row_key", "left_semi").select("row.*")


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 2048 tokens."""
    return packing.pack(packing.tokenized_pieces(docs, jobs.tokenizer_path()))


STAGES = [
    ("language_id", known_language),
    ("near_dedup", one_of_each_group),
    ("secret_scan", without_secrets),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table."""
    docs = jobs.table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name)
    return STAGES[-1][1](spark, docs, tables_dir)
