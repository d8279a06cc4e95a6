"""Incremental secret scanning over content-addressed texts.

A text's SHA-256 is its blob id.  The ledger remembers which blobs have been
scanned under which version of the rules, and what was found.  A scan takes
only blobs the ledger does not know under the present rules, however many
documents or versions of a document hold them, then joins the findings back
to every document.  All work is done by built-in Spark functions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelhouse.llm.mixing import _let
from keelhouse.llm.tables import row_key
from keelhouse.storage import path_exists

LEDGER_SCHEMA = "blob string, rules string, spans array<struct<start:int,kind:int,end:int>>"


class Rule(NamedTuple):
    """A pattern, and how long the whole match or its second group must be."""

    kind: str
    pattern: str
    least: int
    group: int = 0


# Runs that are too short are matched too: what follows a match is searched
# from its end on.  For `hex` and `access`, asking for the length at once
# finds the same spans.
RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 1),
    Rule("access", r"AKIA[A-Z0-9]{12,}", 16),
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{32,}", 32),
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ ){0,3}PRIVATE KEY-----", 1),
    Rule("platform", r"\b(?:gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{10,})", 1),
)
MARK = "[secret]"


def version_of(rules: Sequence[Rule]) -> str:
    """Changes whenever a rule does."""
    return hashlib.sha256(repr([tuple(r) for r in rules]).encode()).hexdigest()[:16]


def _spans(text: Column, rule: Rule, kind: int) -> Column:
    """Leftmost matches that do not overlap, as (start, kind, end) in characters.

    The text is cut at the matches: start and end follow from the lengths of
    the gaps and the matches before them.
    """
    pattern = F.lit(rule.pattern)

    def placed(parts: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,kind:int,end:int>>").alias("spans"))

        def step(seen: Column, part: Column) -> Column:
            begin = seen.at + part.gap
            span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), (begin + part.size).alias("end"))
            return F.struct(
                (begin + part.size).alias("at"),
                F.when(part.own >= rule.least, F.concat(seen.spans, F.array(span))).otherwise(seen.spans).alias("spans"),
            )

        return F.aggregate(parts, start, step, lambda seen: seen.spans)

    whole, own = F.regexp_extract_all(text, pattern, F.lit(0)), F.regexp_extract_all(text, pattern, F.lit(rule.group))
    parts = F.transform(
        F.arrays_zip(whole.alias("m"), own.alias("o"), F.split(text, rule.pattern, -1).alias("g")),
        lambda x: F.struct(F.length(x.g).alias("gap"), F.coalesce(F.length(x.m), F.lit(0)).alias("size"), F.coalesce(F.length(x.o), F.lit(0)).alias("own")),
    )
    return F.when(text.rlike(rule.pattern), placed(parts)).otherwise(F.array().cast("array<struct<start:int,kind:int,end:int>>"))


def find_secrets(text: Column, rules: Sequence[Rule] = RULES) -> Column:
    """All spans of all rules, by start and then by rule."""
    return F.array_sort(F.concat(*(_spans(text, rule, kind) for kind, rule in enumerate(rules))))


class SecretLedger:
    """Findings by blob and rules version, kept as Parquet under `path`."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path

    def read(self) -> DataFrame:
        if path_exists(self.spark, self.path):
            return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.path)
        return self.spark.createDataFrame([], LEDGER_SCHEMA)

    def scan(self, docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
        """Scan what is new in `docs` (doc_id, text) and give each row its spans.

        Returns doc_id, row_key, blob and spans.  A null text counts as
        empty.  One append adds findings and the note that a blob was
        scanned, so a failed scan is simply done again.
        """
        version = version_of(rules)
        text = F.coalesce(F.col("text"), F.lit(""))
        blobs = docs.select("doc_id", row_key().alias("row_key"), F.sha2(text, 256).alias("blob"), text.alias("text"))
        known = self.read().where(F.col("rules") == version)
        # Duplicates go first: of a text with many copies, each task then sends one.
        fresh = blobs.select("blob", "text").dropDuplicates(["blob"]).join(known.select("blob"), "blob", "left_anti")
        fresh.select("blob", F.lit(version).alias("rules"), find_secrets(F.col("text"), rules).alias("spans")).write.mode("append").parquet(self.path)
        found = self.read().where((F.col("rules") == version) & (F.size("spans") > 0)).groupBy("blob").agg(F.first("spans").alias("spans"))
        none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
        return blobs.select("doc_id", "row_key", "blob").join(found, "blob", "left").withColumn("spans", F.coalesce("spans", none))


def redacted(text: Column, spans: Column) -> Column:
    """The text with every span, or run of overlapping spans, replaced by MARK."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(seen: Column, span: Column) -> Column:
        gap = F.substring(text, seen.at + 1, span.start - seen.at)
        return F.struct(
            F.greatest(seen.at, span.end).alias("at"),
            F.when(span.start >= seen.at, F.concat(seen.parts, F.array(gap, F.lit(MARK)))).otherwise(seen.parts).alias("parts"),
        )

    end = lambda seen: F.concat(F.array_join(seen.parts, ""), F.substring(text, seen.at + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, end)).otherwise(text)


def spans_text(spans: Column, rules: Sequence[Rule] = RULES, kinds: int | None = None) -> Column:
    """`kind:start:end`, comma-joined; only the first `kinds` rules if given."""
    names = F.array(*(F.lit(r.kind) for r in rules))
    own = spans if kinds is None else F.filter(spans, lambda s: s.kind < kinds)
    return F.array_join(F.transform(own, lambda s: F.concat_ws(":", F.get(names, s.kind), s.start, s.end)), ",")
