"""Rule-based quality filter with verdicts per host.

Each document is measured and tested against rules.  The failures of each
rule are then counted by host (the document's `source`).  A host with few
documents says little about itself, so its failure rate is drawn towards
the rate of all hosts by a beta prior fitted to them.  A host whose drawn
rate is too high loses all its documents.  All work is done by built-in
Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelhouse.llm.mixing import _let
from keelhouse.storage import stored

WINDOW_WORDS = 8
SEPARATORS = r"[\x20\x09-\x0D]+"


def _words(text: Column) -> Column:
    return F.filter(F.split(text, SEPARATORS), lambda w: w != "")


def _repeated_words(words: Column) -> Column:
    """Number of words in a window of eight words that the text holds more than once."""
    size = WINDOW_WORDS
    last = F.size(words) - size

    def windows(hashes: Column) -> Column:
        of = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*(F.get(hashes, i + j) for j in range(size))))
        return _let(of, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(_let(starts(w), covered)))

    def starts(of: Column) -> Column:
        """Positions of windows that equal another, in order."""
        placed = F.array_sort(F.transform(of, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = lambda p: F.filter(p, lambda x, k: (x.h == F.get(p, k - 1).h) | (x.h == F.get(p, k + 1).h))
        return _let(placed, lambda p: F.array_sort(F.transform(same(p), lambda x: x.i)))

    def covered(at: Column) -> Column:
        """Each start covers words up to the next start, eight at most."""
        gaps = F.transform(at, lambda s, k: F.least(F.lit(size), F.coalesce(F.get(at, k + 1) - s, F.lit(size))))
        return F.aggregate(gaps, F.lit(0), lambda total, g: total + g)

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(last < 1, 0).otherwise(_let(hashes, windows))


def _repeated_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def measured(docs: DataFrame) -> DataFrame:
    """doc_id, source and the measures of each whole text (null: empty)."""
    text = F.coalesce(F.col("text"), F.lit(""))
    measures = _let(
        _words(text),
        lambda w: F.struct(
            F.size(w).alias("n_words"),
            F.aggregate(w, F.lit(0).cast("bigint"), lambda total, x: total + F.length(x)).alias("word_chars"),
            _repeated_words(w).alias("n_repeat_words"),
        ),
    )
    return docs.select(
        "doc_id",
        "source",
        measures.alias("m"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("bigint").alias("n_symbols"),
        _repeated_lines(text).cast("bigint").alias("n_dup_lines"),
    ).select(
        "doc_id",
        "source",
        F.col("m.n_words").cast("bigint").alias("n_words"),
        "m.word_chars",
        "n_symbols",
        "n_dup_lines",
        F.col("m.n_repeat_words").cast("bigint").alias("n_repeat_words"),
    )


def rules() -> dict[str, Column]:
    """Failures by name, over the measures.  The first two fail a document."""
    return {
        "too_short": F.col("n_words") < 20,
        "repetitive": 100 * F.col("n_repeat_words") > 30 * F.col("n_words"),
        "symbols": 10 * F.col("n_symbols") > F.col("n_words"),
        "repeated_lines": 10 * F.col("n_dup_lines") > F.col("n_words"),
        "word_length": (F.col("word_chars") < 2 * F.col("n_words")) | (F.col("word_chars") > 15 * F.col("n_words")),
    }


def judge_documents(docs: DataFrame, max_host_rate: float = 0.5) -> DataFrame:
    """Measure and judge the documents (doc_id, text, source).

    Returns one row per input row: doc_id, source, the measures, base_failed
    (too short or repetitive), host_rate (the highest of its host's drawn
    failure rates over all rules) and kept: not base_failed and a host_rate
    of at most `max_host_rate`.  Rows without a source form no host and are
    judged alone; their host_rate is null.
    """
    tests = rules()
    base = stored(measured(docs), "measures").withColumns({f"fails_{k}": v.cast("int") for k, v in tests.items()})
    hosts = base.where("source is not null").groupBy("source").agg(
        F.count("*").alias("documents"), *(F.sum(f"fails_{k}").alias(k) for k in tests)
    )
    hosts = stored(hosts, "hosts")
    spread = []
    for k in tests:
        rate = F.col(k) / F.col("documents")
        spread += [F.avg(rate).alias(f"mean_{k}"), F.var_samp(rate).alias(f"var_{k}")]
    over_all = hosts.agg(*spread).first().asDict()
    drawn = []
    for k in tests:
        mean, var = over_all[f"mean_{k}"] or 0.0, over_all[f"var_{k}"] or 0.0
        weight = max(1.0, mean * (1 - mean) / var - 1) if var > 0 else 1000.0  # of the prior, in documents
        drawn.append((F.col(k) + mean * weight) / (F.col("documents") + weight))
    verdicts = hosts.select("source", F.greatest(*drawn).alias("host_rate"))
    return (
        base.join(verdicts, "source", "left")
        .withColumn("base_failed", F.expr("fails_too_short + fails_repetitive > 0"))
        .withColumn("kept", ~F.col("base_failed") & (F.coalesce("host_rate", F.lit(0.0)) <= max_host_rate))
        .drop(*(f"fails_{k}" for k in tests))
    )
