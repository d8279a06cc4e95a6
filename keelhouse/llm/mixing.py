"""Mixing a corpus to target weights with soft domain membership.

A naive Bayes classifier learns domains from a labelled table and gives
each document a probability for every domain, so a document counts for
several domains in part.  Projected gradient descent then fits a rate per
document, such that the expected tokens of each domain (tokens x rate x
probability) meet their targets.  Every step is two aggregations over the
cluster; the driver sees a few numbers per domain.  All work is done by
built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelhouse.llm.tables import row_key
from keelhouse.storage import stored

BUCKETS = 1 << 16
BINS = 8
BLOCK = 100  # words over which repetition is measured; shorter texts count as this long for densities


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for all the places where `use` needs it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words_of(text: Column) -> Column:
    """The words of a text, lower-cased; none for null."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), lambda w: w != "")


def _features(words: Column) -> Column:
    """Hash bucket of each word."""
    return F.transform(words, lambda w: F.pmod(F.xxhash64(w), F.lit(BUCKETS)).cast("int"))


def _distinct_share(words: Column) -> Column:
    """Share of words that are new in their block, so that long texts, in which
    every word comes back some time, count like short ones."""
    last = F.floor(F.greatest(F.size(words) - 1, F.lit(0)) / BLOCK).cast("int")
    new = F.transform(F.sequence(F.lit(0), last), lambda i: F.size(F.array_distinct(F.slice(words, i * BLOCK + 1, F.lit(BLOCK)))))
    return F.aggregate(new, F.lit(0), lambda total, n: total + n) / F.greatest(F.size(words), F.lit(1))


def _evidence(words: Column, markers: list[list[int]]) -> Column:
    """Bins for the density of each domain's markers and for the share of distinct words."""
    last = F.lit(BINS - 1)

    def density(buckets: Column, marked: list[int]) -> Column:
        """0 without a marker, else more by one whenever markers per 1000 words double."""
        found = F.size(F.filter(buckets, lambda b: b.isin(marked)))
        rate = 1000 * found / F.greatest(F.size(buckets), F.lit(BLOCK))
        return F.when(found == 0, 0).otherwise(F.least(last, 1 + F.floor(F.log2(1 + rate)).cast("int")))

    distinct = F.floor(last * _distinct_share(words)).cast("int")
    return _let(_features(words), lambda b: F.array(*(density(b, m) for m in markers), distinct))


def _surprise(held: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Likelihood ratio (G) of each domain holding a bucket as often as the others do.

    `held` counts the texts with each bucket by domain, `texts` all texts by domain.
    """
    rest, others = texts.sum() - texts, held.sum(axis=0) - held
    share = held.sum(axis=0) / texts.sum()
    cells = ((held, texts * share), (texts - held, texts * (1 - share)), (others, rest * share), (rest - others, rest * (1 - share)))
    return 2 * sum(seen * np.log(np.where(seen > 0, seen, 1) / np.where(seen > 0, expected, 1)) for seen, expected in cells)


class DomainClassifier:
    """Naive Bayes over marker words.

    A domain's markers are hash buckets of words that it uses far more than
    the others do.  The evidence on a text is how dense the markers of each
    domain are in it and how much it repeats words nearby, both whatever its length.
    Words that all domains share thus say nothing, however many there are.
    """

    def __init__(self, domains: list[str], markers: list[list[int]], priors: list[float], logs: list[list[list[float]]]) -> None:
        self.domains, self.markers, self.priors, self.logs = domains, markers, priors, logs

    @classmethod
    def unlearnt(cls, domains: list[str]) -> DomainClassifier:
        """One that finds all domains equally likely."""
        n = len(domains)
        return cls(sorted(domains), [[]] * n, [0.0] * n, np.zeros((n, n + 1, BINS)).tolist())

    @classmethod
    def fit(cls, labelled: DataFrame, ratio: float = 8.0) -> DomainClassifier:
        """Learn from rows (text, domain); rows without a domain are left out.

        A marker is `ratio` times as frequent in its domain as in texts of the
        others, and in so many different texts that chance would give less than
        one such bucket in all.  This holds for few labels as for many.
        Where domains are sampled at different rates, a column `weight` says
        how many texts each row stands for.
        """
        weight = F.col("weight") if "weight" in labelled.columns else F.lit(1.0)
        rows = labelled.where(F.col("domain").isNotNull()).select("domain", words_of(F.col("text")).alias("words"), weight.alias("weight"))
        rows = stored(rows.dropDuplicates(), "labelled")
        counted = rows.select("domain", F.explode(F.array_distinct(_features(F.col("words")))).alias("bucket")).groupBy("domain", "bucket").count().collect()
        texts = {r["domain"]: r["count"] for r in rows.groupBy("domain").count().collect()}
        domains = sorted(texts)
        if not domains:
            raise ValueError("no labelled rows to learn domains from")
        held = np.zeros((len(domains), BUCKETS))
        for r in counted:
            held[domains.index(r["domain"]), r["bucket"]] = r["count"]
        others = held.sum(axis=0) - held
        shares = [(x + 1) / (x.sum(axis=1, keepdims=True) + 1) for x in (held, others)]
        marked = (shares[0] > ratio * shares[1]) & (_surprise(held, np.array([[texts[d]] for d in domains])) > 2 * np.log(BUCKETS))
        markers = [np.flatnonzero(m).tolist() for m in marked]
        evidence = F.posexplode(_evidence(F.col("words"), markers)).alias("feature", "bin")
        bins = rows.select("domain", "weight", evidence).groupBy("domain", "feature", "bin").agg(F.sum("weight").alias("texts")).collect()
        seen = np.full((len(domains), len(domains) + 1, BINS), 0.1)
        for r in bins:
            seen[domains.index(r["domain"]), r["feature"], r["bin"]] += r["texts"]
        documents = seen[:, 0].sum(axis=1)
        logs = np.log(seen / seen.sum(axis=2, keepdims=True))
        return cls(domains, markers, np.log(documents / documents.sum()).tolist(), logs.tolist())

    def posteriors(self, text: Column) -> Column:
        """An array with the probability of each domain, in the order of `domains`."""

        def sums(bins: Column) -> Column:
            tables = [[F.get(F.lit(np.array(t)), F.get(bins, F.lit(i))) for i, t in enumerate(of)] for of in self.logs]
            return F.array(*(sum(of, F.lit(prior)) for prior, of in zip(self.priors, tables, strict=True)))

        def normal(logs: Column) -> Column:
            return _let(
                F.transform(logs, lambda x: F.exp(x - F.array_max(logs))),
                lambda e: F.transform(e, lambda x: x / F.aggregate(e, F.lit(0.0), lambda total, y: total + y)),
            )

        return _let(words_of(text), lambda words: _let(_let(_evidence(words, self.markers), sums), normal))


def members(docs: DataFrame, classifier: DomainClassifier) -> DataFrame:
    """doc_id, row_key, tokens (number of words) and posteriors (array, by
    domain) of each row of `docs`, stored for the passes that fit the rates."""
    text = F.col("text")
    tokens = F.size(words_of(text)).cast("bigint")
    return stored(docs.select("doc_id", row_key().alias("row_key"), tokens.alias("tokens"), classifier.posteriors(text).alias("posteriors")), "members")


@dataclass
class FittedRates:
    """The rate of each document, an expression over its posteriors, and the
    tokens of each domain that these rates give and that were aimed at."""

    rate: Column
    tokens: list[float]
    targets: list[float]

    def shares(self) -> list[float]:
        """The share of each domain in the mix."""
        return [t / (sum(self.tokens) or 1.0) for t in self.tokens]


def fit_rates(
    members: DataFrame,
    weights: list[float],
    total: float | None = None,
    max_rate: float | None = None,
    tolerance: float = 1e-4,
    ridge: float = 1e-6,
) -> FittedRates:
    """Fit the rate of every row of `members` (tokens, posteriors).

    Minimises the squared distance between expected domain tokens and `total` x
    weight, keeping each rate between 0 and `max_rate` (None: no bound).
    Without a total, it is the one at which the domain of the greatest weight is
    used just once.  Of all such rates it finds those nearest to 1: `ridge` is
    what leaving 1 costs against missing a target.

    Steps along the gradient add up to one number per domain; a document's rate
    is 1 less its posteriors' share of these, brought back within the bounds.
    Each step is scaled by how far the domains overlap in the documents it can
    change, and as long as pays.  The fit ends when every domain is within
    `tolerance` x total of its best value.  Documents with equal posteriors have
    equal rates, so the passes run over their totals.  Where there are no tokens
    all rates stay 1.
    """
    n = len(weights)
    alike = stored(members.groupBy("posteriors").agg(F.sum("tokens").cast("double").alias("tokens")), "alike")
    share = [F.get("posteriors", F.lit(k)) for k in range(n)]

    def along(values: np.ndarray) -> Column:
        numbers = F.lit(np.asarray(values, dtype=np.float64))
        return sum((F.get(numbers, F.lit(k)) * p for k, p in enumerate(share)), F.lit(0.0))

    def bounded(rate: Column) -> Column:
        low = F.greatest(F.lit(0.0), rate)
        return low if max_rate is None else F.least(F.lit(float(max_rate)), low)

    def sums(rows: DataFrame, columns: list[Column]) -> np.ndarray:
        row = rows.agg(*(F.sum(F.col("tokens") * c).alias(f"s{i}") for i, c in enumerate(columns))).first()
        return np.array([float(x or 0.0) for x in row])

    start = sums(alike, share)
    size = max(start.sum(), 1.0)
    if total is None:
        most = int(np.argmax(weights))
        total = start[most] * sum(weights) / weights[most]
    targets = total * np.array(weights) / sum(weights)
    lengths = 2.0 ** np.arange(-12, 5)
    pull = np.zeros(n)
    while True:
        rates = alike.select("tokens", "posteriors", (1 - along(pull)).alias("rate"))
        free = (F.col("rate") > 0) if max_rate is None else (F.col("rate") > 0) & (F.col("rate") <= max_rate)
        products = [F.when(free, p * q).otherwise(0.0) for p in share for q in share]
        found = sums(rates, [*(bounded(F.col("rate")) * p for p in share), *products])
        have, overlap = found[:n], found[n:].reshape(n, n)
        off = have - targets - ridge * size * pull
        if np.abs(off).max() <= tolerance * max(total, 1.0):
            return FittedRates(bounded(1 - along(pull)), have.tolist(), targets.tolist())
        step = np.linalg.solve(overlap + ridge * size * np.eye(n), off)
        moved = rates.withColumn("by", along(step))
        slopes = sums(moved, [F.col("by") * bounded(F.col("rate") - F.lit(float(s)) * F.col("by")) for s in lengths])
        slopes -= step @ targets + ridge * size * (step @ pull + lengths * (step @ step))
        pull = pull + lengths[np.argmin(np.abs(slopes))] * step


def copies(rate: Column, key: Column) -> Column:
    """How often to use a document: its rate, rounded up with the chance of
    the fraction.  The draw depends on `key` alone, so reruns agree."""
    draw = F.pmod(F.xxhash64(key, F.lit("draw")), F.lit(1_000_000)) / 1_000_000
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")).cast("int")
