"""A quality classifier: a factorisation machine over words and structure.

The machine's score is a bias, a weight per feature and an interaction for
every pair of features, whose strength is the dot product of two short
factor vectors.  The sum over all pairs follows from the square of the sum
less the sum of squares, so a text is scored in time linear in its features.
Features are hashed words, statistics of the text's structure and numeric
metadata columns.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelhouse.llm.words import lower_ascii, word_hashes

WORD_BUCKETS = 1 << 15
_SYMBOLS, _DIGITS = b"#*$%&|<>!@^_=~+{}[]\\/", b"0123456789"
_UPPER, _MARKS = bytes(range(65, 91)), b".,;:?'\"-()"


def _structure(text: bytes, words: np.ndarray, distinct: int) -> list[float]:
    """Statistics between about 0 and 3, 0 for an empty text."""
    size, n = max(1, len(text)), max(1, len(words))
    share = lambda chars: 1 - len(text.translate(None, chars)) / size
    lines = [line for line in text.split(b"\n") if line.strip()]
    return [
        math.log1p(len(words)) / 4,
        10 * share(_SYMBOLS) ** 0.5,
        3 * share(_DIGITS) ** 0.5,
        3 * share(_UPPER) ** 0.5,
        3 * share(_MARKS) ** 0.5,
        3 * (1 - distinct / n),
        3 * float(np.mean(words[1:] == words[:-1])) if len(words) > 1 else 0.0,
        3 * (1 - len(set(lines)) / max(1, len(lines))),
        min(3.0, size / n / 5),
    ]


def features(text: bytes | None, metadata: Sequence[float | None]) -> tuple[np.ndarray, np.ndarray]:
    """Indices and values of a text's features.

    Words weigh the same together whatever the length of the text.  Metadata
    enter as logarithms; a missing or negative one is 0.
    """
    text = text or b""
    words = word_hashes(lower_ascii(text))
    buckets = np.unique(words & np.uint64(WORD_BUCKETS - 1)).astype(np.int32)
    dense = _structure(text, words, len(np.unique(words)))
    dense += [math.log1p(m) / 8 if m is not None and m > 0 and math.isfinite(m) else 0.0 for m in metadata]
    values = np.concatenate([np.full(len(buckets), 2 / math.sqrt(max(1, len(buckets)))), dense])
    return np.concatenate([buckets, np.arange(WORD_BUCKETS, WORD_BUCKETS + len(dense), dtype=np.int32)]), values.astype(np.float32)


class FactorisationMachine:
    """Bias, weights and factors; `fit` uses adaptive gradient steps on log loss."""

    def __init__(self, size: int, rank: int = 8, seed: int = 7) -> None:
        self.bias = 0.0
        self.weights = np.zeros(size, np.float32)
        self.factors = np.random.default_rng(seed).normal(0, 0.02, (size, rank)).astype(np.float32)

    def score(self, index: np.ndarray, value: np.ndarray) -> float:
        """Probability of label 1."""
        own = self.factors[index] * value[:, None]
        pairs = 0.5 * float((own.sum(axis=0) ** 2).sum() - (own**2).sum())
        raw = self.bias + float(self.weights[index] @ value) + pairs
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, raw))))

    def fit(self, rows: list[tuple[np.ndarray, np.ndarray, int]], passes: int = 12, rate: float = 0.1, shrink: float = 1e-5) -> FactorisationMachine:
        seen_w, seen_f, seen_b = np.full_like(self.weights, 1e-2), np.full_like(self.factors, 1e-2), 1e-2
        order = np.random.default_rng(11)
        for _ in range(passes):
            for i in order.permutation(len(rows)):
                index, value, label = rows[i]
                error = self.score(index, value) - label
                own = self.factors[index]
                grad_w = error * value + shrink * self.weights[index]
                grad_f = error * (value[:, None] * (value @ own) - own * (value**2)[:, None]) + shrink * own
                seen_w[index] += grad_w**2
                seen_f[index] += grad_f**2
                seen_b += error**2
                self.weights[index] -= rate * grad_w / np.sqrt(seen_w[index])
                self.factors[index] -= rate * 0.3 * grad_f / np.sqrt(seen_f[index])
                self.bias -= rate * error / math.sqrt(seen_b)
        return self


def _texts_and_metadata(part: pa.RecordBatch, metadata: Sequence[str]) -> Iterator[tuple]:
    return zip(part["text"].to_pylist(), zip(*(part[m].to_pylist() for m in metadata), strict=True) if metadata else iter(lambda: (), None))


def _columns(metadata: Sequence[str]) -> list:
    return [F.col("text").cast("binary").alias("text"), *(F.col(m).cast("double").alias(m) for m in metadata)]


def learn_quality(docs: DataFrame, labels: DataFrame, metadata: Sequence[str] = (), sample_rows: int = 6000) -> FactorisationMachine:
    """Fit a machine to `labels` (doc_id, quality 0/1) of `docs`.

    At most `sample_rows` labelled documents are used, those with the
    smallest hashes of their id, so that the driver fits a bounded sample
    whatever the size of the corpus.  Rows without an id or label are left
    out; an id with both labels counts as 0.  For an empty `docs` the machine
    stays as it is before learning; documents without any label raise an error.
    """
    usable = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    sample = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)

    def extract(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            rows = [features(t, m) for t, m in _texts_and_metadata(part, metadata)]
            blobs = [pa.array([r[k].tobytes() for r in rows], pa.binary()) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([part["doc_id"].cast(pa.string()), *blobs, part["quality"]], names=["doc_id", "index", "value", "quality"])

    known = docs.join(F.broadcast(sample), "doc_id").select("doc_id", *_columns(metadata), F.col("quality").cast("int"))
    rows = known.mapInArrow(extract, "doc_id string, index binary, value binary, quality int").collect()
    machine = FactorisationMachine(WORD_BUCKETS + 64)
    if not rows:
        if docs.isEmpty():
            return machine
        raise ValueError("no labelled documents to learn quality from")
    return machine.fit([(np.frombuffer(r["index"], np.int32), np.frombuffer(r["value"], np.float32), r["quality"]) for r in sorted(rows)])


def score_quality(docs: DataFrame, machine: FactorisationMachine, columns: Sequence[str] = ("doc_id",), metadata: Sequence[str] = ()) -> DataFrame:
    """The named columns of each row and its score from 0 to 1 (higher: better).
    A null text is scored as an empty one."""
    from pyspark.sql.types import DoubleType, StructField, StructType

    shared = docs.sparkSession.sparkContext.broadcast(machine)
    schema = StructType([*(docs.schema[c] for c in columns), StructField("score", DoubleType())])

    def score(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            scores = [shared.value.score(*features(t, m)) for t, m in _texts_and_metadata(part, metadata)]
            yield pa.RecordBatch.from_arrays([*(part.column(i) for i in range(len(columns))), pa.array(scores, pa.float64())], names=schema.fieldNames())

    kept = [F.col(c).alias(f"kept_{i}") for i, c in enumerate(columns)]
    return docs.select(*kept, *_columns(metadata)).mapInArrow(score, schema)
