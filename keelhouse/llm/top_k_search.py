"""Exact top-k search by inner product, pruned with score bounds.

A vector's components are terms.  Within a shard of candidates each query
term has a bound: the most it can add to any candidate's score.  Terms whose
bounds together stay below the query's k-th best score so far are
non-essential: no candidate can enter the result by them alone.  The shard's
scores are first summed over essential terms only; non-essential terms are
looked up just for candidates that could still reach the k-th best score.
The best of all shards are merged.

Queries grow with the corpus, so they are taken in blocks of bounded size.  For
each block the tasks read the candidates where they are; nothing but the best
matches is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from keelhouse.storage import stored

BLOCK = 16_384  # queries of one pass; a shard is one Arrow batch of candidates


def quantised(vectors: DataFrame, factor: int = 256, vector: str = "embedding") -> DataFrame:
    """vec_id and terms, floor(factor * x) per component.  Vectors that are
    null, or hold a null, infinite or NaN component, are left out."""
    x = F.transform(vector, lambda v: v.cast("double"))
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.col(vector).isNotNull() & finite).select(
        "vec_id", F.transform(x, lambda v: F.floor(v * factor)).alias("terms")
    )


def best_of_shard(query: np.ndarray, own_id: int, ids: np.ndarray, terms: np.ndarray, low: np.ndarray, high: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the shard's k best for one query, ties to smaller ids.

    `terms` holds one row per term; `low` and `high` are its range there.
    """
    bounds = np.maximum(query * low, query * high)
    order = np.argsort(bounds)
    first = query @ terms[:, : 64 * k]
    first = first[ids[: 64 * k] != own_id]
    least = np.partition(first, -k)[-k] if len(first) >= k else -np.inf
    optional = int(np.searchsorted(np.cumsum(np.maximum(bounds[order], 0)), least)) if least > 0 else 0
    rest, essential = order[:optional], order[optional:]
    scores = query[essential] @ terms[essential]
    able = np.flatnonzero((scores + bounds[rest].sum() >= least) & (ids != own_id))
    exact = scores[able] + query[rest] @ terms[np.ix_(rest, able)]
    top = np.lexsort((ids[able], -exact))[:k]
    return ids[able][top], exact[top]


def _search(query_ids: np.ndarray, query_terms: dict[int, tuple[np.ndarray, np.ndarray]], k: int):
    """`query_terms` has, by width, the numbers of the queries and their terms as rows."""

    def search(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            widths = np.diff(part["terms"].offsets.to_numpy())
            for width in np.intersect1d(widths, list(query_terms)):
                own = part.filter(pa.array(widths == width))
                ids = own["vec_id"].to_numpy().astype(np.int64)
                terms = own["terms"].flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(ids), width).T
                numbers, queries = query_terms[int(width)]
                largest = max(1, int(np.abs(terms).max(initial=0))) * max(1, int(np.abs(queries).max(initial=0))) * max(1, int(width))
                kind = np.float64 if largest < 2**53 else np.int64  # floating-point products are exact up to there
                terms = np.ascontiguousarray(terms, dtype=kind)
                low, high = terms.min(axis=1), terms.max(axis=1)
                found = [best_of_shard(q, i, ids, terms, low, high, k) for i, q in zip(query_ids[numbers], queries.astype(kind), strict=True)]
                owners = np.repeat(query_ids[numbers], [len(f[0]) for f in found])
                columns = [owners, np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found]).astype(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "vec_id", "score"])

    return search


def top_k(candidates: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k candidates with the highest inner product for each query.

    Both tables have vec_id (long) and terms (array of long).  Returns
    query_id, rank (from 1), vec_id and score; ties go to the smaller id.
    Candidates that share the query's id are its own and are left out, as
    are those with another number of terms.  Of queries that share an id,
    the one with the smallest terms counts.  Empty tables give no rows.
    """
    asked = stored(queries.groupBy("vec_id").agg(F.min("terms").alias("terms")), "queries")
    schema = "query_id bigint, vec_id bigint, score bigint"
    blocks = -(-asked.count() // BLOCK)
    known = stored(candidates.select("vec_id", "terms"), "candidates")
    found = [known.sparkSession.createDataFrame([], schema)]
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).collect()
        by_width: dict[int, list[int]] = {}
        for number, row in enumerate(rows):
            by_width.setdefault(len(row["terms"]), []).append(number)
        terms = {width: (np.array(own), np.array([rows[n]["terms"] for n in own], np.int64).reshape(len(own), width)) for width, own in by_width.items()}
        found.append(stored(known.mapInArrow(_search(np.array([r["vec_id"] for r in rows], np.int64), terms, k), schema), "found"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
