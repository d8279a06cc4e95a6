"""Ranked lexical search over an index stratified by document length.

A term weighs more the fewer documents hold it, and counts more the more often
a document repeats it, less so in long documents.  Length enters only through
the normaliser m, a whole number, so documents with equal m form a stratum:
within it a posting's worth depends on its term frequency alone and is worked
out once per frequency, and a term's first posting, the most frequent one,
bounds what the term can add to any document there.

The index is built where the documents are: every task turns the documents it
reads into strata, so nothing is shuffled.  A search unpacks a few strata at a
time, those of short documents first, visits them from the highest bounds down
and passes over those that cannot reach the k-th best score so far.  The best of all tasks are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from keelhouse.llm.tables import list_array, map_text
from keelhouse.llm.words import word_hashes
from keelhouse.storage import stored

SHARD = 2_000_000  # postings that a task gathers before it writes their strata
STRATUM_ROWS = 512  # documents in one row of the index; larger strata take several rows
STRATUM_POSTINGS = 16_384  # postings in one row of the index, unless a single document has more
ROW_GROUP = 8 << 20  # bytes of the index that a task reads from a file at once
VISITED = 64  # rows of the index that a task unpacks at once
BLOCK_TERMS = 16_000  # terms of all queries that are searched for in one pass

_SCHEMA = "m bigint, doc_ids array<bigint>, terms array<bigint>, tfs array<int>, places array<int>"
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms_of(text: bytes | None) -> np.ndarray:
    """A hash for each term: runs of ASCII letters and digits and of all other
    characters beyond ASCII, with A-Z lower-cased."""
    return word_hashes((text or b"").translate(_TERM_BYTES)).view(np.int64)


def _length(text: bytes | None) -> int:
    return len((text or b"").translate(_TERM_BYTES).split())


def _small_lists(parts: list[np.ndarray]) -> pa.Array:
    """An Arrow array of lists of 32-bit numbers."""
    offsets = np.cumsum([0, *map(len, parts)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(parts).astype(np.int32, copy=False)))


def _strata(documents: int, occurrences: int):
    """Turn rows (doc_id, text) into rows of the index."""

    def rows_of(held: list[tuple[int, int, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        held.sort(key=lambda d: d[0])
        cuts, postings = [0], len(held[0][2])
        for i in range(1, len(held)):
            postings += len(held[i][2])
            if held[i][0] != held[i - 1][0] or i - cuts[-1] == STRATUM_ROWS or postings > STRATUM_POSTINGS:
                cuts.append(i)
                postings = len(held[i][2])
        columns: list[list[np.ndarray]] = [[], [], [], []]
        for start, end in zip(cuts, [*cuts[1:], len(held)], strict=True):
            own = held[start:end]
            terms, tfs = (np.concatenate([d[c] for d in own]) for c in (2, 3))
            places = np.repeat(np.arange(len(own), dtype=np.int32), [len(d[2]) for d in own])
            order = np.lexsort((-tfs, terms))
            for column, values in zip(columns, (np.array([d[1] for d in own], np.int64), terms[order], tfs[order], places[order]), strict=True):
                column.append(values)
        lengths = pa.array([held[i][0] for i in cuts], pa.int64())
        lists = [*map(list_array, columns[:2]), *map(_small_lists, columns[2:])]
        return pa.RecordBatch.from_arrays([lengths, *lists], names=["m", "doc_ids", "terms", "tfs", "places"])

    def make(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for part in parts:
            for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"], strict=True):
                found = terms_of(text.as_py())
                if len(found):
                    terms, tfs = np.unique(found, return_counts=True)
                    held.append((50 + 50 * len(found) * documents // occurrences, doc_id, terms, tfs.astype(np.int32)))
                    size += len(terms)
                if size >= SHARD:
                    yield rows_of(held)
                    held, size = [], 0
        if held:
            yield rows_of(held)

    return make


class LengthIndex:
    """Postings of all documents by normaliser, term and term frequency.

    `strata` has a row for up to 512 documents with equal m: doc_ids and, in
    step with each other and sorted by term and falling frequency, terms, tfs
    and places (the document's position in doc_ids).
    """

    def __init__(self, strata: DataFrame, documents: int) -> None:
        self.strata, self.documents = strata, documents

    @classmethod
    def build(cls, docs: DataFrame) -> LengthIndex:
        """Index rows (doc_id: long, text).

        Null and empty texts, and texts without a term, hold nothing and do not
        count as documents; neither do rows without doc_id.  Rows that repeat
        an id or a text are documents of their own.  An empty table gives an
        index in which nothing is found.
        """
        own = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
        lengths = map_text(own, "n bigint", lambda texts: [[_length(t) for t in texts]])
        documents, occurrences = lengths.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        texts = own.select("doc_id", F.col("text").cast("binary").alias("text"))
        return cls(stored(texts.mapInArrow(_strata(documents, max(1, occurrences)), _SCHEMA), "strata", ROW_GROUP), documents)

    def _holders(self, terms: np.ndarray) -> np.ndarray:
        """How many documents hold each of `terms` (sorted)."""

        def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held = np.zeros(len(terms), np.int64)
            for part in parts:
                held += np.bincount(_found(terms, part["terms"].flatten().to_numpy())[1], minlength=len(terms))
            some = np.flatnonzero(held)
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(held[some])], names=["term", "held"])

        totals = self.strata.select("terms").mapInArrow(count, "term bigint, held bigint").groupBy("term").agg(F.sum("held").alias("held"))
        holders = np.zeros(len(terms), np.int64)
        for row in totals.collect():
            holders[row["term"]] = row["held"]
        return holders

    def search(self, queries: DataFrame, k: int = 50) -> DataFrame:
        """The k best documents for each query (item_id: long, text).

        Each distinct term of a query counts once.  Returns item_id, rank (from
        1), doc_id and score (above 0); equal scores rank by doc_id.  Rows that
        share an item_id, or have none, are one query.  A query without a known
        term finds nothing.
        """
        texts = queries.select(F.col("item_id").cast("bigint").alias("item_id"), "text")
        known = map_text(texts, "terms array<bigint>", lambda batch: [list_array([np.unique(terms_of(t)) for t in batch])])
        asked = known.groupBy("item_id").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms")).where(F.size("terms") > 0)
        asked = stored(asked, "queries")
        blocks = -(-(asked.agg(F.sum(F.size("terms"))).first()[0] or 0) // BLOCK_TERMS)
        schema = "item_id bigint, doc_id bigint, score bigint"
        found = [self.strata.sparkSession.createDataFrame([], schema)]
        for block in range(blocks):
            items = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
            if items:
                terms, flat = np.unique(np.concatenate([np.array(r["terms"], np.int64) for r in items]), return_inverse=True)
                holders = self._holders(terms)
                weights = [math.floor(1000 * math.log((2 * self.documents + 2) / (2 * h + 1))) for h in holders.tolist()]
                of_items = np.split(flat, np.cumsum([len(r["terms"]) for r in items])[:-1])
                search = _search([r["item_id"] for r in items], of_items, terms, np.array(weights, np.int64), k)
                found.append(stored(self.strata.mapInArrow(search, schema), "found"))
        order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
        ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order))
        return ranked.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def _found(terms: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where `values` are in `terms`: their positions in both."""
    at = np.minimum(np.searchsorted(terms, values), len(terms) - 1)
    hits = np.flatnonzero(terms[at] == values)
    return hits, at[hits]


class _Stratum:
    """The postings of one row of the index that queries ask for."""

    def __init__(self, m: int, doc_ids: np.ndarray, tfs: np.ndarray, places: np.ndarray, terms: np.ndarray, weights: np.ndarray) -> None:
        kinds, kind = np.unique(tfs.astype(np.int64), return_inverse=True)
        impacts = 1_000_000_000 * kinds // (1000 * kinds + 20 * m)
        self.doc_ids, self.places, self.terms = doc_ids, places, terms
        self.gains = weights[terms] * impacts[kind]
        self.new = np.diff(terms, prepend=-1) != 0
        self.most = np.zeros(len(weights), np.int64)
        self.most[terms[self.new]] = self.gains[self.new]

    def scorer(self):
        """A function from the terms of a query to the scores of all documents here."""
        slots = np.cumsum(self.new)  # slot 0 stands for terms that are not here
        gains = np.zeros((slots[-1] + 1, len(self.doc_ids)), np.int64)
        gains[slots, self.places] = self.gains
        slot_of = np.zeros(len(self.most), np.int64)
        slot_of[self.terms] = slots
        return lambda terms: gains[slot_of[terms]].sum(axis=0)


def _search(item_ids: list[int | None], of_items: list[np.ndarray], terms: np.ndarray, weights: np.ndarray, k: int):
    flat, starts = np.concatenate(of_items), np.cumsum([0, *map(len, of_items)])[:-1]

    def visit(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, scores = ([np.empty(0, np.int64)] * len(of_items) for _ in range(2))
        least = np.ones(len(of_items), np.int64)  # the score a document needs to enter a result
        for part, start in ((part, start) for part in parts for start in range(0, len(part), VISITED)):
            strata = []
            for row in range(start, min(start + VISITED, len(part))):
                doc_ids, its, tfs, places = (part[c][row].values.to_numpy() for c in ("doc_ids", "terms", "tfs", "places"))
                hits, at = _found(terms, its)
                if len(hits):
                    strata.append(_Stratum(part["m"][row].as_py(), doc_ids, tfs[hits], places[hits], at, weights))
            bounds = [np.add.reduceat(s.most[flat], starts) for s in strata]
            for i in sorted(range(len(strata)), key=lambda i: -bounds[i].sum()):
                able = np.flatnonzero(bounds[i] >= least)
                score = strata[i].scorer() if len(able) else None
                for item in able:
                    all_scores = score(of_items[item])
                    good = np.flatnonzero(all_scores >= least[item])
                    if len(good):
                        own_ids, own = np.append(ids[item], strata[i].doc_ids[good]), np.append(scores[item], all_scores[good])
                        top = np.lexsort((own_ids, -own))[:k]
                        ids[item], scores[item] = own_ids[top], own[top]
                        if len(top) == k:
                            least[item] = own[top[-1]]
        owners = pa.array(item_ids, pa.int64()).take(pa.array(np.repeat(np.arange(len(ids)), list(map(len, ids)))))
        yield pa.RecordBatch.from_arrays([owners, pa.array(np.concatenate(ids)), pa.array(np.concatenate(scores))], names=["item_id", "doc_id", "score"])

    return visit
