"""Removal of passages that an earlier document already holds.

Every window of `window` consecutive words has a Rabin-Karp hash.  A window
is repeated if a document with a smaller doc_id holds the same words; all
words that repeated windows cover are removed, overlapping windows as one
interval.

Shuffling a row per word of the corpus would cost several times its size,
so windows that cannot repeat are ruled out first.  The least hash among
the short word runs inside a window is its anchor; equal windows have equal
anchors, and neighbouring windows mostly share theirs, so anchors are few.
Only windows whose anchor several documents hold are counted.  Copies of a
whole document are found by one hash and need no counting.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelhouse.llm.tables import list_array, map_text, row_key
from keelhouse.llm.words import window_hashes, word_hashes
from keelhouse.storage import stored

ANCHOR_WORDS = 10


def _anchors(words: np.ndarray, window: int) -> np.ndarray:
    """The anchor of every window: its least hash of a short word run."""
    size = min(ANCHOR_WORDS, window)
    runs = window_hashes(words, size)
    if len(words) < window:
        return runs[:0]
    return np.lib.stride_tricks.sliding_window_view(runs, window - size + 1).min(axis=1)


def _profiles(window: int):
    def make(texts: list[bytes | None]) -> list:
        counts, wholes, anchors = [], [], []
        for text in texts:
            words = word_hashes(text or b"")
            counts.append(len(words))
            wholes.append(hashlib.blake2b(words.tobytes(), digest_size=16).digest() if len(words) >= window else None)
            anchors.append(np.unique(_anchors(words, window)))
        return [counts, wholes, list_array(anchors)]

    return make


def _windows(window: int):
    def emit(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for i, (text, shared) in enumerate(zip(part["text"].to_pylist(), part["shared"], strict=True)):
                words = word_hashes(text)
                wanted = np.flatnonzero(np.isin(_anchors(words, window), shared.values.to_numpy().view(np.uint64)))
                if len(wanted):
                    ids = [part.column(c).take(pa.array(np.full(len(wanted), i))) for c in ("doc_id", "row_key")]
                    hashes = window_hashes(words, window)[wanted].view(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [*ids, pa.array(hashes), pa.array(wanted.astype(np.int32))], names=["doc_id", "row_key", "hash", "start"]
                    )

    return emit


def repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Find the words of each document (doc_id, text) to remove.

    Returns one row per distinct row of the input: doc_id, row_key, n_words
    and removed, the maximal intervals of word positions (start, end; end
    exclusive) as an array, empty if nothing repeats.  A null, empty or
    short text has no window.  Rows without doc_id have no place in the
    order: nothing is removed from them or because of them.  Rows that
    share a doc_id do not count as earlier than each other.
    """
    source = docs.select("doc_id", "text").withColumn("row_key", row_key())
    profiles = stored(
        map_text(source, "n_words int, whole binary, anchors array<bigint>", _profiles(window)).dropDuplicates(["row_key"]), "profiles"
    )
    ordered = profiles.where("doc_id is not null and whole is not null")
    firsts = ordered.groupBy("whole").agg(F.min("doc_id").alias("first_id"))
    placed = ordered.join(firsts, "whole").select("doc_id", "row_key", "anchors", (F.col("doc_id") > F.col("first_id")).alias("copy"))

    anchors = placed.where("not copy").select("doc_id", "row_key", F.explode("anchors").alias("anchor"))
    several = anchors.groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("anchor")
    flagged = anchors.join(several, "anchor").groupBy("row_key").agg(F.collect_list("anchor").alias("shared"))
    texts = source.join(flagged, "row_key").select("doc_id", "row_key", F.col("text").cast("binary"), "shared")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    windows = texts.mapInArrow(_windows(window), f"doc_id {id_type}, row_key bigint, hash bigint, start int")
    windows = stored(windows, "windows")

    # Stored on its own, so that Spark can split the join below where many documents share a passage.
    known = windows.groupBy("hash").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).where("first_id < last_id")
    known = stored(known, "known_windows")
    repeats = windows.join(known, "hash").where("doc_id > first_id").groupBy("row_key").agg(F.array_sort(F.collect_set("start")).alias("starts"))
    copies = placed.where("copy").select("row_key", F.lit(True).alias("copy"))
    found = profiles.select("doc_id", "row_key", "n_words").join(copies, "row_key", "left").join(repeats, "row_key", "left")
    whole = F.array(F.struct(F.lit(0).alias("start"), F.col("n_words").alias("end")))
    return found.withColumn("removed", F.when(F.col("copy"), whole).otherwise(_intervals(F.col("starts"), window))).select(
        "doc_id", "row_key", "n_words", "removed"
    )


def _intervals(starts, window: int):
    """Merge windows at sorted `starts` into maximal intervals.

    An interval begins at a start that the window before does not reach and
    ends a window's length after a start that reaches no later one.
    """
    begins = F.filter(starts, lambda s, i: (i == 0) | (s > F.get(starts, i - 1) + window))
    ends = F.filter(starts, lambda s, i: (i == F.size(starts) - 1) | (F.get(starts, i + 1) > s + window))
    merged = F.zip_with(begins, ends, lambda a, b: F.struct(a.alias("start"), (b + window).alias("end")))
    return F.coalesce(merged, F.array().cast("array<struct<start:int,end:int>>"))


def _cut(texts: list[bytes | None], spans: list) -> tuple[list[str], list[int]]:
    kept_texts, counts = [], []
    for text, removed in zip(texts, spans, strict=True):
        words = (text or b"").split()
        before = len(words)
        for span in reversed(removed or []):
            del words[span["start"] : span["end"]]
        kept_texts.append(b" ".join(words).decode())
        counts.append(before - len(words))
    return kept_texts, counts


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Every row's remaining words, joined by single spaces: doc_id, n_words,
    n_removed, kept_text."""
    source = docs.select("doc_id", "text").withColumn("row_key", row_key())
    joined = source.join(passages.select("row_key", "n_words", "removed"), "row_key")
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def cut(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            kept, removed = _cut(part["text"].to_pylist(), part["removed"].to_pylist())
            columns = [part["doc_id"], part["n_words"], pa.array(removed, pa.int64()), pa.array(kept, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_removed", "kept_text"])

    columns = ["doc_id", F.col("text").cast("binary").alias("text"), F.col("n_words").cast("bigint").alias("n_words"), "removed"]
    return joined.select(*columns).mapInArrow(cut, f"doc_id {id_type}, n_words bigint, n_removed bigint, kept_text string")
