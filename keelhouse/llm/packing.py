"""Packing tokenised documents into training sequences by vector best fit.

A document's tokens, closed by an end token, are one piece; only documents
longer than a sequence are cut.  A sequence has several capacities: tokens,
documents and attention cost (the sum of squared piece lengths).  Pieces go
in by decreasing length, each into the open sequence that fits it under
every capacity and scores best: least weighted norm of what stays free, or
largest weighted dot product of the piece and the free capacity.

Pieces are dealt evenly over tasks of about `pieces_per_task`; each task
packs its own, which leaves about one half-empty sequence per task.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from keelhouse.storage import stored

# Letters whose lower-case form is a letter too, whatever stands beside them, and marks.
_LETTERS_AND_MARKS = re.compile("([A-Za-zÀ-ÖØ-öø-įı-ɏ]+)([.,!*&$%#]*)")
_tokenizers: dict[str, WordTokenizer] = {}
_KNOWN_WORDS = 300_000
_SEEN = 1 << 21
_TEXTS = 1000


class WordTokenizer:
    """Token ids of texts, for a tokenizer that splits at white space.

    Such a tokenizer treats each word alone, so a text's ids are joined from
    those of its words.  Most distinct words of a corpus come up once, so only
    those that come up again are kept.  Ids are little-endian unsigned 32-bit
    integers.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.of_letters = Tokenizer(self.tokenizer.model)  # for words in lower case, which need no normalizing
        self.of_letters.pre_tokenizer = self.tokenizer.pre_tokenizer
        self.known: dict[bytes, bytes] = {}
        self.seen = bytearray(_SEEN)
        # Tokens that end a word, if the tokenizer marks them.
        suffix, vocabulary = getattr(self.tokenizer.model, "end_of_word_suffix", None), self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.last[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True

    @classmethod
    def of(cls, path: str) -> WordTokenizer:
        """The tokenizer of this process for `path`, with the words it knows."""
        if path not in _tokenizers:
            _tokenizers[path] = cls(path)
        return _tokenizers[path]

    def _encode(self, words: list[str], letters: bool = False) -> list[bytes]:
        tokenizer = self.of_letters if letters else self.tokenizer
        encoded = tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4").tobytes() for e in encoded]

    def _encode_letters(self, words: list[str]) -> list[bytes]:
        """Encode words of letters many at a time and cut the ids where a word ends."""
        found = []
        groups = [words[at : at + 100] for at in range(0, len(words), 100)]
        for group, ids in zip(groups, self._encode([" ".join(g) for g in groups], letters=True), strict=True):
            ends = (4 * np.flatnonzero(self.last[np.frombuffer(ids, dtype="<u4")]) + 4).tolist()
            if len(ends) == len(group):
                found += [ids[start:end] for start, end in zip([0, *ends], ends)]
            else:
                found += self._encode(group)
        return found

    def learn(self, words: set[bytes]) -> None:
        """Encode new words.  Letters and the marks after them are encoded apart;
        some letters can change with what follows them, so their words stay whole."""
        known, parts, ids, letters, others = self.known, {}, {"": b""}, set(), set()
        for word in words:
            text = word.decode()
            split = _LETTERS_AND_MARKS.fullmatch(text)
            stem, marks = split.groups() if split else ("", text)
            if stem:
                stem = stem.lower()
                if stem not in ids and stem not in letters:
                    have = known.get(stem.encode()) if stem != text else None
                    if have is None:
                        letters.add(stem)
                    else:
                        ids[stem] = have
            if marks:
                others.add(marks)
            parts[word] = (stem, marks)
        for encode, group in ((self._encode_letters, list(letters)), (self._encode, list(others))):
            ids.update(zip(group, encode(group), strict=True))
        known.update((word, ids[stem] + ids[marks] if marks else ids[stem]) for word, (stem, marks) in parts.items())

    def forget(self, words: set[bytes]) -> None:
        """Drop those of the `words` just learnt that came up for the first time,
        and the words learnt last if there are too many."""
        for word in words:
            place = hash(word) % _SEEN
            if not self.seen[place]:
                self.seen[place] = 1
                del self.known[word]
        if len(self.known) > _KNOWN_WORDS:
            for word in list(islice(self.known, _KNOWN_WORDS // 2, None)):
                del self.known[word]
            self.seen = bytearray(_SEEN)

    def ids(self, texts: list[bytes]) -> list[bytes]:
        split = [t.split() for t in texts]
        new = set().union(*split).difference(self.known)
        self.learn(new)
        get = self.known.__getitem__
        found = [b"".join(map(get, words)) for words in split]
        self.forget(new)
        return found


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, end_id: int = 0, capacity: int = 2048, columns: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Cut each text's tokens plus `end_id` into pieces of at most `capacity`.

    Returns the named columns, piece (from 0), start, length and ids_crc32
    of the piece's ids.  A null text counts as empty: one piece of one token.
    """
    end = np.array([end_id], dtype="<u4").tobytes()
    schema = StructType(
        [docs.schema[c] for c in columns]
        + [StructField("piece", IntegerType()), *(StructField(c, LongType()) for c in ("start", "length", "ids_crc32"))]
    )

    def cut(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer.of(tokenizer_path)
        for part in parts:
            rows, found = [], []
            some = (part["text"].slice(at, _TEXTS).to_pylist() for at in range(0, len(part), _TEXTS))
            for i, ids in enumerate(chain.from_iterable(tokenizer.ids([t or b"" for t in texts]) for texts in some)):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at : at + 4 * capacity]
                    rows.append(i)
                    found.append((piece, at // 4, len(own) // 4, zlib.crc32(own)))
            kept = [part[c].take(pa.array(rows, pa.int64())) for c in columns]
            values = np.array(found, dtype=np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(values[0].astype(np.int32)), *(pa.array(v) for v in values[1:])], names=schema.fieldNames()
            )

    return docs.select(*columns, F.col("text").cast("binary").alias("text")).mapInArrow(cut, schema)


def vector_best_fit(
    lengths: np.ndarray, capacities: tuple[float, float, float], weights: tuple[float, float, float], rule: str = "norm"
) -> tuple[np.ndarray, np.ndarray]:
    """Place pieces: the bin and the token offset of each."""
    limits = np.array(capacities, dtype=np.float64)[:, None]
    scale = np.array(weights) / limits[:, 0] ** 2
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    free, names = np.empty((3, len(lengths))), np.empty(len(lengths), np.int64)  # of the open bins, which come first
    opened, count, least = 0, 0, lengths.min(initial=1)
    for i in np.argsort(-lengths, kind="stable"):
        need = np.array([[lengths[i]], [1], [float(lengths[i]) ** 2]])
        fits = np.flatnonzero(free[0, :opened] >= need[0])
        left = free[:, fits]
        able = (left >= need).all(axis=0)
        if not able.all():
            fits, left = fits[able], left[:, able]
        if len(fits):
            at = fits[np.argmin(scale @ (left - need) ** 2 if rule == "norm" else -(scale * need[:, 0]) @ left)]
        else:
            at = opened
            free[:, at], names[at] = limits[:, 0], count
            opened, count = opened + 1, count + 1
        bins[i], offsets[i] = names[at], limits[0, 0] - free[0, at]
        free[:, at] -= need[:, 0]
        if free[0, at] < least or free[1, at] < 1:  # full: the last open bin takes its place
            opened -= 1
            free[:, at], names[at] = free[:, opened], names[opened]
    return bins, offsets


def pack(
    pieces: DataFrame,
    capacity: int = 2048,
    max_documents: int | None = None,
    max_attention: int | None = None,
    weights: tuple[float, float, float] = (1.0, 1e-6, 1e-6),
    rule: str = "norm",
    pieces_per_task: int = 20_000,
) -> DataFrame:
    """Add sequence_id and offset to `pieces` (any columns with length).

    Without their own limits, documents and attention cost are bounded only
    by the token capacity.  A piece longer than `capacity`, or one whose
    cost exceeds `max_attention`, fits nowhere and raises an error.
    """
    limits = (capacity, max_documents or capacity, max_attention or capacity**2)
    schema = StructType([*pieces.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def place(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        mine = pa.Table.from_batches(parts) if (parts := list(parts)) else None
        if mine is None or not len(mine):
            return
        lengths = mine["length"].to_numpy()
        if lengths.max() > capacity or float(lengths.max()) ** 2 > limits[2]:
            raise ValueError(f"a piece of {lengths.max()} tokens exceeds a sequence's capacities")
        bins, offsets = vector_best_fit(lengths, limits, weights, rule)
        mine = mine.append_column("sequence_id", pa.array(bins + (TaskContext.get().partitionId() << 32)))
        yield from mine.append_column("offset", pa.array(offsets)).combine_chunks().to_batches()

    kept = stored(pieces, "pieces")
    tasks = max(1, round(kept.count() / pieces_per_task))
    return stored(kept.repartition(tasks).mapInArrow(place, schema), "packed")
