"""Phrases whose words come together more often than chance, per language.

Counting every phrase of up to `max_words` words means building the suffix tree
of the corpus, cut off at that depth.  It is built in parts that fit in memory,
divided by how suffixes begin (vertical partitioning):

1. Words are counted; then pairs of words, the prefixes under which subtrees
   hang.  A phrase can be frequent only if its words and pairs are, so suffixes
   end before the first rare one.
2. Prefixes are dealt into as many groups as keep each within `GROUP_ROWS`
   suffixes.  A prefix that has more by itself is divided by its deeper words,
   and the totals of its parts are added up.
3. Each group sorts its suffixes, which lays out its subtree, and reads the count
   of every phrase from the totals of the leaves below it.

The tasks know frequent words and prefixes from bit maps of limited size.  A bit
that several share lets some rare suffixes pass, which costs time but changes no
count.  Words are told apart by 64-bit codes until the end.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from keelhouse.llm.words import mix, word_hashes
from keelhouse.storage import stored

GROUP_ROWS = 1_000_000  # different suffixes that one task sorts
BITS = 1 << 27  # largest size of a bit map
_ROWS = 200_000  # rows that a task hands on at once
_SLICE = 4 << 20  # bytes of text that are cut into words at once
_BREAKS = b".,;:!?\x0a\x0b\x0c\x0d"
_END = b"\xff"  # stands for the end of a piece; no UTF-8 text holds this byte
_PIECES = bytes(255 if b in _BREAKS else b + 32 if 65 <= b <= 90 else b for b in range(256))
_WORDS = bytes(32 if b in _BREAKS else b + 32 if 65 <= b <= 90 else b for b in range(256))
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _by_language(part: pa.RecordBatch) -> Iterator[tuple[str, list[bytes]]]:
    """The texts of each language in slices of a few megabytes."""
    held: dict[str, list[bytes]] = {}
    sizes: Counter[str] = Counter()
    for lang, text in zip(part["lang"].to_pylist(), part["text"], strict=True):
        held.setdefault(lang, []).append(text.as_py() or b"")
        sizes[lang] += len(held[lang][-1])
        if sizes[lang] >= _SLICE:
            yield lang, held.pop(lang)
            del sizes[lang]
    yield from held.items()


def _word_counts(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in parts:
        counts: dict[str, Counter[bytes]] = {}
        for lang, texts in _by_language(part):
            counts.setdefault(lang, Counter()).update(b"\n".join(texts).translate(_WORDS).split())
        for lang, own in counts.items():
            words = pa.array(own.keys(), pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(own), pa.string()), words, pa.array(own.values(), pa.int64())], names=["lang", "word", "f"])


def _codes(lang: str, words: np.ndarray) -> np.ndarray:
    """Codes of word hashes in a language."""
    salt = int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little")
    return mix(words ^ np.uint64(salt))


def _coded(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add a code to each row (lang, word, f)."""
    for part in parts:
        hashes = word_hashes(b" ".join(w.as_py() for w in part["word"].cast(pa.binary())))
        codes = np.empty(len(part), np.uint64)
        langs = np.array(part["lang"].to_pylist(), dtype=object)
        for lang in set(langs):
            codes[langs == lang] = _codes(lang, hashes[langs == lang])
        yield part.append_column("code", pa.array(codes.view(np.int64)))


def _bit_map(codes: DataFrame) -> np.ndarray:
    """A bit map of the 64-bit values in the first column.  Every task holds it, so
    it has no more bits than keep nearly all values apart, and at most `BITS`."""
    size = min(BITS, max(1 << 15, 1 << (32 * codes.count()).bit_length()))
    place = F.pmod(F.col(codes.columns[0]), F.lit(size)) + 1
    chunks = codes.groupBy(F.bitmap_bucket_number(place).alias("chunk")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    out = np.zeros(size // 8, np.uint8)
    for row in chunks.collect():
        bits = np.frombuffer(row["bits"], np.uint8)
        start = (row["chunk"] - 1) * len(bits)
        out[start : start + len(bits)] = bits[: len(out) - start]
    return out


def _in_map(bit_map: np.ndarray, values: np.ndarray) -> np.ndarray:
    place = values & np.uint64(8 * len(bit_map) - 1)
    return (bit_map[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A value for each pair of codes."""
    return mix(left * _MULTIPLIER + right)


def _pairs(texts: list[bytes], lang: str, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of all words, the value of each word with the next one, and where
    both are frequent and in one piece."""
    hashes = word_hashes(_END.join(texts).translate(_PIECES).replace(_END, b" " + _END + b" "))
    codes = _codes(lang, hashes)
    able = (hashes != word_hashes(_END)[0]) & _in_map(frequent, codes)
    return codes, _joined(codes[:-1], codes[1:]), able[:-1] & able[1:]


def _prefix_counts(frequent: np.ndarray):
    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found = [pairs[able] for lang, texts in _by_language(part) for _, pairs, able in [_pairs(texts, lang, frequent)]]
            values, counts = np.unique(np.concatenate([np.empty(0, np.uint64), *found]), return_counts=True)
            for at in range(0, len(values), _ROWS):
                some = slice(at, at + _ROWS)
                yield pa.RecordBatch.from_arrays([pa.array(values[some].view(np.int64)), pa.array(counts[some])], names=["prefix", "f"])

    return count


def _suffixes(frequent: np.ndarray, prefixes: np.ndarray, large: np.ndarray, max_words: int):
    """The different suffixes of a batch, cut off at `max_words` words and before
    the first rare prefix, with their prefix and number.

    Until the repeats are found, a suffix is only its key, place and length; its
    words are looked up for a limited number of suffixes at a time.
    """

    def windows(lang: str, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        codes, pairs, able = _pairs(texts, lang, frequent)
        go_on = np.append(able & _in_map(prefixes, pairs), np.zeros(max_words, bool))
        starts = np.flatnonzero(go_on)
        key, inside, lengths = codes[starts], np.ones(len(starts), bool), np.ones(len(starts), np.uint8)
        for k in range(1, max_words):
            inside = inside & go_on[starts + k - 1]
            word = np.zeros(len(starts), np.uint64)
            word[inside] = codes[starts[inside] + k]
            key = _joined(key, word)
            lengths += inside
        return key, starts, lengths, codes

    def find(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        depth = np.arange(max_words)[:, None]
        for part in parts:
            found, before = [], 0
            for lang, texts in _by_language(part):
                key, starts, lengths, codes = windows(lang, texts)
                found.append((key, starts + before, lengths, codes))
                before += len(codes)
            if not found:
                continue
            key, starts, lengths, codes = (np.concatenate(c) for c in zip(*found, strict=True))
            del found
            key, first, counts = np.unique(key, return_index=True, return_counts=True)
            for at in range(0, len(key), _ROWS):
                some = first[at : at + _ROWS]
                places = np.minimum(starts[some] + depth, len(codes) - 1)
                words = np.where(depth < lengths[some], codes[places], np.uint64(0))
                prefix = _joined(words[0], words[1])
                prefix = np.where(_in_map(large, prefix), key[at : at + _ROWS], prefix)
                columns = [pa.array(prefix.view(np.int64)), *(pa.array(w.view(np.int64)) for w in words), pa.array(counts[at : at + _ROWS])]
                yield pa.RecordBatch.from_arrays(columns, names=["prefix", *(f"w{k}" for k in range(max_words)), "f"])

    return find


def _subtrees(large: np.ndarray, max_words: int, least: int):
    """Every phrase of a group's suffixes with its count, if it can reach `least`."""

    def read(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = list(parts)
        if not sum(map(len, parts)):
            return
        suffixes = pa.Table.from_batches(parts)
        words = [suffixes[f"w{k}"].to_numpy() for k in range(max_words)]
        order = np.lexsort(words[::-1])
        leaves = suffixes["f"].to_numpy()[order]
        del suffixes
        parts.clear()
        new = np.zeros(len(order), bool)
        new[0] = True
        for depth in range(1, max_words + 1):
            last = words[depth - 1][order]
            new[1:] |= last[1:] != last[:-1]
            if depth == 1:
                continue
            starts = np.flatnonzero(new)
            totals, first = np.add.reduceat(leaves, starts), order[starts]
            in_part = _in_map(large, _joined(*(w[first].view(np.uint64) for w in words[:2])))
            keep = (last[starts] != 0) & ((totals >= least) | in_part)
            nodes = np.stack([w[first[keep]] for w in words[:depth]], axis=1)
            phrases = pa.ListArray.from_arrays(pa.array(np.arange(len(nodes) + 1, dtype=np.int32) * depth), pa.array(nodes.ravel()))
            yield pa.RecordBatch.from_arrays([phrases, pa.array(totals[keep])], names=["words", "f"])

    return read


def phrase_counts(docs: DataFrame, words: DataFrame, least: int = 100, max_words: int = 5) -> DataFrame:
    """How often each phrase of 2 to `max_words` words stands in `docs` (lang,
    text), for those that do at least `least` times.

    `words` has the code of every word that frequent.  Returns words (array of
    codes) and f.
    """
    frequent = _bit_map(words.select("code"))
    counts = docs.mapInArrow(_prefix_counts(frequent), "prefix bigint, f bigint").groupBy("prefix").agg(F.sum("f").alias("f"))
    pairs = stored(counts.where(F.col("f") >= least), "prefixes")
    groups = max(1, -(-(pairs.agg(F.sum("f")).first()[0] or 0) // GROUP_ROWS))
    known, large = _bit_map(pairs.select("prefix")), _bit_map(pairs.where(F.col("f") > GROUP_ROWS).select("prefix"))
    columns = ", ".join(f"w{k} bigint" for k in range(max_words))
    suffixes = docs.mapInArrow(_suffixes(frequent, known, large, max_words), f"prefix bigint, {columns}, f bigint").repartition(groups, "prefix")
    parts = suffixes.mapInArrow(_subtrees(large, max_words, least), "words array<bigint>, f bigint")
    return parts.groupBy("words").agg(F.sum("f").alias("f")).where(F.col("f") >= least)


def _score(a: Column, n: Column, left: Column, right: Column) -> Column:
    """floor(1000 a n / (left right)), exact beyond 64 bits."""
    whole = lambda c: c.cast("decimal(18,0)")
    return F.call_function("div", F.lit(1000).cast("decimal(4,0)") * whole(a) * whole(n), whole(left) * whole(right))


def collocations(docs: DataFrame, least: int = 100, max_words: int = 5, best: int = 2000) -> DataFrame:
    """The `best` phrases of each language in `docs` (text, lang).

    A phrase of 2 to `max_words` words lies within a piece of text between line
    ends and the marks .,;:!? and stands there at least `least` times (a).  Cut
    in two parts that occur l and r times among n words, it scores 1000 a n / (l
    r) at its weakest cut, rounded down.  A phrase that always stands in the same
    longer one is left out.  A-Z are lower-cased.  Returns lang (`und` for null),
    rank (from 1), phrase, a, l, r, n and score; ties go to the more frequent
    phrase, then to the first by its bytes.  Null and empty texts hold no words;
    repeated rows count each time; an empty table has no phrases.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    counted = texts.mapInArrow(_word_counts, "lang string, word string, f bigint").groupBy("lang", "word").agg(F.sum("f").alias("f"))
    vocabulary = stored(counted, "vocabulary")
    totals = vocabulary.groupBy("lang").agg(F.sum("f").alias("n"))
    words = vocabulary.where(F.col("f") >= least).mapInArrow(_coded, "lang string, word string, f bigint, code bigint")
    words = stored(words, "words")

    phrases = phrase_counts(texts, words, least, max_words)
    nodes = stored(phrases.union(words.select(F.array("code"), "f")), "phrases")
    size = F.size("words")
    within = F.explode(F.array(F.slice("words", F.lit(1), size - 1), F.slice("words", F.lit(2), size - 1)))
    longer = nodes.where(size > 2).select(within.alias("words"), F.col("f").alias("longer")).groupBy("words").agg(F.max("longer").alias("longer"))
    free = nodes.where(size > 1).join(longer, "words", "left").where(F.expr("longer is null or longer < f")).select("words", F.col("f").alias("a"))

    cuts = F.flatten(
        F.transform(
            F.sequence(F.lit(1), size - 1),
            lambda k: F.array(
                F.struct(k.alias("cut"), F.lit(True).alias("first"), F.slice("words", F.lit(1), k).alias("part")),
                F.struct(k.alias("cut"), F.lit(False).alias("first"), F.slice("words", k + 1, size - k).alias("part")),
            ),
        )
    )
    sides = free.select("words", "a", F.inline(cuts)).join(nodes.select(F.col("words").alias("part"), "f"), "part")
    sides = sides.groupBy("words", "a", "cut").agg(F.max(F.when(F.col("first"), F.col("f"))).alias("l"), F.max(F.when(~F.col("first"), F.col("f"))).alias("r"))
    spelled = (
        free.select("words", F.posexplode("words").alias("at", "code"))
        .join(words.select("code", "lang", "word"), "code")
        .groupBy("words")
        .agg(F.first("lang").alias("lang"), F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda w: w.word), " ").alias("phrase"))
    )
    scored = sides.join(spelled, "words").join(totals, "lang").withColumn("score", _score(F.col("a"), F.col("n"), F.col("l"), F.col("r")))
    weakest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("least"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = weakest.select("lang", "phrase", "a", "least.l", "least.r", "n", "least.score").withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= best).select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
