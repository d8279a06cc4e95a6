"""Language identification by compression.

Each language has a raw-content zstandard dictionary: text of documents
labelled with it.  A text belongs to the language whose dictionary encodes
it in the fewest bytes.  Texts are compared by their vocabulary: lower-cased,
without ASCII digits and symbols, each word once, in order of appearance.
Repetition and capitals then say nothing about the language.
"""

from __future__ import annotations

import math
import re

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from keelhouse.llm.tables import map_text

_DROP = bytes(b for b in range(33, 128) if not chr(b).isalpha())
_LETTER = re.compile(rb"[A-Za-z]")


def vocabulary(text: bytes) -> bytes:
    lower = text.decode(errors="replace").lower().encode()
    return b" ".join(dict.fromkeys(lower.translate(None, _DROP).split()))


def has_letter(text: bytes | None) -> bool:
    return bool(text) and bool(_LETTER.search(text) or any(c.isalpha() for c in text.decode(errors="replace")))


def learn_languages(
    labelled: DataFrame, documents_per_language: int = 400, max_chars: int = 8000, dictionary_bytes: int = 250_000
) -> dict[str, bytes]:
    """Build a dictionary for each `lang` from labelled rows (text, lang).

    The sample is bounded: per language the first `max_chars` characters of
    the `documents_per_language` texts for which these have the smallest
    hashes, cut at `dictionary_bytes`.  Texts of any length can be in it.
    Rows without a text or language are not used.
    """
    start = F.substring("text", 1, max_chars)
    usable = labelled.where(F.col("lang").isNotNull() & (F.col("text") != "")).select("lang", start.alias("text"), F.xxhash64(start).alias("order"))
    first = Window.partitionBy("lang").orderBy("order")
    ranked = usable.select("lang", "order").distinct().withColumn("rank", F.row_number().over(first))
    limits = ranked.where(F.col("rank") <= documents_per_language).groupBy("lang").agg(F.max("order").alias("last"))
    sample = usable.join(F.broadcast(limits), "lang").where("order <= last").select("lang", "order", "text").distinct()
    texts: dict[str, list[bytes]] = {}
    for row in sorted(sample.collect()):
        texts.setdefault(row.lang, []).append(vocabulary(row.text.encode()))
    return {lang: b" ".join(parts)[:dictionary_bytes] for lang, parts in texts.items()}


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = 0.005, level: int = 3) -> DataFrame:
    """Replace the text column of `docs` by lang_pred, score and rejected.

    lang_pred is the language with the smallest encoding, the first by name
    in a tie, or `und` for a text that is null or has no letter.  score is
    the likelihood of that language among the learned ones, each saved byte
    counting as half a nat.  rejected is true for `und` and where the next
    language needs less than `min_margin` more bytes.
    """

    def make(texts: list[bytes | None]) -> list:
        encoders = []
        for lang in sorted(dictionaries):
            content = zstandard.ZstdCompressionDict(dictionaries[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=level)
            encoders.append((lang, zstandard.ZstdCompressor(dict_data=content, level=level)))
        langs, scores, rejected = [], [], []
        for text in texts:
            if not encoders or not has_letter(text):
                langs.append("und"), scores.append(0.0), rejected.append(True)
                continue
            words = vocabulary(text)
            sizes = [(len(encoder.compress(words)), lang) for lang, encoder in encoders]
            best, lang = min(sizes)
            others = sorted(size for size, _ in sizes)[1:]
            langs.append(lang)
            scores.append(1 / sum(math.exp(min(0, best - size) / 2) for size, _ in sizes))
            rejected.append(bool(others) and others[0] < best * (1 + min_margin))
        return [langs, scores, rejected]

    return map_text(docs, "lang_pred string, score double, rejected boolean", make)
