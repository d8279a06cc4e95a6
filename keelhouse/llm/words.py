"""Words and rolling hashes of word sequences, vectorised with numpy.

A word is a run of characters other than space, tab, line feed, vertical
tab, form feed and carriage return.  In UTF-8 these separators are single
bytes, so words are found in the encoded text.
"""

from __future__ import annotations

import re

import numpy as np

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_SEPARATOR = re.compile(rb"[\x09-\x0d\x20]")
_PIECE = 1 << 20
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

_is_word = np.ones(256, dtype=bool)
_is_word[[0x20, *range(0x09, 0x0E)]] = False
_powers: dict[int, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value."""
    h = (h ^ (h >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> _U(27))) * _U(0x94D049BB133111EB)
    return h ^ (h >> _U(31))


_byte_values = mix(np.arange(1, 257, dtype=_U) * _U(_BASE))


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for later calls."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = max(4096, 1 << (n - 1).bit_length())
        steps = np.full(size, base, dtype=_U)
        steps[0] = 1
        have = _powers[base] = np.cumprod(steps, dtype=_U)
    return have[:n]


def _ranges(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of values[start:end] for each range, from prefix sums."""
    sums = np.zeros(len(values) + 1, dtype=_U)
    np.cumsum(values * _power(_BASE, len(values)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power(_INVERSE, len(values) + 1)[starts])


def lower_ascii(text: bytes) -> bytes:
    """Lower-case A-Z and nothing else."""
    return text.translate(_LOWER)


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash per word, in order.  Long texts are hashed piece by piece."""
    found, at = [], 0
    while at < len(text):
        cut = _SEPARATOR.search(text, at + _PIECE) if len(text) - at > _PIECE else None
        end = cut.start() if cut else len(text)
        data = np.frombuffer(text, dtype=np.uint8, count=end - at, offset=at)
        inside = np.zeros(len(data) + 2, dtype=bool)
        inside[1:-1] = _is_word[data]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        found.append(_ranges(_byte_values[data], edges[::2], edges[1::2]))
        at = end
    return np.concatenate(found) if found else np.empty(0, dtype=_U)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Rolling hash of every `size` consecutive words (empty when there are fewer)."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, dtype=_U)
    starts = np.arange(n)
    return _ranges(words, starts, starts + size)


def shingles(text: bytes | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the text's `size`-word shingles, A-Z lower-cased.

    A text with fewer words is one shingle; one without words has none.
    """
    words = word_hashes(lower_ascii(text or b""))
    return np.unique(window_hashes(words, min(size, len(words)))) if len(words) else words
