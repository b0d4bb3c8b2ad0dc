"""Words, lines and word windows of many texts at once, as numpy arrays.

Texts are read straight from Arrow buffers as UTF-8 bytes and worked on in blocks of about a
megabyte, so memory does not follow the number of rows in an Arrow batch. A word is a
longest run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return. Spans are compared by 64-bit hashes that are the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK = 1 << 20
_U = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1

IN_WORD = np.ones(256, dtype=bool)
IN_WORD[[9, 10, 11, 12, 13, 32]] = False

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others (one to one)."""
    h = h ^ (h >> _U(30))
    h = h * _U(0xBF58476D1CE4E5B9)
    h = h ^ (h >> _U(27))
    h = h * _U(0x94D049BB133111EB)
    return h ^ (h >> _U(31))


_LETTER = mix(np.arange(1, 257, dtype=_U) * _U(_BASE))
_PLACE = mix(np.arange(1001, 1065, dtype=_U) * _U(_BASE)) | _U(1)


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, _U(_BASE)), np.full(n, _U(pow(_BASE, -1, 1 << 64)))
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


class Texts(NamedTuple):
    """Texts ``lo`` to ``hi`` of a column: their bytes, and where each begins and ends."""

    lo: int
    hi: int
    data: np.ndarray
    bounds: np.ndarray


def text_blocks(column: pa.Array, limit: int = BLOCK) -> Iterator[Texts]:
    """Cut a text column into runs of whole texts of about ``limit`` bytes; a longer text
    comes alone. A null is an empty text."""
    if column.null_count:
        column = column.fill_null("")
    binary = column.cast(pa.large_binary())
    n = len(binary)
    if not n:
        return
    ends = np.frombuffer(binary.buffers()[1], dtype=np.int64)[binary.offset : binary.offset + n + 1]
    raw = binary.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.empty(0, np.uint8)
    lo = 0
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(ends, ends[lo] + limit, "right")) - 1)
        yield Texts(lo, hi, data[ends[lo] : ends[hi]], ends[lo : hi + 1] - ends[lo])
        lo = hi


def word_spans(texts: Texts, in_word: np.ndarray = IN_WORD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each word begins and ends, and the index of each text's first word (with the
    number of words as the last entry). ``in_word`` tells for each byte whether words hold it."""
    data, bounds = texts.data, texts.bounds
    if not len(data):
        none = np.empty(0, np.int64)
        return none, none, np.zeros(len(bounds), np.int64)
    inside = in_word[data]
    gap = np.ones(len(data) + 1, dtype=bool)
    gap[1:-1] = ~(inside[1:] & inside[:-1])
    gap[bounds] = True  # a word does not run on into the next text
    starts = np.flatnonzero(inside & gap[:-1])
    ends = np.flatnonzero(inside & gap[1:]) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; spans are in order and do not overlap."""
    out = np.empty(len(starts), _U)
    i = 0
    while i < len(starts):
        a = int(starts[i])
        j = max(i + 1, int(np.searchsorted(ends, a + BLOCK, "right")))
        size = int(ends[j - 1]) - a
        up, down = _powers(max(BLOCK, size) + 1)
        sums = np.zeros(size + 1, _U)
        np.cumsum(_LETTER[data[a : a + size]] * up[:size], out=sums[1:])
        s, e = starts[i:j] - a, ends[i:j] - a
        out[i:j] = mix((sums[e] - sums[s]) * down[s] + (e - s).astype(_U) * _PLACE[0])
        i = j
    return out


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` successive words (empty if there are fewer)."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, _U)
    total = np.zeros(n, _U)
    for k in range(size):
        total += words[k : k + n] * _PLACE[k]
    return mix(total)


def owners(first: np.ndarray) -> np.ndarray:
    """The text that each item belongs to, from the index of each text's first item."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))
