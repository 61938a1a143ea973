"""Hashes of all words of a batch of texts, computed with array operations.

A word is a run of ASCII letters, digits and non-ASCII bytes; A-Z count as
a-z. Hashes are polynomial in the bytes, so any prefix of a word has its hash
at no further cost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_WORD = np.zeros(256, bool)
_IS_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_VALUE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)[_LOWER]

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(kind: str, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), _BASE if kind == "up" else _BASE_INVERSE)
        steps[0] = 1
        _powers[kind] = np.cumprod(steps, dtype=np.uint64)
    return _powers[kind]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return h ^ (h >> np.uint64(29))


class Words:
    """Words of consecutive texts: ``hashes`` per word, ``first`` word per text.

    ``first`` has one more entry than there are texts; the words of text ``i``
    are ``first[i]:first[i + 1]``.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = _IS_WORD[data]
        starts, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
        edges = offsets[(offsets > 0) & (offsets < len(data))]
        starts[edges] = inside[1:-1][edges]
        ends[edges - 1] = inside[1:-1][edges - 1]
        self.starts, self.ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUE[data] * _power("up", len(data))[:len(data)], out=self._sums[1:])
        self.hashes = self.prefixes(None)
        self.first = np.searchsorted(self.starts, offsets)

    def prefixes(self, size: int | None) -> np.ndarray:
        """Hash of each word's first ``size`` bytes (of the whole word if shorter)."""
        ends = self.ends if size is None else np.minimum(self.ends, self.starts + size)
        raw = (self._sums[ends] - self._sums[self.starts]) * _power("down", len(self.data) + 1)[self.starts]
        return mix(raw)


def text_buffers(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Slices of a text column: (first row, end row, bytes, offsets from 0).

    A slice holds about half a megabyte, or one longer text, which bounds the
    memory of the array operations on it.
    """
    texts = texts.cast(pa.large_string())
    n = len(texts)
    if not n:
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + n + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1
        end = min(n, max(end, row + 1))
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def words_of(texts: pa.Array) -> Iterator[tuple[int, int, Words]]:
    """Word hashes of a text column, slice by slice: (first row, end row, words)."""
    for row, end, data, offsets in text_buffers(texts):
        yield row, end, Words(data, offsets)
