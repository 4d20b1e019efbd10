"""Hashes of words and of word windows, computed with numpy on whole Arrow batches.

A word is a maximal run of bytes other than ASCII white space (0x20, 0x09 to
0x0D). Its hash is a polynomial over random byte values modulo 2**64, taken
from prefix sums, so no Python object is made per word. Window hashes roll the
word hashes on in the same way (Rabin-Karp).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at a time; the working arrays take about 60 times as much.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, np.uint64(base))
    out[0] = 1
    return np.multiply.accumulate(out)


class WordHasher:
    """Hashes the words of many texts; hashers of different seeds are independent."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        self._values = rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self._base = (_BASE + 8 * seed) % (1 << 64)
        self._up = self._down = np.ones(1, np.uint64)

    def _reserve(self, n: int) -> None:
        if len(self._up) < n:
            self._up = _powers(self._base, n)
            self._down = _powers(pow(self._base, -1, 1 << 64), n)

    def words(self, data: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hash and start of each word in ``data``; no word runs across a position in ``breaks``."""
        n = len(data)
        if not n:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        self._reserve(n)
        inside = ~_SPACE[data]
        cut = np.zeros(n + 1, bool)
        cut[breaks] = True
        cut[[0, n]] = True
        before = np.concatenate([[False], inside])
        after = np.concatenate([inside, [False]])
        starts = np.flatnonzero(after & (~before | cut))
        ends = np.flatnonzero(before & (~after | cut))
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(self._values[data] * self._up[:n], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * self._down[starts]), starts


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit result."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(32))


def windows(words: np.ndarray, width: int) -> np.ndarray:
    """Rolling hash of every ``width`` consecutive words, joined from windows of doubling width."""
    n = len(words) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out, done, part, size = np.zeros(n, np.uint64), 0, words, 1
    while width >> (size.bit_length() - 1):
        if width & size:
            out = out * np.uint64(pow(_BASE, size, 1 << 64)) + part[done : done + n]
            done += size
        step = np.uint64(pow(_BASE, size, 1 << 64))
        part = part[: len(part) - size] * step + part[size:] if len(part) > size else part[:0]
        size *= 2
    return mix(out)


def hashed_rows(texts: pa.Array, hasher: WordHasher) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, word hashes, word offsets) for runs of rows of about SLICE_BYTES.

    Row ``first + i`` holds the words ``offsets[i]`` to ``offsets[i + 1]``. NULL
    counts as an empty text. A text above SLICE_BYTES is hashed piecewise and
    comes as a run of its own.
    """
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(at, at[row] + SLICE_BYTES, "right")) - 1)
        piece = data[at[row] : at[last]]
        if len(piece) > 2 * SLICE_BYTES:
            words = np.concatenate([hasher.words(part, np.empty(0, np.int64))[0] for part in _pieces(piece)])
            yield row, words, np.array([0, len(words)])
        else:
            breaks = at[row : last + 1] - at[row]
            words, starts = hasher.words(piece, breaks)
            yield row, words, np.searchsorted(starts, breaks)
        row = last


def _pieces(data: np.ndarray) -> Iterator[np.ndarray]:
    """``data`` cut at white space into parts of SLICE_BYTES, or longer where one word is."""
    start = 0
    while start < len(data):
        end = start + SLICE_BYTES
        while end < len(data) and not (gaps := np.flatnonzero(_SPACE[data[end : end + SLICE_BYTES]])).size:
            end += SLICE_BYTES
        end = min(len(data), end + int(gaps[0]) if end < len(data) else end)
        yield data[start:end]
        start = end
