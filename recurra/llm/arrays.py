"""Whole-column text kernels: words, shingles and substring hashes over the bytes of an Arrow column.

A text column arrives in tasks as one byte buffer with offsets. These helpers work
on that buffer with NumPy, a few megabytes at a time, so memory stays bounded by
the slice (or by one text, where a single text is longer) and no Python string is
built per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2_000_000

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_POWERS: list[np.ndarray] = [np.ones(1, _U), np.ones(1, _U)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    x = x ^ (x >> _U(30))
    x *= _U(0xBF58476D1CE4E5B9)
    x ^= x >> _U(27)
    x *= _U(0x94D049BB133111EB)
    x ^= x >> _U(31)
    return x


_BYTE_CODES = mix(np.arange(1, 257, dtype=_U) * _U(_BASE))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
#: White space as the ASCII blank and the controls from tab to carriage return.
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, up to n."""
    if len(_POWERS[0]) <= n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(n + 1, base, _U)
            steps[0] = 1
            _POWERS[i] = np.cumprod(steps, dtype=_U)
    return _POWERS[0][: n + 1], _POWERS[1][: n + 1]


class Texts:
    """Consecutive texts of a column as one byte array; text i is data[at[i]:at[i + 1]]."""

    def __init__(self, data: np.ndarray, at: np.ndarray, first: int):
        self.data, self.at, self.first = data, at, first
        self._prefix: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.at) - 1

    def lower(self) -> "Texts":
        """The same texts with A-Z in lower case; other characters stay."""
        return Texts(_LOWER[self.data], self.at, self.first)

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """64-bit hashes of data[start:end], equal for equal bytes, from prefix polynomials."""
        power, inverse = _powers(len(self.data))
        if self._prefix is None:
            self._prefix = np.zeros(len(self.data) + 1, _U)
            np.cumsum(_BYTE_CODES[self.data] * power[:-1], out=self._prefix[1:])
        return mix((self._prefix[end] - self._prefix[start]) * inverse[start])

    def words(self, space: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of all runs without white space, and the first word of each text."""
        blank = space[self.data]
        before, after = np.ones(len(blank), bool), np.ones(len(blank), bool)
        before[1:], after[:-1] = blank[:-1], blank[1:]
        edges = self.at[1:-1]
        before[edges[edges < len(blank)]] = True
        after[edges[edges > 0] - 1] = True
        start, end = np.flatnonzero(before & ~blank), np.flatnonzero(after & ~blank) + 1
        return start, end, np.searchsorted(start, self.at)


def slices(column: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a text column into runs of texts of about ``limit`` bytes; null counts as empty."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset: column.offset + n + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(at, at[first] + limit, "right")) - 1)
        yield Texts(raw[at[first]:at[last]], at[first:last + 1] - at[first], first)
        first = last


def shingles(words: np.ndarray, first_word: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, text by text, and where each text's begin.

    A text with fewer words has one shingle, all of its words; a text without words has none.
    """
    counts = np.diff(first_word)
    many = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    begin = np.concatenate([[0], np.cumsum(many)])
    at = np.arange(begin[-1]) - np.repeat(begin[:-1] - first_word[:-1], many)
    stop = np.repeat(first_word[1:], many)
    out = np.zeros(len(at), _U)
    for k in range(size):
        inside = at + k < stop
        part = words[np.minimum(at + k, len(words) - 1)] if len(words) else words
        out = mix(out * _U(_BASE) + np.where(inside, part, _U(k + 1)))
    return out, begin
