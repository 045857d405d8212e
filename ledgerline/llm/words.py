"""Words of whole texts as numpy arrays, without a Python object per word.

A word is a run of bytes other than the space and the controls 9 to 13. Words,
lines and shingles are named by 64-bit hashes of their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes held as arrays at once; a longer text is a chunk of its own.
CHUNK_BYTES = 1 << 20

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)

SPACE = np.zeros(256, dtype=bool)
SPACE[[32, *range(9, 14)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_powers = {BASE: np.ones(1, np.uint64), INVERSE: np.ones(1, np.uint64)}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = np.asarray(x, dtype=np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Texts:
    """Some texts of a column: their bytes end to end, and where each begins."""

    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """The sum of per-byte ``flags`` in each text."""
        return sums_between(flags, self.bounds)

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the byte spans [start, end)."""
        if not len(self.data):
            return np.zeros(len(start), np.uint64)
        n = len(self.data) + 1
        sums = np.zeros(n, np.uint64)
        np.cumsum(BYTE_CODES[self.data] * powers(BASE, n)[1:], dtype=np.uint64, out=sums[1:])
        return mix((sums[end] - sums[start]) * powers(INVERSE, n)[start])

    def words(self, breaks: np.ndarray | None = None) -> Words:
        """The words in order. ``breaks``: byte positions where another word begins within a run."""
        solid = ~SPACE[self.data]
        edge = np.zeros(len(solid) + 1, bool)
        edge[self.bounds] = True
        if breaks is not None:
            edge[breaks] = True
        before = np.concatenate([[False], solid])
        after = np.concatenate([solid, [False]])
        start = np.flatnonzero(after & (~before | edge))
        end = np.flatnonzero(before & (~after | edge))
        text = np.searchsorted(self.bounds, start, side="right") - 1
        return Words(self, start, end, text, self.spans(start, end))


@dataclass
class Words:
    """Words of ``texts``: byte positions, index of the text, hash."""

    texts: Texts
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray

    def counts(self) -> np.ndarray:
        """Words in each text."""
        return np.bincount(self.text, minlength=len(self.texts))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``size`` words inside one text."""
        n = max(len(self.hash) - size + 1, 0)
        code = np.zeros(n, np.uint64)
        for i in range(size):
            code = code * BASE + self.hash[i : i + n]
        first = np.flatnonzero(self.text[:n] == self.text[size - 1 : size - 1 + n])
        return first, mix(code[first])

    def shingles(self, size: int) -> Iterator[np.ndarray]:
        """Each text's distinct windows of ``size`` words, ascending.

        A text with fewer words has its whole sequence as the only one; a text
        without words has none.
        """
        first, code = self.windows(size)
        bounds = np.searchsorted(self.text[first], np.arange(len(self.texts) + 1))
        words = np.searchsorted(self.text, np.arange(len(self.texts) + 1))
        for i in range(len(self.texts)):
            if bounds[i] < bounds[i + 1]:
                yield np.unique(code[bounds[i] : bounds[i + 1]])
            else:
                few = self.hash[words[i] : words[i + 1]]
                whole = np.cumsum(few * powers(BASE, size)[: len(few)], dtype=np.uint64)[-1:]
                yield mix(whole ^ np.uint64(len(few)))


def sums_between(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between neighbouring ``bounds``."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, dtype=np.int64, out=sums[1:])
    return np.diff(sums[bounds])


def offsets(column: pa.Array) -> np.ndarray:
    """Byte offsets of a string or binary column without nulls."""
    kind = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    if not len(column):
        return np.zeros(1, np.int64)
    found = np.frombuffer(column.buffers()[1], kind)[column.offset : column.offset + len(column) + 1]
    return found.astype(np.int64)


def read_texts(column: pa.Array, lower: bool = False) -> Texts:
    """A string column's bytes as arrays; null counts as empty. ``lower``: A-Z become a-z."""
    column = pc.fill_null(column, "")
    at = offsets(column)
    held = column.buffers()[2] if len(column) else None
    data = np.frombuffer(held, np.uint8)[at[0] : at[-1]] if held and at[-1] > at[0] else np.zeros(0, np.uint8)
    return Texts(LOWER[data] if lower else data, at - at[0])


def chunks(batch: pa.RecordBatch, column: str, size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` with about ``size`` bytes of ``column`` each, whole rows only."""
    at = offsets(pc.fill_null(batch.column(column), ""))
    row = 0
    while row < batch.num_rows:
        stop = max(int(np.searchsorted(at, at[row] + size, side="right")) - 1, row + 1)
        yield batch.slice(row, stop - row)
        row = stop
