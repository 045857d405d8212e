"""Packing token sequences into fixed windows by non-negative least squares.

Lengths are rounded up to a grid. All ways to fill a window with up to three
lengths are enumerated, and least squares finds how often to use each so that
together they use up the corpus's histogram of lengths. Every task fills windows
by this mix, and packs what is left over greedily.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.state import widened
from ledgerline.llm.words import LOWER, Texts, chunks, read_texts

WINDOW = 4096
# Steps of the length grid in a window.
GRID = 256
# Pieces that a task is given.
PIECES_PER_TASK = 20_000
# Token ids that a task holds at once, to pack them together.
TOKENS_TOGETHER = 4_000_000
# Token ids of so many different words are kept by each worker.
HELD_WORDS = 1_000_000
# Marks that a tokenizer always parts from the letter before them.
MARKS = np.isin(np.arange(256), list(b".,;:!?()"))
# Words of these letters alone need no normalising and are one unit of the vocabulary's merges.
PLAIN = re.compile("[a-zß-öø-ÿ]+")
# Byte-level vocabularies write each byte as a printable character.
BYTE_LETTERS = {byte: chr(byte + 162) for byte in range(128, 161)} | {173: chr(323)}


def _with_room(values: np.ndarray, n: int) -> np.ndarray:
    """``values``, lengthened to hold at least ``n``."""
    return values if n <= len(values) else np.concatenate([values, np.zeros(max(n, len(values)), values.dtype)])


class WordTokens:
    """Token ids of texts, encoding each different word once.

    For byte-level tokenizers that ignore case and white space and never join
    letters with the marks after them.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.clear()

    def clear(self) -> None:
        # Hashes of the words, ascending, and each one's place in ``ends``: a few bytes a word.
        self.codes = np.zeros(0, np.uint64)
        self.slots = np.zeros(0, np.int32)
        self.ids = np.zeros(1 << 16, np.uint32)
        self.ends = np.zeros(1 << 16, np.int64)

    def _ids(self, word: bytes) -> list[int]:
        """Token ids of one word. Plain small letters need no normalising."""
        if word.isalpha() and word.islower():
            return [token.id for token in self.tokenizer.model.tokenize(word.decode("ascii"))]
        text = word.decode()
        if PLAIN.fullmatch(text):
            letters = word.decode("latin-1").translate(BYTE_LETTERS)
            return [token.id for token in self.tokenizer.model.tokenize(letters)]
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _add(self, codes: np.ndarray, words: list[bytes]) -> None:
        found = [self._ids(word) for word in words]
        first, used = len(self.slots), int(self.ends[len(self.slots)])
        at = np.searchsorted(self.codes, codes)
        self.codes = np.insert(self.codes, at, codes)
        self.slots = np.insert(self.slots, at, np.arange(first, first + len(codes)))
        ends = used + np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))
        if len(found):
            self.ids = _with_room(self.ids, int(ends[-1]))
            self.ids[used : ends[-1]] = np.fromiter(chain.from_iterable(found), np.uint32, int(ends[-1]) - used)
            self.ends = _with_room(self.ends, first + len(found) + 1)
            self.ends[first + 1 : first + len(found) + 1] = ends

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end, and the bounds of each text in them."""
        data = texts.data
        if b"<|" not in data.tobytes():  # else it may hold special tokens, which are case-sensitive
            data = LOWER[data]
        letters = (data[:-1] >= 97) & (data[:-1] <= 122)
        # The second byte of À to ÿ, but for the signs × and ÷.
        letters[1:] |= (data[:-2] == 0xC3) & (data[1:-1] != 0x97) & (data[1:-1] != 0xB7)
        words = Texts(data, texts.bounds).words(np.flatnonzero(letters & MARKS[data[1:]]) + 1)
        codes, first, which = np.unique(words.hash, return_index=True, return_inverse=True)
        if len(self.slots) > HELD_WORDS:
            self.clear()
        new = np.flatnonzero(np.searchsorted(self.codes, codes) == np.searchsorted(self.codes, codes, side="right"))
        raw = data.tobytes()
        spans = zip(words.start[first[new]].tolist(), words.end[first[new]].tolist(), strict=True)
        self._add(codes[new], [raw[start:end] for start, end in spans])
        slot = self.slots[np.searchsorted(self.codes, codes)][which]
        start, size = self.ends[slot], self.ends[slot + 1] - self.ends[slot]
        at = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.repeat(start - at[:-1], size) + np.arange(at[-1])]
        return ids, at[np.searchsorted(words.text, np.arange(len(texts) + 1))]


@lru_cache(maxsize=2)
def word_tokens(path: str) -> WordTokens:
    """One tokenizer for all tasks of a worker process."""
    return WordTokens(path)


def token_pieces(docs: DataFrame, text: str, tokenizer: str, end_id: int, window: int = WINDOW) -> DataFrame:
    """The tokens of each text and then ``end_id``, cut into pieces of ``window`` at most.

    Replaces the text by ``start`` (ids before the piece), ``length``, ``ids``
    (unsigned 32-bit, little-endian) and ``doc_tokens``. A null or empty text is
    its ``end_id`` alone. ``tokenizer`` is the path of the tokenizer's file on
    every machine. Repeated rows are cut each.
    """
    source = docs.drop("start", "length", "ids", "doc_tokens")
    kept = [name for name in source.columns if name != text]
    added = {"start": "long", "length": "long", "ids": "binary", "doc_tokens": "long"}

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokens(tokenizer)
        for batch in batches:
            for part in chunks(batch, text):
                ids, at = encoder.encode(read_texts(part.column(text)))
                ids = np.insert(ids, at[1:], end_id).astype("<u4")
                at = at + np.arange(len(at))
                size = np.diff(at)
                pieces = -(-size // window)
                row = np.repeat(np.arange(len(size)), pieces)
                start = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * window
                length = np.minimum(size[row] - start, window)
                ends = np.concatenate([[0], np.cumsum(length * 4)]).astype(np.int32)
                held = pa.Array.from_buffers(
                    pa.binary(), len(row), [None, pa.py_buffer(ends.tobytes()), pa.py_buffer(ids.tobytes())]
                )
                columns = [part.column(k).take(pa.array(row)) for k in kept]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(start), pa.array(length), held, pa.array(size[row])], names=[*kept, *added]
                )

    return source.mapInArrow(cut, widened(source.drop(text).schema, added))


def fillings(grid: int = GRID) -> np.ndarray:
    """All ways to fill ``grid`` steps with one to three lengths; unused places are 0."""
    found = [(grid, 0, 0), *((a, grid - a, 0) for a in range(1, grid // 2 + 1))]
    found += [(a, b, grid - a - b) for a in range(1, grid // 3 + 1) for b in range(a, (grid - a) // 2 + 1)]
    return np.array(found)


def least_squares(columns: np.ndarray, target: np.ndarray, rounds: int = 2000) -> np.ndarray:
    """Non-negative ``x`` with the least squared difference of ``columns @ x`` and ``target``.

    The active-set method: the most promising variable joins the free ones, and
    those that the free solution would make negative leave them.
    """
    x = np.zeros(columns.shape[1])
    free = np.zeros(len(x), bool)
    for _ in range(rounds):
        slope = columns.T @ (target - columns @ x)
        slope[free] = 0
        if slope.max() <= 1e-9 * max(np.abs(target).max(), 1):
            break
        free[np.argmax(slope)] = True
        while free.any():
            at = np.flatnonzero(free)
            best = np.linalg.lstsq(columns[:, at], target, rcond=None)[0]
            if best.min() > 0:
                x[:] = 0
                x[at] = best
                break
            low = best <= 0
            step = np.min(x[at][low] / np.maximum(x[at][low] - best[low], 1e-300))
            x[at] += step * (best - x[at])
            gone = at[(x[at] <= 1e-12) & low]
            gone = gone if len(gone) else at[[np.argmin(best)]]
            x[gone] = 0
            free[gone] = False
    return x


def mix_of_fillings(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fillings and how often to use each, for a histogram of grid lengths (from 0 to the grid's size)."""
    ways = fillings(len(lengths) - 1)
    uses = np.zeros((len(lengths), len(ways)))
    for place in ways.T:
        np.add.at(uses, (place, np.arange(len(ways))), 1)
    times = least_squares(uses[1:], lengths[1:].astype(float))
    used = np.flatnonzero(times)
    return ways[used], times[used]


def packed(length: np.ndarray, ways: np.ndarray, times: np.ndarray, window: int, grid: int = GRID) -> np.ndarray:
    """The sequence number of each piece. ``times``: how often to use each of the ``ways``."""
    step = window // grid
    size = -(-length // step)
    order = np.argsort(size, kind="stable")
    end = np.cumsum(np.bincount(size, minlength=grid + 1))
    next_of = end - np.bincount(size, minlength=grid + 1)
    sequence = np.full(len(length), -1)
    made = 0
    for way, n in zip(ways, np.floor(times).astype(int), strict=True):
        parts, each = np.unique(way[way > 0], return_counts=True)
        n = min(n, int(((end - next_of)[parts] // each).min()))
        for part in way[way > 0]:
            sequence[order[next_of[part] : next_of[part] + n]] = made + np.arange(n)
            next_of[part] += n
        made += n
    left = [order[a:b].tolist() for a, b in zip(next_of, end, strict=True)]
    filled = sum(1 << size for size, pieces in enumerate(left) if pieces)  # a bit for each size still there
    while filled:
        room = window
        while fits := filled & ((2 << (room // step)) - 1):
            size_now = fits.bit_length() - 1
            piece = left[size_now].pop()
            sequence[piece] = made
            room -= int(length[piece])
            if not left[size_now]:
                filled ^= 1 << size_now
        made += 1
    return sequence


def shares(batches: Iterator[pa.RecordBatch], length: str, most: int = TOKENS_TOGETHER) -> Iterator[list[pa.RecordBatch]]:
    """The rows of ``batches`` in order, in lists whose lengths sum up to about ``most``."""
    held: list[pa.RecordBatch] = []
    tokens = 0
    for batch in batches:
        ends = np.cumsum(batch.column(length).to_numpy())
        row = 0
        while row < batch.num_rows:
            before = int(ends[row - 1]) if row else 0
            stop = max(int(np.searchsorted(ends, before + most - tokens, side="right")), row + 1)
            held.append(batch.slice(row, stop - row))
            tokens += int(ends[min(stop, batch.num_rows) - 1]) - before
            row = stop
            if row < batch.num_rows or tokens >= most:
                yield held
                held, tokens = [], 0
    if held:
        yield held


def packed_pieces(pieces: DataFrame, length: str = "length", window: int = WINDOW) -> DataFrame:
    """``pieces`` with ``sequence_id`` and the piece's ``offset`` in its sequence.

    Lengths are 1 to ``window``. ``pieces`` is read twice, so it should be a
    stored table. Each task packs its own pieces, a bounded number of ids at a time;
    sequence numbers are unique but not gapless. An empty table gives an empty one. Columns of the added names
    are replaced.
    """
    source = pieces.drop("sequence_id", "offset")
    step = window // GRID
    found = source.groupBy(F.ceil(F.col(length) / step).cast("int").alias("size")).count().collect()
    lengths = np.zeros(GRID + 1)
    for size, n in found:
        lengths[size] = n
    total = int(lengths.sum())
    ways, times = mix_of_fillings(lengths)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_tokens.cache_clear()  # a worker that encoded texts before needs its words no more
        made = TaskContext.get().partitionId() << 33
        for held in shares(batches, length):
            table = pa.Table.from_batches(held)
            size = table.column(length).to_numpy()
            sequence = packed(size, ways, times * len(size) / total, window)
            order = np.argsort(sequence, kind="stable")
            before = np.cumsum(size[order]) - size[order]
            first = np.searchsorted(sequence[order], sequence[order])
            offset = np.empty(len(size), np.int64)
            offset[order] = before - before[first]
            table = table.append_column("sequence_id", pa.array(made + sequence)).append_column("offset", pa.array(offset))
            made += int(sequence.max()) + 1
            yield from table.to_batches(max_chunksize=1000)
            del held, table

    added = {"sequence_id": "long", "offset": "long"}
    return source.coalesce(-(-total // PIECES_PER_TASK) or 1).mapInArrow(pack, widened(source.schema, added))
