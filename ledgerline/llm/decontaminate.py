"""Benchmark passages in documents, found by the q-gram lemma.

A copy of a passage with few edits keeps many of its q-grams, and on nearly one
diagonal: at nearly the same distance from where they stand in the passage.
Shared q-grams are counted in overlapping bands of diagonals. Regions with as
many as the edit budget implies are aligned with the passage within the band.

Case and the amount of white space make no difference. Lengths and edits are in
bytes of UTF-8.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from ledgerline.llm.state import numbered, stored, widened
from ledgerline.llm.words import BASE, LOWER, SPACE, Texts, chunks, mix, powers, read_texts

Q = 12
# A passage found in a document may differ in this share of its length.
EDITS = 0.05
# Copies of shorter passages count only if they are exact and made of whole words.
EXACT_BYTES = 40
# Passages searched for in one pass over the documents, and cells of the first sieve.
BLOCK_BYTES = 4 << 20
SIEVE = 1 << 22


def normalized(texts: Texts) -> tuple[Texts, np.ndarray]:
    """``texts`` in lower case with single spaces, and each byte's place in the original."""
    space = SPACE[texts.data]
    kept = np.ones(len(space), bool)
    kept[1:] = ~(space[1:] & space[:-1])
    at = np.flatnonzero(kept)
    data = np.where(space, 32, LOWER[texts.data]).astype(np.uint8)[at]
    return Texts(data, np.searchsorted(at, texts.bounds)), at


def grams(data: np.ndarray) -> np.ndarray:
    """Codes of the ``Q`` bytes from each position on."""
    if len(data) < Q:
        return np.zeros(0, np.uint64)
    step = powers(BASE, 9)
    two = data[:-1] + data[1:] * step[1]
    four = two[:-2] + two[2:] * step[2]
    eight = four[:-4] + four[4:] * step[4]
    return mix(eight[:-4] + four[8:] * step[8])


def whole_words(data: np.ndarray, start: int, end: int) -> bool:
    """Whether no word of ``data`` goes on beyond the ends of a stretch."""

    def inside(at: int) -> bool:
        """Whether a word runs from the byte before ``at`` into the one there."""
        return 0 < at < len(data) and all(byte >= 128 or chr(byte).isalnum() for byte in data[at - 1 : at + 1].tolist())

    return not inside(start) and not inside(end)


class Passages:
    """An index of passages by their q-grams."""

    def __init__(self, items: list[tuple[object, str]]):
        texts, _ = normalized(read_texts(pa.array([text.strip() for _, text in items], pa.string())))
        self.ids = [item for item, _ in items]
        self.texts = [texts.data[a:b] for a, b in zip(texts.bounds, texts.bounds[1:], strict=False)]
        length = np.array([len(x) for x in self.texts])
        self.budget = np.minimum((length * EDITS).astype(int), np.maximum(length - Q, 0) // Q)
        self.budget[length < EXACT_BYTES] = 0
        self.least = np.maximum(length + 1 - Q - self.budget * Q, 1)
        found = [grams(x.astype(np.uint64)) for x in self.texts]
        code = np.concatenate([np.zeros(0, np.uint64), *found])
        order = np.argsort(code, kind="stable")
        self.item = np.repeat(np.arange(len(items)), [len(x) for x in found])[order]
        self.place = np.concatenate([np.zeros(0, int), *(np.arange(len(x)) for x in found)])[order].astype(int)
        self.codes, self.first, self.times = np.unique(code[order], return_index=True, return_counts=True)
        self.sieve = np.zeros(SIEVE, bool)
        self.sieve[(code % np.uint64(SIEVE)).astype(int)] = True

    def search(self, texts: Texts) -> Iterator[tuple[int, int, int, int, int]]:
        """(text, passage, start, end, edits) of each copy; positions in bytes of the original."""
        plain, origin = normalized(texts)
        code = grams(plain.data.astype(np.uint64))
        at = np.flatnonzero(self.sieve[(code % np.uint64(SIEVE)).astype(int)])
        which = np.searchsorted(self.codes, code[at]).clip(max=len(self.codes) - 1)
        hit = self.codes[which] == code[at]
        at, which = at[hit], which[hit]
        text = np.searchsorted(plain.bounds, at, side="right") - 1
        inside = at + Q <= plain.bounds[text + 1]
        at, which, text = at[inside], which[inside], text[inside]
        times = self.times[which]
        post = np.repeat(self.first[which] - np.cumsum(times) + times, times) + np.arange(times.sum())
        item, text = self.item[post], np.repeat(text, times)
        diagonal = np.repeat(at, times) - self.place[post] - plain.bounds[text] + len(plain.data)
        width = self.budget[item] + 1
        bands = 2 * len(plain.data) + 2
        for shift in (0, 1):  # each diagonal lies in two bands
            band = diagonal // width - shift
            key = (text * len(self.ids) + item) * bands + band + 1
            keys, count = np.unique(key, return_counts=True)
            owner = keys // bands
            enough = count >= self.least[owner % len(self.ids)]
            for number, low in zip(owner[enough].tolist(), (keys[enough] % bands - 1).tolist(), strict=True):
                of, passage = divmod(number, len(self.ids))
                first = low * (int(self.budget[passage]) + 1) - len(plain.data)
                start, stop = plain.bounds[of], plain.bounds[of + 1]
                if found := self.align(passage, plain.data[start:stop], first):
                    a, b, edits = found
                    yield of, passage, *(int(origin[start + x] - texts.bounds[of]) for x in (a, b - 1)), edits

    def align(self, passage: int, data: np.ndarray, first: int) -> tuple[int, int, int] | None:
        """Start, end and edits of the passage's best copy on the band's diagonals, if within budget."""
        text, budget = self.texts[passage], int(self.budget[passage])
        low, high = first - budget, first + 3 * budget + 3
        region = data[max(low, 0) : max(high + len(text), 0)]
        exact = region.tobytes().find(text.tobytes())
        while exact >= 0:
            a = max(low, 0) + exact
            if len(text) >= EXACT_BYTES or whole_words(data, a, a + len(text)):
                return a, a + len(text), 0
            exact = region.tobytes().find(text.tobytes(), exact + 1)
        if not budget:
            return None
        # Cell d of row i: edits between the passage's first i bytes and a stretch ending on diagonal d.
        padded = np.full(high - low + len(text), 0, np.uint8)
        padded[max(-low, 0) : max(-low, 0) + len(region)] = region[: len(padded) - max(-low, 0)]
        across = np.arange(high - low)
        cost, start = np.zeros(len(across), int), across.copy()
        for i, byte in enumerate(text):
            change = cost + (padded[i : i + len(across)] != byte)
            skip = np.append(cost[1:] + 1, len(text))
            cost, source = np.minimum(change, skip), np.where(change <= skip, across, np.minimum(across + 1, across[-1]))
            level = cost - across
            best = np.minimum.accumulate(level)
            new = np.concatenate([[True], level[1:] < best[:-1]])
            source = source[np.maximum.accumulate(np.where(new, across, 0))]
            cost, start = best + across, start[source]
        end = int(np.argmin(cost))
        if cost[end] > budget:
            return None
        a, b = max(low + int(start[end]), 0), min(low + end + len(text), len(data))
        return (a, b, int(cost[end])) if a < b else None


def blocks(items: Iterable[tuple[object, str]], least_bytes: int) -> Iterator[list[tuple[object, str]]]:
    """``items`` of ``least_bytes`` or more in lists of bounded size."""
    held: list[tuple[object, str]] = []
    size = 0
    for item, text in items:
        n = len((text or "").strip().encode())
        if n >= least_bytes:
            if size + n > BLOCK_BYTES and held:
                yield held
                held, size = [], 0
            held.append((item, text))
            size += n
    if held:
        yield held


def copied_passages(
    docs: DataFrame, text: str, passages: DataFrame, item: str, passage: str, least_bytes: int = Q
) -> DataFrame:
    """One row for each copy of a passage in a text: ``docs`` without the text, and the copy.

    Adds ``item`` (the passage's id), ``start`` and ``end`` (bytes of the text)
    and ``edits``. A copy differs from the passage in at most ``EDITS`` of its
    length; passages under ``EXACT_BYTES`` must be copied exactly, as whole words.
    Texts without copies, null and empty ones give no rows; repeated rows give
    theirs each. Passages under ``least_bytes``, ``Q`` or more, can't be told from
    chance and are left out; repeated ones are found each. Passages are searched
    for in blocks, each in one pass over the documents, so there may be any
    number. The copies of each block are stored before the next one is indexed.
    """
    kept = [name for name in docs.columns if name not in (text, item, "start", "end", "edits")]
    source = docs.select(*kept, text)
    kind = dict(passages.dtypes)[item]
    schema = widened(docs.select(*kept).schema, {item: kind, "start": "long", "end": "long", "edits": "long"})
    type_of_item = to_arrow_type(passages.schema[item].dataType)

    def searched(index: Passages) -> DataFrame:
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in chunks(batch, text):
                    best: dict[tuple[int, int, int], tuple[int, int, int]] = {}
                    for of, number, start, end, edits in index.search(read_texts(part.column(text))):
                        best.setdefault((of, number, end), (start, end + 1, edits))
                    row = pa.array([key[0] for key in best], pa.int64())
                    ids = pa.array([index.ids[key[1]] for key in best], type_of_item)
                    places = [pa.array([x[i] for x in best.values()], pa.int64()) for i in range(3)]
                    columns = [part.column(k).take(row) for k in kept]
                    yield pa.RecordBatch.from_arrays([*columns, ids, *places], names=schema.names)

        return source.mapInArrow(search, schema)

    rows = ((row[0], row[1]) for row in passages.select(item, F.col(passage)).toLocalIterator())
    found = docs.sparkSession.createDataFrame([], schema)
    for block in blocks(rows, max(least_bytes, Q)):
        found = found.union(stored(searched(Passages(block))))
    return found


def without_passages(docs: DataFrame, text: str, passages: DataFrame, passage: str) -> DataFrame:
    """``docs`` but for rows with a copy of a passage. See ``copied_passages``."""
    rows = numbered(docs)
    items = passages.select(F.lit(0).alias("item"), F.col(passage).alias("passage"))
    judged = rows.select("__row", F.col(text).alias("text"))
    copies = copied_passages(judged, "text", items, "item", "passage").select("__row").distinct()
    return rows.join(copies, "__row", "left_anti").drop("__row")
