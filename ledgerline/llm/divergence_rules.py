"""Quality rules by distribution divergence.

Clean prose of a language uses characters and common words at steady rates.
The rates of every language are counted over the whole corpus; a document far
from all of them, by the Jensen-Shannon distance, is rejected. A language needs
enough texts to be a reference, so that no text is compared with itself.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.state import stored, widened
from ledgerline.llm.words import SPACE, Texts, Words, chunks, mix, read_texts, sums_between

# Character classes: a-z, A-Z, digit, white space, sentence mark, other ASCII,
# and characters of two, three and four UTF-8 bytes.
CLASSES = 9
SENTENCE_MARKS = b".,;:!?'\"()-"
SYMBOLS = b"#*$%&|<>"
# Words are counted by hash in so many slots; a frequent word fills its slot.
SLOTS = 2048
COMMON_WORDS = 100
# Each task hands on the counts of so many languages at once.
HELD_LANGUAGES = 500


def _class_table() -> np.ndarray:
    kind = np.full(256, 5)
    kind[97:123], kind[65:91], kind[48:58] = 0, 1, 2
    kind[SPACE] = 3
    kind[list(SENTENCE_MARKS)] = 4
    kind[0x80:0xC0] = CLASSES  # later bytes of a character
    kind[0xC0:0xE0], kind[0xE0:0xF0], kind[0xF0:] = 6, 7, 8
    return kind


CLASS_OF = _class_table()
IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


@dataclass
class References:
    """Of each language: its name, character-class rates and, by word slot, common-word rates."""

    names: list[str]
    characters: np.ndarray
    words: np.ndarray


def class_counts(texts: Texts) -> np.ndarray:
    """Characters of each class, one row per text."""
    text = np.repeat(np.arange(len(texts)), np.diff(texts.bounds))
    kind = CLASS_OF[texts.data]
    found = np.bincount(text * (CLASSES + 1) + kind, minlength=len(texts) * (CLASSES + 1))
    return found.reshape(len(texts), CLASSES + 1)[:, :CLASSES]


def slots(words: Words) -> np.ndarray:
    return (words.hash % np.uint64(SLOTS)).astype(np.int64)


def language_references(
    docs: DataFrame,
    text: str = "text",
    language: str = "lang",
    least_texts: int = 20,
    least_words: int = 1000,
    most: int = 250,
) -> References:
    """Count every text of ``docs`` into its language's histograms.

    Rows without a language count for none. A language is a reference if it has
    ``least_texts`` texts with words and ``least_words`` words; of more than
    ``most`` such languages, those with the most words are. What reaches the
    driver is one histogram of fixed length for each of them.
    """
    schema = "language string, slot int, n long"
    size = SLOTS + CLASSES + 1  # the last one counts texts

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(size, np.int64))

        def counted() -> Iterator[pa.RecordBatch]:
            for name, counts in held.items():
                at = np.flatnonzero(counts)
                yield pa.record_batch(
                    [pa.array([name] * len(at), pa.string()), pa.array(at, pa.int32()), pa.array(counts[at])],
                    names=["language", "slot", "n"],
                )
            held.clear()

        for batch in batches:
            for part in chunks(batch, "text"):
                words = read_texts(part.column("text"), lower=True).words()
                kinds = class_counts(read_texts(part.column("text")))
                names = part.column("language").to_pylist()
                for name in set(names) - {None}:
                    own = np.array([x == name for x in names])
                    held[name][:SLOTS] += np.bincount(slots(words)[own[words.text]], minlength=SLOTS)
                    held[name][SLOTS:-1] += kinds[own].sum(axis=0)
                    held[name][-1] += (words.counts()[own] > 0).sum()
                if len(held) > HELD_LANGUAGES:
                    yield from counted()
        yield from counted()

    counts = stored(
        docs.select(F.col(text).alias("text"), F.col(language).alias("language"))
        .mapInArrow(count, schema)
        .groupBy("language", "slot")
        .agg(F.sum("n").alias("n"))
    )
    words = F.sum(F.when(F.col("slot") < SLOTS, F.col("n")))
    texts = F.sum(F.when(F.col("slot") == size - 1, F.col("n")))
    known = (
        counts.groupBy("language")
        .agg(words.alias("words"), texts.alias("texts"))
        .where((F.col("words") >= least_words) & (F.col("texts") >= least_texts))
        .orderBy(F.desc("words"), "language")
        .limit(most)
    )
    found = counts.join(F.broadcast(known.select("language")), "language").toPandas()
    codes, names = found["language"].factorize(sort=True)
    table = np.zeros((len(names), size))
    table[codes, found["slot"]] = found["n"]
    rates = table[:, :SLOTS] / table[:, :SLOTS].sum(axis=1, keepdims=True)
    for row in rates:  # all but the common words together make up the rest
        row[np.argsort(-row, kind="stable")[COMMON_WORDS:]] = 0
    characters = table[:, SLOTS:-1] / table[:, SLOTS:-1].sum(axis=1, keepdims=True)
    return References(list(names), characters, rates)


def jensen_shannon(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Distance (0 to 1) of each row of ``p`` from the distribution ``q``."""
    middle = (p + q) / 2

    def divergence(a: np.ndarray) -> np.ndarray:
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.where(a > 0, a * np.log2(a / middle), 0).sum(axis=1)

    return np.sqrt(np.clip((divergence(p) + divergence(np.broadcast_to(q, p.shape))) / 2, 0, 1))


def distances(texts: Texts, words: Words, references: References) -> tuple[np.ndarray, np.ndarray]:
    """Character and common-word distance of each text from the language nearest to it."""
    kinds = class_counts(texts).astype(float)
    kinds /= np.maximum(kinds.sum(axis=1, keepdims=True), 1)
    counted = np.bincount(words.text * SLOTS + slots(words), minlength=len(texts) * SLOTS)
    counted = counted.reshape(len(texts), SLOTS) / np.maximum(words.counts(), 1)[:, None]
    best = np.full((2, len(texts)), 1.0)
    for characters, common in zip(references.characters, references.words, strict=True):
        at = np.flatnonzero(common)
        p, q = counted[:, at], common[at]
        p = np.column_stack([p, 1 - p.sum(axis=1)]).clip(0)
        near = np.stack([jensen_shannon(kinds, characters), jensen_shannon(p, np.append(q, 1 - q.sum()))])
        best = np.where(near.sum(axis=0) < best.sum(axis=0), near, best)
    return best[0], best[1]


def base_counts(texts: Texts, words: Words) -> dict[str, np.ndarray]:
    """Counts per text: words, their characters, symbols, repeated lines and repeated words."""
    first_bytes = (texts.data & 0xC0) != 0x80
    breaks = np.flatnonzero(texts.data == 10)
    start = np.union1d(texts.bounds[:-1][np.diff(texts.bounds) > 0], breaks + 1)
    start = start[start < len(texts.data)]
    end = np.minimum(
        np.append(breaks, len(texts.data))[np.searchsorted(breaks, start)],
        texts.bounds[np.searchsorted(texts.bounds, start, side="right")],
    )
    said = sums_between(~SPACE[texts.data], np.stack([start, end], axis=1).ravel())[::2] > 0
    start, end = start[said], end[said]
    line_text = np.searchsorted(texts.bounds, start, side="right") - 1
    lines = mix(texts.spans(start, end) + mix(line_text))
    seen = np.ones(len(lines), bool)
    seen[np.unique(lines, return_index=True)[1]] = False

    first, code = words.windows(3)
    _, which, times = np.unique(mix(code + mix(words.text[first])), return_inverse=True, return_counts=True)
    twice = first[times[which] > 1]
    repeated = np.zeros(len(words.hash), bool)
    for i in range(3):
        repeated[twice + i] = True
    return {
        "n_words": words.counts(),
        "word_chars": texts.per_text(first_bytes & ~SPACE[texts.data]),
        "n_symbols": texts.per_text(IS_SYMBOL[texts.data]),
        "n_dup_lines": np.bincount(line_text[seen], minlength=len(texts)),
        "n_repeat_words": np.bincount(words.text[repeated], minlength=len(texts)),
    }


def divergence_verdicts(
    docs: DataFrame,
    references: References,
    text: str = "text",
    language: str | None = None,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    max_character_distance: float = 0.21,
    max_word_distance: float = 0.17,
    word_noise: float = 3.2,
) -> DataFrame:
    """``docs`` with the counts, ``base_failed``, both distances and ``kept``.

    ``base_failed``: under ``min_words`` words, or more than
    ``max_repeat_percent`` of them in repeated three-word windows. Shorter texts
    say too little for the distances, which then don't decide. A text of n words
    strays from its language's word rates by chance too, so it may be
    ``word_noise`` / sqrt(n) further from them. Without any
    reference the distances are 1 and no text is judged by them. Where the column
    ``language`` names a language that has no reference, the words of others say
    nothing, and only the characters decide. A null text is
    an empty one. Rows, repeated ones too, and their other columns stay as they
    are; columns of the added names are replaced.
    """
    added = {name: "long" for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")}
    added |= {"base_failed": "boolean", "character_distance": "double", "word_distance": "double", "kept": "boolean"}
    source = docs.drop(*added)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, text):
                texts = read_texts(part.column(text))
                words = texts.words()
                found = base_counts(texts, words)
                lowered = read_texts(part.column(text), lower=True).words()
                n = found["n_words"]
                found["base_failed"] = (n < min_words) | (100 * found["n_repeat_words"] > max_repeat_percent * n)
                near = distances(texts, lowered, references)
                found["character_distance"], found["word_distance"] = near
                allowed = max_word_distance + word_noise / np.sqrt(np.maximum(n, 1))
                strange = near[1] > allowed
                if language:
                    names = part.column(language).to_pylist()
                    strange &= np.array([name is None or name in references.names for name in names])
                far = (near[0] > max_character_distance) | strange
                found["kept"] = ~found["base_failed"] & ~(far & bool(len(references.words)))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, *(pa.array(found[name]) for name in added)], names=[*part.schema.names, *added]
                )

    return source.mapInArrow(judge, widened(source.schema, added))
