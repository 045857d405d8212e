"""Brown class-based language model.

Exchange clustering puts words into classes so that a word's class says as much
as possible about the next word's class. A text's probability is the product of
class transitions and of each word's share of its class.

Every training word has a class of its own. The most frequent words and the
endings of all others are clustered first, one move at a time. From there half of
all words move at once, each to the class that fits its neighbours best, and then
the other half. Words never seen in training have the class of their ending.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.state import stored, widened
from ledgerline.llm.words import Texts, chunks, mix, read_texts

# Added to every count, so that a word never seen has a chance.
ADDED = 0.1
# Words with a unit of their own, and units of endings, in the first clustering.
FREQUENT = 500
ENDINGS = 128
CLASSES = 48
# Words whose classes and numbers every task holds; those of rarer ones are looked up by a join.
HELD_WORDS = 500_000
# Words whose neighbours every task counts in a table; those of others are shuffled one by one.
COUNTED_WORDS = 200_000
# Words whose neighbours one task gathers.
WORDS_TOGETHER = 50_000
TRANSITION_SMOOTHING = 20.0
# Times that half of the words may move.
ROUNDS = 2
# What is counted of a word: classes before it, classes after it, itself after itself, and its class.
AFTER, OWN, CLASS, CELLS = CLASSES, 2 * CLASSES, 2 * CLASSES + 1, 2 * CLASSES + 2
END = np.int64(-ENDINGS)
UNITS = FREQUENT + ENDINGS + 1


def tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words and ends, and the text of each. An id's low bits name the word's ending."""
    words = texts.words()
    data = np.append(texts.data, 0).astype(np.uint64)
    last = data[words.end - 1] + 256 * np.where(words.end - words.start > 1, data[words.end - 2], 0).astype(np.uint64)
    low = np.uint64(ENDINGS - 1)
    code = ((words.hash & ~low) | (mix(last) & low)).astype(np.int64)
    code[code == END] += 1
    at = np.cumsum(words.counts())
    return np.insert(code, at, END), np.insert(words.text, at, np.arange(len(texts)))


def merged(code: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values and the sums of their ``n`` columns."""
    distinct, which = np.unique(code, return_inverse=True)
    return distinct, np.stack([np.bincount(which, x, len(distinct)) for x in n]).astype(np.int64)


def token_counts(docs: DataFrame) -> DataFrame:
    """``word``, ``seen`` in (``text``, ``training``) rows, and ``n`` of these in training texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def flushed() -> pa.RecordBatch:
            code, n = merged(np.concatenate([x for x, _ in held]), np.concatenate([n for _, n in held], axis=1))
            held.clear()
            return pa.record_batch([pa.array(code), pa.array(n[0]), pa.array(n[1])], names=["word", "seen", "n"])

        for batch in batches:
            for part in chunks(batch, "text"):
                code, text = tokens(read_texts(part.column("text"), lower=True))
                training = part.column("training").to_numpy(zero_copy_only=False)[text]
                held.append(merged(code, np.stack([np.ones(len(code)), training])))
                if sum(len(x) for x, _ in held) > 2_000_000:
                    yield flushed()
        if held:
            yield flushed()

    found = docs.mapInArrow(count, "word long, seen long, n long")
    return found.groupBy("word").agg(F.sum("seen").alias("seen"), F.sum("n").alias("n"))


def held_counts(counts: DataFrame, most: int = HELD_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The words seen most, at most ``most`` and the end of a text, ascending, with their training counts.

    How many words are seen how often, by powers of 1.1, tells from which count
    on they are few enough, so no other word reaches the driver.
    """
    level = F.floor(F.log("seen") / float(np.log(1.1)))
    levels = counts.groupBy(level.alias("level")).count().toPandas().sort_values("level", ascending=False)
    fit = levels["level"][levels["count"].cumsum() <= most]
    few = level >= int(fit.min()) if len(fit) else F.lit(False)
    top = counts.where(few | (F.col("word") == int(END))).toPandas().sort_values("word")
    return top["word"].to_numpy(np.int64), top["n"].to_numpy(float)


def units(code: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """The clustering unit of each token: a frequent word, an ending, or the end of a text."""
    found = (code & (ENDINGS - 1)) + FREQUENT
    if len(frequent):
        at = np.searchsorted(frequent, code).clip(max=len(frequent) - 1)
        found = np.where(frequent[at] == code, at, found)
    return np.where(code == END, UNITS - 1, found)


def unit_pairs(docs: DataFrame, frequent: np.ndarray) -> np.ndarray:
    """How often each unit follows each other one in the texts; an end stands before the first word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(UNITS * UNITS, np.int64)
        for batch in batches:
            for part in chunks(batch, "text"):
                unit = units(tokens(read_texts(part.column("text"), lower=True))[0], frequent)
                before = np.append(UNITS - 1, unit[:-1])
                held += np.bincount(before * UNITS + unit, minlength=UNITS * UNITS)
        at = np.flatnonzero(held)
        yield pa.record_batch([pa.array(at, pa.int32()), pa.array(held[at])], names=["pair", "n"])

    found = docs.mapInArrow(count, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    pairs = np.zeros(UNITS * UNITS)
    pairs[found["pair"]] = found["n"]
    return pairs.reshape(UNITS, UNITS)


def weight(x: np.ndarray) -> np.ndarray:
    """What counts add to the information between neighbouring classes."""
    return x * np.log(np.maximum(x, 1))


def exchange(pairs: np.ndarray, classes: int = CLASSES, passes: int = 10) -> np.ndarray:
    """The class of each unit, by moving one unit at a time to the class that gains most information.

    The last unit, the end of a text, keeps the last class to itself.
    """
    count = pairs.sum(axis=0)
    order = np.argsort(-count[:-1], kind="stable")
    of = np.full(len(pairs), classes - 2)
    of[order[: classes - 2]] = np.arange(classes - 2)[: len(order)]
    of[-1] = classes - 1
    member = np.eye(classes)[of]
    between = member.T @ pairs @ member
    size = member.T @ count
    for _ in range(passes):
        moved = 0
        for unit in order[count[order] > 0]:
            own = pairs[unit, unit]
            after = np.bincount(of, pairs[unit], classes)
            before = np.bincount(of, pairs[:, unit], classes)
            old = of[unit]
            after[old] -= own
            before[old] -= own
            between[old] -= after
            between[:, old] -= before
            between[old, old] -= own
            size[old] -= count[unit]
            now = weight(between)
            gain = weight(between + after) - now
            gain_before = weight(between + before[:, None]) - now
            both = weight(between.diagonal() + after + before + own) - now.diagonal()
            total = gain.sum(axis=1) - gain.diagonal() + gain_before.sum(axis=0) - gain_before.diagonal() + both
            total -= 2 * (weight(size + count[unit]) - weight(size))
            new = int(np.argmax(total[:-1]))
            if total[new] <= total[old] + 1e-6:
                new = old
            between[new] += after
            between[:, new] += before
            between[new, new] += own
            size[new] += count[unit]
            of[unit] = new
            moved += new != old
        if not moved:
            break
    return of


def best_classes(cells: np.ndarray, between: np.ndarray) -> np.ndarray:
    """The class that gains most information for each word (a row of ``cells``) if no other word moves."""
    old = cells[:, CLASS].astype(int)
    row = np.arange(len(cells))
    before, after, own = cells[:, :AFTER], cells[:, AFTER:OWN], cells[:, OWN]
    count = before.sum(axis=1) + own
    total = np.zeros((len(cells), CLASSES))
    for counts, others, table in ((after, before, between), (before, after, between.T)):
        word, near = np.nonzero(counts)
        n = counts[word, near][:, None]
        rest = table.T[near]
        rest[np.arange(len(word)), old[word]] -= n[:, 0]
        same = near == old[word]
        rest[same] -= others[word[same]]
        gain = weight(rest + n) - weight(rest)
        gain[np.arange(len(word)), near] = 0
        starts = np.flatnonzero(np.diff(word, prepend=-1))
        if len(word):
            total[word[starts]] += np.add.reduceat(gain, starts)
    both = before + after + own[:, None]
    rest = np.tile(between.diagonal(), (len(cells), 1))
    rest[row, old] -= both[row, old]
    total += weight(rest + both) - weight(rest)
    size = np.tile(between.sum(axis=0), (len(cells), 1))
    size[row, old] -= count
    total -= 2 * (weight(size + count[:, None]) - weight(size))
    new = np.argmax(total[:, :-1], axis=1)
    return np.where((old == CLASSES - 1) | (total[row, new] <= total[row, old] + 1e-6), old, new)


def squeezed(x: np.ndarray) -> bytes:
    """Numbers as compressed bytes: the first byte of each, then the second ones and so on, which leaves few."""
    return pa.compress(x.view(np.uint8).reshape(-1, x.itemsize).T.tobytes(), codec="zstd", asbytes=True)


def unsqueezed(column: pa.Array, row: int, kind: type) -> np.ndarray:
    """The numbers of type ``kind`` that ``squeezed`` put into a row of ``column``."""
    with pa.input_stream(column[row].as_buffer(), compression="zstd") as stream:
        held = np.frombuffer(stream.read(), np.uint8)
    return held.reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def dealt(word: np.ndarray, cell: np.ndarray, n: np.ndarray, parts: int) -> pa.RecordBatch:
    """Counts of words as one row for each of ``parts`` parts of the vocabulary that has some."""
    part = (mix(word) % np.uint64(parts)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    found, starts = np.unique(part[order], return_index=True)
    held = [
        pa.array([squeezed(values) for values in np.split(x[order].astype(kind), starts[1:])][: len(found)], pa.binary())
        for x, kind in zip((word, cell, n), DEALT_KINDS, strict=True)
    ]
    return pa.record_batch([pa.array(found), *held], names=["part", "word", "cell", "n"])


DEALT = "part int, word binary, cell binary, n binary"
DEALT_KINDS = (np.int64, np.int8, np.int32)


def word_runs(training: DataFrame, sent: Broadcast) -> DataFrame:
    """The tokens of the training texts in order: places in the words ``sent``, or -1 and less for places in ``rare``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = sent.value
        for batch in batches:
            for part in chunks(batch, "text"):
                code, _ = tokens(read_texts(part.column("text"), lower=True))
                at = np.searchsorted(held, code).clip(max=len(held) - 1)
                rare = held[at] != code
                at[rare] = -1 - np.arange(rare.sum())
                held_runs = [pa.array([squeezed(x)], pa.binary()) for x in (at.astype(np.int32), code[rare])]
                yield pa.record_batch(held_runs, names=["at", "rare"])

    return stored(training.select("text").mapInArrow(read, "at binary, rare binary"))


def neighbours(batch: pa.RecordBatch, held: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Of each run: places and words of all tokens but the last, with the end of a text before them, and of all tokens."""
    end = int(np.searchsorted(held, END))
    for i in range(batch.num_rows):
        at, rare = unsqueezed(batch.column("at"), i, np.int32), unsqueezed(batch.column("rare"), i, np.int64)
        word = held[at.clip(min=0)]
        word[at < 0] = rare
        yield np.append(end, at[:-1]), np.append(END, word[:-1]), at, word


def neighbour_counts(
    runs: DataFrame, sent: Broadcast, counted: np.ndarray, classes: DataFrame, parts: int
) -> DataFrame:
    """What is counted of every training word, a part of the vocabulary in a row, and ``between``, its share of the
    counts of neighbouring classes.

    Tasks hold the classes of the words ``sent``; those of rarer neighbours are joined.
    ``counted`` holds the places there of words with a table of counts in every task.
    """
    of = held_classes(classes, sent)

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = sent.value
        counts = np.zeros(len(counted) * CELLS, np.int32)
        # The last item stands for words that aren't held.
        table = np.full(len(held) + 1, -1)
        table[counted] = np.arange(len(counted))
        rare: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            for a, word_a, b, word_b in neighbours(batch, held):
                same = word_a == word_b
                for at, word, other, first in ((b, word_b, a, 0), (a, word_a, b, AFTER)):
                    use = (other >= 0) & ~same
                    cell = first + of[other[use]].astype(int)
                    at, word = table[at[use].clip(min=-1)], word[use]
                    np.add.at(counts, at[at >= 0] * CELLS + cell[at >= 0], 1)
                    rare.append((word[at < 0], cell[at < 0]))
                rare.append((word_b[same], np.full(same.sum(), OWN)))
            if sum(len(x) for x, _ in rare) > 2_000_000:
                word, cell = (np.concatenate(x) for x in zip(*rare, strict=True))
                yield dealt(word, cell, np.ones(len(word)), parts)
                rare.clear()
        at = np.flatnonzero(counts)
        word, cell = (np.concatenate(x) for x in zip((held[counted[at // CELLS]], at % CELLS), *rare, strict=True))
        yield dealt(word, cell, np.append(counts[at], np.ones(len(word) - len(at))), parts)

    def far(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, word_a, b, word_b in neighbours(batch, sent.value):
                apart = word_a != word_b
                for at, word, other, first in ((a, word_a, word_b, 0), (b, word_b, word_a, AFTER)):
                    use = (at < 0) & apart
                    columns = [pa.array(word[use]), pa.array(other[use]), pa.array(np.full(use.sum(), first, np.int32))]
                    yield pa.record_batch(columns, names=["word", "other", "first"])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[list[np.ndarray]] = []
        for batch in batches:
            found.append([batch.column(k).to_numpy() for k in ("word", "cell", "n")])
            if sum(len(x[0]) for x in found) > 2_000_000:
                yield dealt(*(np.concatenate(x) for x in zip(*found, strict=True)), parts)
                found.clear()
        if found:
            yield dealt(*(np.concatenate(x) for x in zip(*found, strict=True)), parts)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [
            [unsqueezed(batch.column(k), i, kind) for k, kind in zip(("word", "cell", "n"), DEALT_KINDS, strict=True)]
            for batch in batches
            for i in range(batch.num_rows)
        ]
        if not held:
            return
        word, cell, n = (np.concatenate(x) for x in zip(*held, strict=True))
        held.clear()
        words, which = np.unique(word, return_inverse=True)
        counts = np.bincount(which * CELLS + cell, n, len(words) * CELLS).reshape(-1, CELLS)
        between = np.zeros((CLASSES, CLASSES))
        own = counts[:, CLASS].astype(int)
        np.add.at(between, own, counts[:, AFTER:OWN])
        np.add.at(between, (own, own), counts[:, OWN])
        at = np.flatnonzero(counts)
        found = [squeezed(x) for x in (words, at.astype(np.int32), counts.ravel()[at].astype(np.int64))]
        columns = [*(pa.array([x], pa.binary()) for x in found), pa.array([between.ravel()])]
        yield pa.record_batch(columns, names=["word", "cell", "n", "between"])

    edges = runs.mapInArrow(far, "word long, other long, first int").join(classes, "word")
    rows = edges.select(F.col("other").alias("word"), (F.col("first") + F.col("class")).alias("cell"), F.lit(1).alias("n"))
    rows = rows.union(classes.select("word", F.lit(CLASS), "class"))
    found = runs.mapInArrow(near, DEALT).union(rows.mapInArrow(deal, DEALT)).repartitionById(parts, "part")
    return stored(
        found.mapInArrow(gather, "word binary, cell binary, n binary, between array<double>")
    )


def class_pairs(runs: DataFrame, sent: Broadcast, classes: DataFrame) -> np.ndarray:
    """How often each class follows each other one in the training texts.

    Tasks count the pairs whose classes they hold. Of the others, one word's class is
    joined, and then the second one's where neither is held.
    """
    of = held_classes(classes, sent)
    pairs = CLASSES * CLASSES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.zeros(pairs, np.int64)
        for batch in batches:
            for a, word_a, b, word_b in neighbours(batch, sent.value):
                of_a, of_b = (np.where(at >= 0, of[at.clip(min=0)], -1).astype(int) for at in (a, b))
                both = (of_a >= 0) & (of_b >= 0)
                known += np.bincount(of_a[both] * CLASSES + of_b[both], minlength=pairs)
                for use, word, cell in (
                    ((of_a < 0) & (of_b >= 0), word_a, AFTER + of_b),
                    ((of_a >= 0) & (of_b < 0), word_b, of_a),
                    ((of_a < 0) & (of_b < 0), word_a, np.full(len(a), OWN)),
                ):
                    other = pa.array(word_b[use], mask=cell[use] != OWN)
                    columns = [pa.array(word[use]), pa.array(cell[use]), other, pa.array(np.ones(use.sum(), np.int64))]
                    yield pa.record_batch(columns, names=["word", "cell", "other", "n"])
        # The end of a text always has a class, so these counts pass the join.
        columns = [pa.array(np.full(pairs, END)), pa.array(CELLS + np.arange(pairs)), pa.nulls(pairs, pa.int64()), pa.array(known)]
        yield pa.record_batch(columns, names=["word", "cell", "other", "n"])

    found = runs.mapInArrow(count, "word long, cell long, other long, n long").join(classes, "word")
    found = stored(found.groupBy("class", "cell", "other").agg(F.sum("n").alias("n")))
    between = np.zeros((CLASSES, CLASSES))
    for cls, cell, n in found.where("other IS NULL").select("class", "cell", "n").collect():
        if cell >= CELLS:
            between[divmod(cell - CELLS, CLASSES)] += n
        else:
            between[(cls, cell - AFTER) if cell >= AFTER else (cell, cls)] += n
    second = classes.select(F.col("word").alias("other"), F.col("class").alias("next"))
    for cls, after, n in found.join(second, "other").groupBy("class", "next").agg(F.sum("n")).collect():
        between[cls, after] += n
    return between


def moved(counts: DataFrame, between: np.ndarray, half: int) -> DataFrame:
    """``word`` and its new ``class`` for all words of ``neighbour_counts``; only one half of them (0 or 1) moves.

    Neighbours that move at once can miss each other, which costs information.
    """

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                kinds = (("word", np.int64), ("cell", np.int32), ("n", np.int64))
                word, cell, n = (unsqueezed(batch.column(k), i, kind) for k, kind in kinds)
                for start in range(0, len(word), 1000):
                    some = word[start : start + 1000]
                    low, high = np.searchsorted(cell, [start * CELLS, (start + len(some)) * CELLS])
                    cells = np.zeros(len(some) * CELLS)
                    cells[cell[low:high] - start * CELLS] = n[low:high]
                    cells = cells.reshape(-1, CELLS)
                    new = cells[:, CLASS].astype(int)
                    free = mix(some) % np.uint64(2) == half
                    new[free] = best_classes(cells[free], between)
                    yield pa.record_batch([pa.array(some), pa.array(new.astype(np.int32))], names=["word", "class"])

    return stored(counts.select("word", "cell", "n").mapInArrow(move, "word long, class int"))


def held_classes(classes: DataFrame, sent: Broadcast) -> np.ndarray:
    """The classes of the words ``sent``; -1 for those without one."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = sent.value
        for batch in batches:
            word = batch.column("word").to_numpy()
            at = np.searchsorted(held, word).clip(max=len(held) - 1)
            found = held[at] == word
            columns = [pa.array(at[found].astype(np.int32)), pa.array(batch.column("class").to_numpy()[found].astype(np.int8))]
            yield pa.record_batch(columns, names=["at", "class"])

    found = classes.mapInArrow(find, "at int, class tinyint").toArrow()
    of = np.full(len(sent.value), -1, np.int8)
    of[found["at"].to_numpy()] = found["class"].to_numpy()
    return of


@dataclass
class ClassModel:
    """Classes of endings, and base-10 log chances of class transitions, and of a class's words per counted occurrence."""

    endings: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    def score(self, cls: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
        """Per text, the log chance of its tokens, given by class, but for each token's own count."""
        before = np.append(CLASSES - 1, cls[:-1])
        return np.bincount(text, self.transition[before, cls] + self.emission[cls], n)


def first_classes(training: DataFrame, counts: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Classes of all training words, from a clustering of frequent words and endings, and those of the endings."""
    top = counts.where((F.col("n") > 0) & (F.col("word") != int(END))).orderBy(F.desc("n"), "word").limit(FREQUENT)
    frequent = np.sort(top.toPandas()["word"].to_numpy(np.int64))
    of = exchange(unit_pairs(training, frequent))

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = of[units(batch.column("word").to_numpy(), frequent)].astype(np.int32)
            yield pa.record_batch([batch.column("word"), pa.array(found)], names=["word", "class"])

    words = counts.where("n > 0").select("word").mapInArrow(classify, "word long, class int")
    return stored(words), of[FREQUENT : FREQUENT + ENDINGS]


def between_counts(counts: DataFrame) -> np.ndarray:
    """The counts of neighbouring classes that ``neighbour_counts`` holds."""
    sums = counts.select(F.posexplode("between")).groupBy("pos").agg(F.sum("col").alias("n")).toPandas()
    between = np.zeros(CLASSES * CLASSES)
    between[sums["pos"]] = sums["n"]
    return between.reshape(CLASSES, CLASSES)


def fit_classes(training: DataFrame, counts: DataFrame, held: np.ndarray) -> tuple[DataFrame, ClassModel]:
    """The classes of all words of the training texts, and the model estimated from them.

    Moves of many words at once can lose information; the last classes before a loss are kept.
    """
    classes, endings = first_classes(training, counts)
    sent = training.sparkSession.sparkContext.broadcast(held)
    runs = word_runs(training, sent)
    counted = np.flatnonzero(np.isin(held, held_counts(counts, COUNTED_WORDS)[0]))
    parts = counts.where("n > 0").count() // WORDS_TOGETHER + 1
    best, between, kept = -np.inf, np.zeros((CLASSES, CLASSES)), classes
    for left in range(ROUNDS, -1, -1):
        if left:
            found = neighbour_counts(runs, sent, counted, classes, parts)
            now = between_counts(found)
        else:
            now = class_pairs(runs, sent, classes)
        information = weight(now).sum() - weight(now.sum(axis=0)).sum() - weight(now.sum(axis=1)).sum()
        if information <= best:
            break
        best, between, kept = information, now, classes
        if left:
            classes = moved(found, between, left % 2)
    size = between.sum(axis=0)
    share = (size + 1) / (size + 1).sum()
    transition = (between + TRANSITION_SMOOTHING * share) / (between.sum(axis=1) + TRANSITION_SMOOTHING)[:, None]
    distinct = kept.groupBy("class").count().toPandas()
    words = np.zeros(CLASSES)
    words[distinct["class"]] = distinct["count"]
    return kept, ClassModel(endings, np.log10(transition), -np.log10(size + ADDED * (words + 1)))


def scored_texts(docs: DataFrame, text: str, training: str, held_words: int = HELD_WORDS) -> DataFrame:
    """``docs`` without the text, with the log10 probability of each text.

    Learns from rows whose boolean column ``training`` is true, and scores all.
    Adds ``n_tokens`` (words and one end), ``n_known`` (tokens met in training),
    ``train_tokens``, ``base_score`` (words independent of each other) and
    ``score`` (the class model). A null text is an empty one: its end alone.
    With no training rows all texts are unknown and get finite scores. Repeated
    rows are scored each; columns of the added names are replaced.

    A text's rare words go to where their counts and classes are: these are joined
    by word, after the frequent ones, at most ``held_words`` held by every task,
    are dealt with.
    """
    source = docs.drop("n_tokens", "n_known", "train_tokens", "base_score", "score")
    read = source.select(F.col(text).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    counts = stored(token_counts(read))
    total, distinct = counts.where("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    held, held_n = held_counts(counts, held_words)
    if not len(held):
        held, held_n = np.array([END]), np.zeros(1)
    classes, model = fit_classes(read.where("training"), counts, held)
    held_of = held_classes(classes, docs.sparkSession.sparkContext.broadcast(held))
    held_of = np.where(held_of < 0, model.endings[held & (ENDINGS - 1)], held_of).astype(np.int8)
    held_of[held == END] = CLASSES - 1

    added = {
        "n_tokens": "long", "__known": "long", "__counted": "double", "__classes": "array<tinyint>", "__rare": "array<long>",
    }
    rows = source.withColumn("__row", F.monotonically_increasing_id())
    kept = [name for name in rows.columns if name != text]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, text):
                code, of = tokens(read_texts(part.column(text), lower=True))
                n = part.num_rows
                at = np.searchsorted(held, code).clip(max=len(held) - 1)
                found = held[at] == code
                count = held_n[at]
                rare, every = (
                    np.concatenate([[0], np.cumsum(np.bincount(x, minlength=n))]).astype(np.int32) for x in (of[~found], of)
                )
                scores = [
                    pa.array(np.bincount(of, minlength=n)),
                    pa.array(np.bincount(of[found], count[found] > 0, n).astype(np.int64)),
                    pa.array(np.bincount(of[found], np.log10(count[found] + ADDED), n)),
                    pa.ListArray.from_arrays(every, pa.array(np.where(found, held_of[at], -1).astype(np.int8))),
                    pa.ListArray.from_arrays(rare, code[~found]),
                ]
                yield pa.RecordBatch.from_arrays([*(part.column(k) for k in kept), *scores], names=[*kept, *added])

    found = stored(rows.mapInArrow(score, widened(rows.drop(text).schema, added)))
    count = F.coalesce("n", F.lit(0))
    ending = F.element_at(F.lit(model.endings.tolist()), (F.col("word").bitwiseAND(ENDINGS - 1) + 1).cast("int"))
    known = counts.select("word", "n").join(classes, "word", "left")
    rare = (
        found.select("__row", F.posexplode("__rare").alias("place", "word"))
        .join(known, "word", "left")
        .groupBy("__row")
        .agg(
            F.sum(F.when(count > 0, 1).otherwise(0)).alias("__rare_known"),
            F.sum(F.log10(count + ADDED)).alias("__rare_counted"),
            F.collect_list(F.col("place") * CLASSES + F.coalesce("class", ending)).alias("__rare_classes"),
        )
    )

    def classed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cls, rare = (batch.column(k) for k in ("__classes", "__rare_classes"))
            found = np.zeros(batch.num_rows)
            for i in range(batch.num_rows):
                of = cls[i].values.to_numpy().astype(int)
                if rare[i].is_valid:
                    of[of < 0] = np.sort(rare[i].values.to_numpy()) % CLASSES
                found[i] = model.score(of, np.zeros(len(of), int), 1)[0]
            columns = [batch.column(k) for k in scored.names[:-1]]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(found)], names=scored.names)

    joined = found.drop("__rare").join(rare, "__row", "left")
    scored = widened(joined.drop("__classes", "__rare_classes").schema, {"__class_score": "double"})
    counted = F.col("__counted") + F.coalesce("__rare_counted", F.lit(0.0))
    return (
        joined.mapInArrow(classed, scored)
        .withColumns(
            {
                "n_known": F.col("__known") + F.coalesce("__rare_known", F.lit(0)),
                "train_tokens": F.lit(total).cast("long"),
                "base_score": counted - F.col("n_tokens") * float(np.log10(total + ADDED * (distinct + 1))),
                "score": counted + F.col("__class_score"),
            }
        )
        .drop("__row", "__known", "__counted", "__class_score", "__rare_known", "__rare_counted")
    )
