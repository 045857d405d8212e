"""Exact Jaccard join of word n-gram sets by partitioning the universe of n-grams.

Hashing puts all n-grams into segments, and so each set into subsets. Two similar
sets differ in few n-grams, so some of their subsets must be equal, or one
deletion apart. Sets are indexed by subset, with segments and deletions allotted
by size at the least cost. What shares enough index entries forms a group, and
within groups the similarity is computed exactly.

Equal sets count as one throughout. Similar sets share several entries, so a set
that shares fewer, such as one with a common passage, is not compared at all.

The index is by far the largest thing to be shuffled, so it names sets by short
numbers. Sets that happen to have the same number are compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import components
from ledgerline.llm.state import marked, numbered, stored, widened
from ledgerline.llm.words import BASE, chunks, mix, read_texts

# Each size band reaches to this multiple of its start.
BAND = 1.7
# Of the sets of one batch with the same entry, so many are dealt out by the entry.
SHOWN = 8
# Sets and n-grams compared at once; larger groups are compared block by block.
BLOCK_SETS = 1000
BLOCK_GRAMS = 2_000_000


@dataclass(frozen=True)
class Allotment:
    """How sets of a size band, and larger ones similar to them, are indexed.

    ``spare``: how many subsets two similar sets share at least. ``deletions``:
    whether subsets one deletion apart are to be found too.
    """

    first: int
    last: int
    reach: int
    segments: int
    spare: int
    deletions: bool


@lru_cache(maxsize=100_000)
def allotment(band: int, percent: int) -> Allotment:
    """The cheapest index of a band that cannot miss a pair at ``percent`` or more."""
    first = int(np.ceil(BAND**band))
    last = max(int(np.ceil(BAND ** (band + 1))) - 1, first)
    reach = 100 * last // percent
    apart = (last + reach) * (100 - percent) // (100 + percent)
    exact = apart + max(3, -(-apart // 3))
    with_deletions = apart // 2 + 1
    if last + with_deletions < 4 * exact and with_deletions <= 2:
        return Allotment(first, last, reach, with_deletions, with_deletions - apart // 2, True)
    return Allotment(first, last, reach, exact, exact - apart, False)


def bands(size: int, percent: int) -> list[int]:
    """The bands whose index a set of ``size`` n-grams is in."""
    own = int(np.log(size) / np.log(BAND))
    near = [band for band in (own - 1, own, own + 1) if band >= 0]
    fits = [band for band in near if allotment(band, percent).first <= size <= allotment(band, percent).last]
    home = fits[0]
    return [home, *(band for band in range(home) if allotment(band, percent).reach >= size)]


def entries(grams: np.ndarray, percent: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """For each band of a set: the band, how many entries it shares with any similar set, and its entries."""
    codes = mix(grams + BASE)
    for band in bands(len(grams), percent):
        plan = allotment(band, percent)
        segment = (grams % np.uint64(plan.segments)).astype(int)
        sums = np.zeros(plan.segments, np.uint64)
        np.add.at(sums, segment, codes)
        size = np.bincount(segment, minlength=plan.segments)
        own = mix(np.arange(plan.segments, dtype=np.uint64) + np.uint64(band << 32))
        least = 2 if plan.deletions else 1
        found = (sums ^ own)[size >= 1]  # one n-gram may be what a deletion leaves of two
        if plan.deletions:
            many = size[segment] >= least
            found = np.concatenate([found, (sums[segment] - codes)[many] ^ own[segment][many]])
        spare = plan.spare - int((size < least).sum())
        if spare <= 0:  # so uneven that a similar set might share empty subsets only
            found, spare = np.append(found, np.uint64(band)), 1
        yield band, spare, mix(found)


def set_code(grams: np.ndarray) -> np.uint64:
    """One number for a set."""
    return mix(np.sum(mix(grams), dtype=np.uint64, keepdims=True) + np.uint64(len(grams)))[0]


def gram_sets(docs: DataFrame, text: str, size: int, wanted: bool) -> DataFrame:
    """``docs`` with ``set`` and ``n_shingles`` in place of the text; ``wanted``: with the ``shingles`` too."""
    kept = [name for name in docs.columns if name != text]
    added = {"set": "long", "n_shingles": "long"} | ({"shingles": "array<long>"} if wanted else {})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, text):
                found = list(read_texts(part.column(text), lower=True).words().shingles(size))
                count = np.array([len(x) for x in found])
                columns = [pa.array(np.array([set_code(x) for x in found]).astype(np.int64)), pa.array(count)]
                if wanted:
                    ends = np.concatenate([[0], np.cumsum(count)]).astype(np.int32)
                    columns.append(pa.ListArray.from_arrays(ends, np.concatenate(found).astype(np.int64)))
                yield pa.RecordBatch.from_arrays([*(part.column(k) for k in kept), *columns], names=[*kept, *added])

    return docs.mapInArrow(read, widened(docs.drop(text).schema, added))


def index_entries(docs: DataFrame, text: str, size: int, percent: int) -> DataFrame:
    """``entry``, ``node`` (see ``node_of``) and ``kind`` (band and spare) of every set.

    Of an entry ``frequent`` within one batch, the rows beyond those that show this
    are marked. The rows of a set stay together, which makes them small when compressed.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            found: list[tuple[np.ndarray, int, int]] = []
            for part in chunks(batch, text):
                for grams in read_texts(part.column(text), lower=True).words().shingles(size):
                    code = int(set_code(grams))
                    if len(grams) and code not in seen:
                        seen.add(code)
                        found += [(x, code, band << 16 | spare) for band, spare, x in entries(grams, percent)]
            if not found:
                continue
            length = [len(x) for x, _, _ in found]
            entry = np.concatenate([x for x, _, _ in found])
            of = np.repeat(np.array([code for _, code, _ in found], np.uint64).astype(np.uint32).view(np.int32), length)
            kind = np.repeat(np.array([kind for _, _, kind in found], np.int32), length)
            order = np.argsort(entry, kind="stable")
            in_order = entry[order]
            frequent = np.empty(len(entry), bool)
            frequent[order] = np.arange(len(entry)) - np.searchsorted(in_order, in_order) >= SHOWN
            for at in range(0, len(entry), 100_000):
                columns = [pa.array(x[at : at + 100_000]) for x in (frequent, kind, entry.view(np.int64), of)]
                yield pa.record_batch(columns, names=["frequent", "kind", "entry", "node"])

    return docs.select(text).mapInArrow(read, "frequent boolean, kind int, entry long, node int")


def node_of(code: str) -> Column:
    """The short number of a set: the lower half of its code, with its sign."""
    return F.shiftright(F.shiftleft(code, 32), 32)


def shared_entries(index: DataFrame) -> DataFrame:
    """The rows of ``index`` whose entry two sets or more have.

    An entry's rows meet in one task, but for the marked ones of frequent entries, which are spread evenly.
    """

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held)
        entry, of, kind, frequent = (table.column(k).to_numpy() for k in ("entry", "node", "kind", "frequent"))
        order = np.lexsort((of, entry))
        entry, of, kind, frequent = entry[order], of[order], kind[order], frequent[order]
        new = np.ones(len(entry), bool)
        new[1:] = (entry[1:] != entry[:-1]) | (of[1:] != of[:-1])
        _, which, times = np.unique(entry[new], return_inverse=True, return_counts=True)
        at = np.flatnonzero(new)[frequent[new] | (times[which] > 1)]
        found = pa.table({"kind": kind[at], "entry": entry[at], "node": of[at].astype(np.int64)})
        yield from found.to_batches(max_chunksize=100_000)

    dealt = index.repartition(F.when(F.col("frequent"), F.xxhash64("node")).otherwise(F.col("entry")))
    return dealt.mapInArrow(group, "kind int, entry long, node long")


def candidate_edges(shared: DataFrame) -> DataFrame:
    """Edges (``a``, ``b``) that join the numbers of all sets that might be similar."""
    enough = F.col("count") >= F.col("kind").bitwiseAND(0xFFFF)
    left = shared.join(shared.groupBy("node", "kind").count().where(enough), ["node", "kind"]).select("entry", "node")
    heads = left.groupBy("entry").agg(F.min("node").alias("head"))
    return left.join(heads, "entry").select(F.col("head").alias("a"), F.col("node").alias("b"))


def similar_pairs(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Whether each two sets are similar, as a square matrix."""
    size = np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(len(sets)), size)
    _, gram, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = times > 1
    column = np.cumsum(common) - 1
    owner, gram = owner[common[gram]], column[gram[common[gram]]]
    order = np.argsort(gram, kind="stable")
    owner, gram = owner[order], gram[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(common.sum()), 4096):
        low, high = np.searchsorted(gram, [start, start + 4096])
        has = np.zeros((len(sets), min(4096, int(common.sum()) - start)), np.float32)
        has[owner[low:high], gram[low:high] - start] = 1
        shared += has @ has.T
    union = size[:, None] + size - shared
    return 100 * shared >= percent * union


def forest(linked: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect all that ``linked`` connects, without circles."""
    new = np.ones(len(linked), bool)
    found = []
    while new.any():
        stack = [int(np.argmax(new))]
        new[stack] = False
        while stack:
            node = stack.pop()
            near = np.flatnonzero(linked[node] & new)
            new[near] = False
            found += [(node, int(x)) for x in near]
            stack += near.tolist()
    return found


def similar_edges(sets: DataFrame, percent: int) -> DataFrame:
    """Edges that connect all similar sets of each ``block`` of (``block``, ``set``, ``shingles``)."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(codes: list[int], grams: list[np.ndarray]) -> pa.RecordBatch:
            found = forest(similar_pairs(grams, percent)) if len(codes) > 1 else []
            a, b = ([codes[edge[i]] for edge in found] for i in (0, 1))
            return pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

        block, codes, grams = None, [], []
        for batch in batches:
            lists = batch.column("shingles")
            ends, values = lists.offsets.to_numpy(), lists.values.to_numpy()
            for i, (name, code) in enumerate(zip(*(batch.column(k).to_pylist() for k in ("block", "set")), strict=True)):
                if name != block:
                    yield links(codes, grams)
                    block, codes, grams = name, [], []
                codes.append(code)
                grams.append(values[ends[i] : ends[i + 1]].copy())
        yield links(codes, grams)

    return sets.repartition("block").sortWithinPartitions("block").mapInArrow(compare, "a long, b long")


def in_blocks(groups: DataFrame) -> DataFrame:
    """``set`` and ``row`` of sets that share their ``component``, with ``blocks``: where each is to be compared.

    A small group is one block. A large one is split, and every two parts are a
    block, so that all its sets meet.
    """
    sizes = groups.groupBy("component").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK_SETS), F.ceil(F.sum("n_shingles") / BLOCK_GRAMS)).alias("parts"),
        F.count("*").alias("sets"),
    ).where("sets > 1")
    part = F.pmod(F.xxhash64("set"), F.col("parts"))
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1),
        lambda other: F.xxhash64("component", F.least(part, other), F.greatest(part, other)),
    )
    return groups.join(sizes, "component").select("set", "row", pairs.alias("blocks"))


def linked_rows(rows: DataFrame, doc_id: str, text: str, size: int, percent: int) -> DataFrame:
    """``__row``, ``doc_id``, ``n_shingles``, ``component_id`` and ``first`` of all ``numbered`` rows.

    ``first`` is true for one row of each component and for rows linked with
    nothing. The other columns are those of ``linked_documents``.
    """
    rows = rows.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), "__row")
    known = stored(gram_sets(rows, "text", size, wanted=False))
    groups = components(candidate_edges(stored(shared_entries(index_entries(rows, "text", size, percent)))))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "__row")).alias("first")
    one_each = known.where("n_shingles > 0").groupBy("set").agg(first, F.first("n_shingles").alias("n_shingles"))
    one_each = one_each.withColumn("node", node_of("set")).join(groups, "node", "left")
    one_each = stored(one_each.withColumn("component", F.coalesce("component", "node")))
    wanted = stored(in_blocks(one_each.withColumn("row", F.col("first.__row")))).withColumnRenamed("row", "__row")
    texts = marked(rows.select("__row", "text"), wanted).where("__marked").join(wanted, "__row").drop("__row", "__marked", "set")
    sets = gram_sets(texts, "text", size, wanted=True).select(F.explode("blocks").alias("block"), "set", "shingles")
    linked = components(similar_edges(sets, percent)).select(F.col("node").alias("set"), F.col("component").alias("head"))
    linked = one_each.select("set", "first").join(linked, "set", "left")
    linked = stored(linked.withColumn("head", F.coalesce("head", "set")))
    smallest = linked.groupBy("head").agg(F.min("first").alias("first"))
    firsts = linked.select("set", "head").join(smallest, "head").select("set", "first")
    some = known.where("n_shingles > 0").join(firsts, "set")
    none = known.where("n_shingles = 0")
    return some.select(
        "__row", "doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"), (F.col("first.__row") == F.col("__row")).alias("first")
    ).union(none.select("__row", "doc_id", "n_shingles", F.col("doc_id").alias("component_id"), F.lit(True)))


def linked_documents(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 4, percent: int = 85
) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    Texts are linked if their sets of ``size``-word shingles have a Jaccard
    similarity of ``percent`` or more; a shorter text's whole sequence is its
    only shingle. ``component_id`` is the smallest id that links lead to. Null,
    empty and wordless texts have no shingles and are linked with nothing.
    Repeated rows and ids are linked like any others; a row without an id gets
    one of its component, if any has. ``docs`` is read several times; all but
    Parquet tables are stored first.
    """
    return linked_rows(numbered(docs), doc_id, text, size, percent).select("doc_id", "n_shingles", "component_id")


def without_near_copies(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 4, percent: int = 85
) -> DataFrame:
    """``docs`` with one row of each group of linked texts: the one with the smallest id.

    Texts without words all stay. See ``linked_documents``.
    """
    rows = numbered(docs)
    copies = stored(linked_rows(rows, doc_id, text, size, percent).where(~F.col("first")).select("__row"))
    found = marked(rows, copies)
    others = found.where("__marked").join(copies, "__row", "left_anti").select(found.columns)
    return found.where("not __marked").union(others).drop("__row", "__marked")
