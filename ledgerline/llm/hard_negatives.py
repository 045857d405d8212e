"""Hard negatives: for anchors and their positives, the most similar rows of other labels.

A negative is hard if its score, the inner product with the anchor, is high but
still clearly below that of the positive. Both searches are exact. Every task
builds cover trees over its rows, a block at a time. One more coordinate gives
all rows of a block the same norm, so the distance to a node's centre and the
node's covering radius bound the inner products of everything below the node.
Nodes are opened from the highest bound down; those that can't hold a better row
within the wanted range of scores are skipped.

The anchors are taken in sets of a bounded size. Each set is sent to all tasks,
and every task returns no more than its best rows for each of them.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.state import stored

# Anchors that are searched for at once, about 8 MB for 64 components.
ANCHORS_AT_ONCE = 1 << 14
# Rows of one cover tree, and searches that descend it together.
TREE_ROWS = 1 << 12
SEARCHES_AT_ONCE = 1 << 11
# Rows that are scored without a node of their own.
LEAF_ROWS = 16
# Scores are whole numbers below this, so that floating point holds them exactly.
LARGEST_SCORE = 1 << 50

LEAST = np.iinfo(np.int64).min


@dataclass
class Node:
    """Rows to score when a node is opened; some of them are centres of further nodes.

    ``radii`` holds the distance from each such centre to the farthest row below it.
    """

    rows: np.ndarray
    centres: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    radii: np.ndarray = field(default_factory=lambda: np.empty(0))
    children: list[Node] = field(default_factory=list)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T
    return np.sqrt(squares.clip(0))


def _centres(points: np.ndarray, reach: float) -> np.ndarray:
    """Places of points more than ``reach`` apart that have every point within reach."""
    left, found = np.arange(len(points)), []
    while len(left):
        first, left = left[:256], left[256:]
        near = _distances(points[first], points[first]) <= reach
        covered = np.zeros(len(first), bool)
        chosen = []
        for k in range(len(first)):
            if not covered[k]:
                chosen.append(first[k])
                covered |= near[k]
        found += chosen
        left = left[(_distances(points[left], points[chosen]) > reach).all(1)]
    return np.array(found)


def cover_tree(points: np.ndarray, rows: np.ndarray, reach: float) -> Node:
    """The part of a cover tree that holds ``rows`` of ``points``; each level halves the reach."""
    if len(rows) <= LEAF_ROWS or reach == 0:
        return Node(rows)
    held = points[rows]
    centres = _centres(held, reach)
    away = _distances(held, held[centres])
    owner = away.argmin(1)
    owner[centres] = np.arange(len(centres))
    away = away[np.arange(len(rows)), owner]
    owner[centres] = len(centres)  # scored with this node, so not below it
    order = np.argsort(owner, kind="stable")
    owners, starts = np.unique(owner[order], return_index=True)
    node = Node(rows[centres], owners[:-1])
    below = np.split(order, starts[1:])[:-1]
    node.radii = np.array([away[part].max() for part in below])
    node.children = [cover_tree(points, rows[part], away[part].max() / 2) for part in below]
    return node


@dataclass
class Searches:
    """What to look for, one entry per search, and the best rows found so far.

    ``anchor`` is a place in ``vectors``. Scores lie from ``low`` to ``high``, and
    rows have the anchor's label if ``alike``, else another one.
    """

    vectors: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray
    alike: bool
    wanted: int

    def __post_init__(self):
        self.score = np.full((len(self.anchor), self.wanted), LEAST)
        self.found = np.zeros((len(self.anchor), self.wanted), np.int64)

    def least(self, which: np.ndarray) -> np.ndarray:
        """The lowest score that would still be of use to each search."""
        return np.maximum(self.low[which], self.score[which, -1])

    def offer(self, which: np.ndarray, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> None:
        """Keep the best of these rows, which are in ascending order of their ids."""
        anchor = self.anchor[which]
        fits = (scores >= self.least(which)[:, None]) & (scores <= self.high[which][:, None])
        fits &= (self.labels[anchor][:, None] == labels) == self.alike
        fits &= self.ids[anchor][:, None] != ids
        some = np.flatnonzero(fits.any(1))
        if not len(some):
            return
        # One number orders rows by score, then by id.
        key = np.where(fits[some], scores[some].astype(np.int64) * len(ids) - np.arange(len(ids)), LEAST)
        if len(ids) > self.wanted:
            best = np.argpartition(key, -self.wanted, axis=1)[:, -self.wanted :]
        else:
            best = np.broadcast_to(np.arange(len(ids)), key.shape)
        valid = np.take_along_axis(fits[some], best, 1)
        score = np.where(valid, np.take_along_axis(scores[some], best, 1), LEAST).astype(np.int64)
        score = np.concatenate([self.score[which[some]], np.where(valid, score, LEAST)], axis=1)
        found = np.concatenate([self.found[which[some]], ids[best]], axis=1)
        order = np.lexsort((found, ~score), axis=1)[:, : self.wanted]
        self.score[which[some]] = np.take_along_axis(score, order, 1)
        self.found[which[some]] = np.take_along_axis(found, order, 1)


def search_block(searches: Searches, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
    """Offer the rows of one block to all searches, by way of a cover tree."""
    order = np.argsort(ids, kind="stable")
    ids, labels, vectors = ids[order], labels[order], vectors[order]
    norms = (vectors**2).sum(1)
    points = np.column_stack([vectors, np.sqrt(norms.max() - norms)])
    root = cover_tree(points, np.arange(len(ids)), np.sqrt(norms.max()))
    for start in range(0, len(searches.anchor), SEARCHES_AT_ONCE):
        which = np.arange(start, min(start + SEARCHES_AT_ONCE, len(searches.anchor)))
        queue = [(0.0, 0, root, which, np.full(len(which), np.inf))]
        opened = 0
        while queue:
            _, _, node, which, bound = heapq.heappop(queue)
            which = which[bound >= searches.least(which)]
            if not len(which):
                continue
            rows = np.sort(node.rows)
            anchors = searches.vectors[searches.anchor[which]]
            searches.offer(which, anchors @ vectors[rows].T, ids[rows], labels[rows])
            if not node.children:
                continue
            # Squared distance = both squared norms - twice the inner product.
            squares = ((anchors**2).sum(1) + norms.max())[:, None]
            away = np.sqrt((squares - 2 * anchors @ vectors[node.rows[node.centres]].T).clip(0))
            slack = 1e-9 * squares + 0.5
            highest = (squares - (away - node.radii).clip(0) ** 2) / 2 + slack
            lowest = (squares - (away + node.radii) ** 2) / 2 - slack
            useful = (highest >= searches.least(which)[:, None]) & (lowest <= searches.high[which][:, None])
            for k in np.flatnonzero(useful.any(0)):
                opened += 1
                who = useful[:, k]
                heapq.heappush(queue, (-highest[who, k].max(), opened, node.children[k], which[who], highest[who, k]))


def _matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Vectors as rows of equal width; missing components at the end are 0."""
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def _best(rows: DataFrame, searches: Searches, width: int) -> DataFrame:
    """The best rows for each search (``search``, ``id``, ``score``, ``rank`` from 1)."""
    sent = rows.sparkSession.sparkContext.broadcast(searches)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Searches(**{k: getattr(sent.value, k) for k in Searches.__dataclass_fields__})
        held, size = [], 0

        def finish() -> None:
            table = pa.Table.from_batches(held).combine_chunks()
            vectors = _matrix(table["vector"].combine_chunks(), width)
            search_block(own, table["id"].to_numpy(), table["label"].to_numpy(), vectors)

        for batch in batches:
            while batch.num_rows:
                part, batch = batch[: TREE_ROWS - size], batch[TREE_ROWS - size :]
                held.append(part)
                size += part.num_rows
                if size == TREE_ROWS:
                    finish()
                    held, size = [], 0
        if size:
            finish()
        which, place = np.nonzero(own.score > LEAST)
        table = pa.table({"search": which, "id": own.found[which, place], "score": own.score[which, place]})
        yield from table.to_batches(max_chunksize=100_000)

    found = rows.mapInArrow(search, "search long, id long, score long")
    order = Window.partitionBy("search").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= searches.wanted)


def hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    id_column: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = 5,
    negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    An anchor's positives are the other rows of its label with the highest inner
    products; for each, the ``negatives`` best rows of other labels follow whose
    score lies within ``percent`` of the positive's. Ties go to the smaller id.
    Ids and vector components are whole numbers, and scores are below 2**50.

    Rows with a null id, label, vector or component take no part. Repeated rows
    count once; rows that share an anchor's id are no partners of it. Shorter
    vectors are filled up with zeros. Anchors without positives, or positives
    without negatives, give no rows, and neither does an empty table. Other
    columns are not read.
    """
    valid = F.col(id_column).isNotNull() & F.col(label).isNotNull() & F.forall(vector, lambda x: x.isNotNull())
    rows = rows.where(valid).select(
        F.col(id_column).cast("long").alias("id"),
        F.col(label).cast("long").alias("label"),
        F.col(vector).cast("array<double>").alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    )
    spark = rows.sparkSession
    count = rows.count()
    # Enough tasks for every core, and no more than 16 trees in each.
    tasks = max(min(-(-count // 256), spark.sparkContext.defaultParallelism), -(-count // (16 * TREE_ROWS)), 1)
    rows = stored(rows.repartition(tasks, "id").distinct())
    norm = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    anchors, width, largest = rows.agg(F.count_if("is_anchor"), F.max(F.size("vector")), F.max(norm)).first()
    if (largest or 0) >= LARGEST_SCORE:
        raise ValueError(f"scores reach {largest:.3g}; scale the vectors so that they stay below 2**50")
    sets = -(-anchors // ANCHORS_AT_ONCE)
    of_set = F.pmod(F.xxhash64("id"), F.lit(sets))
    found = []
    for number in range(sets):
        table = rows.where(F.col("is_anchor") & (of_set == number)).toArrow().combine_chunks()
        ids, labels = table["id"].to_numpy(), table["label"].to_numpy()
        if not len(ids):
            continue
        vectors = _matrix(table["vector"].combine_chunks(), width)
        every = np.arange(len(ids))
        low, high = np.full(len(ids), -LARGEST_SCORE), np.full(len(ids), LARGEST_SCORE)
        best = _best(rows, Searches(vectors, ids, labels, every, low, high, True, positives), width)
        pairs = best.select("search", "id", "score").toArrow().combine_chunks()
        anchor, score = pairs["search"].to_numpy(), pairs["score"].to_numpy()
        low, high = -(-score * percent[0] // 100), score * percent[1] // 100
        some = np.flatnonzero(low <= high)
        anchor, score, low, high = anchor[some], score[some], low[some], high[some]
        known = pa.table(
            {
                "search": np.arange(len(some)),
                "anchor_id": ids[anchor],
                "positive_id": pairs["id"].to_numpy()[some],
                "positive_score": score,
            }
        )
        best = _best(rows, Searches(vectors, ids, labels, anchor, low, high, False, negatives), width)
        found.append(stored(best.join(spark.createDataFrame(known), "search")))
    if not found:
        columns = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
        return spark.createDataFrame([], columns)
    return reduce(DataFrame.union, found).select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
