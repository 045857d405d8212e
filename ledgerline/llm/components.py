"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.state import stored

# One task finishes a graph of so many edges, about 50 MB.
HELD_EDGES = 1_000_000


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Components of the edges of one task."""
    held = [np.stack([batch.column(k).to_numpy() for k in ("a", "b")]) for batch in batches if batch.num_rows]
    if not held:
        return
    nodes, ends = np.unique(np.concatenate(held, axis=1), return_inverse=True)
    a, b = ends.reshape(2, -1)
    least = np.arange(len(nodes))
    while (least[a] != least[b]).any():
        low = np.minimum(least[a], least[b])
        np.minimum.at(least, least[a], low)
        np.minimum.at(least, least[b], low)
        while (least[least] != least).any():
            least = least[least]
    yield from pa.table({"node": nodes, "component": nodes[least]}).to_batches(max_chunksize=100_000)


def components(edges: DataFrame, held_edges: int = HELD_EDGES) -> DataFrame:
    """``node`` and ``component`` (one of its nodes) for each end of the edges (``a``, ``b``).

    Every round points each node to the smallest node next to it and contracts
    the edges accordingly, until so few are left that one task can finish. Node
    numbers must be random, such as hashes, so that every round removes a fixed
    share of the nodes. A node with many edges only ever gives a minimum, taken
    partly before the shuffle.
    """
    left = stored(edges.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    found = None
    while left.count() > held_edges:
        both = left.union(left.select("b", "a"))
        near = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
        parents = stored(near.select("node", F.least("node", "near").alias("parent")))
        if found is None:
            found = parents.withColumnRenamed("parent", "component")
        else:
            moved = found.join(parents.withColumnRenamed("node", "component"), "component", "left")
            found = stored(moved.select("node", F.coalesce("parent", "component").alias("component")))
        a = parents.select(F.col("node").alias("a"), F.col("parent").alias("pa"))
        b = parents.select(F.col("node").alias("b"), F.col("parent").alias("pb"))
        met = left.join(a, "a").join(b, "b").where("pa != pb")
        left = stored(met.select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b")).distinct())
    rest = stored(left.coalesce(1).mapInArrow(_solve, "node long, component long"))
    if found is None:
        return rest
    last = rest.select(F.col("node").alias("component"), F.col("component").alias("last"))
    return found.join(last, "component", "left").select("node", F.coalesce("last", "component").alias("component"))
