"""Merkle manifest of a dataset: each row's digest, and a witness that ties it to one root.

Rows are the leaves of one tree per group, in a stated order. Up to 16
consecutive nodes form a run, and the digest of a run is a node of the next
level. The roots of the groups are the leaves of one more tree. A row's witness
holds the other digests of every run from its leaf to the root, so that anyone who
knows the root can check the row without the rest of the data.

Leaves are appended to a tree one by one. When a run is full, the witnesses
of all leaves below it grow by one link. Tasks do this for aligned blocks of
leaves, whose roots are then appended to the tree above in the same way.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.shuffle_shards import numbered
from ledgerline.llm.state import stored, widened
from ledgerline.operators.joins import broadcast_if_small

WITNESS = "array<struct<before string, after string>>"


@dataclass(frozen=True)
class Shape:
    """How many nodes form a run, and how many levels of runs one task builds at once."""

    run: int = 16
    levels: int = 3

    def block(self) -> int:
        """The leaves of a full block."""
        return self.run**self.levels


class Tree:
    """A tree that grows by appending digests, with a witness for each of them.

    A witness is a list of links from the bottom up: the digests before and after
    the node within its run, each end to end.
    """

    def __init__(self, run: int = 16):
        self.run = run
        self.witnesses: list[list[tuple[str, str]]] = []
        # The unfinished run of each level: digests, and the witnesses below each.
        self.open: list[list[tuple[str, list[list]]]] = [[]]

    def append(self, digest: str) -> None:
        witness: list[tuple[str, str]] = []
        self.witnesses.append(witness)
        self._add(0, digest, [witness])

    def _add(self, level: int, digest: str, below: list[list]) -> None:
        if level == len(self.open):
            self.open.append([])
        self.open[level].append((digest, below))
        if len(self.open[level]) == self.run:
            self._close(level)

    def _close(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        digests = [digest for digest, _ in run]
        for k, (_, below) in enumerate(run):
            link = "".join(digests[:k]), "".join(digests[k + 1 :])
            for witness in below:
                witness.append(link)
        whole = hashlib.sha256("".join(digests).encode()).hexdigest()
        self._add(level + 1, whole, [witness for _, below in run for witness in below])

    def root(self, least_level: int = 0) -> str:
        """Close all runs and return the only node left, of ``least_level`` or above."""
        level = 0
        while True:
            higher = any(self.open[level + 1 :])
            if not higher and level >= least_level and len(self.open[level]) == 1:
                return self.open[level][0][0]
            if self.open[level]:
                self._close(level)
            level += 1


def _block_tree(block: pa.Table, shape: Shape) -> tuple[Tree, str, pa.Table]:
    """The tree of one block's rows, its root, and the rows in order.

    The first block of a tree is all of it if it isn't full. The roots of the
    others are on one level, however few leaves they have.
    """
    block = block.sort_by("__place")
    tree = Tree(shape.run)
    for digest in block["__digest"].to_pylist():
        tree.append(digest)
    later = block["__place"][0].as_py() >= shape.block()
    return tree, tree.root(shape.levels if later else 0), block


def _block_roots(nodes: DataFrame, shape: Shape) -> DataFrame:
    """The root of each block of ``nodes``, as nodes of the tree above."""

    def root(block: pa.Table) -> pa.Table:
        _, digest, block = _block_tree(block, shape)
        tree, place = block["__tree"][0].as_py(), block["__place"][0].as_py() // shape.block()
        return pa.table({"__tree": pa.array([tree], pa.string()), "__place": [place], "__digest": [digest]})

    blocks = nodes.select("__tree", "__place", "__digest").groupBy("__tree", F.floor(F.col("__place") / shape.block()))
    return blocks.applyInArrow(root, "__tree string, __place long, __digest string")


def _links(witnesses: list[list[tuple[str, str]]]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, witnesses)])
    before, after = ([link[k] for witness in witnesses for link in witness] for k in (0, 1))
    links = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], ["before", "after"])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), links)


def _extended(nodes: DataFrame, above: DataFrame, shape: Shape) -> DataFrame:
    """``nodes`` with their witnesses and the texts that ``above`` holds for their block."""
    texts = [name for name in above.columns if name not in ("__tree", "__place", "witness")]
    schema = widened(nodes.schema, {"witness": WITNESS} | dict.fromkeys(texts, "string"))

    def extend(block: pa.Table, higher: pa.Table) -> pa.Table:
        tree, _, block = _block_tree(block, shape)
        first = higher.to_pylist()[0]
        rest = [(link["before"], link["after"]) for link in first["witness"]]
        block = block.append_column("witness", _links([witness + rest for witness in tree.witnesses]))
        for name in texts:
            block = block.append_column(name, pa.repeat(pa.scalar(first[name], pa.string()), len(block)))
        return block

    blocks = nodes.groupBy("__tree", F.floor(F.col("__place") / shape.block()).alias("__block"))
    return blocks.cogroup(above.groupBy("__tree", F.col("__place").alias("__block"))).applyInArrow(extend, schema)


def _levels(nodes: DataFrame, shape: Shape) -> list[DataFrame]:
    """``nodes``, the roots of their blocks, the roots of those, and so on up to one node per tree."""
    levels = [nodes, stored(_block_roots(nodes, shape))]
    while levels[-1].where(F.col("__place") > 0).limit(1).count():
        levels.append(stored(_block_roots(levels[-1], shape)))
    return levels


def _below(levels: list[DataFrame], top: DataFrame, shape: Shape) -> DataFrame:
    """The lowest level with witnesses, given those of the highest one."""
    for nodes in levels[-2::-1]:
        known = [name for name in top.columns if name not in nodes.columns]
        top = _extended(nodes, top.select("__tree", "__place", *known), shape)
    return top


def digest_of(*columns: str) -> Column:
    """A row's digest: SHA-256 of its values, each with its length in bytes; null is ``-``."""
    parts = []
    for name in columns:
        value = F.col(name).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def folded(digest: Column, witness: Column) -> Column:
    """The root that a row's ``digest`` leads to by way of ``witness``."""
    return F.aggregate(witness, digest, lambda node, link: F.sha2(F.concat(link.before, node, link.after), 256))


def witnessed(leaves: DataFrame, digest: str, group: str, order: list[str], shape: Shape = Shape()) -> DataFrame:
    """``leaves`` with ``witness``, the root of their group (``subroot``) and the ``root`` of all.

    ``digest`` names the column of the rows' digests; ``group`` holds texts. A
    group's rows are ordered by ``order``, then by digest, and groups by their
    names' bytes; null comes first in both and is a group of its own. Repeated
    rows are leaves of their own. An empty table gives an empty one. Other columns are carried
    along, so keep them few and small; ``witness``, ``subroot`` and ``root`` are replaced.
    """
    leaves = leaves.drop("witness", "subroot", "root").withColumn("__digest", F.col(digest))
    placed = stored(
        numbered(leaves, [group, *order, "__digest"], "__row").withColumn(
            "__tree", F.coalesce(F.concat(F.lit("="), group), F.lit(""))
        )
    )
    starts = placed.groupBy("__tree").agg(F.min("__row").alias("__start"))
    nodes = placed.join(broadcast_if_small(starts), "__tree").withColumn("__place", F.col("__row") - F.col("__start"))
    # Blocks are dealt out one by one, so that a large group isn't one task's work.
    nodes = nodes.drop("__row", "__start").repartition("__tree", F.floor(F.col("__place") / shape.block()))
    groups = _levels(stored(nodes), shape)

    subroots = groups[-1].select(F.col("__tree").alias("__group"), "__digest")
    whole = _levels(stored(numbered(subroots, ["__group"], "__place").withColumn("__tree", F.lit(""))), shape)
    none = F.array().cast(WITNESS)
    top = _below(whole, whole[-1].select("__tree", "__place", none.alias("witness"), F.col("__digest").alias("root")), shape)
    top = top.select(
        F.col("__group").alias("__tree"), F.lit(0).cast("long").alias("__place"), "witness", F.col("__digest").alias("subroot"), "root"
    )
    return _below(groups, stored(top), shape).drop("__tree", "__place", "__digest")
