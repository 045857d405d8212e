"""Witnesses of a Merkle manifest against a plain tree."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import witness_tree as wt


def digest(parts) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes: list[str], run: int) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(levels[-1][i : i + run]) for i in range(0, len(levels[-1]), run)])
    return levels


def plain_witness(levels: list[list[str]], at: int, run: int) -> list[tuple[str, str]]:
    links = []
    for level in levels[:-1]:
        start = at // run * run
        links.append(("".join(level[start:at]), "".join(level[at + 1 : start + run])))
        at //= run
    return links


@pytest.mark.parametrize("count", [1, 2, 15, 16, 17, 32, 256, 257, 273])
def test_appending_one_by_one(count):
    leaves = [digest(str(i)) for i in range(count)]
    tree = wt.Tree()
    for leaf in leaves:
        tree.append(leaf)
    root = tree.root()
    levels = plain_tree(leaves, 16)
    assert root == levels[-1][0]
    assert tree.witnesses == [plain_witness(levels, i, 16) for i in range(count)]


@pytest.mark.parametrize("groups", [{"a": 1}, {"a": 1, None: 1, "": 3}, {"b": 95, "a": 64, None: 9, "é": 1, "z": 130}])
def test_equals_a_plain_tree(spark, groups):
    # Small runs, so that few rows make several levels of blocks.
    shape = wt.Shape(run=2, levels=2)
    rows = [(i, name, digest(f"{name}{i}")) for name, count in groups.items() for i in range(count)]
    table = spark.createDataFrame(rows[::-1], "k long, part string, d string").withColumn("root", F.lit("old"))
    found = {(r["part"], r["k"]): r for r in wt.witnessed(table, "d", "part", ["k"], shape).collect()}
    assert len(found) == len(rows)
    leaves = defaultdict(list)
    for _, name, d in rows:
        leaves[name].append(d)
    names = sorted(leaves, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: plain_tree(leaves[name], 2) for name in names}
    top = plain_tree([trees[name][-1][0] for name in names], 2)
    for (name, k), row in found.items():
        assert (row["subroot"], row["root"]) == (trees[name][-1][0], top[-1][0])
        links = plain_witness(trees[name], k, 2) + plain_witness(top, names.index(name), 2)
        assert [tuple(link) for link in row["witness"]] == links


def test_only_unchanged_rows_lead_to_the_root(spark):
    rows = [(i % 40, None if i % 9 == 0 else f"text {i % 40}", "s" if i % 3 else None) for i in range(80)]
    table = spark.createDataFrame(rows, "k long, text string, part string").withColumn("d", wt.digest_of("k", "part", "text"))
    found = wt.witnessed(table, "d", "part", ["k"]).withColumn("again", wt.digest_of("k", "part", "text"))
    checked = found.select(
        (wt.folded(F.col("again"), F.col("witness")) == F.col("root")).alias("same"),
        (wt.folded(F.sha2("again", 256), F.col("witness")) == F.col("root")).alias("other"),
    )
    assert set(map(tuple, checked.collect())) == {(True, False)} and checked.count() == 80
    assert wt.witnessed(table.where("false"), "d", "part", ["k"]).collect() == []


def test_values_are_told_apart(spark):
    rows = [("1", "2"), ("12", None), (None, "12"), ("-", "1:2"), ("", "12"), ("1:1", "2"), (None, None), ("", "")]
    table = spark.createDataFrame(rows, "a string, b string").select(wt.digest_of("a", "b").alias("d"))
    assert len({r["d"] for r in table.collect()}) == len(rows)
