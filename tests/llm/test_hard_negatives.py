"""Hard negatives against plain versions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import hard_negatives as hn


def plain(rows, positives=5, negatives=3, low=50, high=95):
    """All hard negatives of (id, label, vector, is_anchor) rows, by comparing every pair."""
    found = []
    for anchor, label, vector, wanted in rows:
        if not wanted:
            continue
        scored = sorted((-sum(map(int.__mul__, v, vector)), i, other) for i, other, v, _ in rows if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [s for s in scored if s[2] != label and low * -score <= 100 * -s[0] <= high * -score]
            found += [(anchor, positive, k + 1, s[1], -score, -s[0]) for k, s in enumerate(fits[:negatives])]
    return sorted(found)


def clustered(n: int, seed: int) -> list:
    """Vectors around a few centres, with exact copies and a large group of near copies."""
    rng = np.random.default_rng(seed)
    centres = rng.integers(-100, 100, (6, 5))
    vectors = centres[rng.integers(0, 6, n)] + rng.integers(-9, 9, (n, 5))
    vectors[: n // 3] = vectors[0] + rng.integers(0, 2, (n // 3, 5))
    vectors[-9:] = vectors[-1]
    labels = rng.integers(0, 3, n)
    return [(int(i), int(labels[i]), vectors[i].tolist(), bool(i % 7 == 0)) for i in rng.permutation(n)]


SCHEMA = "vec_id long, label int, embedding array<long>, wanted boolean"


@pytest.mark.parametrize("n", [1, 2, 40, 400])
def test_equals_comparing_every_pair(spark, n):
    rows = clustered(n, seed=n)
    found = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("wanted"))
    assert sorted(map(tuple, found.collect())) == plain(rows)


def test_anchors_in_several_sets(spark, monkeypatch):
    monkeypatch.setattr(hn, "ANCHORS_AT_ONCE", 10)
    rows = clustered(300, seed=5)
    found = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("wanted"), positives=2, negatives=4)
    assert sorted(map(tuple, found.collect())) == plain(rows, 2, 4)


def test_tree_covers_every_row_once():
    points = np.array([v for _, _, v, _ in clustered(1000, seed=3)], float)
    seen = []

    def visit(node, centre=None, radius=np.inf):
        if centre is not None:
            assert np.linalg.norm(points[node.rows] - centre, axis=1).max() <= radius + 1e-4
        seen.extend(node.rows)
        for k, r, child in zip(node.centres, node.radii, node.children, strict=True):
            visit(child, points[node.rows[k]], r)

    visit(hn.cover_tree(points, np.arange(1000), 400.0))
    assert sorted(seen) == list(range(1000))


def test_odd_rows(spark):
    rows = clustered(60, seed=1)
    odd = [(None, 1, [1] * 5, True), (100, None, [1] * 5, True), (101, 1, None, True), (102, 1, [1, None, 1, 1, 1], True)]
    table = spark.createDataFrame(rows + rows[:20] + odd, SCHEMA).withColumn("search", F.lit("x")).withColumn("id", F.lit("y"))
    assert sorted(map(tuple, hn.hard_negatives(table, F.col("wanted")).collect())) == plain(rows)
    none = hn.hard_negatives(table.where("false"), F.col("wanted"))
    assert none.collect() == [] and none.columns == hn.hard_negatives(table, F.col("wanted")).columns
    short = [(1, 0, [4], True), (2, 0, [4, 9], False), (3, 1, [3, 1, 5], False)]
    found = hn.hard_negatives(spark.createDataFrame(short, SCHEMA), F.col("wanted"))
    assert [tuple(r) for r in found.collect()] == [(1, 2, 1, 3, 16, 12)]
    with pytest.raises(ValueError):
        hn.hard_negatives(spark.createDataFrame([(1, 0, [1 << 40], True)], SCHEMA), F.col("wanted"))
