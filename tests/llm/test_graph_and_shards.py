"""Connected components and the shuffled shards."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm.components import components
from ledgerline.llm.shuffle_shards import Permutation, shuffled_shards


@pytest.mark.parametrize("held_edges", [0, 1000])
def test_components(spark, held_edges):
    code = [hash((i, "node")) % 10**9 for i in range(30)]
    chains = [(code[i], code[i + 1]) for i in range(29) if i % 10 != 9] + [(code[0], code[0])]
    edges = spark.createDataFrame(chains, "a long, b long")
    found = {r["node"]: r["component"] for r in components(edges, held_edges).collect()}
    assert len(found) == 30
    assert [len({found[x] for x in code[i : i + 10]}) for i in (0, 10, 20)] == [1, 1, 1]
    assert len(set(found.values())) == 3
    assert components(edges.where("false"), held_edges).count() == 0


@pytest.mark.parametrize("size", [1, 2, 7, 1000, 65537])
def test_permutation_and_its_inverse(size):
    order = Permutation(size, seed=3)
    place = order.place(np.arange(size))
    assert sorted(place) == list(range(size))
    assert (order.row(place) == np.arange(size)).all()


def test_shards_are_even_and_reproducible(spark):
    rows = [(i % 50 if i % 3 else None, f"t{i % 70}") for i in range(501)]
    docs = spark.createDataFrame(rows, "id long, text string").withColumn("slot", F.lit("old"))
    found = [
        sorted(map(repr, shuffled_shards(part, ["id", "text"], shards=4).collect()))
        for part in (docs.repartition(2), docs.repartition(7))
    ]
    assert found[0] == found[1] and len(found[0]) == 501
    sizes = shuffled_shards(docs, ["id", "text"], 4).groupBy("shard").agg(F.count("*"), F.max("slot"), F.countDistinct("slot"))
    assert sorted(tuple(r)[1:] for r in sizes.collect()) == [(125, 124, 125)] * 3 + [(126, 125, 126)]
    assert shuffled_shards(docs.where("false"), ["id"], 4).count() == 0
