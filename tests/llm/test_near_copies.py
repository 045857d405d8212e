"""What the join of near copies sends between tasks."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerline.llm import near_copies
from ledgerline.llm.state import marked


def made_up(spark, count: int):
    """Texts of 40 words, made up for the test; every tenth differs from the one before in its last word only."""
    words = [[f"w{(i - (i % 10 == 9)) * 40 + k}" for k in range(39)] + [f"end{i}"] for i in range(count)]
    return spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(words)], "doc_id long, text string")


def test_marks_are_on_all_wanted_rows_and_few_others(spark):
    rows = spark.range(20_000).withColumn("__row", F.struct(F.col("id").alias("file"), F.lit(3).alias("index")))
    found = {r["id"]: r["__marked"] for r in marked(rows, rows.where("id % 20 = 0")).select("id", "__marked").collect()}
    assert len(found) == 20_000 and all(found[i] for i in range(0, 20_000, 20))
    assert sum(found.values()) < 4_000
    assert marked(rows, rows.where("id < 0")).where("__marked").isEmpty()


def test_the_index_names_sets_by_half_their_code(spark):
    docs = made_up(spark, 30)
    index = near_copies.index_entries(docs, "text", 4, 85)
    assert dict(index.dtypes)["node"] == "int"
    sets = near_copies.gram_sets(docs, "text", 4, wanted=False).select(near_copies.node_of("set").alias("node"))
    assert {r[0] for r in index.select("node").collect()} == {r[0] for r in sets.collect()}


def test_sets_with_one_number_are_compared_though_the_index_shows_no_link(spark):
    sets = [(1, 7, 7, 30), (2, 7, 7, 30), (3, 8, 8, 30)]
    found = near_copies.in_blocks(spark.createDataFrame(sets, "set long, row long, component long, n_shingles long"))
    blocks = {r["set"]: r["blocks"] for r in found.collect()}
    assert blocks.keys() == {1, 2} and blocks[1] == blocks[2]


def test_one_of_each_group_stays(spark, workdir):
    made_up(spark, 100).write.parquet(f"{workdir}/docs")
    kept = near_copies.without_near_copies(spark.read.parquet(f"{workdir}/docs"))
    assert kept.columns == ["doc_id", "text"]
    assert sorted(r["doc_id"] for r in kept.collect()) == [i for i in range(100) if i % 10 != 9]
