"""Chat examples: one per reply, and an exact round trip. All turns here are made up for the tests."""

from __future__ import annotations

from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.llm.chat_examples import END, chat_examples, escaped, trained_text, turns_of, unescaped

SCHEMA = "conv_id long, turn long, role string, text string"
PARTS = st.sampled_from(["<|end|>", "<", "\\", "[INST]", "[/INST]", "/s>", "<s>", "<|start|>", "|", "end|>", "é", " ", "\n", "$1"])


def read_back(examples):
    """Per conversation: every example's turns, and the replies learned from them."""
    found = defaultdict(list)
    learned = trained_text(F.col("text"), F.col("loss_start"), F.col("loss_end"))
    for row in examples.withColumns({"turns": turns_of(F.col("text")), "learned": learned}).orderBy("example").collect():
        found[row["conv_id"]].append(([tuple(t) for t in row["turns"]], row["learned"], row["loss_end"] - row["loss_start"]))
    return found


def test_each_reply_is_learned_once_with_all_turns_before_it(spark):
    turns = [("system", "be brief"), ("user", "a"), ("assistant", "b"), ("user", "c<|end|>"), ("assistant", "[INST]"), ("user", "bye")]
    rows = [(1, k, *turn) for k, turn in enumerate(turns)]
    found = read_back(chat_examples(spark.createDataFrame(rows[::-1], SCHEMA)))
    assert found[1] == [
        (turns[:3], "b", 1 + len(END)),
        (turns[:5], "[INST]", 7 + len(END)),
        (turns, "", 0),
    ]


@settings(max_examples=15, deadline=None)
@given(texts=st.lists(st.lists(PARTS, max_size=8).map("".join), min_size=20, max_size=20))
def test_any_text_and_role_can_be_read_back(spark, texts):
    rows = spark.createDataFrame([(1, k, "assistant" if k % 2 else texts[k - 1], t) for k, t in enumerate(texts)], SCHEMA)
    whole = chat_examples(rows).orderBy(F.desc("example")).select(turns_of(F.col("text"))).first()[0]
    assert [tuple(t) for t in whole] == [("assistant" if k % 2 else texts[k - 1], t) for k, t in enumerate(texts)]
    kept = rows.select("text", escaped(F.col("text")).alias("e")).withColumn("u", unescaped(F.col("e"))).collect()
    assert all(r["text"] == r["u"] and "<|end|>" not in r["e"] and "[INST]" not in r["e"] for r in kept)


def test_odd_conversations(spark):
    long = "word <s> " * 100_000
    rows = [(1, None, "assistant", None), (1, 0, None, "x"), (1, 0, None, "x"), (None, 1, "assistant", long), (3, 0, "user", "")]
    table = spark.createDataFrame(rows, SCHEMA).withColumns({"example": F.lit(5), "turns": F.lit("t")})
    found = read_back(chat_examples(table))
    assert found[1] == [([("assistant", "")], "", len(END)), ([("assistant", ""), ("", "x"), ("", "x")], "", 0)]
    assert found[None][0][1] == long
    assert found[3] == [([("user", "")], "", 0)]
    assert chat_examples(table.where("false")).collect() == []


def test_no_python_and_one_shuffle(spark):
    plan = chat_examples(spark.createDataFrame([], SCHEMA))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan.replace("PythonRDD", "") and plan.count("Exchange") <= 1
