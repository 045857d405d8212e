r"""Chat formatting: one training example for each reply.

Every reply of a conversation becomes the target of an example of its own, with
all turns before it as context. Only that reply, with the mark that ends it, is
trained on, so a model learns each reply once and also learns to stop.

A turn is written ``<|start|>role<|message|>text<|end|>``. Texts and roles may
hold such marks, or those of other chat formats, themselves. In each of them a
backslash follows the first character (``<\|end|>``, ``[\INST]``), and one more if
there already are some, so that texts can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"
# What follows the first character of a control string.
CONTROL = r"(/?s>|/?INST\]|</?SYS>>|\|\w+\|>)"


def escaped(text: Column) -> Column:
    """``text`` without control strings; null becomes the empty text."""
    return F.coalesce(F.regexp_replace(text, rf"([<\[])(\\*+){CONTROL}", r"$1\\$2$3"), F.lit(""))


def unescaped(text: Column) -> Column:
    """The text that :func:`escaped` was given."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*+){CONTROL}", "$1$2$3")


def chat_examples(
    turns: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    reply_role: str = "assistant",
) -> DataFrame:
    """Examples with the columns ``conversation`` (as named), ``example``, ``text``, ``loss_start`` and ``loss_end``.

    ``example`` counts from 0 within a conversation. Characters (code points) of
    ``text`` from ``loss_start`` up to before ``loss_end`` are trained on. Turns
    after the last reply form a last example with nothing to train on, so that no
    turn is lost; leave it out where ``loss_start = loss_end``.

    Turns are ordered by ``turn``, null first, then by role and text. Repeated rows
    are turns of their own. Null roles and texts count as empty. A null
    conversation is one too. An empty table gives no examples. Other columns are
    not read.
    """
    said = F.struct(F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))
    grouped = turns.groupBy(F.col(conversation).alias("__conversation")).agg(F.sort_array(F.collect_list(said)).alias("turns"))
    written = F.transform(
        "turns",
        lambda t: F.struct(
            (F.coalesce(t.role, F.lit("")) == reply_role).alias("is_reply"),
            escaped(t.text).alias("text"),
            F.concat(F.lit(START), escaped(t.role), F.lit(MESSAGE), escaped(t.text), F.lit(END)).alias("written"),
        ),
    )
    last = F.filter(
        F.sequence(F.lit(1), F.size("turns")),
        lambda k: F.element_at("turns", k).is_reply | (k == F.size("turns")),
    )
    found = grouped.withColumn("turns", written).select("__conversation", "turns", F.posexplode(last).alias("example", "last"))
    context = F.transform(F.slice("turns", 1, F.col("last")), lambda t: t.written)
    target = F.element_at("turns", F.col("last"))
    trained = F.when(target.is_reply, F.char_length(target.text) + len(END)).otherwise(0)
    return found.select(
        F.col("__conversation").alias(conversation),
        "example",
        F.array_join(context, "").alias("text"),
        trained.alias("__trained"),
    ).select(
        conversation,
        "example",
        "text",
        (F.char_length("text") - F.col("__trained")).alias("loss_start"),
        F.char_length("text").alias("loss_end"),
    )


def turns_of(text: Column) -> Column:
    """The turns of an example's text: an array of ``role`` and ``text``."""
    parts = F.filter(F.split(text, r"<\|end\|>"), lambda part: part != "")
    return F.transform(
        parts,
        lambda part: F.struct(
            unescaped(F.substring_index(F.replace(part, F.lit(START), F.lit("")), MESSAGE, 1)).alias("role"),
            unescaped(F.substring_index(part, MESSAGE, -1)).alias("text"),
        ),
    )


def trained_text(text: Column, loss_start: Column, loss_end: Column) -> Column:
    """What an example teaches a model to say, without the mark at its end."""
    return unescaped(F.replace(F.substring(text, loss_start + 1, loss_end - loss_start), F.lit(END), F.lit("")))
