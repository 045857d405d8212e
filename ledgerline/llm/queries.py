"""The operators applied to the whole tables of a corpus folder.

Each query takes a session and a folder of Parquet tables. It returns compact
columns that identify the operator's output; the operators themselves return
texts, token ids and spans.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (
    class_model,
    decontaminate,
    divergence_rules,
    language_id,
    near_copies,
    packing,
    page_text,
    quality_model,
    shuffle_shards,
    url_filter,
)
from ledgerline.llm.state import stored
from ledgerline.sources.tables import read_table

URL_RULES = (
    url_filter.Rule("org", "/", "allow"),
    url_filter.Rule("example.org", "/es/", "block"),
    url_filter.Rule("example.org", "/en/1", "block"),
    url_filter.Rule("com", "/fr/", "allow"),
    url_filter.Rule("com", "/de/", "block"),
)


def fold(folds: int) -> Column:
    """Which of ``folds`` parts a document belongs to, by its id; null ids go to part 1."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds, F.lit(1))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability of being good, learned from four fifths of the labels.

    Repeated labels of a document count once, by their majority.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    rows = stored(quality_model.with_statistics(docs).withColumn("held_out", fold(5) == 0))
    labels = read_table(spark, tables_dir, "labels").groupBy("doc_id").agg(F.round(F.avg("quality")).alias("quality"))
    classes = quality_model.fit(rows.where(~F.col("held_out")).join(labels, "doc_id"), "quality")
    return quality_model.scored(rows, classes).withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's counts and the verdict of the divergence rules."""
    docs = read_table(spark, tables_dir, "documents")
    references = divergence_rules.language_references(docs)
    docs = docs.select("doc_id", "text", "lang")
    return divergence_rules.divergence_verdicts(docs, references, language="lang").drop("text", "lang")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents dealt over 40 shards in a random, reproducible order."""
    rows = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.octet_length(F.coalesce("text", F.lit(""))) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
    )
    placed = shuffle_shards.shuffled_shards(rows, ["doc_id", "text_crc32", "size"], shards=40)
    return placed.withColumn("law", F.lit("rows")).withColumn("grown_shard", F.lit(None).cast("int"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block for the URL of every page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return url_filter.filtered_urls(pages, "url", URL_RULES).drop("url")


def text_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability under a word and a class model of nine tenths of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", (fold(10) == 0).alias("held_out"))
    found = class_model.scored_texts(docs.withColumn("training", ~F.col("held_out")), "text", "training")
    return found.drop("training")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, from its text, its declared language and its source."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source")
    return language_id.identified(docs)


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's language, from its text, the ``lang`` of its markup and its address."""
    pages = read_table(spark, tables_dir, "pages").select(
        "page_id",
        "html",
        F.lower(F.regexp_extract("html", r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]+)", 1)).alias("declared"),
        url_filter.host_and_path("url")[0].alias("host"),
    )
    pages = page_text.with_main_text(pages)
    return language_id.identified(pages, "text", "declared", "host")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return page_text.with_main_text(pages).withColumn("n_chars", F.char_length("text").cast("long"))


def packed_documents(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """All documents' tokens dealt into sequences of 4096.

    ``tokenizers`` is the folder of tokenizer files, by default the one that
    ``TOKENIZER_DIR`` names.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.token_pieces(docs, "text", path, end_id=2)
    return packing.packed_pieces(stored(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the smallest id among its near copies, copies of copies included."""
    return near_copies.linked_documents(read_table(spark, tables_dir, "documents"))


def benchmark_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every copy of a benchmark passage in a document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return decontaminate.copied_passages(docs, "text", read_table(spark, tables_dir, "benchmark"), "item_id", "text")
