"""Language identification by fusing evidence from text, markup, address and host.

A text's character sequences speak for a language; so do the language its markup
declares, its address suffix and the host it comes from. All are combined as
probabilities. How far a declaration can be trusted, and what a host or a suffix
usually holds, is counted over the corpus itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.state import stored, widened
from ledgerline.llm.words import LOWER, Texts, chunks, mix, read_texts
from ledgerline.operators.joins import lookup_join

# Character trigrams are counted by hash in a table of this size for each language.
CELLS = 1 << 14
# Neighbouring trigrams overlap, so each counts for a third of its own evidence.
TRIGRAM_WEIGHT = 1 / 3
# Rows that a host must hold to outweigh its suffix, and a suffix to outweigh the corpus.
PRIOR_ROWS = 20.0
# The bytes of text from which a declared language gets a model, and how many get one at most.
LEAST_BYTES = 5000
MOST_LANGUAGES = 250
# What is in none of the known languages, and its share before any evidence.
UNKNOWN = "und"
UNKNOWN_RATE = 0.001
# Hosts up to this number are sent to every task; more are joined by a shuffle.
HELD_HOSTS = 100_000


def trigram_cells(texts: Texts) -> np.ndarray:
    """The cell of each position's trigram; digits and marks count alike."""
    data = LOWER[texts.data]
    data = np.where((data < 97) | ((data > 122) & (data < 128)), 32, data).astype(np.uint64)
    ahead = np.concatenate([data, np.full(2, 32, np.uint64)])
    return (mix(data + ahead[1:-1] * np.uint64(256) + ahead[2:] * np.uint64(65536)) % np.uint64(CELLS)).astype(int)


def trigram_models(docs: DataFrame, languages: list[str]) -> np.ndarray:
    """Log trigram rates of each language's texts, and last those of no language: all alike.

    ``docs`` has ``text`` and ``declared``. The declarations only need to be
    right more often than not.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((len(languages) + 1) * CELLS, np.int64)
        for batch in batches:
            for part in chunks(batch, "text"):
                texts = read_texts(part.column("text"))
                of = pd.Categorical(part.column("declared").to_pandas(), languages).codes % (len(languages) + 1)
                of = np.repeat(of.astype(int), np.diff(texts.bounds))
                held += np.bincount(of * CELLS + trigram_cells(texts), minlength=len(held))
        at = np.flatnonzero(held[: len(languages) * CELLS])
        yield pa.record_batch([pa.array(at), pa.array(held[at])], names=["cell", "n"])

    found = docs.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(len(languages) * CELLS)
    counts[found["cell"]] = found["n"]
    counts = counts.reshape(len(languages), CELLS) + 0.5
    return np.log(np.vstack([counts / counts.sum(axis=1, keepdims=True), np.full(CELLS, 1 / CELLS)]))


def with_text_evidence(rows: DataFrame, text: str, models: np.ndarray, column: str, keep_text: bool = False) -> DataFrame:
    """``rows`` with the text's log likelihood in each model, an array, in place of the text or beside it."""
    kept = [name for name in rows.columns if keep_text or name != text]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, text):
                texts = read_texts(part.column(text))
                cells = trigram_cells(texts)
                found = np.empty((len(texts), len(models)))
                for i, model in enumerate(models):
                    sums = np.concatenate([[0], np.cumsum(model[cells])])
                    found[:, i] = np.diff(sums[texts.bounds]) * TRIGRAM_WEIGHT
                ends = np.arange(0, found.size + 1, len(models), dtype=np.int32)
                lists = pa.ListArray.from_arrays(ends, found.ravel())
                yield pa.RecordBatch.from_arrays([*(part.column(k) for k in kept), lists], names=[*kept, column])

    return rows.mapInArrow(read, widened(rows.select(*kept).schema, {column: "array<double>"}))


def suffix_of(host: str) -> Column:
    """The last label of a host name, such as a country's."""
    return F.substring_index(F.col(host), ".", -1)


def shares(rows: DataFrame, key: str, n: int) -> DataFrame:
    """Per value of ``key``, how many texts look most like each of ``n`` languages."""
    return rows.groupBy(key).agg(F.array(*(F.count(F.when(F.col("__looks") == i, 1)) for i in range(n))).alias("__n"))


def smoothed(counts: Column, prior: Column) -> Column:
    """Rates from ``counts``, which may be null, drawn towards the ``prior`` ones."""
    total = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)
    return F.coalesce(
        F.zip_with(counts, prior, lambda x, p: (x + PRIOR_ROWS * p) / (total + PRIOR_ROWS)), prior
    )


def identified(
    rows: DataFrame,
    text: str = "text",
    declared: str = "lang",
    host: str = "source",
    least: float = 0.5,
    keep_text: bool = False,
) -> DataFrame:
    """``rows`` with ``language``, its ``probability`` and ``kept``; with the text only if ``keep_text``.

    ``kept`` is false where the text is of no known language (``und``), has no
    letters, or no language reaches the probability ``least``. A language with
    too little text for a model can't be told from the text: if no other language
    fits, a text with letters keeps the one it declares, with a null probability.
    Null declarations and hosts say nothing. Repeated rows are judged each.
    Without any declared language in the table every text is ``und``. Columns of
    the added names are replaced.
    """
    source = rows.drop("language", "probability", "kept")
    sizes = source.where(F.col(declared).isNotNull()).groupBy(declared).agg(F.sum(F.octet_length(text)).alias("__n"))
    most = sizes.where(F.col("__n") >= LEAST_BYTES).orderBy(F.desc("__n"), declared).limit(MOST_LANGUAGES)
    languages = sorted(row[0] for row in most.collect())
    models = trigram_models(
        source.select(F.col(text).alias("text"), F.col(declared).alias("declared")), languages
    )
    n = len(languages)
    lettered = source.withColumn("__letters", F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)))
    evidence = with_text_evidence(lettered, text, models, "__text")
    known = F.slice("__text", 1, n)
    looks = F.array_position("__text", F.array_max("__text")) - 1
    rare = F.col("__letters") & F.col(declared).isNotNull() & ~F.col(declared).isin(languages)
    if not languages:
        judged = lettered if keep_text else lettered.drop(text)
        return judged.withColumns(
            {
                "language": F.when(rare, F.col(declared)).otherwise(UNKNOWN),
                "probability": F.when(~rare, F.lit(1.0)),
                "kept": rare,
            }
        ).drop("__letters")
    seen = stored(
        evidence.withColumns({"__looks": F.when(F.col("__letters"), looks), "__suffix": suffix_of(host)})
    )

    # Rows that look like each language, by what they declare: the driver holds one row per language.
    table = np.full((n, n), 0.5)
    for name, counts in shares(seen.where(F.col(declared).isin(languages)), declared, n).collect():
        table[languages.index(name)] += counts
    trust = np.log(table / table.sum(axis=0))
    whole = table.sum(axis=0) / table.sum()
    said = F.create_map(*(F.lit(x) for i, name in enumerate(languages) for x in (name, trust[i].tolist())))
    silent = F.array(*[F.lit(0.0)] * n)

    rates = F.array(*map(F.lit, whole.tolist()))
    by_suffix = shares(seen, "__suffix", n).select("__suffix", smoothed(F.col("__n"), rates).alias("__above"))
    by_host = (
        shares(seen, host, n)
        .withColumn("__suffix", suffix_of(host))
        .join(by_suffix, "__suffix")
        .select(F.col(host).alias("__host"), smoothed(F.col("__n"), F.col("__above")).alias("__prior"))
    )
    judged = with_text_evidence(lettered, text, models, "__text", keep_text=True) if keep_text else seen
    joined = lookup_join(judged, by_host, F.col(host) == F.col("__host"), max_rows=HELD_HOSTS)
    heard = F.coalesce(F.try_element_at(said, F.col(declared)), silent)
    prior = F.transform(F.coalesce("__prior", rates), lambda x: F.ln(x))
    fused = F.zip_with(F.zip_with(known, heard, lambda a, b: a + b), prior, lambda a, b: a + b)
    fused = F.concat(fused, F.array(F.element_at("__text", -1) + float(np.log(UNKNOWN_RATE))))
    best = F.array_max("__fused")
    total = F.aggregate("__fused", F.lit(0.0), lambda a, x: a + F.exp(x - best))
    name = F.element_at(F.lit([*languages, UNKNOWN]), F.array_position("__fused", best).cast("int"))
    clear = (F.col("language") != UNKNOWN) & (F.col("probability") >= least)
    return (
        joined.withColumn("__fused", fused)
        .withColumns({"language": name, "probability": 1 / total})
        .withColumns({"__clear": clear, "kept": F.col("__letters") & (clear | rare)})
        .withColumns(
            {
                "language": F.when(rare & ~F.col("__clear"), F.col(declared)).otherwise(F.col("language")),
                "probability": F.when(~rare | F.col("__clear"), F.col("probability")),
            }
        )
        .drop("__text", "__looks", "__suffix", "__letters", "__host", "__prior", "__fused", "__clear")
    )
