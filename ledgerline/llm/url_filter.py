"""URL filter: stated rules first, then a ratio of two character language models.

One variable-order Markov model learns accepted URLs, the other rejected ones. A
URL that no rule covers is blocked when it looks more like the rejected ones:
its log-likelihood difference per character lies below a calibrated threshold.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import LOWER, Texts, chunks, mix, read_texts

# Longest context in characters, and the size of each order's table of counts.
# Contexts are counted by hash, so the models are this large for any corpus.
ORDERS = 6
CELLS = 1 << 16
# What a context must have seen for its own counts to weigh as much as all shorter contexts.
SMOOTHING = 4.0
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """``verdict`` for a host and its subdomains where the path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of the URL column; empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)^.*?://", "")).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), CAPITALS, SMALL)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def with_rules(urls: DataFrame, url: str, rules: Sequence[Rule]) -> DataFrame:
    """``urls`` with ``host``, ``path``, and the longest fitting ``rule`` and its verdict (else null)."""
    host, path = host_and_path(url)
    name = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda rule: len(rule.name)):
        fits = (F.concat(F.lit("."), F.col("host"))).endswith("." + rule.host) & F.col("path").startswith(rule.path)
        name = F.when(fits, rule.name).otherwise(name)
        verdict = F.when(fits, rule.verdict).otherwise(verdict)
    return (
        urls.drop("host", "path", "rule", "verdict")
        .withColumns({"host": host, "path": path})
        .withColumns({"rule": name, "verdict": verdict})
    )


def contexts(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each order: positions with so long a history, their contexts' and characters' cells.

    Letters count without case and digits as one character, as page numbers
    say nothing about a site.
    """
    data = LOWER[texts.data].astype(np.uint64)
    data[(data >= 48) & (data <= 57)] = 48
    behind = np.arange(len(data)) - np.repeat(texts.bounds[:-1], np.diff(texts.bounds))
    code = np.zeros(len(data), np.uint64)
    for order in range(ORDERS):
        at = np.flatnonzero(behind >= order)
        if order:
            code = code * np.uint64(257) + np.concatenate([np.zeros(order, np.uint64), data])[: len(data)] + np.uint64(1)
        cells = np.uint64(CELLS)
        yield at, (mix(code[at]) % cells).astype(int), (mix(code[at] * np.uint64(263) + data[at]) % cells).astype(int)


def count_contexts(labelled: DataFrame) -> np.ndarray:
    """Counts over (``text``, ``accepted``) rows: [label, order, context or character, cell]."""
    shape = (2, ORDERS, 2, CELLS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(shape, np.int64)
        for batch in batches:
            for part in chunks(batch, "text"):
                texts = read_texts(part.column("text"))
                label = np.repeat(part.column("accepted").to_numpy(zero_copy_only=False), np.diff(texts.bounds))
                for order, (at, before, after) in enumerate(contexts(texts)):
                    for value in (0, 1):
                        own = label[at] == value
                        held[value, order, 0] += np.bincount(before[own], minlength=CELLS)
                        held[value, order, 1] += np.bincount(after[own], minlength=CELLS)
        cells = np.flatnonzero(held)
        yield pa.record_batch([pa.array(cells), pa.array(held.ravel()[cells])], names=["cell", "n"])

    found = labelled.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(np.prod(shape))
    counts[found["cell"]] = found["n"]
    return counts.reshape(shape)


def ratio(texts: Texts, counts: np.ndarray) -> np.ndarray:
    """Mean log-likelihood difference per character, above 0 if more like the accepted URLs."""
    chance = np.full((2, len(texts.data)), 1 / 256)
    for order, (at, before, after) in enumerate(contexts(texts)):
        seen, hits = counts[:, order, 0][:, before], counts[:, order, 1][:, after]
        chance[:, at] = (hits + SMOOTHING * chance[:, at]) / (seen + SMOOTHING)
    apart = np.log(chance[1]) - np.log(chance[0])
    return np.bincount(
        np.repeat(np.arange(len(texts)), np.diff(texts.bounds)), apart, len(texts)
    ) / np.maximum(np.diff(texts.bounds), 1)


@dataclass
class UrlModel:
    """Counts of both models and the ratio below which a URL is blocked."""

    counts: np.ndarray
    threshold: float = 0.0

    def score(self) -> object:
        """A column function from URLs to ratios; an empty or null URL has 0."""
        counts = self.counts

        @F.pandas_udf("double")
        def of(urls: pd.Series) -> pd.Series:
            return pd.Series(ratio(read_texts(pa.array(urls, pa.string())), counts))

        return of


def fit_urls(urls: DataFrame, url: str, accepted: str) -> UrlModel | None:
    """Learn from rows whose boolean column ``accepted`` isn't null; none unless both kinds are there.

    A fifth of the URLs, picked by hash, is left out of the counts. The
    threshold is the one that judges these best, both kinds weighing the same.
    """
    known = urls.where(F.col(accepted).isNotNull()).select(
        F.coalesce(F.col(url), F.lit("")).alias("text"), F.col(accepted).cast("int").alias("accepted")
    )
    held_out = F.pmod(F.xxhash64("text"), F.lit(5)) == 0
    counts = count_contexts(known.where(~held_out))
    if not counts.any(axis=(1, 2, 3)).all():
        return None
    model = UrlModel(counts)
    bins = (
        known.where(held_out)
        .groupBy("accepted", F.round(model.score()("text"), 2).alias("ratio"))
        .count()
        .toPandas()
        .pivot_table(index="ratio", columns="accepted", values="count", fill_value=0)
    )
    if len(bins.columns) == 2:
        below = (bins / bins.sum()).cumsum()
        right = np.append(0, (below[0] - below[1]).to_numpy())
        edges = np.concatenate([[bins.index[0] - 0.01], bins.index.to_numpy()]) + 0.005
        ends = np.append(edges[1:], edges[-1])
        best = np.flatnonzero(np.isclose(right, right.max()))[0]
        model.threshold = float((edges[best] + ends[best] - 0.01) / 2) if best + 1 < len(edges) else float(edges[best])
    return model


def filtered_urls(urls: DataFrame, url: str, rules: Sequence[Rule]) -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule``, ``url_ratio`` and ``verdict`` (allow or block).

    URLs that the rules judge are what the models learn from. A rule's verdict
    stands; the models judge the rest. A null or empty URL has the ratio 0. If
    the rules don't give URLs of both kinds, the rest is allowed. All rows stay,
    repeated ones too; columns of the added names are replaced.
    """
    ruled = with_rules(urls.drop("url_ratio"), url, rules)
    model = fit_urls(ruled.withColumn("accepted", F.col("verdict") == "allow"), url, "accepted")
    if model is None:
        return ruled.withColumn("url_ratio", F.lit(0.0)).fillna("allow", ["verdict"])
    own = F.when(F.col("url_ratio") < model.threshold, "block").otherwise("allow")
    return ruled.withColumn("url_ratio", model.score()(url)).withColumn("verdict", F.coalesce("verdict", own))
