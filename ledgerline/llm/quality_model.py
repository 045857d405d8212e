"""Quality classifier: regularised quadratic discriminant over document statistics.

Each class of labelled documents is a Gaussian over transformed statistics of
the text, with a covariance shrunk towards a multiple of the identity. A text's
score is the probability of the good class, from the difference of the two log
densities. Densities use Cholesky factors computed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.state import widened
from ledgerline.llm.words import Texts, chunks, mix, read_texts, sums_between

STATISTICS = (
    "words", "word length", "spread of word lengths", "distinct words", "words equal to the one before",
    "repeated word pairs", "lines", "upper case", "digits", "sentence marks", "other ASCII marks", "non-ASCII",
)


def statistics(texts: Texts) -> np.ndarray:
    """A row of ``STATISTICS`` for each text: logarithms of sizes, log-odds of shares."""
    words = texts.words()
    n = words.counts()
    size = np.diff(texts.bounds)
    length = (words.end - words.start).astype(float)
    some = np.maximum(n, 1)
    mean = np.bincount(words.text, length, len(texts)) / some
    spread = np.bincount(words.text, length**2, len(texts)) / some - mean**2
    at = np.searchsorted(words.text, np.arange(len(texts) + 1))

    def distinct(text: np.ndarray, code: np.ndarray) -> np.ndarray:
        _, first = np.unique(mix(code + mix(text)), return_index=True)
        return np.bincount(text[first], minlength=len(texts))

    pair, pair_code = words.windows(2)
    same = np.zeros(len(words.hash), bool)
    same[1:] = (words.hash[1:] == words.hash[:-1]) & (words.text[1:] == words.text[:-1])
    pairs = np.bincount(words.text[pair], minlength=len(texts))
    data = texts.data
    marks = np.isin(data, list(b".,;:!?'\"()-"))
    upper, digit = (data >= 65) & (data <= 90), (data >= 48) & (data <= 57)
    lower = (data >= 97) & (data <= 122)

    def odds(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
        return np.log((part + 0.5) / (whole - part + 0.5))

    return np.column_stack(
        [
            np.log1p(n),
            np.log1p(mean),
            np.log1p(np.sqrt(spread.clip(0))),
            odds(distinct(words.text, words.hash), n),
            odds(sums_between(same, at), n),
            odds(pairs - distinct(words.text[pair], pair_code), pairs),
            odds(texts.per_text(data == 10), n + 1 + texts.per_text(data == 10)),
            odds(texts.per_text(upper), size),
            odds(texts.per_text(digit), size),
            odds(texts.per_text(marks), size),
            odds(texts.per_text((data > 32) & (data < 127) & ~(marks | upper | digit | lower)), size),
            odds(texts.per_text(data > 127), size),
        ]
    )


def with_statistics(docs: DataFrame, text: str = "text", column: str = "statistics") -> DataFrame:
    """``docs`` with the text replaced by its statistics, an array of doubles. Null counts as empty."""
    source = docs.drop(column)
    kept = [name for name in source.columns if name != text]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, text):
                found = statistics(read_texts(part.column(text)))
                rows = pa.ListArray.from_arrays(
                    np.arange(0, found.size + 1, found.shape[1], dtype=np.int32), found.ravel()
                )
                yield pa.RecordBatch.from_arrays([*(part.column(k) for k in kept), rows], names=[*kept, column])

    return source.mapInArrow(read, widened(source.drop(text).schema, {column: "array<double>"}))


@dataclass
class Gaussian:
    """A class: its log share of the labelled rows, mean, and inverse Cholesky factor."""

    log_share: float
    mean: np.ndarray
    factor: np.ndarray

    def log_density(self, x: np.ndarray) -> np.ndarray:
        apart = (x - self.mean) @ self.factor.T
        return self.log_share + np.log(np.diag(self.factor)).sum() - (apart**2).sum(axis=1) / 2


def fit(labelled: DataFrame, label: str, column: str = "statistics", shrinkage: float = 0.05) -> dict[int, Gaussian]:
    """Gaussians of the rows labelled 0 and 1; other rows and null labels count for none.

    Spark adds up counts, sums and products; only those reach the driver. A
    class without rows is missing from the result.
    """
    d = len(STATISTICS)
    x = [F.col(column)[i] for i in range(d)]
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    found = (
        labelled.where(F.col(label).isin(0, 1))
        .groupBy(F.col(label).cast("int").alias("label"))
        .agg(F.count("*"), F.array(*map(F.sum, x)), F.array(*(F.sum(x[i] * x[j]) for i, j in pairs)))
        .collect()
    )
    total, classes = sum(row[1] for row in found), {}
    for value, n, sums, products in found:
        mean = np.array(sums) / n
        spread = np.zeros((d, d))
        for (i, j), s in zip(pairs, products, strict=True):
            spread[i, j] = spread[j, i] = s / n - mean[i] * mean[j]
        level = max(np.trace(spread) / d, 1e-6)
        spread = (1 - shrinkage) * spread + shrinkage * level * np.eye(d)
        classes[value] = Gaussian(np.log(n / total), mean, np.linalg.inv(np.linalg.cholesky(spread)))
    return classes


def scored(rows: DataFrame, classes: dict[int, Gaussian], column: str = "statistics") -> DataFrame:
    """``rows`` with ``score``, the probability of label 1, in place of the statistics.

    With labelled rows of one class only there is nothing to compare, and every
    score is 0.5.
    """
    source = rows.drop("score")
    kept = [name for name in source.columns if name != column]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(column).flatten().to_numpy().reshape(batch.num_rows, len(STATISTICS))
            apart = classes[1].log_density(x) - classes[0].log_density(x) if len(classes) == 2 else np.zeros(len(x))
            score = pa.array(1 / (1 + np.exp(-apart.clip(-500, 500))))
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in kept), score], names=[*kept, "score"])

    return source.mapInArrow(judge, widened(source.drop(column).schema, {"score": "double"}))
