"""Text quality by a regularized quadratic discriminant over document statistics."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHRINKAGE = 0.1
PIECE = 1 << 20


def _bytes_of(chars: str) -> np.ndarray:
    return np.isin(np.arange(256), list(chars.encode()))


LETTERS_UPPER = _bytes_of("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
LETTERS = LETTERS_UPPER | _bytes_of("abcdefghijklmnopqrstuvwxyz") | (np.arange(256) >= 128)
CLASSES = np.stack([LETTERS, LETTERS_UPPER, _bytes_of("0123456789"), _bytes_of(".,;:?'\"()-"),
                    ~LETTERS & ~_bytes_of("0123456789.,;:?'\"()- \t\n\r\x0b\x0c"), _bytes_of("\n")]).astype(np.float64)


def text_statistics(text: str | None) -> np.ndarray:
    """Statistics of one text, transformed so that each spreads evenly: length, shares of letters,
    capitals, digits, punctuation, symbols and line ends, word length, share of distinct words,
    entropy of the bytes and compressed size."""
    data = (text or "").encode()
    size = len(data)
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    shares = CLASSES @ counts / max(size, 1)
    words = data.split()
    used = counts[counts > 0] / max(size, 1)
    squeezed = sum(len(zlib.compress(data[at:at + PIECE], 1)) for at in range(0, size, PIECE))
    return np.concatenate([
        [np.log1p(size)], np.sqrt(shares),
        [np.log1p(size / (len(words) + 1)), len(set(words)) / (len(words) + 1) * np.log1p(len(words)),
         -(used * np.log2(used)).sum(), squeezed / (size + 20) * np.log1p(size)],
    ])


@dataclass(frozen=True)
class QualityModel:
    """Per class: log prior less half the log determinant, mean, inverse Cholesky factor."""

    classes: tuple[tuple[float, np.ndarray, np.ndarray], ...]

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Probability that each row of statistics belongs to the good class."""
        if not len(rows):
            return np.zeros(0)
        bad, good = (base - 0.5 * np.square((rows - mean) @ factor.T).sum(1) for base, mean, factor in self.classes)
        return 1 / (1 + np.exp(np.clip(bad - good, -60, 60)))


def quality_statistics(text: Column) -> Column:
    """:func:`text_statistics` of a text column as an array; null counts as empty."""
    @F.pandas_udf("array<double>")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([text_statistics(t) for t in batch], dtype=object)

    return of(text)


def fit_quality(rows: DataFrame, shrinkage: float = SHRINKAGE) -> QualityModel:
    """Fit on all rows of ``(statistics, label)``, label 1 being good.

    Tasks return sums, never rows. Each class covariance is drawn toward the pooled one and toward
    its own diagonal by ``shrinkage``, so few or uniform examples still give a usable model. A class
    without examples takes the pooled mean and an equal prior.
    """
    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for label, part in batch.groupby("label"):
                x = np.stack(part["statistics"])
                x = np.column_stack([np.ones(len(x)), x])
                yield pd.DataFrame({"label": label, "cell": np.arange(x.shape[1] ** 2), "total": (x.T @ x).ravel()})

    width = len(text_statistics("")) + 1
    sums = np.zeros((2, width * width))
    cells = rows.mapInPandas(moments, "label int, cell int, total double").groupBy("label", "cell").agg(F.sum("total"))
    for label, cell, total in cells.collect():
        sums[label, cell] = total
    sums = sums.reshape(2, width, width)

    def spread(total: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        n = max(total[0, 0], 1.0)
        mean = total[0, 1:] / n
        return total[0, 0], mean, total[1:, 1:] / n - np.outer(mean, mean)

    n, mean, pooled = spread(sums.sum(0))
    ridge = np.diag(1e-4 + 0.01 * np.diag(pooled))
    classes = []
    for total in sums:
        own_n, own_mean, own = spread(total)
        if not own_n:
            own_mean, own = mean, pooled
        toward = 0.5 * (pooled + np.diag(np.diag(own)))
        factor = np.linalg.cholesky((1 - shrinkage) * own + shrinkage * toward + ridge)
        prior = np.log((own_n + 1) / (n + 2))
        classes.append((prior - np.log(np.diag(factor)).sum(), own_mean, np.linalg.inv(factor)))
    return QualityModel(tuple(classes))


def quality_score(statistics: Column, model: QualityModel) -> Column:
    """Probability that the text with these statistics is good; empty texts are scored like any others."""
    @F.pandas_udf("double")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(model.probability(np.array(batch.tolist())))

    return of(statistics)
