"""Quality scores for documents from a regularised quadratic discriminant.

Each text is reduced to a few smoothed log ratios (upper-case share, symbols,
repeated words and lines, ...). Two Gaussians, one per label, are fitted to
them: their covariances are shrunk towards the pooled variances, and their
Cholesky factors are kept. A document's score is the posterior of label 1, from
the difference of the two log densities.

The fit needs only sums, so Spark computes it over every labelled row in one
aggregation and the fitted model is a few hundred numbers.

Defined results: a null text counts as an empty one, and an empty text scores
like any other. Labels other than 0 and 1 are ignored. If one of the two labels
is missing, every score is the share of label 1 (0.5 without any labels).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Byte classes: lower, upper, digit, symbol, punctuation, first byte of a non-ASCII character, other.
_LOWER, _UPPER, _DIGIT, _SYMBOL, _PUNCTUATION, _WIDE, _OTHER = range(7)
# Ratios of short texts are drawn towards these usual values, as if so many usual units had been read too.
_PRIOR_UNITS = 20
_PRIOR_RATIO = {
    "upper": 0.03,
    "digits": 0.003,
    "symbols": 0.003,
    "punctuation": 0.03,
    "distinct_words": 0.8,
    "doubled_words": 0.005,
    "word_length": 5.0,
    "distinct_lines": 0.95,
    "lines": 0.03,
}
STATISTICS = tuple(_PRIOR_RATIO)


def _byte_classes() -> np.ndarray:
    classes = np.full(256, _SYMBOL, np.uint8)
    classes[ord("a") : ord("z") + 1] = _LOWER
    classes[ord("A") : ord("Z") + 1] = _UPPER
    classes[ord("0") : ord("9") + 1] = _DIGIT
    classes[list(b" \t\n\r\x0b\x0c")] = _OTHER
    classes[list(b".,;:'\"()-?")] = _PUNCTUATION
    classes[0x80:0xC0] = _OTHER
    classes[0xC0:] = _WIDE
    return classes


_CLASSES = _byte_classes()


def statistics_of(text: bytes) -> list[float]:
    """The log ratios of one UTF-8 text, in the order of ``STATISTICS``."""
    count = np.bincount(_CLASSES[np.frombuffer(text, np.uint8)], minlength=7).tolist()
    words, lines, size = text.split(), text.split(b"\n"), len(text)
    letters = count[_LOWER] + count[_UPPER] + count[_WIDE]
    pairs = {
        "upper": (count[_UPPER], letters),
        "digits": (count[_DIGIT], size),
        "symbols": (count[_SYMBOL], size),
        "punctuation": (count[_PUNCTUATION], size),
        "distinct_words": (len(set(words)), len(words)),
        "doubled_words": (sum(map(eq, words, words[1:])), len(words)),
        "word_length": (letters, len(words)),
        "distinct_lines": (len(set(lines)), len(lines)),
        "lines": (len(lines), len(words)),
    }
    return [
        float(np.log((part + _PRIOR_UNITS * _PRIOR_RATIO[name]) / (whole + _PRIOR_UNITS)))
        for name, (part, whole) in pairs.items()
    ]


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and the columns of ``STATISTICS``."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [statistics_of(text) for text in batch["text"]]
            out = pd.DataFrame(rows, columns=STATISTICS, dtype=float)
            out.insert(0, "id", batch["id"].to_numpy())
            yield out

    chosen = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text")
    )
    id_type = chosen.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, " + ", ".join(f"{name} double" for name in STATISTICS)
    return chosen.mapInPandas(measure, schema).withColumnRenamed("id", id_col)


@dataclass(frozen=True)
class QuadraticModel:
    """Two Gaussians with cached Cholesky factors, or a constant score if one label was missing."""

    prior: float
    means: tuple[np.ndarray, ...] = ()
    factors: tuple[np.ndarray, ...] = ()

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of statistics."""
        if not self.factors:
            return np.full(len(rows), self.prior)
        density = []
        for share, mean, factor in zip((1 - self.prior, self.prior), self.means, self.factors, strict=True):
            scaled = np.linalg.solve(factor, (rows - mean).T)
            density.append(np.log(share) - np.log(np.diag(factor)).sum() - 0.5 * (scaled**2).sum(axis=0))
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def fit(labelled: DataFrame, label_col: str = "quality", shrinkage: float = 0.1) -> QuadraticModel:
    """Fit the discriminant to all rows of ``labelled`` (``STATISTICS`` and a 0/1 label)."""
    size = len(STATISTICS)
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    sums = [F.sum(F.col(STATISTICS[i])) for i in range(size)]
    products = [F.sum(F.col(STATISTICS[i]) * F.col(STATISTICS[j])) for i, j in pairs]
    moments = (
        labelled.filter(F.col(label_col).isin(0, 1))
        .groupBy(F.col(label_col).cast("int").alias("label"))
        .agg(F.count(F.lit(1)).alias("n"), F.array(*sums).alias("sums"), F.array(*products).alias("products"))
    )
    found = {row.label: row for row in moments.collect()}
    total = sum(row.n for row in found.values())
    if len(found) < 2:
        return QuadraticModel(found[1].n / total if 1 in found else 0.0 if found else 0.5)
    means, covariances = [], []
    for label in (0, 1):
        row = found[label]
        mean = np.array(row.sums) / row.n
        spread = np.zeros((size, size))
        for (i, j), value in zip(pairs, row.products, strict=True):
            spread[i, j] = spread[j, i] = value / row.n - mean[i] * mean[j]
        means.append(mean)
        covariances.append(spread)
    pooled = sum(found[label].n * np.diag(covariances[label]) for label in (0, 1)) / total
    target = np.diag(np.maximum(pooled, 0) + 1e-6)
    factors = [np.linalg.cholesky((1 - shrinkage) * c + shrinkage * target) for c in covariances]
    return QuadraticModel(found[1].n / total, tuple(means), tuple(factors))


def score(statistics: DataFrame, model: QuadraticModel, id_col: str = "doc_id") -> DataFrame:
    """The id and ``score`` of every row of ``text_statistics``."""

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = model.score(batch[list(STATISTICS)].to_numpy(float))
            yield pd.DataFrame({id_col: batch[id_col], "score": values})

    id_type = statistics.schema[id_col].dataType.simpleString()
    return statistics.select(id_col, *STATISTICS).mapInPandas(apply, f"`{id_col}` {id_type}, score double")


def scorer(model: QuadraticModel) -> Callable[[str], Column]:
    """A function from a text column's name to the column of its scores."""

    @F.pandas_udf("double")
    def apply(texts: pd.Series) -> pd.Series:
        rows = [statistics_of(text) for text in texts]
        return pd.Series(model.score(np.array(rows).reshape(-1, len(STATISTICS))))

    return lambda text_col: apply(F.coalesce(F.col(text_col), F.lit("")).cast("binary"))


def held_out(id_col: str = "doc_id", folds: int = 5) -> Column:
    """Whether a document belongs to the fold that no model is fitted on (by a checksum of its id)."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == 0, F.lit(False))
