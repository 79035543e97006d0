"""Document quality by regularised quadratic discriminant analysis.

Each text becomes a short vector of statistics (size, word lengths, repetition,
capitals, symbols, separators), transformed to be roughly normal. Each class has
a mean and a covariance, shrunk towards the pooled covariance and a multiple of
the identity. A text's score is the probability of the good class: the
difference of the two Mahalanobis log densities, with the Cholesky factors
computed once, put through the logistic function.

Training reads every labelled row, but only sums of the vectors and their
products leave the executors. Null and empty texts get the vector of zeros and a
score like any other. Rows without a usable label do not train. Where a class
has no labelled rows, all texts get the other class; without any labels the
score is 0.5. Repeated rows get equal scores and each of them trains. An empty table
gives an empty result. A column named ``statistics`` is replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.llm.files import stored
from examlake.llm.rows import as_bytes, word_bounds, word_hashes
from examlake.session import work_dir
from examlake.sources.tables import read_table

STATISTICS = (
    "words", "characters per word", "spread of word lengths", "distinct words", "distinct pairs",
    "capitals", "digits", "sentence marks", "other symbols", "separated by bars", "exclamations", "lines",
)
SHRINK_TO_POOLED = 0.1
SHRINK_TO_IDENTITY = 0.02

UPPER = np.zeros(256, dtype=bool)
UPPER[65:91] = True
DIGIT = np.zeros(256, dtype=bool)
DIGIT[48:58] = True
SENTENCE = np.zeros(256, dtype=bool)
SENTENCE[[ord(c) for c in ".,;:?'\"()-"]] = True
SYMBOL = np.zeros(256, dtype=bool)
SYMBOL[33:48] = SYMBOL[58:65] = SYMBOL[91:97] = SYMBOL[123:127] = True
SYMBOL &= ~SENTENCE


def statistics(text: str | None) -> np.ndarray:
    """The transformed statistics of a text, in the order of ``STATISTICS``."""
    data = as_bytes(text)
    starts, ends = word_bounds(data)
    n = len(starts)
    if not n:
        return np.zeros(len(STATISTICS))
    counts = np.bincount(data, minlength=256)
    lengths = ends - starts
    hashes = word_hashes(data, starts, ends)
    pairs = hashes[1:] * np.uint64(3) + hashes[:-1]
    per_word = lambda count: np.log1p(20 * count / n)
    return np.array([
        np.log1p(n),
        np.log(lengths.mean()),
        np.log1p(lengths.std()),
        # Long texts repeat words by chance, so repetition counts on a log scale.
        np.log(len(np.unique(hashes)) / n) / np.log(n + 1.5),
        len(np.unique(pairs)) / len(pairs) if len(pairs) else 1.0,
        counts[UPPER].sum() / lengths.sum(),
        per_word(counts[DIGIT].sum()),
        per_word(counts[SENTENCE].sum()),
        per_word(counts[SYMBOL].sum() - counts[124] - counts[33]),
        per_word(counts[124]),
        per_word(counts[33]),
        per_word(counts[10]),
    ])


@dataclass
class Discriminant:
    """Two normal densities with cached Cholesky factors."""

    log_priors: np.ndarray
    means: np.ndarray
    factors: np.ndarray  # inverse Cholesky factors of the covariances
    log_dets: np.ndarray

    @classmethod
    def fit(cls, counts: np.ndarray, sums: np.ndarray, products: np.ndarray) -> Discriminant:
        """From the number of rows, the sums and the summed outer products of each class."""
        means = sums / counts[:, None]
        scatter = products - counts[:, None, None] * means[:, :, None] * means[:, None, :]
        pooled = scatter.sum(0) / counts.sum()
        scale = np.diag(np.diag(pooled) + 1e-6)
        factors, log_dets = [], []
        for k, count in enumerate(counts):
            own = scatter[k] / count
            own = (1 - SHRINK_TO_POOLED) * own + SHRINK_TO_POOLED * pooled
            lower = np.linalg.cholesky((1 - SHRINK_TO_IDENTITY) * own + SHRINK_TO_IDENTITY * scale)
            factors.append(np.linalg.inv(lower))
            log_dets.append(2 * np.log(np.diag(lower)).sum())
        return cls(np.log(counts / counts.sum()), means, np.array(factors), np.array(log_dets))

    def log_densities(self, rows: np.ndarray) -> np.ndarray:
        """Log density times prior of each row (first axis) under each class."""
        away = np.einsum("kij,nkj->nki", self.factors, rows[:, None, :] - self.means)
        return self.log_priors - 0.5 * (self.log_dets + (away**2).sum(2))

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1."""
        each = self.log_densities(rows)
        return 1 / (1 + np.exp(np.clip(each[:, 0] - each[:, 1], -700, 700)))


def with_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with the column ``statistics``."""

    @F.pandas_udf("array<double>")
    def measure(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics(text) for text in texts], dtype=object)

    return docs.withColumn("statistics", measure("text"))


def fit_quality(labelled: DataFrame) -> Discriminant | float:
    """The model of rows with ``statistics`` and ``label`` (0 or 1); a constant
    score where a class has no rows."""
    size = len(STATISTICS)

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros((2, 1 + size + size * size))
        for batch in batches:
            for label, own in batch.groupby("label"):
                rows = np.stack(own["statistics"])
                totals[int(label)] += np.concatenate([[len(rows)], rows.sum(0), (rows.T @ rows).ravel()])
        yield pd.DataFrame({"label": [0, 1], "totals": list(totals)})

    usable = labelled.filter(F.col("label").isin(0, 1)).select(F.col("label").cast("int").alias("label"), "statistics")
    parts = usable.mapInPandas(add_up, "label int, totals array<double>").select("label", F.posexplode("totals"))
    totals = np.zeros((2, 1 + size + size * size))
    for label, at, value in parts.groupBy("label", "pos").agg(F.sum("col")).collect():
        totals[label, at] = value
    counts = totals[:, 0]
    if not counts.all():
        return 0.5 if not counts.any() else float(counts[1] > 0)
    return Discriminant.fit(counts, totals[:, 1 : 1 + size], totals[:, 1 + size :].reshape(2, size, size))


def quality_score(model: Discriminant | float, statistics_column: str = "statistics") -> Column:
    """Probability that a text is good."""

    @F.pandas_udf("double")
    def score(rows: pd.Series) -> pd.Series:
        if isinstance(model, float):
            return pd.Series(np.full(len(rows), model))
        return pd.Series(model.score(np.stack(rows)) if len(rows) else [], dtype=float)

    return score(statistics_column)


def held_out() -> Column:
    """Rows whose labels are kept back: the CRC-32 of the id as text leaves 1 by 3."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def with_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that may train, with their ``label``; a row with several labels counts once for each."""
    known = labels.select("doc_id", F.col("quality").alias("label")).filter("doc_id IS NOT NULL AND label IS NOT NULL")
    return docs.filter(~held_out()).join(known, "doc_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per row of ``documents``: its score, the predicted label and whether its own label was kept back."""
    docs = with_statistics(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    measured = stored(docs.select("doc_id", "statistics"), work_dir(spark, "text-statistics"))
    model = fit_quality(with_labels(measured, read_table(spark, data_dir, "labels")))
    scored = measured.select("doc_id", held_out().alias("held_out"), quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that score below one half."""
    columns = [F.col(f"`{name}`").alias(name) for name in docs.columns]
    # All texts are measured where they are read: joining the labels first would move the texts.
    measured = stored(with_statistics(docs.select("doc_id", "text")).select("doc_id", "statistics"), work_dir(docs.sparkSession, "text-statistics"))
    model = fit_quality(with_labels(measured, labels))
    scored = with_statistics(docs.select(F.struct(*columns).alias("row"), F.col("text")))
    return scored.filter(quality_score(model) >= 0.5).select("row.*")
