"""Quality classifier: regularised quadratic discriminant over document statistics."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from quayside.llm.labelled import held_out, training_rows

ROWS_PER_CLASS = 4_000
SHRINKAGE = 0.1
MIN_SCORE = 0.3

_UPPER = string.ascii_uppercase.encode()
_LETTERS = string.ascii_letters.encode()
_DIGITS = string.digits.encode()
_MARKS = b".,;:?'\"()-"
_SYMBOLS = bytes(set(string.punctuation.encode()) - set(_MARKS))


def statistics(text: str | None) -> list[float]:
    """Transformed statistics of a whole text: logarithms of sizes, square roots of shares."""
    raw = (text or "").encode()
    words = raw.split()
    n, size = max(len(words), 1), max(len(raw), 1)
    count = lambda characters: len(raw) - len(raw.translate(None, characters))
    shares = [
        count(_SYMBOLS) / size,
        count(_UPPER) / max(count(_LETTERS), 1),
        count(_DIGITS) / size,
        count(_MARKS) / size,
        sum(map(bytes.__eq__, words, words[1:])) / n,
        sum(len(w) <= 3 for w in words) / n,
    ]
    return [np.log1p(len(words)), np.log(size / n), np.log(len(set(words)) + 1) / np.log(n + 1), *np.sqrt(shares)]


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """Two Gaussian classes; each keeps its mean, the inverse Cholesky factor of its covariance
    and the log of its normaliser."""

    centre: np.ndarray
    scale: np.ndarray
    classes: tuple[tuple[np.ndarray, np.ndarray, float], ...]

    @classmethod
    def fit(cls, features: np.ndarray, target: np.ndarray, shrinkage: float = SHRINKAGE) -> QuadraticDiscriminant | None:
        """None when a class has no rows. Covariances shrink towards the pooled variances."""
        if len(set(target)) < 2:
            return None
        centre, scale = features.mean(0), features.std(0) + 1e-6
        z = (features - centre) / scale
        parts = [z[target == t] for t in (0, 1)]
        pooled = np.diag(sum(((p - p.mean(0)) ** 2).sum(0) for p in parts) / len(z) + 1e-3)
        classes = []
        for part in parts:
            own = (part - part.mean(0)).T @ (part - part.mean(0)) / len(part)
            factor = np.linalg.cholesky((1 - shrinkage) * own + shrinkage * pooled)
            classes.append((part.mean(0), np.linalg.inv(factor), -np.log(np.diag(factor)).sum()))
        return cls(centre, scale, tuple(classes))

    def score(self, features: np.ndarray) -> np.ndarray:
        """0 to 1 from the difference of the log densities (half squared Mahalanobis distances)."""
        z = (features - self.centre) / self.scale
        bad, good = (norm - ((z - mean) @ inverse.T) ** 2 @ np.full(z.shape[1], 0.5) for mean, inverse, norm in self.classes)
        return 1 / (1 + np.exp(-np.clip((good - bad) / z.shape[1], -500, 500)))


def fit_quality(documents: DataFrame, labels: DataFrame, rows_per_class: int = ROWS_PER_CLASS) -> QuadraticDiscriminant | None:
    """Fit on at most `rows_per_class` labelled documents of each class; only their statistics are collected."""
    measured = training_rows(documents, labels, "quality", rows_per_class).select("target", _statistics(F.col("text")).alias("x"))
    rows = measured.toPandas()
    return QuadraticDiscriminant.fit(np.array(rows.x.tolist()), rows.target.to_numpy()) if len(rows) else None


@F.pandas_udf(ArrayType(DoubleType()))
def _statistics(texts: pd.Series) -> pd.Series:
    return pd.Series([statistics(t) for t in texts])


def quality_score(text: Column, model: QuadraticDiscriminant | None) -> Column:
    """The score of each whole text, from 0 to 1; 0.5 without a model."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if model is None or not len(texts):
            return pd.Series([0.5] * len(texts), dtype="float64")
        return pd.Series(model.score(np.array([statistics(t) for t in texts])))

    return score(text)


def score_quality(documents: DataFrame, model: QuadraticDiscriminant | None) -> DataFrame:
    """doc_id, held_out, score and predicted for every document, from its text alone.

    Null and empty texts are scored by their (zero) statistics. Without a model, which needs
    labelled documents of both classes, every score is 0.5.
    """
    scored = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= MIN_SCORE).cast("int"))
