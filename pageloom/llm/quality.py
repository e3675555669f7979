"""Text quality by regularised quadratic discriminant analysis.

Each document becomes a short vector of transformed statistics.  Both classes get a
Gaussian with its own covariance, shrunk towards its diagonal so that it stays
invertible; the score is the posterior probability of label 1.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from pageloom.functions.jsonudf import ship_package
from pageloom.llm.labels import labelled_sample

MAX_TRAINING_ROWS = 20_000
_PRIOR_CHARS, _PRIOR_WORDS = 60, 10
_SYMBOLS = np.frombuffer(b"#$%&*+/<=>@[\\]^_`{|}~", np.uint8)


def _share(part: float, whole: float, usual: float) -> float:
    """A share drawn towards its usual value while there is little text to judge by."""
    return (part + usual * _PRIOR_CHARS) / (whole + _PRIOR_CHARS)


def document_statistics(text: str | None) -> np.ndarray:
    """Transformed statistics of a whole text; an empty or null text gives zeros.

    Shares are square-rooted, which steadies their variance; counts are logarithms.
    """
    raw = text.encode("utf-8") if text else b""
    words = raw.split()
    if not words:
        return np.zeros(9)
    size, count = len(raw), len(words)
    seen = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    letters = seen[65:91].sum() + seen[97:123].sum() + seen[128:].sum()
    repeats = sum(map(operator.eq, words, islice(words, 1, None)))
    shares = np.array([
        _share(seen[65:91].sum(), letters, 0.03),
        _share(seen[48:58].sum(), size, 0.003),
        _share(seen[_SYMBOLS].sum(), size, 0.001),
        _share(seen[33], size, 0.001),
        _share(seen[44] + seen[46], size, 0.03),
        _share(repeats, count, 0.01),
    ])
    return np.concatenate([np.sqrt(shares), [
        np.log1p(count),
        np.log((size + 6 * _PRIOR_WORDS) / (count + _PRIOR_WORDS)),
        np.log1p(len(set(words))) / np.log1p(count),
    ]])


@F.pandas_udf(ArrayType(DoubleType()))
def _statistics(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: document_statistics(text).tolist())


@dataclass(frozen=True)
class QualityModel:
    """Class means, inverse Cholesky factors of the covariances and log offsets."""

    means: np.ndarray
    whiten: np.ndarray
    offsets: np.ndarray

    def posterior(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        log_density = np.stack([
            offset - 0.5 * np.square((rows - mean) @ whiten.T).sum(axis=1)
            for mean, whiten, offset in zip(self.means, self.whiten, self.offsets)])
        gap = np.clip(log_density[1] - log_density[0], -500, 500)
        return 1 / (1 + np.exp(-gap))

    def score(self, text: Column) -> Column:
        """Score column (0 to 1) for a text column."""
        @F.pandas_udf(DoubleType())
        def posterior(texts: pd.Series) -> pd.Series:
            if not len(texts):
                return pd.Series([], dtype="float64")
            return pd.Series(self.posterior(np.stack([document_statistics(t) for t in texts])))
        return posterior(text)


def fit_discriminant(rows: np.ndarray, labels: np.ndarray, shrinkage: float = 0.05) -> QualityModel:
    """Fit the two Gaussians.  A class without rows takes the moments of all rows."""
    if not len(rows):
        rows, labels = np.zeros((1, len(document_statistics(None)))), np.ones(1)
    means, whiten, offsets = [], [], []
    floor = 1e-4 + 0.01 * rows.var(axis=0)
    for label in (0, 1):
        own = rows[labels == label]
        part = own if len(own) else rows
        centred = part - part.mean(axis=0)
        covariance = centred.T @ centred / len(part)
        diagonal = np.diag(covariance)
        covariance = (1 - shrinkage) * covariance + np.diag(shrinkage * diagonal + floor)
        factor = np.linalg.cholesky(covariance)
        means.append(part.mean(axis=0))
        whiten.append(np.linalg.inv(factor))
        prior = (len(own) + 1) / (len(rows) + 2)
        offsets.append(np.log(prior) - np.log(np.diag(factor)).sum())
    return QualityModel(np.array(means), np.array(whiten), np.array(offsets))


def fit_quality(docs: DataFrame, labels: DataFrame, eligible: Column, label: str = "quality",
                max_rows: int = MAX_TRAINING_ROWS) -> QualityModel:
    """Learn from at most ``max_rows`` labelled documents that ``eligible`` admits."""
    ship_package(docs.sparkSession)
    sample = labelled_sample(docs, labels, label, eligible, max_rows)
    rows = sample.select("label", _statistics("text").alias("x")).collect()
    return fit_discriminant(np.array([r.x for r in rows], dtype=float),
                            np.array([r.label for r in rows]))
