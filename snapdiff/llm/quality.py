"""Quality classifier: regularised quadratic discriminant over document statistics.

Each text becomes a short vector of transformed statistics (length, letter case, symbols, repeated
words and the like), computed once with Spark's own functions. Fitting and scoring need only these numbers, so
texts are never shuffled. Class means and covariances are aggregated over all training rows and shrunk towards a
scaled identity. A score is the difference of
the two classes' Gaussian log densities, from Mahalanobis distances with the cached inverse Cholesky
factors, passed through a logistic function that is calibrated on the same rows.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Weight of the scaled identity in each class covariance.
SHRINKAGE = 0.1
# Log-density differences are cut to this size.
MOST = 500.0


def statistics(text: Column) -> Column:
    """Transformed statistics of ``text`` as a struct of doubles; null counts as empty, which gives zeros.

    Counts are log-scaled; shares are taken to their square root, which spreads small ones.
    """
    t = F.coalesce(text, F.lit(""))
    chars = F.length(t)
    words = F.split(F.lower(t), " ")

    def count(held: str) -> Column:
        return chars - F.length(F.translate(t, held, ""))

    def share(part: Column, whole: Column) -> Column:
        return F.sqrt(part / F.greatest(whole, F.lit(1)))

    upper = F.length(F.regexp_replace(t, r"\P{Lu}++", ""))
    found = [
        F.log1p(chars),
        F.log1p(chars / F.greatest(F.size(words), F.lit(1))),
        share(upper, chars),
        share(count("!?"), chars),
        share(count(".,;:"), chars),
        share(count("#$%&*+=<>@^~_{}[]\\/"), chars),
        share(count("|"), chars),
        share(count("0123456789"), chars),
        share(count("\n"), chars),
        share(F.size(F.array_distinct(words)), F.size(words)),
    ]
    return F.struct(*(s.cast("double").alias(f"x{i}") for i, s in enumerate(found)))


@dataclass(frozen=True)
class Discriminant:
    """Per class: its log prior less half the log determinant, its mean, its whitening factor."""

    offsets: tuple[float, float]
    means: tuple[np.ndarray, np.ndarray]
    factors: tuple[np.ndarray, np.ndarray]
    slope: float = 1.0
    shift: float = 0.0

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        """How much likelier class 1 is than class 0 for each row of ``x``, as a log ratio."""
        density = [
            offset - 0.5 * np.square((x - mean) @ factor.T).sum(axis=1)
            for offset, mean, factor in zip(self.offsets, self.means, self.factors, strict=True)
        ]
        return np.clip(density[1] - density[0], -MOST, MOST)

    def probability(self, x: np.ndarray) -> np.ndarray:
        """The calibrated probability of class 1 for each row of ``x``."""
        return 1 / (1 + np.exp(-np.clip(self.slope * self.log_odds(x) + self.shift, -30, 30)))


def logistic_line(at: np.ndarray, zeros: np.ndarray, ones: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic function nearest to counts of both classes ``at`` points.

    Smoothed targets keep the slope finite where a point separates the classes.
    """
    n0, n1 = zeros.sum(), ones.sum()
    n = zeros + ones
    target = (zeros / (n0 + 2) + ones * (n1 + 1) / (n1 + 2)) / np.maximum(n, 1)
    x = np.stack([at, np.ones_like(at)])
    line = np.array([0.1, 0.0])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(line @ x, -30, 30)))
        hessian = (x * (n * p * (1 - p))) @ x.T + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, x @ (n * (p - target)))
        line -= step / max(1.0, np.abs(step).max())
    return float(line[0]), float(line[1])


def fit(examples: DataFrame, label: str, stats: str = "statistics", shrinkage: float = SHRINKAGE) -> Discriminant:
    """Fit on every row of ``examples`` whose ``label`` is 0 or 1, in two aggregations over ``stats``.

    ``stats`` holds what :func:`statistics` gives. A class without rows gets the mean and covariance of all rows
    together, so that every score is then the prior's; without any rows, scores are one half.
    """
    d = len(examples.schema[stats].dataType.fields)
    x = examples.where(F.col(label).isin(0, 1)).select(F.col(label).alias("_label"), F.col(stats).alias("x"))
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    sums = x.groupBy("_label").agg(
        F.count("*").alias("n"),
        F.array(*(F.sum(f"x.x{i}") for i in range(d))).alias("s"),
        F.array(*(F.sum(F.col(f"x.x{i}") * F.col(f"x.x{j}")) for i, j in pairs)).alias("ss"),
    )
    count, total, square = np.zeros(2), np.zeros((2, d)), np.zeros((2, d, d))
    for row in sums.collect():
        k = int(row["_label"])
        count[k], total[k] = row["n"], row["s"]
        for (i, j), value in zip(pairs, row["ss"], strict=True):
            square[k, i, j] = square[k, j, i] = value
    seen = count.sum()
    offsets, means, factors = [], [], []
    for k in (0, 1):
        part = slice(k, k + 1) if count[k] else slice(None)
        n = max(count[part].sum(), 1)
        mean = total[part].sum(axis=0) / n
        cov = square[part].sum(axis=0) / n - np.outer(mean, mean)
        cov = (1 - shrinkage) * cov + (shrinkage * np.trace(cov) / d + 1e-6) * np.eye(d)
        factor = np.linalg.inv(np.linalg.cholesky(cov))
        offsets.append(float(np.log((count[k] + 1) / (seen + 2)) + np.log(np.diag(factor)).sum()))
        means.append(mean)
        factors.append(factor)
    model = Discriminant(tuple(offsets), tuple(means), tuple(factors))
    if not count.all():
        return model

    @F.pandas_udf("int")
    def half_odds(x: pd.DataFrame) -> pd.Series:
        return pd.Series(np.rint(model.log_odds(x.to_numpy()) * 2).astype(int))

    bins = x.groupBy(half_odds("x").alias("at")).agg(
        F.sum(1 - F.col("_label")).alias("zeros"), F.sum("_label").alias("ones")
    )
    at, zeros, ones = np.array([tuple(row) for row in bins.collect()], float).T
    slope, shift = logistic_line(at / 2, zeros, ones)
    return replace(model, slope=slope, shift=shift)


def probability(stats: Column, model: Discriminant) -> Column:
    """The probability that a text with these statistics is of class 1. Null and empty texts have one too."""

    @F.pandas_udf("double")
    def of_class_1(x: pd.DataFrame) -> pd.Series:
        return pd.Series(model.probability(x.to_numpy()))

    return of_class_1(stats)
