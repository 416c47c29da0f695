"""Least-squares and logistic fits from distributed sufficient statistics.

The order rows are reduced in one aggregate pass to statistics whose size
depends only on the number of terms: the cross-product matrix X'X and X'y
for least squares, or the counts per distinct covariate pattern for a model
whose terms are all 0/1 indicators.  The small dense system is then solved
on the driver; no order row leaves the executors.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F


class SingularFitError(ValueError):
    """The design matrix does not have full column rank."""


class NotConvergedError(ValueError):
    """No finite best weights were found, as when the terms separate the outcomes."""


def _products(terms: dict[str, Column], target: Column) -> list[Column]:
    """Aggregates for the upper half of X'X, for X'y, y'y and the row count."""
    xs = [x.cast("double") for x in terms.values()]
    y = target.cast("double")
    sums = [F.sum(x * z).alias(f"xx_{i}_{j}") for i, x in enumerate(xs) for j, z in enumerate(xs) if j >= i]
    sums += [F.sum(x * y).alias(f"xy_{i}") for i, x in enumerate(xs)]
    return [*sums, F.sum(y * y).alias("yy"), F.count(F.lit(1)).alias("rows")]


def _matrices(row: Row, k: int) -> tuple[np.ndarray, np.ndarray]:
    xtx = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            xtx[i, j] = xtx[j, i] = row[f"xx_{i}_{j}"] or 0.0
    return xtx, np.array([row[f"xy_{i}"] or 0.0 for i in range(k)])


def cross_products(df: DataFrame, terms: dict[str, Column], target: Column) -> tuple[np.ndarray, np.ndarray, int]:
    """X'X, X'y and the row count, summed by one distributed aggregate."""
    row = df.agg(*_products(terms, target)).first()
    return *_matrices(row, len(terms)), int(row["rows"])


def cross_products_by(
    df: DataFrame, key: str, terms: dict[str, Column], target: Column, more: list[Column]
) -> list[tuple[np.ndarray, np.ndarray, Row]]:
    """X'X, X'y and a row of ``key``, ``yy``, ``rows`` and ``more`` aggregates for each key, in key order.

    For keys whose number is bounded, such as calendar months: one row per key is collected.
    """
    rows = df.groupBy(key).agg(*_products(terms, target), *more).orderBy(key).collect()
    return [(*_matrices(row, len(terms)), row) for row in rows]


def solve_normal_equations(xtx: np.ndarray, xty: np.ndarray) -> np.ndarray:
    """The unique least-squares coefficients; raises when X'X is singular."""
    if np.linalg.matrix_rank(xtx) < xtx.shape[0]:
        raise SingularFitError("design matrix is singular: a term is constant or collinear")
    return np.linalg.solve(xtx, xty)


def least_squares(df: DataFrame, terms: dict[str, Column], target: Column) -> dict[str, float]:
    """Ordinary least squares of ``target`` on ``terms`` (include an intercept term yourself)."""
    xtx, xty, _ = cross_products(df, terms, target)
    beta = solve_normal_equations(xtx, xty)
    return dict(zip(terms, beta.tolist()))


def indicator_patterns(df: DataFrame, terms: dict[str, Column], label: Column) -> np.ndarray:
    """Rows of (x..., n, positives) per distinct pattern of 0/1 indicator terms.

    With t indicators there are at most 2**t patterns, whatever the row count.
    """
    names = list(terms)
    grouped = df.groupBy(*[terms[n].cast("int").alias(n) for n in names]).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(label.cast("long")).alias("_k")
    )
    rows = grouped.collect()
    return np.array([[r[n] for n in names] + [r["_n"], r["_k"]] for r in rows], dtype=float)


def logistic_from_patterns(
    x: np.ndarray, n: np.ndarray, k: np.ndarray, tol: float = 1e-12, max_iter: int = 100
) -> np.ndarray:
    """Maximum-likelihood logistic coefficients by Newton's method on grouped binomial data."""
    if np.linalg.matrix_rank(x.T @ (x * n[:, None])) < x.shape[1]:
        raise SingularFitError("design matrix is singular: a term is constant or collinear")
    beta = np.zeros(x.shape[1])
    for _ in range(max_iter):
        eta = x @ beta
        p = 1.0 / (1.0 + np.exp(-eta))
        grad = x.T @ (k - n * p)
        hess = x.T @ (x * (n * p * (1 - p))[:, None])
        try:
            step = np.linalg.solve(hess, grad)
        except np.linalg.LinAlgError as error:
            raise NotConvergedError("the terms separate the outcomes") from error
        beta = beta + step
        if np.max(np.abs(step)) < tol:
            return beta
    raise NotConvergedError(f"no convergence in {max_iter} steps")


def weights_frame(df: DataFrame, weights: dict[str, float]) -> DataFrame:
    """A (term, weight) DataFrame in term order."""
    rows = [(t, float(w)) for t, w in weights.items()]
    return df.sparkSession.createDataFrame(rows, "term string, weight double")
