"""Least squares and ridge regression from aggregated moments.

A fit is one aggregation pass: Spark computes means and (co)variances with
partial aggregation on every partition, only a small matrix of sufficient
statistics reaches the driver, and the driver solves a features-by-features
system.  Predictions are plain column expressions, so scoring stays inside
generated code.  The work grows with the rows; the driver's share grows only
with the square of the feature count.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LinearModel:
    """Intercept and coefficients for one target, over named features."""

    features: tuple[str, ...]
    intercept: float
    coefficients: tuple[float, ...]

    def predict(self) -> Column:
        expr = F.lit(self.intercept)
        for name, c in zip(self.features, self.coefficients):
            expr = expr + F.lit(float(c)) * F.col(name).cast("double")
        return expr


def fit_least_squares(train: DataFrame, features: list[str], targets: list[str]) -> dict[str, LinearModel]:
    """Ordinary least squares with intercept and no penalty, per target.

    Solves the centred normal equations from population covariances.  When the
    minimizer is not unique (a constant or collinear feature) the least-norm
    coefficients are taken, intercept excluded.  Fitting all targets together
    equals fitting each alone.
    """
    cols = list(features) + list(targets)
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)]
    for i, a in enumerate(cols):
        for j in range(i, len(cols)):
            if i < len(features):
                aggs.append(F.covar_pop(F.col(a).cast("double"), F.col(cols[j]).cast("double")).alias(f"c{i}_{j}"))
    row = train.agg(*aggs).first()
    if row is None or row["n"] == 0:
        raise ValueError("least squares needs at least one training row")
    nf = len(features)
    means = np.array([row[f"m{i}"] for i in range(len(cols))], dtype=float)
    cov = np.zeros((nf, len(cols)))
    for i in range(nf):
        for j in range(i, len(cols)):
            cov[i, j] = row[f"c{i}_{j}"]
            if j < nf:
                cov[j, i] = cov[i, j]
    cxx, cxy = cov[:, :nf], cov[:, nf:]
    beta = np.linalg.lstsq(cxx, cxy, rcond=None)[0]
    models = {}
    for t_idx, t in enumerate(targets):
        b = beta[:, t_idx]
        intercept = float(means[nf + t_idx] - b @ means[:nf])
        models[t] = LinearModel(tuple(features), intercept, tuple(float(x) for x in b))
    return models


def moments_by(df: DataFrame, group: Column, features: list[str], targets: list[str], shift: dict[str, float]) -> dict:
    """Per-group sufficient statistics of shifted features and targets:
    n, sums, and sums of cross products.  One aggregation, tiny result."""
    xs = [(F.col(c).cast("double") - F.lit(shift[c])) for c in features]
    ys = [(F.col(c).cast("double") - F.lit(shift[c])) for c in targets]
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.sum(x).alias(f"sx{i}") for i, x in enumerate(xs)]
    aggs += [F.sum(y).alias(f"sy{i}") for i, y in enumerate(ys)]
    aggs += [F.sum(y * y).alias(f"syy{i}") for i, y in enumerate(ys)]
    for i in range(len(xs)):
        for j in range(i, len(xs)):
            aggs.append(F.sum(xs[i] * xs[j]).alias(f"sxx{i}_{j}"))
        for t in range(len(ys)):
            aggs.append(F.sum(xs[i] * ys[t]).alias(f"sxy{i}_{t}"))
    rows = df.groupBy(group.alias("_g")).agg(*aggs).collect()
    nf, nt = len(features), len(targets)
    out = {}
    for r in rows:
        sxx = np.zeros((nf, nf))
        for i in range(nf):
            for j in range(i, nf):
                sxx[i, j] = sxx[j, i] = r[f"sxx{i}_{j}"]
        out[r["_g"]] = {
            "n": float(r["n"]),
            "sx": np.array([r[f"sx{i}"] for i in range(nf)], dtype=float),
            "sy": np.array([r[f"sy{t}"] for t in range(nt)], dtype=float),
            "syy": np.array([r[f"syy{t}"] for t in range(nt)], dtype=float),
            "sxx": sxx,
            "sxy": np.array([[r[f"sxy{i}_{t}"] for t in range(nt)] for i in range(nf)], dtype=float),
        }
    return out


def combine_moments(parts: list[dict]) -> dict:
    """Sum sufficient statistics of disjoint row sets."""
    keys = ("n", "sx", "sy", "syy", "sxx", "sxy")
    return {k: sum(p[k] for p in parts) for k in keys}


def solve_ridge(m: dict, alpha: float) -> tuple[np.ndarray, np.ndarray]:
    """Ridge coefficients (features x targets) and intercepts (targets) in the
    shifted coordinates; the intercept is not penalized."""
    n = m["n"]
    mx, my = m["sx"] / n, m["sy"] / n
    sxx_c = m["sxx"] - n * np.outer(mx, mx)
    sxy_c = m["sxy"] - n * np.outer(mx, my)
    a = sxx_c + alpha * np.eye(len(mx))
    beta = np.linalg.lstsq(a, sxy_c, rcond=None)[0]
    b0 = my - beta.T @ mx
    return beta, b0


def sse_from_moments(m: dict, beta: np.ndarray, b0: np.ndarray) -> np.ndarray:
    """Sum of squared errors per target of a linear model over a row set,
    computed from that set's moments alone."""
    out = np.zeros(len(b0))
    for t in range(len(b0)):
        b = beta[:, t]
        out[t] = (
            m["syy"][t]
            - 2 * b0[t] * m["sy"][t]
            - 2 * b @ m["sxy"][:, t]
            + m["n"] * b0[t] ** 2
            + 2 * b0[t] * (b @ m["sx"])
            + b @ m["sxx"] @ b
        )
    return np.maximum(out, 0.0)
