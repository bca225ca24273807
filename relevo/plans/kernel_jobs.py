"""Kernel ridge (random Fourier features), linear support vector
regression and nearest-neighbour regression on the compact features.

All three keep the rows distributed: kernel ridge and SVR aggregate
model-sized statistics per pass; nearest neighbours compare blocks of rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relevo.operators import evaluation as ev
from relevo.operators.design import FEATURES, scoring_rows, standardize, training_rows
from relevo.operators import pair_features as pf
from relevo.operators.neighbors import neighbor_means
from relevo.session import shared_dir
from relevo.sources.tables import Tables


def _standardized(spark, root):
    """Training and scoring rows, standardised with the mean and population
    std of all pairs of both splits."""
    t = Tables(spark, root)
    everyone = pf.basic_features(t.pairs)
    return standardize(training_rows(t), stats_from=everyone), standardize(scoring_rows(t), stats_from=everyone)


# ---- kernel ridge ----------------------------------------------------------

def _fourier_map(dim: int, n_features: int, gamma: float, seed: int):
    rng = np.random.default_rng(seed)
    w = rng.normal(0.0, np.sqrt(2.0 * gamma), size=(dim, n_features))
    b = rng.uniform(0.0, 2 * np.pi, size=n_features)
    return w, b


def _features(x: np.ndarray, w: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(2.0 / w.shape[1]) * np.cos(x @ w + b)


def kernel_ridge(spark: SparkSession, root: str, alpha: float = 1.0, n_features: int = 400, seed: int = 2016) -> DataFrame:
    """Ridge regression with kernel exp(-gamma |x - y|^2), gamma = 1 / p,
    no intercept, approximated by random Fourier features (Rahimi and Recht,
    2007).  Each task folds its rows into Z'Z and Z'y; Spark sums the
    partial matrices, and the driver solves one n_features-sized system."""
    train, test = _standardized(spark, root)
    gamma = 1.0 / len(FEATURES)
    w, b = _fourier_map(len(FEATURES), n_features, gamma, seed)
    cols = FEATURES

    def partial(batches):
        zz = np.zeros((n_features, n_features))
        zy = np.zeros(n_features)
        for pdf in batches:
            z = _features(pdf[cols].to_numpy(dtype=float), w, b)
            zz += z.T @ z
            zy += z.T @ pdf["relevance"].to_numpy(dtype=float)
        yield pd.DataFrame({"stats": [np.concatenate([zz.ravel(), zy]).tolist()]})

    parts = train.select(*cols, "relevance").mapInPandas(partial, "stats array<double>")
    summed = parts.select(array_to_vector("stats").alias("v")).select(Summarizer.sum(F.col("v")).alias("s")).first()["s"]
    flat = summed.toArray()
    zz = flat[: n_features * n_features].reshape(n_features, n_features)
    zy = flat[n_features * n_features:]
    coef = np.linalg.solve(zz + alpha * np.eye(n_features), zy)

    def score(batches):
        for pdf in batches:
            z = _features(pdf[cols].to_numpy(dtype=float), w, b)
            yield pd.DataFrame({"id": pdf["id"], "raw": z @ coef})

    raw = test.select("id", *cols).mapInPandas(score, "id long, raw double")
    return raw.select("id", ev.clip("raw").alias("prediction"))


# ---- linear SVR --------------------------------------------------------------

def _svr_pass(df: DataFrame, theta: np.ndarray, c: float, eps: float, mu: float, steps=None, direction=None):
    """One aggregate: smoothed objective, gradient and Hessian at theta, or
    the objective at theta + s * direction for each step s."""
    p = len(FEATURES)
    x = [F.col(f) for f in FEATURES]

    def residual(th):
        r = F.col("relevance") - F.lit(float(th[p]))
        for xi, wi in zip(x, th[:p]):
            r = r - xi * F.lit(float(wi))
        return r

    def smooth(z):
        return F.when(z <= 0, 0.0).when(z <= mu, z * z / (2 * mu)).otherwise(z - mu / 2)

    if steps is not None:
        aggs = []
        for k, s in enumerate(steps):
            th = theta + s * direction
            z = F.abs(residual(th)) - eps
            aggs.append(F.sum(smooth(z)).alias(f"o{k}"))
        row = df.agg(*aggs).first()
        out = []
        for k, s in enumerate(steps):
            th = theta + s * direction
            out.append(0.5 * float(th[:p] @ th[:p]) + c * row[f"o{k}"])
        return out
    r = residual(theta)
    z = F.abs(r) - eps
    d = F.when(z <= 0, 0.0).when(z <= mu, z / mu).otherwise(1.0) * F.signum(r)
    curv = F.when((z > 0) & (z <= mu), 1.0 / mu).otherwise(0.0)
    xt = x + [F.lit(1.0)]
    aggs = [F.sum(smooth(z)).alias("o")]
    aggs += [F.sum(d * xt[i]).alias(f"g{i}") for i in range(p + 1)]
    aggs += [F.sum(curv * xt[i] * xt[j]).alias(f"h{i}_{j}") for i in range(p + 1) for j in range(i, p + 1)]
    row = df.agg(*aggs).first()
    obj = 0.5 * float(theta[:p] @ theta[:p]) + c * row["o"]
    grad = np.array([-c * row[f"g{i}"] for i in range(p + 1)])
    grad[:p] += theta[:p]
    hess = np.zeros((p + 1, p + 1))
    for i in range(p + 1):
        for j in range(i, p + 1):
            hess[i, j] = hess[j, i] = c * row[f"h{i}_{j}"]
    hess[:p, :p] += np.eye(p)
    return obj, grad, hess


def fit_svr(df: DataFrame, c: float = 0.04, eps: float = 0.1, mus=(0.1, 1e-2, 1e-3, 1e-4, 1e-5), newton_steps: int = 8):
    """Minimise 0.5 |w|^2 + C sum max(0, |y - b - x.w| - eps).

    The hinge is smoothed quadratically over a width mu that shrinks step by
    step; at each width a damped Newton method runs, each iteration one
    aggregate for gradient and Hessian and one for a batch of trial steps.
    """
    p = len(FEATURES)
    theta = np.zeros(p + 1)
    theta[p] = df.select(F.avg("relevance")).first()[0]
    steps = [1.0, 0.5, 0.25, 0.125, 0.0625, 0.03125, 0.0]
    for mu in mus:
        for _ in range(newton_steps):
            obj, grad, hess = _svr_pass(df, theta, c, eps, mu)
            direction = -np.linalg.solve(hess + 1e-9 * np.eye(p + 1), grad)
            objs = _svr_pass(df, theta, c, eps, mu, steps=steps, direction=direction)
            k = int(np.argmin(objs))
            if steps[k] == 0.0:
                break
            theta = theta + steps[k] * direction
            if abs(obj - objs[k]) <= 1e-10 * max(1.0, abs(obj)):
                break
    return theta


def support_vector_regress(spark: SparkSession, root: str, c: float = 0.04, eps: float = 0.1) -> DataFrame:
    """Epsilon-insensitive linear SVR on the standardised features."""
    train, test = _standardized(spark, root)
    train = train.select(*FEATURES, "relevance").cache()
    theta = fit_svr(train, c, eps)
    train.unpersist()
    raw = F.lit(float(theta[-1]))
    for f, wi in zip(FEATURES, theta[:-1]):
        raw = raw + F.col(f) * F.lit(float(wi))
    return test.select("id", ev.clip(raw).alias("prediction"))


# ---- nearest neighbours ------------------------------------------------------

# Counts are kept exact in the approximate search; ratios are rounded to this.
RATIO_STEP = 0.05


def knn_regress(spark: SparkSession, root: str, k: int = 80) -> DataFrame:
    """Mean label of the k nearest labelled pairs by Manhattan distance over
    the unscaled compact features; at equal distance the smaller ids win."""
    shared_dir(spark)
    t = Tables(spark, root)
    return neighbor_means(training_rows(t), scoring_rows(t), FEATURES, k)


def knn_regress_approx(spark: SparkSession, root: str, k: int = 80) -> DataFrame:
    """Nearest-neighbour relevance over rounded ratios.  Rounding leaves far
    fewer different feature rows on both sides, and their number levels off as
    the tables grow, so the search does too."""
    shared_dir(spark)
    t = Tables(spark, root)
    rounded = {c: F.round(F.col(c) / RATIO_STEP) * RATIO_STEP for c in ("overlap_ratio", "jaccard")}
    means = neighbor_means(training_rows(t).withColumns(rounded), scoring_rows(t).withColumns(rounded), FEATURES, k)
    return means.select("id", ev.clip("prediction").alias("prediction"))
