"""Greedy ensemble selection with replacement, from one aggregate.

A blend is a weighted sum of model predictions whose weights sum to 1, so
its squared error is w'Gw with G the mean outer product of the models'
residuals (prediction - label).  One distributed aggregate gives G; every
selection round is then a small computation on the driver, and no round
rescans the rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def residual_gram(df: DataFrame, models: dict, label: str = "relevance") -> tuple:
    """(names in binary order, G) for prediction columns ``models``."""
    names = sorted(models)
    res = {m: (models[m] - F.col(label)) for m in names}
    aggs = []
    for i, a in enumerate(names):
        for j in range(i, len(names)):
            aggs.append(F.avg(res[a] * res[names[j]]).alias(f"g{i}_{j}"))
    row = df.agg(*aggs).first()
    g = np.zeros((len(names), len(names)))
    for i in range(len(names)):
        for j in range(i, len(names)):
            g[i, j] = g[j, i] = row[f"g{i}_{j}"]
    return names, g


def greedy_select(names: list, g: np.ndarray, rounds: int = 1000, step: float = 0.01, start: str | None = None):
    """Rounds (round, model, rmse), 0..R with R the best round (earliest on
    ties).  Round 0 is the start model (the single best unless given); each
    round takes the model m minimising the RMSE of (1 - step) blend + step m,
    the first name winning ties."""
    k = len(names)
    single = np.sqrt(np.maximum(np.diag(g), 0))
    s = names.index(start) if start is not None else int(np.argmin(single))
    w = np.zeros(k)
    w[s] = 1.0
    record = [(0, names[s], float(single[s]))]
    for r in range(1, rounds + 1):
        base = (1 - step) * w
        # mse(m) = base'G base + 2 step (G base)_m + step^2 G_mm
        gb = g @ base
        mse = base @ gb + 2 * step * gb + step * step * np.diag(g)
        m = int(np.argmin(mse))
        w = base
        w[m] += step
        record.append((r, names[m], float(np.sqrt(max(mse[m], 0.0)))))
    best = min(range(len(record)), key=lambda i: (record[i][2], i))
    return record[: best + 1]


def blend_weights(record: list, step: float = 0.01) -> dict:
    """Model weights of a kept record: the start weighs (1-step)^R, the
    model of round j weighs step (1-step)^(R-j); a model's weights add up."""
    last = record[-1][0]
    out = {}
    for r, model, _ in record:
        wgt = (1 - step) ** last if r == 0 else step * (1 - step) ** (last - r)
        out[model] = out.get(model, 0.0) + wgt
    return out
