"""Bounded-memory summaries: frequent items by mergeable Misra-Gries
counters, distinct counts by HyperLogLog and quantiles by Greenwald-Khanna.

Each is a partial aggregate: every task keeps a summary of bounded size,
and only summaries are shuffled and merged, so a key holding a third of the
rows costs one summary entry per task, never one task holding its rows.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _shrink(counts: pd.Series, k: int) -> pd.Series:
    """Keep at most k counters: subtract the (k+1)-th largest count from all
    and drop those left at zero or below."""
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    left = counts - cut
    return left[left > 0]


def frequent_items(df: DataFrame, col: str, counters: int = 2000) -> DataFrame:
    """(item, estimate) candidates for the frequent items of ``col``, plus
    one row with a null item whose estimate is N, the exact number of
    non-null items, all from one pass.

    Each task folds its Arrow batches into at most ``counters`` Misra-Gries
    counters and counts its items; the per-task summaries are then added up
    by item.  An estimate never exceeds the true count and falls short of
    it by at most N / (counters + 1).
    """
    k = counters

    def summarise(batches):
        counts = pd.Series(dtype="int64")
        total = 0
        for pdf in batches:
            vc = pdf[col].dropna().value_counts()
            total += int(vc.sum())
            counts = _shrink(counts.add(vc, fill_value=0).astype("int64"), k)
        items = [str(x) for x in counts.index] + [None]
        yield pd.DataFrame({"item": items, "estimate": list(counts.values.astype("int64")) + [total]})

    parts = df.select(col).filter(F.col(col).isNotNull()).mapInPandas(summarise, "item string, estimate bigint")
    return parts.groupBy("item").agg(F.sum("estimate").alias("estimate"))


def distinct_estimate(col, lg_k: int = 12) -> Column:
    """Approximate distinct count of ``col`` by a HyperLogLog sketch with
    2^lg_k slots (relative standard error about 1.04 / 2^(lg_k / 2), 1.6% at
    12).  Small sets are held as exact coupon lists, so their counts come
    back exact."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def quantiles(col, fractions=(0.25, 0.5, 0.75), accuracy: int = 10_000) -> Column:
    """Approximate quantiles, each an actual value of ``col``, with rank
    error at most n / accuracy."""
    return F.percentile_approx(col, list(fractions), accuracy)
