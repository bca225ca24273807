"""The common design matrix of the model jobs: the compact pair features
of valid labelled pairs (training) and of unlabelled pairs (scoring)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relevo.operators import pair_features as pf
from relevo.sources.tables import Tables

FEATURES = list(pf.FEATURE_COLUMNS)


def training_rows(t: Tables) -> DataFrame:
    """(id, features..., relevance) of valid labelled pairs."""
    feats = pf.basic_features(t.training.withColumn("split", F.lit("train")), keep=("relevance",))
    return feats.drop("split")


def scoring_rows(t: Tables) -> DataFrame:
    """(id, features...) of the unlabelled pairs."""
    return pf.basic_features(t.unjudged.withColumn("split", F.lit("test"))).drop("split")


def design(spark: SparkSession, root: str):
    t = Tables(spark, root)
    return training_rows(t), scoring_rows(t)


def standardize(df: DataFrame, cols=None, stats_from: DataFrame | None = None) -> DataFrame:
    """z = (x - mean) / population std per column (0 for a constant column).

    Means and deviations are one aggregate row, brought to the driver and
    used as literals.
    """
    cols = list(cols or FEATURES)
    src = stats_from if stats_from is not None else df
    aggs = []
    for c in cols:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"m_{c}"), F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}")]
    row = src.agg(*aggs).first()
    out = {}
    for c in cols:
        m, s = row[f"m_{c}"] or 0.0, row[f"s_{c}"] or 0.0
        z = (F.col(c).cast("double") - F.lit(m)) / F.lit(s) if s > 0 else F.lit(0.0)
        out[c] = z.cast("double")
    return df.withColumns(out)
