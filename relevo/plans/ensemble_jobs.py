"""Blending jobs: greedy selection over a library of stand-in predictors,
and applying a blend record to the unlabelled pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relevo.operators import ensemble
from relevo.operators.design import design
from relevo.sources.store import named, write_table


def stand_in_library() -> dict:
    """Prediction columns of the stand-in library: constants 1.0 .. 3.0 and
    two rules on the compact features."""
    lib = {f"c{k}": F.lit(k / 10.0) for k in range(10, 31)}
    lib["overlap"] = 1 + 2 * F.col("overlap_ratio")
    lib["jaccard"] = 1 + 2 * F.col("jaccard")
    return lib


def select_ensemble(spark: SparkSession, root: str, rounds: int = 1000) -> DataFrame:
    """Greedy forward selection with replacement on the labelled pairs;
    the kept rounds are stored as the blend record, with the weights."""
    train, _ = design(spark, root)
    names, g = ensemble.residual_gram(train, stand_in_library())
    record = ensemble.greedy_select(names, g, rounds=rounds)
    rec = spark.createDataFrame(record, "round int, model string, rmse double")
    write_table(rec, named(root, "blend_record"))
    weights = ensemble.blend_weights(record)
    write_table(spark.createDataFrame(sorted(weights.items()), "model string, weight double"), named(root, "blend_weights"))
    return rec


def blend_predictions(spark: SparkSession, root: str, rounds: int = 1000) -> DataFrame:
    """The blend chosen by :func:`select_ensemble`, applied to every
    unlabelled pair's compact features."""
    train, test = design(spark, root)
    names, g = ensemble.residual_gram(train, stand_in_library())
    weights = ensemble.blend_weights(ensemble.greedy_select(names, g, rounds=rounds))
    lib = stand_in_library()
    pred = F.lit(0.0)
    for m, wgt in sorted(weights.items()):
        pred = pred + F.lit(float(wgt)) * lib[m]
    return test.select("id", pred.alias("prediction"))
