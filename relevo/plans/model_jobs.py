"""Relevance models on the compact pair features.

Training rows are the valid labelled pairs; every job scores the
unlabelled pairs and clips predictions into [1, 3].  Linear models are
solved exactly from one distributed aggregate.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relevo.operators import evaluation as ev
from relevo.operators import linear
from relevo.operators import trees
from relevo.operators.boosting import boost, predict
from relevo.operators.design import FEATURES, design, standardize
from relevo.sources.store import named, write_table
from relevo.sources.tables import Tables


def _linear_job(spark, root, fit):
    train, test = design(spark, root)
    b, w = fit(linear.moments(train, FEATURES, "relevance")[None])
    raw = linear.linear_prediction(FEATURES, b, w)
    return test.select("id", raw.alias("raw")).withColumn("prediction", ev.clip("raw"))


def ridge(spark: SparkSession, root: str, alpha: float = 0.5) -> DataFrame:
    """L2-penalised least squares with an unpenalised intercept, solved in
    closed form from the training moments."""
    return _linear_job(spark, root, lambda m: linear.ridge(m, alpha)).select("id", "raw", "prediction")


def lasso(spark: SparkSession, root: str, alpha: float = 0.001) -> DataFrame:
    """L1-penalised least squares (objective scaled by 1 / 2n)."""
    return _linear_job(spark, root, lambda m: linear.lasso(m, alpha)).select("id", "prediction")


def elastic_net(spark: SparkSession, root: str, alpha: float = 0.01, l1_ratio: float = 0.01) -> DataFrame:
    """Least squares with a mixed L1 / L2 penalty."""
    return _linear_job(spark, root, lambda m: linear.elastic_net(m, alpha, l1_ratio)).select("id", "prediction")


GRID = tuple(round(0.001 + 0.01 * k, 3) for k in range(200))


def _fold_rmse(df: DataFrame, fold_models: dict, fold_col: str = "fold") -> dict:
    """RMSE per (model, fold) of clamped predictions, each fold scored by
    its own model.  The model table is a literal array that every row
    expands against, then a grouped average with map-side combine: one pass
    for any number of models."""
    keys = list(fold_models)
    table = F.array(*[
        F.struct(F.lit(i).alias("m"), F.lit(int(k[1])).alias("mf"), F.lit(float(b)).alias("b"),
                 F.array(*[F.lit(float(x)) for x in w]).alias("w"))
        for i, (k, (b, w)) in enumerate(fold_models.items())
    ])
    x = F.array(*[F.col(c).cast("double") for c in FEATURES])
    rows = df.select(fold_col, "relevance", x.alias("x"), F.inline(table)).filter(F.col("mf") == F.col(fold_col))
    dot = F.aggregate(F.zip_with("x", "w", lambda a, c: a * c), F.lit(0.0), lambda acc, v: acc + v)
    pred = F.least(F.greatest(F.col("b") + dot, F.lit(1.0)), F.lit(3.0))
    res = rows.groupBy("m").agg(F.sqrt(F.avg((F.col("relevance") - pred) ** 2)).alias("rmse")).collect()
    return {keys[r["m"]]: float(r["rmse"]) for r in res}


def grid_search(spark: SparkSession, root: str, grid=GRID, folds: int = 2, seed: int = 11) -> DataFrame:
    """Ridge penalty chosen by two-fold cross-validated RMSE; the best model
    is refitted on all rows and stored."""
    train, _ = design(spark, root)
    train = ev.assign_folds(train, folds, seed)
    parts = linear.moments(train, FEATURES, "relevance", by="fold")
    whole = linear.total(parts)
    models = {}
    for a in grid:
        for f in range(folds):
            models[(a, f)] = linear.ridge(whole - parts[f], a) if f in parts else (0.0, np.zeros(len(FEATURES)))
    scores = _fold_rmse(train, models)
    rows = [(float(a), float(np.mean([scores[(a, f)] for f in range(folds)]))) for a in grid]
    best = min(rows, key=lambda r: (r[1], r[0]))[0]
    b, w = linear.ridge(whole, best)
    fitted = spark.createDataFrame([(best, float(b), [float(x) for x in w])], "alpha double, intercept double, weights array<double>")
    write_table(fitted, named(root, "ridge_best"))
    out = spark.createDataFrame(rows, "alpha double, cv_rmse double")
    return out.withColumn("best", F.col("alpha") == F.lit(best))


def random_forest(spark: SparkSession, root: str, num_trees: int = 500) -> DataFrame:
    """Regression forest: 500 trees of depth 10, 5 features per split,
    bootstrap rows, seed 2016."""
    train, test = design(spark, root)
    model = trees.forest(train, num_trees=num_trees)
    return predict(model.trees, test).select("id", ev.clip("raw").alias("prediction"))


def feature_importance(spark: SparkSession, root: str, num_trees: int = 500) -> DataFrame:
    """The forest's features ranked by their share of impurity reduction."""
    train, _ = design(spark, root)
    model = trees.forest(train, num_trees=num_trees)
    rows = trees.importances(model)
    df = spark.createDataFrame(rows, "feature string, importance double")
    return df.withColumn("rank", F.row_number().over(Window.orderBy(F.col("importance").desc(), "feature")).cast("int"))


def _boost_job(spark, root, rates, **params) -> DataFrame:
    train, test = design(spark, root)
    return predict(boost(train, rates, **params), test).select("id", ev.clip("raw").alias("prediction"))


def gradient_boosting(spark: SparkSession, root: str, rounds: int = 100) -> DataFrame:
    """100 depth-5 trees at rate 0.1, 5 features per split, from the mean."""
    return _boost_job(spark, root, [0.1] * rounds, per_split=5)


def boosted_trees(spark: SparkSession, root: str, rounds: int = 1500) -> DataFrame:
    """Rate 0.01, 1,500 rounds, depth 5, row subsample 0.85, column share 0.8."""
    return _boost_job(spark, root, [0.01] * rounds, subsample=0.85, column_share=0.8)


def boosted_trees_early_stop(spark: SparkSession, root: str, rounds: int = 1500, patience: int = 10) -> DataFrame:
    """Boosting that stops after ``patience`` rounds without a lower
    validation RMSE (15% of ids held out by a seeded hash) and predicts
    from the best round.  The per-round curve is stored."""
    train, test = design(spark, root)
    model = boost(train, [0.01] * rounds, subsample=0.85, column_share=0.8,
                  held_out=ev.seeded_unit("id", 15) < 0.15, patience=patience)
    best = int(np.argmin(model.curve)) + 1 if model.curve else rounds
    curve = [(i, r) for i, r in enumerate(model.curve, start=1)]
    write_table(spark.createDataFrame(curve, "round int, rmse double"), named(root, "early_stop_curve"))
    scored = predict(model.first(best), test)
    return scored.select("id", ev.clip("raw").alias("prediction"), F.lit(best).cast("int").alias("best_round"))


def regularized_boosting(spark: SparkSession, root: str, fast_rounds: int = 20, slow_rounds: int = 1000,
                         l2: float = 250.0) -> DataFrame:
    """A short fast stage (20 rounds at 0.2) and a long slow stage (1,000 at
    0.01) fitted to what the first leaves, with an L2 penalty on leaf values."""
    return _boost_job(spark, root, [0.2] * fast_rounds + [0.01] * slow_rounds, l2=l2)


def boosting_curve(spark: SparkSession, root: str, rounds: int = 30, folds: int = 2, seed: int = 11) -> DataFrame:
    """Cross-validated RMSE after each boosting round (gradient_boosting's
    settings), mean and population std over the folds."""
    train, _ = design(spark, root)
    train = ev.assign_folds(train, folds, seed)
    arr = np.array([boost(train, [0.1] * rounds, per_split=5, held_out=F.col("fold") == f).curve for f in range(folds)])
    rows = [(i + 1, float(arr[:, i].mean()), float(arr[:, i].std())) for i in range(rounds)]
    return spark.createDataFrame(rows, "round int, rmse_mean double, rmse_std double")


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    """Every compact feature scaled to zero mean and unit population
    variance over both splits; a constant column becomes 0."""
    from relevo.operators import pair_features as pf

    feats = pf.basic_features(Tables(spark, root).pairs)
    return standardize(feats).select("id", "split", *FEATURES)


