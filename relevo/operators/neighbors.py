"""Mean label of the nearest labelled rows, searched block by block."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Labelled and searched rows in one task's comparison.  Each searched row returns as many
# rows as it has neighbours, so there are fewer of them.
BLOCK_ROWS, SEARCHED_ROWS = 20_000, 4_000
QUERIES_AT_ONCE = 64


def _in_blocks(df: DataFrame, name: str, rows: int) -> tuple[DataFrame, int]:
    df = df.checkpoint()
    blocks = 1 + df.count() // rows
    return df.withColumn(name, F.pmod(F.xxhash64(*df.columns), F.lit(blocks))), blocks


def neighbor_means(train: DataFrame, test: DataFrame, features: list, k: int, label: str = "relevance") -> DataFrame:
    """(id, prediction) for every row of ``test``: the mean label of the ``k``
    rows of ``train`` at the smallest Manhattan distance, smaller ids first at
    equal distance; all rows if there are fewer than ``k``.

    Rows of ``test`` with equal features are searched once.  Of ``train`` rows
    with equal features only the ``k`` smallest ids can ever be chosen.  Each
    task compares one block of both sides, whatever the size of the tables, and
    returns numbers in place of the searched features, which keeps it small.
    """
    features = list(features)
    test = test.select("id", *[F.col(f).cast("double").alias(f) for f in features])
    same = Window.partitionBy(*features).orderBy("id")
    eligible = (
        train.select("id", F.col(label).cast("double").alias("_y"), *[F.col(f).cast("double").alias(f) for f in features])
        .withColumn("_place", F.row_number().over(same)).filter(F.col("_place") <= k).drop("_place")
    )
    known, known_blocks = _in_blocks(eligible, "_known", BLOCK_ROWS)
    numbered = test.select(*features).distinct().withColumn("_row", F.monotonically_increasing_id())
    searched, asked_blocks = _in_blocks(numbered, "_asked", SEARCHED_ROWS)
    known = known.withColumn("_asked", F.explode(F.sequence(F.lit(0), F.lit(asked_blocks - 1)).cast("array<bigint>")))
    asked = searched.withColumn("_known", F.explode(F.sequence(F.lit(0), F.lit(known_blocks - 1)).cast("array<bigint>")))

    def nearest(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id")
        x, ids, y = rows[features].to_numpy(), rows["id"].to_numpy(), rows["_y"].to_numpy()
        found = []
        for start in range(0, len(queries), QUERIES_AT_ONCE):
            q = queries[features].iloc[start:start + QUERIES_AT_ONCE]
            distance = sum(np.abs(q[f].to_numpy()[:, None] - x[None, :, j]) for j, f in enumerate(features))
            chosen = np.argsort(distance, axis=1, kind="stable")[:, :k]
            found.append(pd.DataFrame({
                "_row": queries["_row"].to_numpy()[start:start + QUERIES_AT_ONCE].repeat(chosen.shape[1]),
                "_distance": np.take_along_axis(distance, chosen, axis=1).ravel(), "_id": ids[chosen.ravel()], "_y": y[chosen.ravel()]}))
        return pd.concat(found) if found else pd.DataFrame(columns=["_row", "_distance", "_id", "_y"])

    blocks = ["_known", "_asked"]
    candidates = asked.groupBy(*blocks).cogroup(known.groupBy(*blocks)).applyInPandas(nearest, "_row long, _distance double, _id long, _y double")
    closest = Window.partitionBy("_row").orderBy("_distance", "_id")
    means = (
        candidates.withColumn("_place", F.row_number().over(closest)).filter(F.col("_place") <= k)
        .groupBy("_row").agg(F.avg("_y").alias("prediction"))
    )
    return test.join(searched.join(means, "_row"), features, "left").select("id", "prediction")
