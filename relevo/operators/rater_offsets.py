"""Labels corrected for strict and lenient raters.

Every grade is taken as its pair's value plus its rater's offset plus noise.  Both are
found together by penalised least squares.  The pairs' values drop out of the equations,
which leaves one unknown for each rater; conjugate gradients solve for these without ever
forming the matrix.  Grades, values and offsets all stay distributed tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relevo.operators.joins import hot_keys, skew_join
from relevo.session import shared_dir

#: The search ends when the error left is this small against the first, or after ROUNDS.
TOLERANCE, ROUNDS = 1e-8, 200


def adjusted_labels(grades: DataFrame, penalty: float = 5.0) -> DataFrame:
    """(id, grades, mean_score, value) from grades (id, rater_id, score), one for each pair
    and rater: the values m that with rater offsets b minimise the sum of
    (score - m - b)^2 plus ``penalty`` times the sum of b^2."""
    shared_dir(grades.sparkSession)
    grades = grades.select("id", "rater_id", F.col("score").cast("double").alias("score")).checkpoint()
    hot_pairs, hot_raters = hot_keys(grades, "id"), hot_keys(grades, "rater_id")

    def with_rater(table: DataFrame) -> DataFrame:
        return skew_join(grades, table, "rater_id", "inner", salt_cols=("id",), hot=hot_raters)

    def pair_means_by_rater(rows: DataFrame, column: str) -> DataFrame:
        """(rater_id, means): the column's mean over each pair's rows, summed over the pairs
        of a rater."""
        means = rows.groupBy("id").agg(F.avg(column).alias("mean"))
        return skew_join(grades, means, "id", "inner", salt_cols=("rater_id",), hot=hot_pairs).groupBy("rater_id").agg(F.sum("mean").alias("means"))

    volume = grades.groupBy("rater_id").agg((F.count(F.lit(1)) + penalty).alias("scale"), F.sum("score").alias("total"))
    left = F.col("total") - F.col("means")
    state = volume.join(pair_means_by_rater(grades, "score"), "rater_id").select(
        "rater_id", "scale", F.lit(0.0).alias("offset"), left.alias("error"), (left / F.col("scale")).alias("step")
    ).checkpoint()
    size = F.sum(F.col("error") * F.col("error") / F.col("scale"))
    first = error = state.agg(size).first()[0] or 0.0
    for _ in range(ROUNDS):
        if error <= TOLERANCE**2 * first:
            break
        image = pair_means_by_rater(with_rater(state.select("rater_id", "step")), "step")
        moved = state.join(image, "rater_id").withColumn("image", F.col("scale") * F.col("step") - F.col("means")).drop("means").checkpoint()
        along = error / moved.agg(F.sum(F.col("step") * F.col("image"))).first()[0]
        moved = moved.withColumns({"offset": F.col("offset") + along * F.col("step"), "error": F.col("error") - along * F.col("image")})
        before, error = error, moved.agg(size).first()[0]
        state = moved.withColumn("step", F.col("error") / F.col("scale") + error / before * F.col("step")).drop("image")

    return with_rater(state.select("rater_id", "offset")).groupBy("id").agg(
        F.count(F.lit(1)).alias("grades"), F.avg("score").alias("mean_score"), F.avg(F.col("score") - F.col("offset")).alias("value")
    )
