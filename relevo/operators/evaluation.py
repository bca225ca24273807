"""Evaluation building blocks: seeded splits, folds, clipping and RMSE.

Splits and folds come from a hash of the pair id and a seed, so an id's
part never depends on row order, partitioning or which other rows exist.
MD5 is used because other engines have it too, which keeps the split
reproducible outside Spark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASH_DIGITS = 13  # 52 bits of the digest: exact in a double


def seeded_unit(id_col, seed: int) -> Column:
    """A uniform number in [0, 1) from the id and the seed."""
    key = F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string") if isinstance(id_col, str) else id_col.cast("string"))
    digits = F.substring(F.md5(key), 1, HASH_DIGITS)
    return F.conv(digits, 16, 10).cast("double") / float(16 ** HASH_DIGITS)


def seeded_unit_sql(id_expr: str, seed: int) -> str:
    """The same number in DuckDB SQL."""
    return f"CAST(('0x' || substr(md5('{seed}:' || CAST({id_expr} AS VARCHAR)), 1, {HASH_DIGITS}))::BIGINT AS DOUBLE) / {16 ** HASH_DIGITS}.0"


def holdout_split(df: DataFrame, fraction: float = 0.65, seed: int = 2016, out: str = "part") -> DataFrame:
    """Mark each row 'holdout' (share ``fraction``) or 'fit'."""
    return df.withColumn(out, F.when(seeded_unit("id", seed) < fraction, "holdout").otherwise("fit"))


def assign_folds(df: DataFrame, k: int, seed: int = 2016, out: str = "fold") -> DataFrame:
    """Fold number 0..k-1 from the seeded hash of the id."""
    return df.withColumn(out, F.floor(seeded_unit("id", seed) * k).cast("int"))


def checked(pred) -> Column:
    """The prediction, failing the job when it is null or NaN."""
    p = F.col(pred) if isinstance(pred, str) else pred
    return F.when(p.isNull() | F.isnan(p), F.raise_error(F.lit("prediction is null or NaN"))).otherwise(p)


def clip(pred, lo: float = 1.0, hi: float = 3.0) -> Column:
    """Clamp into [lo, hi]; a null or NaN prediction fails the job."""
    p = checked(pred)
    return F.when(p < lo, F.lit(lo)).when(p > hi, F.lit(hi)).otherwise(p).cast("double")


def rmse(df: DataFrame, label: str = "relevance", prediction: str = "prediction") -> float:
    """Root mean squared error over all rows (one aggregate)."""
    err = F.col(label) - F.col(prediction)
    return df.select(F.sqrt(F.avg(err * err))).first()[0]
