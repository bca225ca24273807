"""Join and ranking helpers that stay safe under key skew.

One product or one search phrase may carry a large share of all pairs.  A
plain sort-merge join sends every row of such a key to one task, so the
helpers here find the hot keys first (an aggregate over the key column
only) and spread them over several tasks by salting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is hot when it holds more than this share of the fact rows.  At most
# 1 / HOT_SHARE keys can be hot, which bounds the literal list below.
HOT_SHARE = 0.01
SALTS = 16
# A lookup table is inlined into each task only up to this many rows.
SMALL_ROWS = 200_000


def hot_keys(fact: DataFrame, key: str, share: float = HOT_SHARE, min_rows: int = 1000) -> list:
    """Keys holding more than ``share`` of ``fact``'s rows (and ``min_rows``)."""
    counts = fact.groupBy(key).count().filter(F.col(key).isNotNull())
    total = counts.agg(F.sum("count")).first()[0] or 0
    bar = max(min_rows, int(total * share))
    rows = counts.filter(F.col("count") > bar).select(key).limit(int(1 / share) + 1).collect()
    return [r[0] for r in rows]


def skew_join(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    how: str = "left",
    salt_cols=("id",),
    hot: list | None = None,
    salts: int = SALTS,
) -> DataFrame:
    """Equi-join ``fact`` to ``dim`` (at most one row per key) on ``key``.

    Rows of hot keys are spread over ``salts`` tasks: the fact side gets a
    salt from a hash of ``salt_cols``, and the few dimension rows of hot keys
    are copied once per salt.  Cold keys join as usual.
    """
    if hot is None:
        hot = hot_keys(fact, key)
    if not hot:
        return fact.join(dim, key, how)
    is_hot = F.col(key).isin(hot)
    salted_fact = fact.withColumn(
        "_salt", F.when(is_hot, F.pmod(F.xxhash64(*salt_cols), F.lit(salts))).otherwise(F.lit(0))
    )
    salted_dim = dim.withColumn(
        "_salt", F.explode(F.when(is_hot, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0))))
    )
    return salted_fact.join(salted_dim, [key, "_salt"], how).drop("_salt")


def small_lookup(df: DataFrame, key: str, value: str) -> tuple[list, list] | None:
    """Keys and values of a lookup table when it is proven small.

    Returns ``None`` when the table has more than SMALL_ROWS rows, so the
    caller takes its join path instead.
    """
    rows = df.select(key, F.col(value).cast("string")).filter(F.col(key).isNotNull()).limit(SMALL_ROWS + 1).collect()
    return ([r[0] for r in rows], [r[1] for r in rows]) if len(rows) <= SMALL_ROWS else None


def lookup_join(fact: DataFrame, small: DataFrame, fact_key: str, small_key: str, how: str = "left") -> DataFrame:
    """Join to a lookup table, broadcasting it only after checking its size."""
    n = small.limit(SMALL_ROWS + 1).count()
    side = F.broadcast(small) if n <= SMALL_ROWS else small
    return fact.join(side, fact[fact_key] == side[small_key], how)


def dense_index(df: DataFrame, order_cols: list, out: str = "index", partitions: int | None = None) -> DataFrame:
    """0-based position of every row in the total order ``order_cols``.

    No single-partition window: rows are range-partitioned and sorted, each
    partition counts its rows, and a row's index is its place inside its
    partition plus the rows of all earlier partitions.  The sorted data is
    checkpointed so both passes see the same partitions.
    """
    spark = df.sparkSession
    n = partitions or max(1, spark.sparkContext.defaultParallelism)
    ranged = (
        df.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
    )
    ranged = ranged.checkpoint(eager=True)
    counts = sorted((r[0], r[1]) for r in ranged.groupBy("_part").count().collect())
    offsets, running = {}, 0
    for part, cnt in counts:
        offsets[part] = running
        running += cnt
    offset_map = F.create_map(*[x for p, o in offsets.items() for x in (F.lit(p), F.lit(o))]) if offsets else None
    within = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    base = F.element_at(offset_map, F.col("_part")) if offset_map is not None else F.lit(0)
    return ranged.withColumn(out, (base + within).cast("long")).drop("_part", "_mono")
