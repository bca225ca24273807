"""Scoring unlabelled pairs as they arrive, restartable without duplicates.

A ridge model is fitted once for each state of the labelled pairs and stored as a
coefficient table.  The stream reads that table once when it starts and
turns it into a plain column expression, so scoring a micro-batch is one
projection over the compact pair features.

Each micro-batch is written to its own folder ``batch=<id>``, overwriting
it when a batch is replayed after a failure; ids already written by an
earlier batch are dropped by an anti-join, so a pair arriving again after a
restart is not scored twice.  Stored ids are merged with the new ones, never
broadcast, so what passes through the driver doesn't grow with the scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relevo.operators import evaluation as ev
from relevo.operators import linear
from relevo.operators import pair_features as pf
from relevo.operators.design import FEATURES, design
from relevo.session import table_path
from relevo.sources.store import content_key, read_stored, source_key, stored_exists, write_table
from relevo.sources.tables import UNJUDGED_PAIRS, Tables
from relevo.streaming.judgments import BATCH_BYTES, _paths


def fitted_ridge(spark: SparkSession, root: str, alpha: float = 0.5) -> DataFrame:
    """The stored (feature, weight) table of the scoring model for the present labelled
    pairs, fitted and stored first when it is missing.  The intercept is the row with
    feature '_intercept'."""
    labelled = Tables(spark, root).training
    name = f"models/stream_ridge_{source_key(root)}_{content_key(labelled, *labelled.columns)}"
    if not stored_exists(spark, name):
        train, _ = design(spark, root)
        b, w = linear.ridge(linear.moments(train, FEATURES, "relevance")[None], alpha)
        rows = [("_intercept", float(b))] + [(c, float(x)) for c, x in zip(FEATURES, w)]
        write_table(spark.createDataFrame(rows, "feature string, weight double"), name)
    return read_stored(spark, name)


def pair_stream(spark: SparkSession, root: str) -> DataFrame:
    """Unlabelled pairs as a stream: every ``unjudged_pairs*.parquet`` file
    or folder of part files, about BATCH_BYTES of them per micro-batch."""
    return (
        spark.readStream.schema(UNJUDGED_PAIRS)
        .option("maxBytesPerTrigger", BATCH_BYTES)
        .parquet(root.rstrip("/") + "/unjudged_pairs*.parquet")
    )


def _batch_writer(spark: SparkSession, name: str, score):
    out = table_path(spark, name)

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.dropDuplicates(["id"])
        if batch_id:
            earlier = spark.read.option("basePath", out).parquet(out + "/batch=*").filter(F.col("batch") != batch_id)
            fresh = fresh.join(earlier.select("id").hint("merge"), "id", "left_anti")
        scored = score(fresh.withColumn("split", F.lit("test")))
        scored.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    return write


def stream_score_new_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Score every unlabelled pair of the folder's feed with the stored
    model, then return the scores table (one row per id)."""
    coef = {r["feature"]: r["weight"] for r in fitted_ridge(spark, root).collect()}
    raw = linear.linear_prediction(FEATURES, coef["_intercept"], [coef[c] for c in FEATURES])

    def score(df: DataFrame) -> DataFrame:
        return pf.basic_features(df).select("id", ev.clip(raw).alias("prediction"))

    out, ckpt = _paths(spark, root, "pair_scores")
    name = f"streams/{source_key(root)}/pair_scores"
    query = (
        pair_stream(spark, root).writeStream.foreachBatch(_batch_writer(spark, name, score))
        .option("checkpointLocation", ckpt).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return spark.read.option("basePath", out).parquet(out + "/batch=*").select("id", "prediction")
