"""Structured Streaming jobs over the rater-judgment feed.

The feed is read as a stream of Parquet files in arrival order.  Two
stages, each restartable from its own checkpoint:

1. ``deduplicate``: drops repeated deliveries of a judgment.  Copies are
   whole-row equal, so an event is compared only with those stored for the
   same arrival days.  Files may come in any order: nothing expires.
2. Aggregations over the deduplicated events in update mode.  Each
   micro-batch's changed rows are written to a changelog folder named after
   the batch id; a replayed batch overwrites its own folder, so a restart
   never counts twice.  The current result is the latest row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from relevo.operators.judgments import delay_hours
from relevo.session import shared_dir, table_path
from relevo.sources.store import source_key
from relevo.sources.tables import RATER_JUDGMENTS

#: Bytes of new files in a micro-batch.  Each batch looks through what earlier ones stored,
#: so many small batches would read it many times.
BATCH_BYTES = 256 << 20


def _paths(spark: SparkSession, root: str, name: str):
    """Output folder and checkpoint folder of one stream; both live in the
    store so an output never meets another output's checkpoint."""
    shared_dir(spark)
    key = source_key(root)
    return table_path(spark, f"streams/{key}/{name}"), table_path(spark, f"streams/{key}/_checkpoints/{name}")


def judgment_stream(spark: SparkSession, root: str) -> DataFrame:
    """The raw feed as a stream: every ``rater_judgments*.parquet`` file or
    folder of part files, about BATCH_BYTES of them per micro-batch."""
    return (
        spark.readStream.schema(RATER_JUDGMENTS)
        .option("maxBytesPerTrigger", BATCH_BYTES)
        .parquet(root.rstrip("/") + "/rater_judgments*.parquet")
    )


def deduplicate(spark: SparkSession, root: str) -> str:
    """Run the dedup stage to the end of the available input; returns the
    path pattern of the deduplicated events.

    A batch is written to its own folder, by arrival day, without the events
    that other batches have stored for the days it contains; a replayed batch
    overwrites its own folder.
    """
    out, ckpt = _paths(spark, root, "judgments_dedup")
    stored = StructType([*RATER_JUDGMENTS.fields, StructField("batch", LongType()), StructField("day", DateType())])

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.dropDuplicates(["judgment_id"]).withColumn("day", F.to_date("received_at"))
        if batch_id:
            first, last = batch.agg(F.min(F.to_date("received_at")), F.max(F.to_date("received_at"))).first()
            earlier = batch.sparkSession.read.schema(stored).parquet(out)
            earlier = earlier.where((F.col("batch") != batch_id) & F.col("day").between(F.lit(first), F.lit(last)))
            fresh = fresh.join(earlier.select("judgment_id").hint("merge"), "judgment_id", "left_anti")
        fresh.repartition("day").write.mode("overwrite").partitionBy("day").parquet(f"{out}/batch={batch_id}")

    query = (
        judgment_stream(spark, root).writeStream.foreachBatch(write)
        .option("checkpointLocation", ckpt).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return f"{out}/batch=*/day=*"


def _changelog_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return write


def latest_rows(spark: SparkSession, path: str, key: list) -> DataFrame:
    """Current result of a changelog: for each key, the row of the last batch."""
    log = spark.read.option("basePath", path).parquet(path + "/batch=*")
    last = Window.partitionBy(*key).orderBy(F.col("batch_id").desc())
    return log.withColumn("_r", F.row_number().over(last)).filter("_r = 1").drop("_r", "batch_id", "batch")


def _run_update_stream(events: DataFrame, path: str, ckpt: str) -> None:
    query = (
        events.writeStream.outputMode("update").foreachBatch(_changelog_writer(path))
        .option("checkpointLocation", ckpt).trigger(availableNow=True).start()
    )
    query.awaitTermination()


def stream_judgment_means(spark: SparkSession, root: str) -> DataFrame:
    """Per pair, the running count and mean of fresh grades, maintained by a
    restartable stream; returns the current result table."""
    dedup = deduplicate(spark, root)
    out, ckpt = _paths(spark, root, "judgment_means")
    events = spark.readStream.schema(RATER_JUDGMENTS).parquet(dedup).filter(F.col("score").isNotNull())
    means = events.groupBy("id").agg(
        F.count(F.lit(1)).alias("grades"),
        F.avg("score").alias("mean_score"),
        F.min("judged_at").alias("first_judged"),
        F.max("received_at").alias("last_received"),
    )
    _run_update_stream(means, out, ckpt)
    return latest_rows(spark, out, ["id"]).select("id", "grades", "mean_score", "first_judged", "last_received")


def judgments_hourly_windows(spark: SparkSession, root: str, late_hours: int = 48) -> DataFrame:
    """Hourly event-time windows of judged_at with on-time and late counts.

    An event is late when it reached the store more than ``late_hours``
    after it was judged; late events go to a side table and never enter
    on_time or mean_score.
    """
    dedup = deduplicate(spark, root)
    events = spark.readStream.schema(RATER_JUDGMENTS).parquet(dedup).withColumn(
        "on_time", delay_hours() <= late_hours
    )
    late_out, late_ckpt = _paths(spark, root, "late_judgments")
    late_query = (
        events.filter(~F.col("on_time")).drop("on_time").writeStream.format("parquet")
        .option("path", late_out).option("checkpointLocation", late_ckpt)
        .outputMode("append").trigger(availableNow=True).start()
    )
    late_query.awaitTermination()
    out, ckpt = _paths(spark, root, "judgments_hourly")
    windows = events.groupBy(F.window("judged_at", "1 hour")).agg(
        F.count(F.when(F.col("on_time"), 1)).alias("on_time"),
        F.count(F.when(~F.col("on_time"), 1)).alias("late"),
        F.avg(F.when(F.col("on_time"), F.col("score"))).alias("mean_score"),
    ).select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
             "on_time", "late", "mean_score")
    _run_update_stream(windows, out, ckpt)
    return latest_rows(spark, out, ["window_start"]).select("window_start", "window_end", "on_time", "late", "mean_score")
