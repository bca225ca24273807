"""Operators over rater judgment events.

Events may arrive twice (whole-row copies sharing a judgment_id) and days
late.  Grades are counted once per judgment; when one rater grades one pair
several times only the latest grade counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def utc_day(ts) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / MICROS_PER_DAY).cast("int"))


def delay_hours(received="received_at", judged="judged_at") -> Column:
    return (F.unix_micros(F.col(received)) - F.unix_micros(F.col(judged))) / float(MICROS_PER_HOUR)


def unique_events(events: DataFrame) -> DataFrame:
    """One row per judgment_id (copies are whole-row equal)."""
    return events.dropDuplicates(["judgment_id"])


def counted_grades(events: DataFrame) -> DataFrame:
    """One grade per (pair, rater): the latest by judged_at, ties to the
    larger judgment_id; skipped (null) scores are dropped."""
    graded = unique_events(events).filter(F.col("score").isNotNull())
    return graded.groupBy("id", "rater_id").agg(
        F.max_by("score", F.struct("judged_at", "judgment_id")).alias("score")
    )


def rater_agreement(events: DataFrame) -> DataFrame:
    """Per pair with two or more raters: raters, mean, spread, population
    std and whether they were unanimous."""
    grades = counted_grades(events)
    return (
        grades.groupBy("id")
        .agg(
            F.count(F.lit(1)).cast("int").alias("raters"),
            F.avg("score").alias("mean_score"),
            (F.max("score") - F.min("score")).cast("int").alias("spread"),
            F.stddev_pop("score").alias("std"),
        )
        .filter(F.col("raters") >= 2)
        .withColumn("unanimous", F.col("spread") == 0)
    )


def rater_bias(events: DataFrame) -> DataFrame:
    """Per rater: counted grades, pairs shared with other raters, mean
    offset from the other raters' mean on those pairs, and share of all
    counted grades.  The per-pair window holds a pair's few grades only."""
    grades = counted_grades(events)
    per_pair = Window.partitionBy("id")
    with_pair = grades.withColumns({
        "pair_n": F.count(F.lit(1)).over(per_pair),
        "pair_sum": F.sum("score").over(per_pair),
    })
    others_mean = (F.col("pair_sum") - F.col("score")) / (F.col("pair_n") - 1)
    offset = F.when(F.col("pair_n") >= 2, F.col("score") - others_mean)
    per_rater = with_pair.groupBy("rater_id").agg(
        F.count(F.lit(1)).alias("grades"),
        F.count(offset).alias("pairs_shared"),
        F.avg(offset).alias("bias"),
    )
    # One row per rater: the total below is a window over the rater table only.
    total = F.sum("grades").over(Window.partitionBy(F.lit(0)))
    return per_rater.withColumn("share", F.col("grades") / total)


def late_arrival_report(events: DataFrame, late_hours: float = 24.0) -> DataFrame:
    """Per UTC day of arrival: all rows, first arrivals of distinct events,
    how many of those were over ``late_hours`` late, and the largest delay."""
    rows = events.select(utc_day("received_at").alias("day"), F.lit(1).alias("row"),
                         F.lit(None).cast("int").alias("event"), F.lit(None).cast("int").alias("late"),
                         F.lit(None).cast("double").alias("delay"))
    first = events.groupBy("judgment_id").agg(F.min(F.struct("received_at", "judged_at")).alias("f"))
    firsts = first.select(
        utc_day("f.received_at").alias("day"), F.lit(0).alias("row"), F.lit(1).alias("event"),
        (delay_hours("f.received_at", "f.judged_at") > late_hours).cast("int").alias("late"),
        delay_hours("f.received_at", "f.judged_at").alias("delay"),
    )
    return rows.unionByName(firsts).groupBy("day").agg(
        F.sum("row").cast("long").alias("rows"),
        F.coalesce(F.sum("event"), F.lit(0)).cast("long").alias("events"),
        F.coalesce(F.sum("late"), F.lit(0)).cast("long").alias("late"),
        F.max("delay").alias("max_delay_hours"),
    )


def judgment_means(events: DataFrame) -> DataFrame:
    """Per pair: distinct counted judgments, their mean score, the earliest
    judged_at and latest received_at (batch form of the streaming job)."""
    graded = unique_events(events).filter(F.col("score").isNotNull())
    return graded.groupBy("id").agg(
        F.count(F.lit(1)).alias("grades"),
        F.avg("score").alias("mean_score"),
        F.min("judged_at").alias("first_judged"),
        F.max("received_at").alias("last_received"),
    )
