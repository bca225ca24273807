"""Batch jobs over the new rating round: agreement, rater bias, arrival
profile, label drift and the merge of fresh grades into the label table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relevo.operators import evaluation as ev
from relevo.operators import judgments as jg
from relevo.operators.rater_offsets import adjusted_labels
from relevo.session import shared_dir
from relevo.sources.store import named, read_stored, stored_exists, write_table
from relevo.sources.tables import Tables
from relevo.streaming.judgments import stream_judgment_means


def rater_agreement(spark: SparkSession, root: str) -> DataFrame:
    """How far the raters of each multiply-graded pair agree."""
    return jg.rater_agreement(Tables(spark, root).judgments)


_COUNTED_SQL = """
WITH u AS (SELECT DISTINCT * FROM rater_judgments),
c AS (SELECT id, rater_id, arg_max(score, (judged_at, judgment_id)) AS score
      FROM u WHERE score IS NOT NULL GROUP BY id, rater_id)
"""

RATER_AGREEMENT_SQL = _COUNTED_SQL + """
SELECT id, CAST(count(*) AS INTEGER) AS raters, avg(score) AS mean_score,
       CAST(max(score) - min(score) AS INTEGER) AS spread, stddev_pop(score) AS std,
       max(score) = min(score) AS unanimous
FROM c GROUP BY id HAVING count(*) >= 2
"""


def rater_bias(spark: SparkSession, root: str) -> DataFrame:
    """Per rater: volume, pairs shared with others, and mean offset from
    the other raters of the same pairs."""
    return jg.rater_bias(Tables(spark, root).judgments)


RATER_BIAS_SQL = _COUNTED_SQL + """,
p AS (SELECT c.*, count(*) OVER (PARTITION BY id) AS n, sum(score) OVER (PARTITION BY id) AS s FROM c),
o AS (SELECT rater_id, CASE WHEN n >= 2 THEN score - (s - score) / (n - 1) END AS off FROM p)
SELECT rater_id, count(*) AS grades, count(off) AS pairs_shared, avg(off) AS bias,
       count(*) / (SELECT count(*) FROM c) AS share
FROM o GROUP BY rater_id
"""


def rater_adjusted_labels(spark: SparkSession, root: str, penalty: float = 5.0) -> DataFrame:
    """Per pair of the new round a label that doesn't depend on how strict its raters are,
    beside the plain mean.  A larger ``penalty`` trusts offsets of rare raters less."""
    labels = adjusted_labels(jg.counted_grades(Tables(spark, root).judgments), penalty)
    return labels.select("id", "grades", "mean_score", ev.clip("value").alias("relevance"))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily arrival volume, first arrivals, late events and largest delay."""
    return jg.late_arrival_report(Tables(spark, root).judgments)


LATE_ARRIVAL_REPORT_SQL = """
WITH f AS (SELECT judgment_id, arg_min(received_at, received_at) AS r, arg_min(judged_at, received_at) AS j
           FROM rater_judgments GROUP BY judgment_id),
e AS (SELECT CAST(timezone('UTC', r) AS DATE) AS day, count(*) AS events,
             count(*) FILTER (WHERE epoch_us(r) - epoch_us(j) > 86400000000) AS late,
             max((epoch_us(r) - epoch_us(j)) / 3600000000.0) AS max_delay_hours FROM f GROUP BY 1),
a AS (SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, count(*) AS rows FROM rater_judgments GROUP BY 1)
SELECT a.day, a.rows, coalesce(e.events, 0) AS events, coalesce(e.late, 0) AS late, e.max_delay_hours
FROM a LEFT JOIN e ON a.day = e.day
"""


def relabel_drift(spark: SparkSession, root: str) -> DataFrame:
    """Pairs whose fresh rating mean moved from the existing label."""
    t = Tables(spark, root)
    old = t.training.select("id", F.col("relevance").alias("old_relevance"))
    new = stream_judgment_means(spark, root).select("id", F.col("mean_score").alias("new_mean"), "grades")
    both = old.join(new, "id")
    delta = F.col("new_mean") - F.col("old_relevance")
    return both.select("id", "old_relevance", "new_mean", "grades", delta.alias("delta"), (F.abs(delta) >= 0.5).alias("moved"))


_MEANS_SQL = """
WITH u AS (SELECT DISTINCT * FROM rater_judgments WHERE score IS NOT NULL),
m AS (SELECT id, count(*) AS grades, avg(score) AS mean_score FROM u GROUP BY id),
o AS (SELECT DISTINCT id, relevance FROM judged_pairs WHERE relevance BETWEEN 1 AND 3)
"""

RELABEL_DRIFT_SQL = _MEANS_SQL + """
SELECT o.id, o.relevance AS old_relevance, m.mean_score AS new_mean, m.grades,
       m.mean_score - o.relevance AS delta, abs(m.mean_score - o.relevance) >= 0.5 AS moved
FROM o JOIN m ON o.id = m.id
"""


def upsert_relevance_labels(spark: SparkSession, root: str, table: str = "relevance_labels") -> DataFrame:
    """Merge the new rating round into the stored label table by id.

    Pairs with fresh grades take the fresh mean ('new'); others keep what an
    earlier round gave them, or else their label ('old').  The merge replaces
    rows by id, so running it again with the same grades leaves the table
    unchanged, and labels that came since are taken up.  Ids are merged in sorted order,
    never broadcast.
    """
    shared_dir(spark)
    t = Tables(spark, root)
    known = t.pairs.select("id")
    fresh = (
        stream_judgment_means(spark, root)
        .join(known.hint("merge"), "id", "left_semi")
        .select("id", F.col("mean_score").alias("relevance"), F.lit("new").alias("source"),
                F.col("grades").alias("n_new"))
    )
    name = named(root, table)
    base = t.training.select("id", "relevance", F.lit("old").alias("source"), F.lit(0).cast("long").alias("n_new"))
    if stored_exists(spark, name):
        graded = read_stored(spark, name).where("source = 'new'")
        base = base.join(graded.select("id").hint("merge"), "id", "left_anti").unionByName(graded)
    merged = base.join(fresh.select("id").hint("merge"), "id", "left_anti").unionByName(fresh)
    return write_table(merged, name, key="id")


UPSERT_RELEVANCE_LABELS_SQL = _MEANS_SQL + """,
k AS (SELECT id FROM judged_pairs UNION SELECT id FROM unjudged_pairs),
n AS (SELECT m.* FROM m WHERE id IN (SELECT id FROM k))
SELECT id, mean_score AS relevance, 'new' AS source, grades AS n_new FROM n
UNION ALL
SELECT id, relevance, 'old', 0 FROM o WHERE id NOT IN (SELECT id FROM n)
"""

STREAM_JUDGMENT_MEANS_SQL = """
WITH u AS (SELECT DISTINCT * FROM rater_judgments WHERE score IS NOT NULL)
SELECT id, count(*) AS grades, avg(score) AS mean_score, min(judged_at) AS first_judged,
       max(received_at) AS last_received
FROM u GROUP BY id
"""

JUDGMENTS_HOURLY_WINDOWS_SQL = """
WITH u AS (SELECT DISTINCT * FROM rater_judgments),
e AS (SELECT *, epoch_us(received_at) - epoch_us(judged_at) <= 48 * 3600000000 AS on_time,
             time_bucket(INTERVAL 1 HOUR, judged_at) AS ws FROM u)
SELECT ws AS window_start, ws + INTERVAL 1 HOUR AS window_end,
       count(*) FILTER (WHERE on_time) AS on_time, count(*) FILTER (WHERE NOT on_time) AS late,
       avg(score) FILTER (WHERE on_time) AS mean_score
FROM e GROUP BY ws
"""
