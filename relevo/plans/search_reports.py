"""Reports over search phrases: the most frequent phrases, per-phrase and
per-product relevance profiles, phrases never seen in training, and how
often the spelling dictionary fires.

A phrase's grouping key is :func:`relevo.functions.text.search_key`: lower
case, trimmed, inner white space collapsed.  Aggregates group on that key
with map-side partial aggregation, so a very frequent phrase costs one
partial row per task, not one task holding all its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relevo.functions.text import search_key
from relevo.operators.joins import lookup_join
from relevo.sources.tables import Tables, valid_relevance


def top_search_terms(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` phrases with the most pairs, with their product reach.

    The ordered limit is a distributed top-k: each task keeps its best ``k``
    and only those reach the final merge.
    """
    pairs = Tables(spark, root).pairs.select("id", "product_uid", search_key("search_term").alias("term"))
    counts = (
        pairs.filter(F.col("term").isNotNull())
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("pairs"), F.count_distinct("product_uid").alias("products"))
    )
    top = counts.orderBy(F.col("pairs").desc(), F.col("term").asc()).limit(k)
    # The window below sees at most k rows: the limit above has already run.
    rank = F.row_number().over(Window.orderBy(F.col("pairs").desc(), F.col("term").asc()))
    return top.select(rank.cast("int").alias("rank"), "term", "pairs", "products")


SEARCH_KEY_SQL = r"""CASE WHEN regexp_replace(regexp_replace(lower({c}), '\s+', ' ', 'g'), '^\s+|\s+$', '', 'g') <> ''
  THEN regexp_replace(regexp_replace(lower({c}), '\s+', ' ', 'g'), '^\s+|\s+$', '', 'g') END"""

PAIRS_SQL = """(SELECT DISTINCT id, product_uid, product_title, search_term, relevance, 'train' AS split FROM judged_pairs
  UNION ALL SELECT id, product_uid, product_title, search_term, CAST(NULL AS DOUBLE), 'test' FROM unjudged_pairs)"""

TOP_SEARCH_TERMS_SQL = f"""
WITH p AS (SELECT id, product_uid, {SEARCH_KEY_SQL.format(c='search_term')} AS term FROM {PAIRS_SQL}),
c AS (SELECT term, count(*) AS pairs, count(DISTINCT product_uid) AS products FROM p
      WHERE term IS NOT NULL GROUP BY term)
SELECT CAST(row_number() OVER (ORDER BY pairs DESC, term ASC) AS INTEGER) AS rank, term, pairs, products
FROM c ORDER BY pairs DESC, term ASC LIMIT 100
"""


def query_relevance_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per phrase over valid labelled pairs: volume, product reach, mean
    relevance, share graded top (> 2.5), and the label range."""
    rows = Tables(spark, root).training.select("id", "product_uid", "relevance", search_key("search_term").alias("term"))
    return (
        rows.filter(F.col("term").isNotNull())
        .groupBy("term")
        .agg(
            F.count(F.lit(1)).alias("pairs"),
            F.count_distinct("product_uid").alias("products"),
            F.avg("relevance").alias("mean_relevance"),
            F.avg((F.col("relevance") > 2.5).cast("double")).alias("top_share"),
            F.min("relevance").alias("min_relevance"),
            F.max("relevance").alias("max_relevance"),
        )
    )


QUERY_RELEVANCE_PROFILE_SQL = f"""
WITH p AS (SELECT DISTINCT id, product_uid, relevance, {SEARCH_KEY_SQL.format(c='search_term')} AS term
           FROM judged_pairs WHERE relevance BETWEEN 1 AND 3)
SELECT term, count(*) AS pairs, count(DISTINCT product_uid) AS products, avg(relevance) AS mean_relevance,
       avg(CASE WHEN relevance > 2.5 THEN 1.0 ELSE 0.0 END) AS top_share,
       min(relevance) AS min_relevance, max(relevance) AS max_relevance
FROM p WHERE term IS NOT NULL GROUP BY term
"""


def product_relevance_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per product: judged, valid and unjudged pair counts, distinct phrases
    over both sets, and the mean of its valid labels."""
    pairs = Tables(spark, root).pairs
    valid = (F.col("split") == "train") & valid_relevance(F.col("relevance"))
    return (
        pairs.withColumn("term", search_key("search_term"))
        .groupBy("product_uid")
        .agg(
            F.count(F.when(F.col("split") == "train", 1)).alias("judged"),
            F.count(F.when(valid, 1)).alias("valid"),
            F.count(F.when(F.col("split") == "test", 1)).alias("unjudged"),
            F.count_distinct("term").alias("terms"),
            F.avg(F.when(valid, F.col("relevance"))).alias("mean_relevance"),
        )
    )


PRODUCT_RELEVANCE_SUMMARY_SQL = f"""
WITH p AS (SELECT *, {SEARCH_KEY_SQL.format(c='search_term')} AS term,
                  split = 'train' AND relevance BETWEEN 1 AND 3 AS valid FROM {PAIRS_SQL})
SELECT product_uid, count(*) FILTER (WHERE split = 'train') AS judged,
       count(*) FILTER (WHERE valid) AS valid, count(*) FILTER (WHERE split = 'test') AS unjudged,
       count(DISTINCT term) AS terms, avg(relevance) FILTER (WHERE valid) AS mean_relevance
FROM p GROUP BY product_uid
"""


def unseen_query_report(spark: SparkSession, root: str) -> DataFrame:
    """Phrases to be scored that no judged row carries, with volume and reach.

    Both sides are reduced to one row per phrase before the anti join, so a
    hot phrase never lands as a mass of rows in one join task.
    """
    t = Tables(spark, root)
    judged_terms = t.judged_raw.select(search_key("search_term").alias("term")).filter(F.col("term").isNotNull()).distinct()
    todo = (
        t.unjudged.select("id", "product_uid", search_key("search_term").alias("term"))
        .filter(F.col("term").isNotNull())
        .groupBy("term")
        .agg(F.count_distinct("id").alias("pairs"), F.count_distinct("product_uid").alias("products"))
    )
    return todo.join(judged_terms, "term", "left_anti")


UNSEEN_QUERY_REPORT_SQL = f"""
WITH j AS (SELECT DISTINCT {SEARCH_KEY_SQL.format(c='search_term')} AS term FROM judged_pairs),
u AS (SELECT id, product_uid, {SEARCH_KEY_SQL.format(c='search_term')} AS term FROM unjudged_pairs)
SELECT term, count(DISTINCT id) AS pairs, count(DISTINCT product_uid) AS products
FROM u WHERE term IS NOT NULL AND term NOT IN (SELECT term FROM j WHERE term IS NOT NULL)
GROUP BY term
"""


def spelling_fix_hits(spark: SparkSession, root: str) -> DataFrame:
    """How many pairs (and judged pairs) each dictionary phrase corrects.

    Pairs are first counted per raw phrase, so the join sees one row per
    distinct phrase on both sides.
    """
    t = Tables(spark, root)
    per_phrase = (
        t.pairs.filter(F.col("search_term").isNotNull())
        .groupBy(F.col("search_term").alias("s"))
        .agg(F.count(F.lit(1)).alias("pairs"), F.count(F.when(F.col("split") == "train", 1)).alias("judged"))
    )
    hits = lookup_join(per_phrase, t.spelling_fixes, "s", "phrase", "inner")
    return hits.select("phrase", "replacement", "pairs", "judged")


SPELLING_FIX_HITS_SQL = f"""
SELECT f.phrase, f.replacement, count(*) AS pairs, count(*) FILTER (WHERE p.split = 'train') AS judged
FROM {PAIRS_SQL} p JOIN spelling_fixes f ON p.search_term = f.phrase
GROUP BY f.phrase, f.replacement
"""


def approx_top_search_terms(spark: SparkSession, root: str, k: int = 100, counters: int = 2000) -> DataFrame:
    """The frequent phrases from one pass with bounded memory per task.

    Misra-Gries counters undercount by at most N / (counters + 1), N the
    pairs with a phrase.  A phrase is reported when its estimate exceeds
    N / 100 minus that bound: every phrase above N / 100 is then kept, and
    none below N / 200 can reach it.  At most ``k`` rows, largest first.
    """
    from relevo.operators.sketches import frequent_items

    terms = Tables(spark, root).pairs.select(search_key("search_term").alias("term"))
    # The merged summaries hold at most counters rows per task; caching them
    # lets N (the row with a null item) and the report share one read.
    cands = frequent_items(terms, "term", counters).cache()
    n = (cands.filter(F.col("item").isNull()).select("estimate").first() or [0])[0] or 0
    bar = n / 100.0 - n / (counters + 1.0)
    out = (
        cands.filter(F.col("item").isNotNull() & (F.col("estimate") > F.lit(bar)))
        .orderBy(F.col("estimate").desc(), F.col("item").asc())
        .limit(k)
        .select(F.col("item").alias("term"), F.col("estimate").alias("pairs_estimate"))
    )
    return out


def approx_distinct_queries_per_product(spark: SparkSession, root: str, lg_k: int = 12) -> DataFrame:
    """Approximate count of distinct phrases per product from mergeable
    HyperLogLog sketches (partial per task, merged per product)."""
    from relevo.operators.sketches import distinct_estimate

    terms = Tables(spark, root).pairs.select("product_uid", search_key("search_term").alias("term"))
    return (
        terms.filter(F.col("term").isNotNull())
        .groupBy("product_uid")
        .agg(distinct_estimate(F.col("term"), lg_k).cast("long").alias("terms_estimate"))
    )


def approx_relevance_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Per product, the count and approximate quartiles of valid relevance,
    each an actual label value, from bounded Greenwald-Khanna summaries."""
    from relevo.operators.sketches import quantiles

    rows = Tables(spark, root).training.select("product_uid", "relevance")
    agg = rows.groupBy("product_uid").agg(
        F.count(F.lit(1)).alias("n"), quantiles(F.col("relevance"), accuracy=accuracy).alias("q")
    )
    return agg.select("product_uid", "n", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"))
