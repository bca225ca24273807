"""Related searches: phrases that led to the same products.

Two phrases are alike when they share products that few other phrases led to.  A product
shown for few phrases is looked up as it is.  A popular product may be shown for a third
of all phrases, so its phrases are never paired with each other.  They are grouped by the
set of popular products that they share, and only those of a group that can be among
anyone's best, a few dozen, are compared.  The result is exact.
"""

from __future__ import annotations

from bisect import insort
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relevo.functions.text import search_key
from relevo.operators.joins import skew_join
from relevo.plans.search_reports import PAIRS_SQL, SEARCH_KEY_SQL
from relevo.session import shared_dir
from relevo.sources.tables import Tables

#: A product shown for more phrases than this is popular.  It moves work between the two
#: ways and changes no result.
POPULAR = 50


def _undominated(rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The rows (group, size, term, ..) with fewer than ``k`` others of their group that are
    no larger and have an earlier term."""
    kept, group, earliest = [], None, []
    rows = rows.sort_values(["group", "size", "term"])
    for at, (g, term) in enumerate(zip(rows["group"], rows["term"])):
        if g != group:
            group, earliest = g, []
        if len(earliest) < k or term < earliest[-1]:
            kept.append(at)
            insort(earliest, term)
            del earliest[k:]
    return rows.iloc[kept]


def contenders(rows: DataFrame, k: int) -> DataFrame:
    """The rows (group, size, term, ..) that can be among the ``k`` smallest of their group
    when sizes are scaled and rounded and ties go to the earlier term.

    Each task thins out its own rows first, so a group of any size arrives as few rows."""

    def thin(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = None
        for batch in batches:
            kept = _undominated(batch if kept is None else pd.concat([kept, batch]), k)
        if kept is not None:
            yield kept

    return rows.mapInPandas(thin, rows.schema).groupBy("group").applyInPandas(lambda g: _undominated(g, k), rows.schema)


def most_alike(members: DataFrame, k: int = 10, popular: int = POPULAR) -> DataFrame:
    """(term, rank, related, similarity): the ``k`` terms most similar to each term of
    ``members`` (term, product_uid), which has no row twice.

    With T terms, a product of n terms weighs ln(T / n).  The similarity of two terms is the
    cosine of their weighted products, rounded to 6 decimals; ties go to the earlier term.
    """
    shared_dir(members.sparkSession)
    members = members.checkpoint()
    total = members.select("term").distinct().count()
    products = members.groupBy("product_uid").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") < total)
    products = products.select("product_uid", F.pow(F.log(F.lit(float(total)) / F.col("n")), 2).alias("w"), (F.col("n") > popular).alias("popular"))
    entries = skew_join(members, products, "product_uid", "inner", salt_cols=("term",)).checkpoint()

    # A set of popular products is named by two sums of hashes, whatever its size.
    name = [F.sum(F.when(F.col("popular"), F.xxhash64(F.lit(i), "product_uid").cast("decimal(38,0)"))) for i in (1, 2)]
    terms = entries.groupBy("term").agg(F.sqrt(F.sum("w")).alias("length"), F.concat_ws(":", *name).alias("group")).checkpoint()
    placed = skew_join(entries, terms, "term", "inner", salt_cols=("product_uid",)).checkpoint()
    sets = placed.where("popular").groupBy("group", "product_uid").agg(F.first("w").alias("w"))
    other = sets.select("product_uid", F.col("group").alias("other"))
    common = sets.join(other, "product_uid").groupBy("group", "other").agg(F.sum("w").alias("common")).checkpoint()

    # One more than k, because a term doesn't count as its own partner.
    grouped = terms.where("group != ''").select("group", F.round("length", 12).alias("size"), "term", "length")
    short = contenders(grouped, k + 1).select(F.col("group").alias("other"), "term", "length")
    rivals = common.join(short, "other").select("group", F.round(F.col("length") / F.col("common"), 12).alias("size"), "term", "length", "common")
    best = contenders(rivals, k + 1).groupBy("group").agg(F.collect_list(F.struct(F.col("term").alias("related"), F.col("length").alias("other_length"), "common")).alias("best"))
    by_set = skew_join(terms.where("group != ''"), best, "group", "inner", salt_cols=("term",)).select("term", "length", F.inline("best"))

    rare = placed.where("not popular")
    partner = rare.select("product_uid", F.col("term").alias("related"), F.col("length").alias("other_length"), F.col("group").alias("other"))
    shared = rare.join(partner, "product_uid").where("term != related").groupBy("term", "related").agg(
        F.sum("w").alias("w"), *[F.first(c).alias(c) for c in ("length", "other_length", "group", "other")])
    both = F.concat_ws("|", "group", "other")
    found = skew_join(shared.withColumn("both", both), common.select(both.alias("both"), "common"), "both", "left", salt_cols=("term", "related"))
    found = found.select("term", "length", "related", "other_length", (F.col("w") + F.coalesce("common", F.lit(0.0))).alias("common"))

    # A pair that both ways find has its full sum from the second.
    pairs = found.unionByName(by_set.where("term != related")).groupBy("term", "related").agg(
        F.round(F.max(F.col("common") / F.col("length") / F.col("other_length")), 6).alias("similarity")).where("similarity > 0")
    order = Window.partitionBy("term").orderBy(F.desc("similarity"), "related")
    ranked = pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("term", "rank", "related", F.least("similarity", F.lit(1.0)).alias("similarity"))


def related_searches(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """For every search phrase the ``k`` phrases most related to it through the products
    that both were paired with."""
    pairs = Tables(spark, root).pairs.select(search_key("search_term").alias("term"), "product_uid")
    return most_alike(pairs.where("term is not null and product_uid is not null").distinct(), k)


RELATED_SEARCHES_SQL = f"""
WITH m AS (SELECT DISTINCT term, product_uid FROM (SELECT {SEARCH_KEY_SQL.format(c='search_term')} AS term, product_uid FROM {PAIRS_SQL} x)
           WHERE term IS NOT NULL),
w AS (SELECT product_uid, ln((SELECT count(DISTINCT term) FROM m) / count(*)) AS w FROM m GROUP BY 1),
e AS (SELECT term, product_uid, w * w AS w FROM m JOIN w USING (product_uid)),
l AS (SELECT term, sqrt(sum(w)) AS length FROM e GROUP BY 1),
s AS (SELECT a.term, b.term AS related, sum(a.w) AS common FROM e a JOIN e b ON a.product_uid = b.product_uid AND a.term <> b.term AND a.w > 0 GROUP BY 1, 2),
r AS (SELECT s.term, related, round(common / x.length / y.length, 6) AS similarity FROM s JOIN l x ON x.term = s.term JOIN l y ON y.term = related)
SELECT term, CAST(row_number() OVER (PARTITION BY term ORDER BY similarity DESC, related) AS INTEGER) AS rank, related, similarity
FROM r WHERE similarity > 0 QUALIFY rank <= 10
"""
