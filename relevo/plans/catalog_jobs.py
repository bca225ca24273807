"""Jobs over the pair files and the product catalog: validated loading,
enrichment, brands, the product dimension and attribute coverage.

Every job takes the SparkSession and the folder holding the input tables.
The ``*_SQL`` constants state the same results in plain SQL over views
named after the input tables; the test suite runs them in DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relevo.functions.text import strip_ws
from relevo.operators import catalog
from relevo.sources.store import named, write_table
from relevo.sources.tables import Tables, valid_relevance


def load_search_pairs(spark: SparkSession, root: str) -> DataFrame:
    """One validated pair table with a ``split`` marker.

    Judged copies collapse to one row per id; a judged row whose relevance
    is null, NaN or outside [1, 3] is quarantined with its reason instead of
    entering the table.  Text is copied exactly as read.
    """
    t = Tables(spark, root)
    rel = F.col("relevance")
    reason = (
        F.when(rel.isNull(), F.lit("relevance is null"))
        .when(F.isnan(rel), F.lit("relevance is not a number"))
        .when((rel < 1.0) | (rel > 3.0), F.lit("relevance outside [1, 3]"))
    )
    judged = t.judged.withColumn("reason", reason)
    write_table(judged.filter(F.col("reason").isNotNull()), named(root, "quarantined_labels"), key="id")
    cols = ["id", "product_uid", "product_title", "search_term", "relevance", "split"]
    train = judged.filter(F.col("reason").isNull()).withColumn("split", F.lit("train")).select(cols)
    test = t.unjudged.withColumn("relevance", F.lit(None).cast("double")).withColumn("split", F.lit("test"))
    return write_table(train.unionByName(test.select(cols)), named(root, "search_pairs"), key="id").select(cols)


LOAD_SEARCH_PAIRS_SQL = """
SELECT DISTINCT id, product_uid, product_title, search_term, relevance, 'train' AS split
FROM judged_pairs
WHERE relevance IS NOT NULL AND NOT isnan(relevance) AND relevance BETWEEN 1 AND 3
UNION ALL
SELECT id, product_uid, product_title, search_term, CAST(NULL AS DOUBLE), 'test'
FROM unjudged_pairs
"""


def enrich_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Every pair with its product's description and brand ('' when none),
    written to the store keyed by id."""
    t = Tables(spark, root)
    pairs = t.pairs.select("id", "product_uid", "search_term", "product_title")
    out = catalog.enrich_pairs(pairs, t.descriptions, t.attributes)
    cols = ["id", "product_uid", "search_term", "product_title", "description", "brand"]
    return write_table(out.select(cols), named(root, "enriched_pairs"), key="id").select(cols)


ENRICH_PAIRS_SQL = """
WITH pairs AS (
  SELECT DISTINCT id, product_uid, product_title, search_term FROM judged_pairs
  UNION ALL
  SELECT id, product_uid, product_title, search_term FROM unjudged_pairs
), d AS (
  SELECT product_uid, min(product_description) AS description
  FROM product_descriptions WHERE product_description IS NOT NULL GROUP BY product_uid
), b AS (
  SELECT product_uid, min(value) AS brand FROM product_attributes
  WHERE name = 'MFG Brand Name' AND value IS NOT NULL AND product_uid IS NOT NULL
  GROUP BY product_uid
)
SELECT p.id, p.product_uid, coalesce(p.search_term, '') AS search_term,
       coalesce(p.product_title, '') AS product_title,
       coalesce(d.description, '') AS description, coalesce(b.brand, '') AS brand
FROM pairs p LEFT JOIN d ON d.product_uid = p.product_uid LEFT JOIN b ON b.product_uid = p.product_uid
"""


def extract_brands(spark: SparkSession, root: str) -> DataFrame:
    """One brand per product, with the count of brand rows and of distinct
    brands among them, to surface products whose brand rows conflict."""
    return catalog.extract_brands(Tables(spark, root).attributes)


EXTRACT_BRANDS_SQL = r"""
SELECT product_uid, min(value) AS brand, CAST(count(*) AS INTEGER) AS n_rows,
       CAST(count(DISTINCT lower(regexp_replace(value, '^\s+|\s+$', '', 'g'))) AS INTEGER) AS n_distinct
FROM product_attributes
WHERE name = 'MFG Brand Name' AND product_uid IS NOT NULL AND value IS NOT NULL
GROUP BY product_uid
"""


def product_catalog_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """One dimension row per product seen in any table: title, description,
    brand, attribute-row count and pair count; written keyed by product_uid.

    All four sources are projected to one shape and grouped once, so the
    whole snapshot costs a single shuffle with map-side partial aggregation.
    """
    t = Tables(spark, root)
    shape = ["product_uid", "title", "description", "brand", "attr", "pair_id"]
    pair_rows = t.judged_raw.select("id", "product_uid", "product_title").unionByName(
        t.unjudged.select("id", "product_uid", "product_title")
    )
    parts = [
        pair_rows.select(
            "product_uid", F.col("product_title").alias("title"), F.lit(None).cast("string").alias("description"),
            F.lit(None).cast("string").alias("brand"), F.lit(0).alias("attr"), F.col("id").alias("pair_id"),
        ),
        t.descriptions.select(
            "product_uid", F.lit(None).cast("string").alias("title"), F.col("product_description").alias("description"),
            F.lit(None).cast("string").alias("brand"), F.lit(0).alias("attr"), F.lit(None).cast("long").alias("pair_id"),
        ),
        t.attributes.select(
            "product_uid", F.lit(None).cast("string").alias("title"), F.lit(None).cast("string").alias("description"),
            F.when((F.col("name") == catalog.BRAND_ATTRIBUTE), F.col("value")).alias("brand"),
            F.when(F.col("name").isNotNull(), 1).otherwise(0).alias("attr"),
            F.lit(None).cast("long").alias("pair_id"),
        ),
    ]
    rows = parts[0].select(shape)
    for p in parts[1:]:
        rows = rows.unionByName(p.select(shape))
    snap = (
        rows.filter(F.col("product_uid").isNotNull())
        .groupBy("product_uid")
        .agg(
            F.min("title").alias("title"),
            F.min("description").alias("description"),
            F.min("brand").alias("brand"),
            F.sum("attr").cast("long").alias("attributes"),
            F.count_distinct("pair_id").alias("pairs"),
        )
    )
    return write_table(snap, named(root, "product_catalog"), key="product_uid")


PRODUCT_CATALOG_SNAPSHOT_SQL = """
WITH pr AS (
  SELECT id, product_uid, product_title FROM judged_pairs
  UNION ALL SELECT id, product_uid, product_title FROM unjudged_pairs
), uids AS (
  SELECT product_uid FROM pr UNION SELECT product_uid FROM product_descriptions
  UNION SELECT product_uid FROM product_attributes
), p AS (SELECT product_uid, min(product_title) AS title, count(DISTINCT id) AS pairs FROM pr GROUP BY 1),
d AS (SELECT product_uid, min(product_description) AS description FROM product_descriptions GROUP BY 1),
b AS (SELECT product_uid, min(value) AS brand FROM product_attributes WHERE name = 'MFG Brand Name' GROUP BY 1),
a AS (SELECT product_uid, count(name) AS attributes FROM product_attributes GROUP BY 1)
SELECT u.product_uid, p.title, d.description, b.brand,
       coalesce(a.attributes, 0) AS attributes, coalesce(p.pairs, 0) AS pairs
FROM uids u LEFT JOIN p USING (product_uid) LEFT JOIN d USING (product_uid)
LEFT JOIN b USING (product_uid) LEFT JOIN a USING (product_uid)
WHERE u.product_uid IS NOT NULL
"""


def catalog_attribute_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per attribute name: rows, products with a usable value, their share of
    all catalog products, and distinct usable values."""
    attrs = Tables(spark, root).attributes
    all_products = attrs.filter(F.col("product_uid").isNotNull()).select(F.count_distinct("product_uid")).first()[0]
    value = strip_ws("value")
    usable = F.col("value").isNotNull() & (value != "") & (F.lower(value) != "n/a")
    return (
        attrs.filter(F.col("product_uid").isNotNull() & F.col("name").isNotNull())
        .withColumn("name", strip_ws("name"))
        .groupBy("name")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.when(usable, F.col("product_uid"))).alias("products"),
            F.count_distinct(F.when(usable, value)).alias("distinct_values"),
        )
        .withColumn("coverage", F.col("products") / F.lit(float(all_products or 1)))
        .select("name", "rows", "products", "coverage", "distinct_values")
    )


CATALOG_ATTRIBUTE_COVERAGE_SQL = r"""
WITH a AS (
  SELECT product_uid, regexp_replace(name, '^\s+|\s+$', '', 'g') AS name,
         regexp_replace(value, '^\s+|\s+$', '', 'g') AS v,
         value IS NOT NULL AND regexp_replace(value, '^\s+|\s+$', '', 'g') <> ''
           AND lower(regexp_replace(value, '^\s+|\s+$', '', 'g')) <> 'n/a' AS usable
  FROM product_attributes WHERE product_uid IS NOT NULL AND name IS NOT NULL
), n AS (SELECT count(DISTINCT product_uid) AS n FROM product_attributes WHERE product_uid IS NOT NULL)
SELECT name, count(*) AS rows,
       count(DISTINCT CASE WHEN usable THEN product_uid END) AS products,
       count(DISTINCT CASE WHEN usable THEN product_uid END) / max(n.n) AS coverage,
       count(DISTINCT CASE WHEN usable THEN v END) AS distinct_values
FROM a, n GROUP BY name
"""
