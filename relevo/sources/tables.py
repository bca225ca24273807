"""Explicit schemas and readers for the input tables.

Every job reads its inputs through :class:`Tables`, which pins each table's
schema instead of inferring it, so a drifted file fails loudly at scan time
and Catalyst can prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

JUDGED_PAIRS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("product_uid", T.LongType()),
    T.StructField("product_title", T.StringType()),
    T.StructField("search_term", T.StringType()),
    T.StructField("relevance", T.DoubleType()),
])

UNJUDGED_PAIRS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("product_uid", T.LongType()),
    T.StructField("product_title", T.StringType()),
    T.StructField("search_term", T.StringType()),
])

PRODUCT_DESCRIPTIONS = T.StructType([
    T.StructField("product_uid", T.LongType()),
    T.StructField("product_description", T.StringType()),
])

PRODUCT_ATTRIBUTES = T.StructType([
    T.StructField("product_uid", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("value", T.StringType()),
])

RATER_JUDGMENTS = T.StructType([
    T.StructField("judgment_id", T.LongType()),
    T.StructField("id", T.LongType()),
    T.StructField("rater_id", T.IntegerType()),
    T.StructField("score", T.IntegerType()),
    T.StructField("judged_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])

SPELLING_FIXES = T.StructType([
    T.StructField("phrase", T.StringType()),
    T.StructField("replacement", T.StringType()),
])

WORD_REPLACEMENTS = T.StructType([
    T.StructField("line_no", T.IntegerType()),
    T.StructField("word", T.StringType()),
    T.StructField("replacement", T.StringType()),
])

LEMMA_LEXICON = T.StructType([
    T.StructField("token", T.StringType()),
    T.StructField("lemma", T.StringType()),
])

WORD_VECTORS = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("vector", T.ArrayType(T.FloatType())),
])

SCHEMAS = {
    "judged_pairs": JUDGED_PAIRS,
    "unjudged_pairs": UNJUDGED_PAIRS,
    "product_descriptions": PRODUCT_DESCRIPTIONS,
    "product_attributes": PRODUCT_ATTRIBUTES,
    "rater_judgments": RATER_JUDGMENTS,
    "spelling_fixes": SPELLING_FIXES,
    "word_replacements": WORD_REPLACEMENTS,
    "lemma_lexicon": LEMMA_LEXICON,
    "word_vectors": WORD_VECTORS,
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its pinned schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy handles on the input tables of one folder.

    The pair accessors apply the two facts every job relies on: judged rows
    that share an id are whole-row copies, so one row per id is kept; the
    unjudged file has unique ids already.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def judged_raw(self) -> DataFrame:
        return self.read("judged_pairs")

    @cached_property
    def judged(self) -> DataFrame:
        """One row per judged id (copies collapse)."""
        return self.judged_raw.dropDuplicates(["id"])

    @cached_property
    def unjudged(self) -> DataFrame:
        return self.read("unjudged_pairs")

    @cached_property
    def pairs(self) -> DataFrame:
        """Both pair sets, one row per id, with ``split`` 'train' or 'test'.

        ``relevance`` is kept as read (null on test rows); validity is the
        caller's choice, see :func:`valid_relevance`.
        """
        train = self.judged.withColumn("split", F.lit("train"))
        test = self.unjudged.withColumn("relevance", F.lit(None).cast("double")).withColumn(
            "split", F.lit("test")
        )
        return train.unionByName(test)

    @cached_property
    def training(self) -> DataFrame:
        """Judged ids whose relevance is a usable grade in [1, 3]."""
        return self.judged.filter(valid_relevance(F.col("relevance")))

    @cached_property
    def descriptions(self) -> DataFrame:
        return self.read("product_descriptions")

    @cached_property
    def attributes(self) -> DataFrame:
        return self.read("product_attributes")

    @cached_property
    def judgments(self) -> DataFrame:
        return self.read("rater_judgments")

    @cached_property
    def spelling_fixes(self) -> DataFrame:
        return self.read("spelling_fixes")

    @cached_property
    def word_replacements(self) -> DataFrame:
        return self.read("word_replacements")

    @cached_property
    def lemma_lexicon(self) -> DataFrame:
        return self.read("lemma_lexicon")

    @cached_property
    def word_vectors(self) -> DataFrame:
        return self.read("word_vectors")


def valid_relevance(col):
    """A relevance label is usable when it is a grade mean inside [1, 3]."""
    return col.isNotNull() & ~F.isnan(col) & (col >= 1.0) & (col <= 3.0)
