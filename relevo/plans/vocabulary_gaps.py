"""Words that searchers use but the products' own text lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relevo.functions import text as tx
from relevo.operators import cleaning
from relevo.plans.prepared import cleaned_tables
from relevo.session import shared_dir
from relevo.sources.tables import Tables, valid_relevance


def product_words(spark: SparkSession, root: str) -> DataFrame:
    """(product_uid, word): every lemma of a product's descriptions and attribute values.
    Values repeat over many products, so each distinct text is cleaned once."""
    t = Tables(spark, root)
    texts = t.descriptions.select("product_uid", F.col("product_description").alias("text")).union(t.attributes.select("product_uid", "value"))
    texts = texts.where("product_uid is not null and text is not null").withColumn("key", F.sha2("text", 256))
    distinct = texts.groupBy("key").agg(F.first("text").alias("text"))
    cleaned = cleaning.clean_cells(distinct, {"words": F.col("text")}, t.spelling_fixes, cleaning.read_word_map(t.word_replacements))
    lemmas = cleaning.replace_tokens(cleaned.select("key", tx.ws_tokens("words").alias("words")), ["words"], t.lemma_lexicon, "token", "lemma")
    words = lemmas.select("key", F.array_distinct("words").alias("words"))
    return texts.select("product_uid", "key").distinct().join(words, "key").select("product_uid", F.explode("words").alias("word")).distinct()


def vocabulary_gap_report(spark: SparkSession, root: str) -> DataFrame:
    """For each word of the search phrases: the pairs that ask for it, those whose product
    never mentions it, and the mean relevance of both kinds.

    Pairs are summed up for each product and word before they meet the product's text, so
    a popular product costs no more than another."""
    shared_dir(spark)
    pairs = cleaned_tables(spark, root)[0]
    lists = pairs.select("id", "product_uid", "relevance", tx.ws_tokens("q").alias("q"), tx.ws_tokens("t").alias("t"))
    lemmas = cleaning.replace_tokens(lists, ["q", "t"], Tables(spark, root).lemma_lexicon, "token", "lemma").checkpoint()
    asked = lemmas.select("product_uid", "relevance", "t", F.explode(F.array_distinct(tx.remove_words("q"))).alias("word"))
    label = F.when(valid_relevance(F.col("relevance")), F.col("relevance"))
    asked = asked.groupBy("product_uid", "word", F.array_contains("t", F.col("word")).alias("in_title")).agg(
        F.count(F.lit(1)).alias("pairs"), F.count(label).alias("judged"), F.sum(label).alias("relevance"))
    held = asked.join(product_words(spark, root).withColumn("held", F.lit(True)), ["product_uid", "word"], "left")
    found = F.col("in_title") | F.coalesce("held", F.lit(False))
    mean = lambda rows: F.try_divide(F.sum(F.when(rows, F.col("relevance"))), F.sum(F.when(rows, F.col("judged"))))
    return held.groupBy("word").agg(
        F.sum("pairs").alias("pairs"), F.coalesce(F.sum(F.when(~found, F.col("pairs"))), F.lit(0)).alias("missing"),
        mean(found).alias("relevance_found"), mean(~found).alias("relevance_missing"))
