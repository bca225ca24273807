"""Product dimension operators: one description and one brand per product,
and the enrichment of pairs with them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relevo.functions.text import empty_if_null, strip_ws
from relevo.operators.joins import skew_join

BRAND_ATTRIBUTE = "MFG Brand Name"


def product_descriptions(descriptions: DataFrame) -> DataFrame:
    """One description per product: the smallest non-null text (binary order),
    so a product with two description rows never doubles its pairs."""
    return (
        descriptions.filter(F.col("product_uid").isNotNull() & F.col("product_description").isNotNull())
        .groupBy("product_uid")
        .agg(F.min("product_description").alias("description"))
    )


def brand_rows(attributes: DataFrame, name: str = BRAND_ATTRIBUTE) -> DataFrame:
    """Attribute rows naming the brand exactly, with a product and a value."""
    return attributes.filter(
        (F.col("name") == name) & F.col("product_uid").isNotNull() & F.col("value").isNotNull()
    )


def product_brands(attributes: DataFrame, name: str = BRAND_ATTRIBUTE) -> DataFrame:
    """One brand per product: the smallest brand value, unchanged."""
    return brand_rows(attributes, name).groupBy("product_uid").agg(F.min("value").alias("brand"))


def extract_brands(attributes: DataFrame, name: str = BRAND_ATTRIBUTE) -> DataFrame:
    """Brand per product plus how many brand rows it has and how many of
    them really differ (after trimming and lower-casing)."""
    return (
        brand_rows(attributes, name)
        .groupBy("product_uid")
        .agg(
            F.min("value").alias("brand"),
            F.count(F.lit(1)).cast("int").alias("n_rows"),
            F.count_distinct(F.lower(strip_ws("value"))).cast("int").alias("n_distinct"),
        )
    )


def product_dimension(descriptions: DataFrame, attributes: DataFrame) -> DataFrame:
    """(product_uid, description, brand), one row per product with either."""
    return product_descriptions(descriptions).join(product_brands(attributes), "product_uid", "full")


def enrich_pairs(pairs: DataFrame, descriptions: DataFrame, attributes: DataFrame) -> DataFrame:
    """Attach description and brand to every pair; missing text becomes ''.

    The dimension has one row per product, so no product can multiply
    pairs; hot products are salted across tasks by :func:`skew_join`.
    """
    dim = product_dimension(descriptions, attributes)
    joined = skew_join(pairs, dim, "product_uid", "left")
    return joined.withColumns({
        "search_term": empty_if_null("search_term"),
        "product_title": empty_if_null("product_title"),
        "description": empty_if_null("description"),
        "brand": empty_if_null("brand"),
    })
