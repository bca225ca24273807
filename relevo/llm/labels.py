"""Labelled documents for fitting, as a bounded sample."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Texts that a model is fitted on, at most.  A tenth of it is ample for the
#: small models here; the bound keeps the fit the same size on any corpus.
FIT_ROWS = 6000


def fold_of(folds: int) -> Column:
    """Fold number of a document: crc32 of its id written as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds)).cast("int")


def hash_bound(rows: int, of: int) -> int:
    """The signed 64-bit hashes up to this one are ``rows`` of ``of`` evenly spread ones, or all."""
    return min((rows << 64) // max(1, of) - (1 << 63), (1 << 63) - 1)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int = FIT_ROWS) -> DataFrame:
    """(text, label) of about ``rows`` labelled documents, chosen by a hash of
    their id; all of them if there are fewer.

    Only the chosen ids are broadcast, at most twice ``rows`` of them, so the
    documents are read once and not shuffled.
    """
    usable = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    chosen = (
        usable.where(F.xxhash64(F.lit("fit"), "doc_id") <= hash_bound(rows, usable.count()))
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("label"))
        .limit(2 * rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
