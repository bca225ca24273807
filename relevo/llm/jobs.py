"""The corpus operators as jobs over a folder of tables.

Each job takes (spark, folder) and returns one row for each document, or for each
piece or match where it says so.  Tables: ``documents`` (doc_id, text and more),
``labels`` (doc_id, quality, toxic) and ``benchmark`` (item_id, text).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relevo.llm import decontamination, lexical_search, line_quality, packing, personal_data, quality_rules
from relevo.llm import repeated_lines, repeated_spans, secrets, simhash, token_counts, toxicity, whitening
from relevo.llm.labels import fold_of

#: Documents with a score from here on are predicted to have label 1.
THRESHOLD = 0.3
SEQUENCE_TOKENS = 1024
TOKEN_LIMIT = 512
SHINGLE_WORDS, MAX_BITS = 3, 2
SPAN_WORDS = 35


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary_path() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def judge_by_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of each document and whether limits and learned rules keep it."""
    docs = _table(spark, folder, "documents")
    return quality_rules.judge(docs, quality_rules.fit_rules(docs, _table(spark, folder, "labels")))


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    pieces = packing.cut_documents(_table(spark, folder, "documents"), vocabulary_path(), SEQUENCE_TOKENS)
    digest = F.crc32("token_ids").alias("ids_crc32")
    return packing.pack(pieces.select("doc_id", "start", "length", digest, "doc_tokens"), SEQUENCE_TOKENS)


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is over the limit."""
    text = F.coalesce("text", F.lit(""))
    counted = _table(spark, folder, "documents").select(
        "doc_id",
        F.octet_length(text).cast("long").alias("n_bytes"),
        token_counts.token_count(F.col("text"), vocabulary_path()).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def find_leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each document and benchmark item that it contains."""
    return decontamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of each document."""
    groups = simhash.near_duplicates(_table(spark, folder, "documents"), SHINGLE_WORDS, MAX_BITS)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document; a fifth of them is held out of the fit."""
    docs, fold = _table(spark, folder, "documents"), fold_of(5)
    model = line_quality.fit_line_model(docs, _table(spark, folder, "labels").where(fold != 0))
    return _scored(docs, fold == 0, line_quality.quality_score(F.col("text"), model))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of each document; a quarter of them is held out of the fit."""
    docs, fold = _table(spark, folder, "documents"), fold_of(4)
    model = toxicity.fit_grammar(docs, _table(spark, folder, "labels").where(fold != 2))
    return _scored(docs, fold == 2, toxicity.toxicity_score(F.col("text"), model))


def _scored(docs: DataFrame, held_out, score) -> DataFrame:
    scores = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def remove_repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document, how many lie in repeated passages, and a digest of the rest."""
    left = repeated_spans.drop_repeated_spans(_table(spark, folder, "documents"), SPAN_WORDS)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    docs = _table(spark, folder, "documents")
    found = personal_data.private_spans(F.col("text"), personal_data.shape_chain())
    return _spans(docs, found, personal_data.KINDS)


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of passwords, tokens and keys in each document."""
    docs = _table(spark, folder, "documents")
    return _spans(docs, secrets.secret_spans(F.col("text"), secrets.identifier_words(docs)), secrets.KINDS)


def _spans(docs: DataFrame, found, kinds: tuple[str, ...]) -> DataFrame:
    counts = [f"found.n_{kind}" for kind in kinds]
    return docs.select("doc_id", found.alias("found")).select(
        "doc_id", *counts, F.sha2("found.base", 256).alias("base_sha256"), "found.spans"
    )


def remove_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The text of each document without runs of lines that occurred before."""
    left = repeated_lines.drop_repeated_lines(_table(spark, folder, "documents"))
    return left.select("doc_id", "line_counts.*", "text")


def rank_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 best documents for each benchmark item."""
    return lexical_search.best_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each embedding and leading component, with the whitened number."""
    table = _table(spark, folder, "embeddings")
    model = whitening.fit_whitening(F.col("embedding"), table)
    if model is None:
        kinds = "component int, n long, deviation long, whitened double, explained double, identity_error double"
        return spark.createDataFrame([], f"vec_id {table.schema['vec_id'].dataType.simpleString()}, {kinds}")
    rows = table.select("vec_id", whitening.whitened(F.col("embedding"), model).alias("of")).where("of is not null")
    explained = F.array(*map(F.lit, model.explained.tolist()))
    return rows.select("vec_id", "of.deviation", F.posexplode("of.whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, "at").alias("explained"), F.lit(model.identity_error).alias("identity_error"),
    )
