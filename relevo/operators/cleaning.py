"""Text cleaning operators: whole-phrase correction, the word map, and the
full cleaning chain applied to queries, titles, descriptions, brands and
attribute values.

Cleaning is a pure function of the text, so the chain runs once per
distinct text value and is joined back, instead of once per pair: a
description shared by thousands of pairs is cleaned once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relevo.functions import text as tx
from relevo.operators.joins import lookup_join, skew_join, small_lookup


def correct_phrases(df: DataFrame, col: str, fixes: DataFrame, out: str = "term", flag: str | None = "corrected") -> DataFrame:
    """Replace a whole cell that equals a dictionary phrase exactly.

    The match is case- and space-sensitive and happens once: a replacement
    is never looked up again.  Null cells are treated as ''.
    """
    s = tx.empty_if_null(col)
    base = df.withColumn("_s", s)
    small = fixes.select(F.col("phrase").alias("_phrase"), F.col("replacement").alias("_rep"))
    joined = lookup_join(base, small, "_s", "_phrase", "left")
    res = joined.withColumn(out, F.coalesce(F.col("_rep"), F.col("_s")))
    if flag:
        res = res.withColumn(flag, F.col("_rep").isNotNull())
    return res.drop("_s", "_phrase", "_rep")


def read_word_map(lines: DataFrame) -> DataFrame:
    """The word map from its file lines: comments, empty words and lines
    without a replacement are skipped, words and replacements are trimmed,
    and for a repeated word the last line wins.  ``conflicting`` marks words
    listed with two or more different replacements."""
    word = tx.strip_ws("word")
    kept = lines.filter(
        F.col("word").isNotNull() & (word != "") & ~word.startswith("#") & F.col("replacement").isNotNull()
    ).select("line_no", word.alias("word"), tx.strip_ws("replacement").alias("replacement"))
    return kept.groupBy("word").agg(
        F.max_by("replacement", "line_no").alias("replacement"),
        (F.count_distinct("replacement") >= 2).alias("conflicting"),
    )


def token_mapper(words: list, replacements: list):
    """A function of Columns that replaces each token of a list found in ``words`` once;
    others stay.  Tokens are looked up by hash, so a long word list costs no more.

    It is marked as not deterministic only so that the optimizer never copies it, with the
    cleaning before it, into a filter: it runs once for each row.
    """

    @F.arrow_udf("array<string>")
    def mapped(lists: pa.Array) -> pa.Array:
        tokens, sizes = lists.flatten(), pc.fill_null(pc.list_value_length(lists), 0)
        known = pc.index_in(tokens, value_set=pa.array(words, tokens.type))
        new = pc.coalesce(pa.array(replacements, tokens.type).take(known), tokens)
        ends = np.concatenate([[0], np.cumsum(sizes.to_numpy(zero_copy_only=False))]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), new, mask=lists.is_null())

    return mapped.asNondeterministic()


def replace_tokens(df: DataFrame, columns: list, lookup: DataFrame, token: str, replacement: str) -> DataFrame:
    """Replace each token of the array ``columns`` that ``lookup`` (one row per
    token) lists, once; others stay.

    A small lookup table goes to every task.  A larger one is joined to the
    tokens of the distinct lists.
    """
    small = small_lookup(lookup, token, replacement)
    if small is not None:
        mapped = token_mapper(*small)
        return df.withColumns({c: mapped(c) for c in columns})
    found = lookup.filter(F.col(token).isNotNull()).select(F.col(token).alias("_token"), F.col(replacement).alias("_new"))
    for c in columns:
        keyed = df.withColumn("_list", F.sha2(F.to_json(c), 256))
        tokens = keyed.groupBy("_list").agg(F.first(c).alias("_tokens")).select("_list", F.posexplode("_tokens").alias("_at", "_token"))
        replaced = skew_join(tokens, found, "_token", "left", salt_cols=("_list", "_at"))
        lists = replaced.groupBy("_list").agg(
            F.array_sort(F.collect_list(F.struct("_at", F.coalesce("_new", "_token").alias("_word")))).alias("_words"))
        joined = skew_join(keyed, lists, "_list", "left", salt_cols=tuple(df.columns))
        words = F.coalesce(F.col("_words")["_word"], F.col(c))  # an empty list has no tokens to join
        df = joined.withColumn(c, words).select(*df.columns)
    return df


def map_words(df: DataFrame, columns: dict, word_map: DataFrame) -> DataFrame:
    """Add each text column of ``columns`` (name: text) with its white-space
    tokens lower-cased, mapped and joined by single spaces."""
    split = df.withColumns({name: tx.ws_tokens(text) for name, text in columns.items()})
    mapped = replace_tokens(split, list(columns), word_map, "word", "replacement")
    return mapped.withColumns({name: F.array_join(name, " ") for name in columns})


def clean_cells(df: DataFrame, columns: dict, fixes: DataFrame, word_map: DataFrame) -> DataFrame:
    """Add each text column of ``columns`` after the phrase dictionary and all of
    :func:`clean`."""
    for name, text in columns.items():
        df = correct_phrases(df.withColumn(f"_{name}", text), f"_{name}", fixes, out=f"_{name}", flag=None)
    cleaned = clean(df, {name: F.col(f"_{name}") for name in columns}, word_map)
    return cleaned.drop(*[f"_{name}" for name in columns])


def clean(df: DataFrame, columns: dict, word_map: DataFrame, units_boundary: bool = True) -> DataFrame:
    """Add each text column of ``columns`` after normalisation, unit spelling,
    number words and the word map, in order."""
    def before_map(text):
        return tx.number_words(tx.normalize_units(tx.normalize_text(text), units_boundary))

    return map_words(df, {name: before_map(text) for name, text in columns.items()}, word_map)
