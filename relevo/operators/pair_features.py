"""Lexical features of a (query, product) pair, computed on token arrays.

Every feature here is a projection: array lambdas over the pair's own
token lists, no shuffle.  Token lists are named in an earlier ``select`` so
the lambdas below reuse them instead of re-splitting the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relevo.functions import text as tx


def positions_found(a, b) -> Column:
    """Ascending 1-based positions in list ``a`` whose entry occurs in ``b``."""
    bb = tx.col_(b)
    marked = F.transform(tx.col_(a), lambda x, i: F.when(F.array_contains(bb, x), i + 1).otherwise(F.lit(0)))
    return F.filter(marked, lambda p: p > 0)


def position_summary(p, size_a) -> dict:
    """min, mean, median, max and population std of a sorted int list, and
    each over ``size_a``; all 0 when the list is empty."""
    p = tx.col_(p)
    n = F.size(p)
    total = F.aggregate(p, F.lit(0.0), lambda acc, x: acc + x)
    mean = total / n
    half = (n / 2).cast("int")
    median = F.when(
        n % 2 == 1, F.element_at(p, half + 1).cast("double")
    ).otherwise((F.element_at(p, F.greatest(half, F.lit(1))) + F.element_at(p, half + 1)) / 2.0)
    var = F.aggregate(p, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean)) / n
    stats = {
        "pos_min": F.array_min(p).cast("double"),
        "pos_mean": mean,
        "pos_median": median,
        "pos_max": F.array_max(p).cast("double"),
        "pos_std": F.sqrt(var),
    }
    out = {}
    for k, v in stats.items():
        out[k] = F.when(n > 0, v).otherwise(F.lit(0.0))
    for k in list(stats):
        out[k + "_norm"] = F.when(n > 0, tx.safe_ratio(out[k], size_a)).otherwise(F.lit(0.0))
    return out


def jaccard(a, b) -> Column:
    """|A n B| / |A u B| of the two token sets; 0 when both are empty."""
    inter = F.size(F.array_intersect(tx.col_(a), tx.col_(b)))
    union = F.size(F.array_union(tx.col_(a), tx.col_(b)))
    return tx.safe_ratio(inter, union)


def dice(a, b) -> Column:
    """2 |A n B| / (|A| + |B|) of the two token sets; 0 when both are empty."""
    inter = F.size(F.array_intersect(tx.col_(a), tx.col_(b)))
    sizes = F.size(F.array_distinct(tx.col_(a))) + F.size(F.array_distinct(tx.col_(b)))
    return tx.safe_ratio(2 * inter, sizes)


def with_field_tokens(df: DataFrame, fields: dict) -> DataFrame:
    """Add ``<name>1``, ``<name>2``, ``<name>3`` n-gram lists per text field."""
    staged = df.withColumns({f"{name}1": tx.ws_tokens(col) for name, col in fields.items()})
    return staged.withColumns(
        {f"{name}{n}": tx.ngrams(f"{name}1", n) for name in fields for n in (2, 3)}
    )


def basic_features(pairs: DataFrame, keep=()) -> DataFrame:
    """The compact, fully defined feature row of a pair.

    q_len, t_len: token counts; overlap: query positions whose token is in
    the title, and its ratio to q_len; jaccard of the token sets;
    phrase_in_title: occurrences of the joined query in the joined title;
    digits: all-digit query tokens; q_chars: characters of the trimmed,
    lower-cased phrase.
    """
    staged = pairs.select(
        "id", "split", *keep,
        tx.ws_tokens("search_term").alias("qt"),
        tx.ws_tokens("product_title").alias("tt"),
        F.length(tx.strip_ws(F.lower(tx.empty_if_null("search_term")))).alias("q_chars"),
    )
    overlap = tx.count_in("qt", "tt")
    return staged.select(
        "id", "split", *keep,
        F.size("qt").alias("q_len"),
        F.size("tt").alias("t_len"),
        overlap.alias("overlap"),
        tx.safe_ratio(overlap, F.size("qt")).alias("overlap_ratio"),
        jaccard("qt", "tt").alias("jaccard"),
        tx.substring_count(F.array_join("qt", " "), F.array_join("tt", " ")).alias("phrase_in_title"),
        F.size(F.filter("qt", tx.is_digits)).alias("digits"),
        F.col("q_chars").cast("int").alias("q_chars"),
    )


FEATURE_COLUMNS = ("q_len", "t_len", "overlap", "overlap_ratio", "jaccard", "phrase_in_title", "digits", "q_chars")
