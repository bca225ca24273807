"""Pair-feature jobs: token statistics, digit counts, overlaps, positions,
set similarity, phrase counts, brand match and the compact feature row.

Fields: q is the search phrase, t the product title and d the product's
description ('' when it has none).  Tokens are the lower-cased phrase split
on runs of white space; n-grams back off for short lists.  Results are in
long form, one row per (id, field, order) where a job has several.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relevo.functions import text as tx
from relevo.operators import catalog
from relevo.operators import pair_features as pf
from relevo.operators import word_features as wf
from relevo.plans.search_reports import PAIRS_SQL
from relevo.plans.text_jobs import _duck_ngrams, segment_words
from relevo.sources.tables import Tables


def _fields(spark, root) -> DataFrame:
    pairs = Tables(spark, root).pairs.select("id", "split", "product_uid", "search_term", "product_title")
    return pf.with_field_tokens(pairs, {"q": "search_term", "t": "product_title"})


def _measured(spark, root, measure) -> DataFrame:
    """(id, values): ``measure`` of the words of phrase, title and description.  Pairs meet
    their description product by product, so it isn't copied to each of them."""
    t = Tables(spark, root)
    pairs = t.pairs.select("id", "product_uid", tx.ws_tokens("search_term").alias("q"), tx.ws_tokens("product_title").alias("t"))
    descriptions = catalog.product_descriptions(t.descriptions)
    none = F.array().cast("array<string>")
    products = descriptions.select("product_uid", tx.ws_tokens("description").alias("d"), none.alias("b"))
    return wf.pair_values(wf.product_blocks(pairs, products), measure)


# ---- SQL pieces for DuckDB -------------------------------------------------

def _dk_tokens(c: str) -> str:
    return "list_filter(string_split_regex(lower(coalesce(" + c + ", '')), '\\s+'), lambda x: x <> '')"


def _dk_count_in(a: str, b: str) -> str:
    return f"len(list_filter({a}, lambda x: list_contains({b}, x)))"


def _dk_ratio(num: str, den: str) -> str:
    return f"CASE WHEN ({den}) = 0 THEN 0.0 ELSE ({num}) / ({den}) END"


FIELDS_SQL = f"""
SELECT id, split, {_dk_tokens('search_term')} AS q1, {_dk_tokens('product_title')} AS t1,
       {_dk_tokens('d.description')} AS d1
FROM {PAIRS_SQL} p LEFT JOIN (
  SELECT product_uid, min(product_description) AS description FROM product_descriptions
  WHERE product_description IS NOT NULL GROUP BY product_uid) d ON d.product_uid = p.product_uid
"""

GRAMS_SQL = f"""
SELECT *, {_duck_ngrams('q1', 2)} AS q2, {_duck_ngrams('t1', 2)} AS t2, {_duck_ngrams('d1', 2)} AS d2,
       {_duck_ngrams('q1', 3)} AS q3, {_duck_ngrams('t1', 3)} AS t3, {_duck_ngrams('d1', 3)} AS d3
FROM ({FIELDS_SQL})
"""


# ---- jobs ---------------------------------------------------------------

def token_stats(spark: SparkSession, root: str) -> DataFrame:
    """Length, distinct length and their ratio of the q and t n-gram lists."""
    df = _fields(spark, root)
    items = []
    for field in ("q", "t"):
        for n in (1, 2, 3):
            col = F.col(f"{field}{n}")
            cnt = F.size(col)
            dist = F.size(F.array_distinct(col))
            items.append(F.struct(
                F.lit(field).alias("field"), F.lit(n).alias("n"), cnt.alias("count"),
                dist.alias("distinct"), tx.safe_ratio(dist, cnt).alias("ratio"),
            ))
    return df.select("id", F.inline(F.array(*items)))


TOKEN_STATS_SQL = "WITH g AS (" + GRAMS_SQL + ")\n" + "\nUNION ALL\n".join(
    f"SELECT id, '{f}' AS field, {n} AS n, CAST(len({f}{n}) AS INTEGER) AS count, "
    f"CAST(len(list_distinct({f}{n})) AS INTEGER) AS distinct, "
    f"{_dk_ratio(f'len(list_distinct({f}{n}))', f'len({f}{n})')} AS ratio FROM g"
    for f in ("q", "t") for n in (1, 2, 3)
)


def digit_stats(spark: SparkSession, root: str) -> DataFrame:
    """Count and share of all-digit tokens of the phrase and the title."""
    df = _fields(spark, root)
    items = []
    for field in ("q", "t"):
        tok = F.col(f"{field}1")
        digits = F.size(F.filter(tok, tx.is_digits))
        items.append(F.struct(
            F.lit(field).alias("field"), digits.alias("digits"), tx.safe_ratio(digits, F.size(tok)).alias("share")
        ))
    return df.select("id", F.inline(F.array(*items)))


DIGIT_STATS_SQL = "WITH g AS (" + FIELDS_SQL + """), c AS (
  SELECT id, q1, t1, len(list_filter(q1, lambda x: regexp_full_match(x, '[0-9]+'))) AS qd,
         len(list_filter(t1, lambda x: regexp_full_match(x, '[0-9]+'))) AS td FROM g)
SELECT id, 'q' AS field, CAST(qd AS INTEGER) AS digits, """ + _dk_ratio("qd", "len(q1)") + """ AS share FROM c
UNION ALL
SELECT id, 't', CAST(td AS INTEGER), """ + _dk_ratio("td", "len(t1)") + " FROM c"

ORDER_NAMES = {n: name for name, n in wf.ORDERS.items()}
ORDERED_PAIRS = (("q", "t"), ("q", "d"), ("t", "q"), ("t", "d"), ("d", "q"), ("d", "t"))


OVERLAPS = [(a, b, n) for a, b in ORDERED_PAIRS for n in (1, 2)]


def _overlaps(fields: wf.Fields) -> list[float]:
    grams = [(fields[a][ORDER_NAMES[n]], fields[b][ORDER_NAMES[n]]) for a, b, n in OVERLAPS]
    return [v for a, b in grams for v in (len(a.found_in(b)), wf.ratio(len(a.found_in(b)), len(a)))]


def overlap(spark: SparkSession, root: str) -> DataFrame:
    """For the six ordered field pairs and n = 1, 2: positions of a's list
    whose entry occurs in b's list (repeats counted), and that over len(a)."""
    value = F.col("values")
    rows = [
        F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.lit(n).alias("n"), value[2 * i].cast("int").alias("count"), value[2 * i + 1].alias("ratio"))
        for i, (a, b, n) in enumerate(OVERLAPS)
    ]
    return _measured(spark, root, _overlaps).select("id", F.inline(F.array(*rows)))


OVERLAP_SQL = "WITH g AS (" + GRAMS_SQL + ")\n" + "\nUNION ALL\n".join(
    f"SELECT id, '{a}' AS a, '{b}' AS b, {n} AS n, CAST({_dk_count_in(f'{a}{n}', f'{b}{n}')} AS INTEGER) AS count, "
    f"{_dk_ratio(_dk_count_in(f'{a}{n}', f'{b}{n}'), f'len({a}{n})')} AS ratio FROM g"
    for a, b in ORDERED_PAIRS for n in (1, 2)
)


QUERY_RATIOS = [(a, n) for a in ("t", "d") for n in (1, 2)]


def _query_ratios(fields: wf.Fields) -> list[float]:
    out = []
    for a, n in QUERY_RATIOS:
        text, query = fields[a][ORDER_NAMES[n]], fields["q"][ORDER_NAMES[n]]
        found = len(text.found_in(query))
        out += [wf.ratio(found, len(query)), wf.ratio(found, len(query.found_in(text)))]
    return out


def query_overlap_ratios(spark: SparkSession, root: str) -> DataFrame:
    """ov(a, q) / len(q) and ov(a, q) / ov(q, a) for a in t, d and n = 1, 2."""
    value = F.col("values")
    rows = [
        F.struct(F.lit(a).alias("a"), F.lit(n).alias("n"), value[2 * i].alias("by_query_len"), value[2 * i + 1].alias("by_reverse"))
        for i, (a, n) in enumerate(QUERY_RATIOS)
    ]
    return _measured(spark, root, _query_ratios).select("id", F.inline(F.array(*rows)))


QUERY_OVERLAP_RATIOS_SQL = "WITH g AS (" + GRAMS_SQL + ")\n" + "\nUNION ALL\n".join(
    f"SELECT id, '{a}' AS a, {n} AS n, {_dk_ratio(_dk_count_in(f'{a}{n}', f'q{n}'), f'len(q{n})')} AS by_query_len, "
    f"{_dk_ratio(_dk_count_in(f'{a}{n}', f'q{n}'), _dk_count_in(f'q{n}', f'{a}{n}'))} AS by_reverse FROM g"
    for a in ("t", "d") for n in (1, 2)
)

POSITION_COLUMNS = (
    "pos_min", "pos_mean", "pos_median", "pos_max", "pos_std",
    "pos_min_norm", "pos_mean_norm", "pos_median_norm", "pos_max_norm", "pos_std_norm",
)


def position_stats(spark: SparkSession, root: str) -> DataFrame:
    """Summary of the 1-based positions, in a's list, of entries found in
    b's list, for (q, t) and (t, q) and n = 1, 2."""
    df = _fields(spark, root)
    staged = df.select(
        "id", *[F.col(c) for c in ("q1", "q2", "t1", "t2")],
        *[pf.positions_found(f"{a}{n}", f"{b}{n}").alias(f"p_{a}{b}{n}") for a, b in (("q", "t"), ("t", "q")) for n in (1, 2)],
    )
    items = []
    for a, b in (("q", "t"), ("t", "q")):
        for n in (1, 2):
            stats = pf.position_summary(f"p_{a}{b}{n}", F.size(f"{a}{n}"))
            items.append(F.struct(
                F.lit(a).alias("a"), F.lit(b).alias("b"), F.lit(n).alias("n"),
                *[stats[c].alias(c) for c in POSITION_COLUMNS],
            ))
    return staged.select("id", F.inline(F.array(*items)))



def _dk_positions(a: str, b: str) -> str:
    return f"list_filter(list_transform({a}, lambda x, i: CASE WHEN list_contains({b}, x) THEN i ELSE 0 END), lambda p: p > 0)"


def _dk_position_row(a: str, b: str, n: int) -> str:
    p = _dk_positions(f"{a}{n}", f"{b}{n}")
    size = f"len({a}{n})"
    stats = {
        "pos_min": f"list_min({p})", "pos_mean": f"list_avg({p})", "pos_median": f"list_median({p})",
        "pos_max": f"list_max({p})", "pos_std": f"list_stddev_pop({p})",
    }
    cols = [f"CASE WHEN len({p}) = 0 THEN 0.0 ELSE CAST({e} AS DOUBLE) END AS {k}" for k, e in stats.items()]
    cols += [
        f"CASE WHEN len({p}) = 0 OR {size} = 0 THEN 0.0 ELSE CAST({e} AS DOUBLE) / {size} END AS {k}_norm"
        for k, e in stats.items()
    ]
    return f"SELECT id, '{a}' AS a, '{b}' AS b, {n} AS n, " + ", ".join(cols) + " FROM g"


POSITION_STATS_SQL = "WITH g AS (" + GRAMS_SQL + ")\n" + "\nUNION ALL\n".join(
    _dk_position_row(a, b, n) for a, b in (("q", "t"), ("t", "q")) for n in (1, 2)
)


def set_similarity(spark: SparkSession, root: str) -> DataFrame:
    """Jaccard and Dice similarity of the phrase and title bigram sets."""
    df = _fields(spark, root)
    return df.select("id", pf.jaccard("q2", "t2").alias("jaccard"), pf.dice("q2", "t2").alias("dice"))


SET_SIMILARITY_SQL = f"""
WITH g AS ({GRAMS_SQL}), s AS (
  SELECT id, len(list_intersect(list_distinct(q2), list_distinct(t2))) AS i,
         len(list_distinct(list_concat(q2, t2))) AS u, len(list_distinct(q2)) + len(list_distinct(t2)) AS z FROM g)
SELECT id, {_dk_ratio('i', 'u')} AS jaccard, {_dk_ratio('2.0 * i', 'z')} AS dice FROM s
"""


def phrase_count(spark: SparkSession, root: str) -> DataFrame:
    """Non-overlapping occurrences of the joined phrase n-grams in the joined
    title or description n-grams, and of the phrase's last n-gram alone."""
    value, kinds = F.col("values"), [(b, n) for b in ("t", "d") for n in (1, 2, 3)]
    rows = [
        F.struct(F.lit(b).alias("b"), F.lit(n).alias("n"), value[i].cast("int").alias("count"), value[i + len(kinds)].cast("int").alias("last_count"))
        for i, (b, n) in enumerate(kinds)
    ]
    return _measured(spark, root, wf.phrase_counts).select("id", F.inline(F.array(*rows)))


def _dk_subcount(needle: str, hay: str) -> str:
    return (
        f"CASE WHEN length({needle}) = 0 OR length({hay}) = 0 THEN 0 ELSE "
        f"CAST((length({hay}) - length(replace({hay}, {needle}, ''))) // length({needle}) AS INTEGER) END"
    )


def _phrase_row(b: str, n: int) -> str:
    q_str = "array_to_string(q%d, ' ')" % n
    b_str = "array_to_string(%s%d, ' ')" % (b, n)
    last = "coalesce(q%d[-1], '')" % n
    return (
        "SELECT id, '%s' AS b, %d AS n, " % (b, n)
        + _dk_subcount(q_str, b_str) + " AS count, "
        + _dk_subcount(last, b_str) + " AS last_count FROM g"
    )


PHRASE_COUNT_SQL = "WITH g AS (" + GRAMS_SQL + ")\n" + "\nUNION ALL\n".join(
    _phrase_row(b, n) for b in ("t", "d") for n in (1, 2, 3)
)


def brand_match(spark: SparkSession, root: str) -> DataFrame:
    """Segmented query words found inside the product's brand, and that over
    the brand's word count without stop words (0 for a stop-word brand)."""
    t = Tables(spark, root)
    pairs = t.pairs.select("id", "product_uid", "search_term", "product_title")
    enriched = catalog.enrich_pairs(pairs, t.descriptions, t.attributes)
    seg = segment_words(enriched, "search_term", "product_title")
    staged = seg.select(
        "id",
        tx.ws_tokens("segmented").alias("words"),
        tx.strip_ws(F.lower("brand")).alias("brand_lc"),
    )
    count = F.size(F.filter("words", lambda w: F.col("brand_lc").contains(w)))
    count = F.when(F.col("brand_lc") == "", F.lit(0)).otherwise(count)
    brand_words = F.size(tx.remove_words(tx.ws_tokens("brand_lc")))
    return staged.select("id", count.alias("count"), tx.safe_ratio(count, brand_words).alias("ratio"))


def basic_pair_features(spark: SparkSession, root: str) -> DataFrame:
    """The compact feature row of every pair (see
    :func:`relevo.operators.pair_features.basic_features`)."""
    return pf.basic_features(Tables(spark, root).pairs)


BASIC_PAIR_FEATURES_SQL = f"""
WITH g AS (SELECT id, split, {_dk_tokens('search_term')} AS q, {_dk_tokens('product_title')} AS t,
                  length(regexp_replace(lower(coalesce(search_term, '')), '^\\s+|\\s+$', '', 'g')) AS q_chars
           FROM {PAIRS_SQL} p)
SELECT id, split, CAST(len(q) AS INTEGER) AS q_len, CAST(len(t) AS INTEGER) AS t_len,
       CAST({_dk_count_in('q', 't')} AS INTEGER) AS overlap,
       {_dk_ratio(_dk_count_in('q', 't'), 'len(q)')} AS overlap_ratio,
       {_dk_ratio('len(list_intersect(list_distinct(q), list_distinct(t)))', 'len(list_distinct(list_concat(q, t)))')} AS jaccard,
       {_dk_subcount("array_to_string(q, ' ')", "array_to_string(t, ' ')")} AS phrase_in_title,
       CAST(len(list_filter(q, lambda x: regexp_full_match(x, '[0-9]+'))) AS INTEGER) AS digits,
       CAST(q_chars AS INTEGER) AS q_chars
FROM g
"""
