"""Text-preparation jobs on the search phrases and titles: correction,
normalisation, units, number words, the word map, stop words, n-grams,
stems, lemmas and query segmentation.

Each job returns one row per distinct pair id (or per vocabulary entry)
and is a pure projection over the pairs, except where a lookup table is
joined in; the ``*_SQL`` constants state the same result for DuckDB.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relevo.functions import porter
from relevo.functions import text as tx
from relevo.functions.tokenize import treebank_tokens
from relevo.operators import cleaning
from relevo.sources.tables import Tables
from relevo.plans.search_reports import PAIRS_SQL


def _pairs(spark, root, *cols):
    return Tables(spark, root).pairs.select("id", *cols)


def correct_phrases(spark: SparkSession, root: str) -> DataFrame:
    """Each search phrase replaced by its dictionary correction when the
    whole phrase matches a dictionary entry exactly."""
    t = Tables(spark, root)
    out = cleaning.correct_phrases(t.pairs.select("id", "search_term"), "search_term", t.spelling_fixes)
    return out.select("id", "term", "corrected")


CORRECT_PHRASES_SQL = f"""
SELECT p.id, coalesce(f.replacement, coalesce(p.search_term, '')) AS term, f.replacement IS NOT NULL AS corrected
FROM {PAIRS_SQL} p LEFT JOIN spelling_fixes f ON coalesce(p.search_term, '') = f.phrase
"""


def normalize_text(spark: SparkSession, root: str) -> DataFrame:
    """The ordered case, punctuation, digit/letter and dimension rewrites
    applied to each search phrase."""
    return _pairs(spark, root, "search_term").select("id", tx.normalize_text("search_term").alias("text"))


def _duck_rules(expr: str, rules) -> str:
    for kind, pat, rep in rules:
        if kind == "lower":
            expr = f"lower({expr})"
        elif kind == "lit":
            a, b = pat.replace("'", "''"), rep.replace("'", "''")
            expr = f"replace({expr}, '{a}', '{b}')"
        else:
            p = pat.replace("'", "''")
            r = rep.replace("$1", "\\1").replace("$2", "\\2")
            expr = f"regexp_replace({expr}, '{p}', '{r}', 'g')"
    return expr


NORMALIZE_TEXT_SQL = f"""
SELECT id, {_duck_rules("coalesce(search_term, '')", tx.NORMALIZE_RULES)} AS text FROM {PAIRS_SQL} p
"""


def normalize_units(spark: SparkSession, root: str) -> DataFrame:
    """Number-and-unit spellings rewritten to ``<n><unit>.`` on the
    lower-cased search phrase."""
    s = F.lower(tx.empty_if_null("search_term"))
    return _pairs(spark, root, "search_term").select("id", tx.normalize_units(s).alias("text"))


def number_words(spark: SparkSession, root: str) -> DataFrame:
    """Whole space-separated words zero..nine replaced by digits."""
    s = F.lower(tx.empty_if_null("search_term"))
    return _pairs(spark, root, "search_term").select("id", tx.number_words(s).alias("text"))


NUMBER_WORDS_SQL = f"""
SELECT id, array_to_string(list_transform(string_split(lower(coalesce(search_term, '')), ' '), lambda x:
  CASE x WHEN 'zero' THEN '0' WHEN 'one' THEN '1' WHEN 'two' THEN '2' WHEN 'three' THEN '3'
    WHEN 'four' THEN '4' WHEN 'five' THEN '5' WHEN 'six' THEN '6' WHEN 'seven' THEN '7'
    WHEN 'eight' THEN '8' WHEN 'nine' THEN '9' ELSE x END), ' ') AS text
FROM {PAIRS_SQL} p
"""


def read_word_map(spark: SparkSession, root: str) -> DataFrame:
    """The word map, last line winning, with conflicting words flagged."""
    return cleaning.read_word_map(Tables(spark, root).word_replacements)


READ_WORD_MAP_SQL = r"""
WITH k AS (
  SELECT line_no, regexp_replace(word, '^\s+|\s+$', '', 'g') AS word,
         regexp_replace(replacement, '^\s+|\s+$', '', 'g') AS replacement
  FROM word_replacements
  WHERE word IS NOT NULL AND replacement IS NOT NULL
    AND regexp_replace(word, '^\s+|\s+$', '', 'g') <> ''
    AND NOT starts_with(regexp_replace(word, '^\s+|\s+$', '', 'g'), '#')
)
SELECT word, arg_max(replacement, line_no) AS replacement, count(DISTINCT replacement) >= 2 AS conflicting
FROM k GROUP BY word
"""


def map_words(spark: SparkSession, root: str) -> DataFrame:
    """Each search phrase lower-cased, split on white space and mapped
    token by token through the word map."""
    t = Tables(spark, root)
    wm = cleaning.read_word_map(t.word_replacements)
    return cleaning.map_words(t.pairs.select("id", "search_term"), {"text": F.col("search_term")}, wm).select("id", "text")


MAP_WORDS_SQL = f"""
WITH wm AS ({READ_WORD_MAP_SQL}),
tok AS (
  SELECT id, unnest(list_filter(string_split_regex(lower(coalesce(search_term, '')), '\\s+'), lambda x: x <> '')) AS tok,
         generate_subscripts(list_filter(string_split_regex(lower(coalesce(search_term, '')), '\\s+'), lambda x: x <> ''), 1) AS pos
  FROM {PAIRS_SQL} p
)
SELECT p.id, coalesce(string_agg(coalesce(wm.replacement, tok.tok), ' ' ORDER BY tok.pos), '') AS text
FROM {PAIRS_SQL} p LEFT JOIN tok ON tok.id = p.id LEFT JOIN wm ON wm.word = tok.tok
GROUP BY p.id
"""


def remove_stopwords(spark: SparkSession, root: str, words=tx.STOP_WORDS) -> DataFrame:
    """Search-phrase tokens without stop words, order and repeats kept."""
    return _pairs(spark, root, "search_term").select(
        "id", tx.remove_words(tx.ws_tokens("search_term"), words).alias("tokens")
    )


_STOP_LIST_SQL = "[" + ", ".join(f"'{w}'" for w in tx.STOP_WORDS) + "]"
_TOKENS_SQL = "list_filter(string_split_regex(lower(coalesce({c}, '')), '\\s+'), lambda x: x <> '')"

REMOVE_STOPWORDS_SQL = f"""
SELECT id, list_filter({_TOKENS_SQL.format(c='search_term')}, lambda x: NOT list_contains({_STOP_LIST_SQL}, x)) AS tokens
FROM {PAIRS_SQL} p
"""


def ngrams(spark: SparkSession, root: str) -> DataFrame:
    """Uni-, bi- and trigrams of phrase ('q') and title ('t') tokens, with
    back-off for short lists; one row per (id, field)."""
    pairs = _pairs(spark, root, "search_term", "product_title")
    fields = F.array(
        F.struct(F.lit("q").alias("field"), tx.ws_tokens("search_term").alias("tok")),
        F.struct(F.lit("t").alias("field"), tx.ws_tokens("product_title").alias("tok")),
    )
    long = pairs.select("id", F.inline(fields))
    return long.select(
        "id", "field", F.col("tok").alias("unigrams"),
        tx.ngrams("tok", 2).alias("bigrams"), tx.ngrams("tok", 3).alias("trigrams"),
    )


def _duck_ngrams(tok: str, n: int) -> str:
    return (
        f"CASE WHEN len({tok}) >= {n} THEN list_transform(range(0, len({tok}) - {n} + 1), "
        f"lambda i: array_to_string({tok}[i + 1:i + {n}], '_')) "
        f"WHEN len({tok}) > 0 THEN [array_to_string({tok}, '_')] ELSE []::VARCHAR[] END"
    )


NGRAMS_SQL = f"""
WITH f AS (
  SELECT id, 'q' AS field, {_TOKENS_SQL.format(c='search_term')} AS tok FROM {PAIRS_SQL} p
  UNION ALL
  SELECT id, 't', {_TOKENS_SQL.format(c='product_title')} FROM {PAIRS_SQL} p
)
SELECT id, field, tok AS unigrams, {_duck_ngrams('tok', 2)} AS bigrams, {_duck_ngrams('tok', 3)} AS trigrams FROM f
"""


def skipgrams(spark: SparkSession, root: str, skip: int = 1) -> DataFrame:
    """Bi- and trigrams of phrase tokens whose steps may skip ``skip`` tokens."""
    tok = tx.ws_tokens("search_term")
    return _pairs(spark, root, "search_term").select(
        "id", tx.skip_bigrams(tok, skip).alias("bigrams"), tx.skip_trigrams(tok, skip).alias("trigrams")
    )


def term_combinations(spark: SparkSession, root: str, max_tokens: int = 12) -> DataFrame:
    """All order-preserving pairs and triples of phrase tokens, for phrases
    of at most ``max_tokens`` tokens (the output grows cubically)."""
    tok = tx.ws_tokens("search_term")
    return (
        _pairs(spark, root, "search_term")
        .withColumn("tok", tok)
        .filter(F.size("tok") <= max_tokens)
        .select("id", tx.biterms("tok").alias("biterms"), tx.triterms("tok").alias("triterms"))
    )


def _duck_pair_flat(tok: str, step: int | None) -> str:
    cond = f" AND j - i <= {step}" if step else ""
    return (
        f"flatten(list_transform(range(1, len({tok}) + 1), lambda i: "
        f"list_transform(list_filter(range(1, len({tok}) + 1), lambda j: j > i{cond}), lambda j: {tok}[i] || '_' || {tok}[j])))"
    )


def _duck_triple_flat(tok: str, step: int | None) -> str:
    c1 = f" AND j - i <= {step}" if step else ""
    c2 = f" AND m - j <= {step}" if step else ""
    return (
        f"flatten(flatten(list_transform(range(1, len({tok}) + 1), lambda i: "
        f"list_transform(list_filter(range(1, len({tok}) + 1), lambda j: j > i{c1}), lambda j: "
        f"list_transform(list_filter(range(1, len({tok}) + 1), lambda m: m > j{c2}), lambda m: "
        f"{tok}[i] || '_' || {tok}[j] || '_' || {tok}[m])))))"
    )


def _duck_backoff(tok: str, full: str, two: str) -> str:
    return (
        f"CASE WHEN len({tok}) >= 3 THEN {full} WHEN len({tok}) = 2 THEN {two} "
        f"WHEN len({tok}) = 1 THEN {tok} ELSE []::VARCHAR[] END"
    )


SKIPGRAMS_SQL = f"""
WITH f AS (SELECT id, {_TOKENS_SQL.format(c='search_term')} AS tok FROM {PAIRS_SQL} p)
SELECT id,
  CASE WHEN len(tok) >= 2 THEN {_duck_pair_flat('tok', 2)} WHEN len(tok) = 1 THEN tok ELSE []::VARCHAR[] END AS bigrams,
  {_duck_backoff('tok', _duck_triple_flat('tok', 2), _duck_pair_flat('tok', 2))} AS trigrams
FROM f
"""

TERM_COMBINATIONS_SQL = f"""
WITH f AS (SELECT id, {_TOKENS_SQL.format(c='search_term')} AS tok FROM {PAIRS_SQL} p)
SELECT id,
  CASE WHEN len(tok) >= 2 THEN {_duck_pair_flat('tok', None)} WHEN len(tok) = 1 THEN tok ELSE []::VARCHAR[] END AS biterms,
  {_duck_backoff('tok', _duck_triple_flat('tok', None), _duck_pair_flat('tok', None))} AS triterms
FROM f WHERE len(tok) <= 12
"""


@F.pandas_udf(T.StringType())
def _porter_udf(words: pd.Series) -> pd.Series:
    return words.map(porter.stem)


def stem_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """(token, stem, uses) for every distinct ASCII-letter token of phrases,
    titles and descriptions.

    Tokens are counted with map-side partial aggregation; the stemmer then
    runs once per distinct token in Arrow batches.
    """
    t = Tables(spark, root)
    cells = (
        t.judged_raw.select(F.col("search_term").alias("s"))
        .unionByName(t.judged_raw.select(F.col("product_title").alias("s")))
        .unionByName(t.unjudged.select(F.col("search_term").alias("s")))
        .unionByName(t.unjudged.select(F.col("product_title").alias("s")))
        .unionByName(t.descriptions.select(F.col("product_description").alias("s")))
    )
    tokens = cells.select(F.explode(F.regexp_extract_all(F.lower(tx.empty_if_null("s")), F.lit("[a-z]+"), 0)).alias("token"))
    vocab = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("uses"))
    return vocab.select("token", _porter_udf("token").alias("stem"), "uses")


def stem_table(spark: SparkSession, tokens: DataFrame, col: str = "token") -> DataFrame:
    """(token, stem) for the distinct values of ``col``."""
    vocab = tokens.select(F.col(col).alias("token")).filter(F.col("token").isNotNull()).distinct()
    return vocab.select("token", _porter_udf("token").alias("stem"))


def lemmatize(spark: SparkSession, root: str) -> DataFrame:
    """Treebank tokens of lower-cased phrases and titles mapped to lemmas
    through the lexicon; stop words and order are kept."""
    t = Tables(spark, root)
    texts = t.pairs.select("id", F.col("search_term").alias("q"), F.col("product_title").alias("t"))
    return lemma_lists(texts, "id", ("q", "t"), t.lemma_lexicon)


def lemma_lists(texts: DataFrame, key: str, fields: tuple, lexicon: DataFrame) -> DataFrame:
    """(key, <field>_lemmas.., <field>_text..): the lemmas of each field of ``texts`` as a
    list and joined by spaces."""
    lists = [f"{f}_lemmas" for f in fields]
    tokens = texts.select(key, *[treebank_tokens(F.lower(tx.empty_if_null(f))).alias(c) for f, c in zip(fields, lists)])
    out = cleaning.replace_tokens(tokens, lists, lexicon, "token", "lemma")
    return out.withColumns({f"{f}_text": F.array_join(c, " ") for f, c in zip(fields, lists)})


# Query segmentation as one SQL expression: walk the query tokens with an
# aggregate; a long token is cut by repeatedly taking the longest proper
# prefix found among the title's words.
_LONGEST_PREFIX = (
    "array_max(transform(filter(dict, w -> length(w) < length(st.rest) AND startswith(st.rest, w)), "
    "w -> length(w)))"
)
_CUT = (
    "aggregate(sequence(1, length(tok)), named_struct('pieces', cast(array() as array<string>), 'rest', tok), "
    f"(st, i) -> CASE WHEN {_LONGEST_PREFIX} IS NULL THEN st ELSE named_struct("
    f"'pieces', concat(st.pieces, array(substr(st.rest, 1, {_LONGEST_PREFIX}))), "
    f"'rest', substr(st.rest, {_LONGEST_PREFIX} + 1)) END, "
    "st -> concat(st.pieces, array(st.rest)))"
)
SEGMENT_EXPR = (
    "aggregate(qt, cast(array() as array<string>), (acc, tok) -> CASE "
    "WHEN length(tok) <= 3 OR size(acc) < 2 THEN concat(acc, array(tok)) "
    f"ELSE concat(acc, filter({_CUT}, p -> length(p) > 1 AND NOT array_contains(array('er', 'ing', 's', 'less'), p))) END)"
)


def segment_words(df: DataFrame, q: str, t: str, out: str = "segmented") -> DataFrame:
    """Split run-together query words into pieces found among the title's
    words (the title tokens reduced to a-z, 0-9, '.', '/' and longer than 2)."""
    d = F.array_distinct(
        F.filter(F.transform(tx.ws_tokens(t), lambda w: F.regexp_replace(w, r"[^a-z0-9./]", "")), lambda w: F.length(w) > 2)
    )
    staged = df.withColumn("qt", tx.ws_tokens(q)).withColumn("dict", d)
    return staged.withColumn(out, F.array_join(F.expr(SEGMENT_EXPR), " ")).drop("qt", "dict")


def segment_query(spark: SparkSession, root: str) -> DataFrame:
    """Run-together query words split by the product title's vocabulary."""
    pairs = _pairs(spark, root, "search_term", "product_title")
    return segment_words(pairs, "search_term", "product_title").select("id", "segmented")
