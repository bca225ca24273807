"""Looking tokens up, and cleaning text once for each row."""

from pyspark.sql import functions as F

from relevo.operators import cleaning


def test_tokens_are_replaced_once_and_nulls_stay(spark):
    lookup = spark.createDataFrame([("a", "b"), ("b", "c"), ("n", None), (None, "x")], "token string, lemma string")
    lists = [(1, ["a", "b", "z", None, "n"]), (2, []), (3, None), (4, ["a"])]
    rows = spark.createDataFrame(lists, "id int, words array<string>").coalesce(1)
    found = cleaning.replace_tokens(rows, ["words"], lookup, "token", "lemma").collect()
    assert {r.id: r.words for r in found} == {1: ["b", "c", "z", None, "n"], 2: [], 3: None, 4: ["b"]}


def test_a_filter_does_not_clean_again(spark):
    word_map = spark.createDataFrame([("tub", "bath")], "word string, replacement string")
    texts = spark.createDataFrame([("Hot tub",), ("",)], "text string")
    cleaned = cleaning.clean(texts, {"clean": F.col("text")}, word_map).select("clean")
    rewrites = lambda df: df._jdf.queryExecution().optimizedPlan().toString().count("regexp_replace")
    kept = cleaned.where("clean != ''")
    assert rewrites(kept) == rewrites(cleaned) > 0
    assert [r.clean for r in kept.collect()] == ["hot bath"]
