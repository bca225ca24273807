"""Ranked search against a plain version of the same formula."""

import math
import re
from collections import Counter

import pytest

from relevo.llm import lexical_search
from relevo.llm.jobs import rank_documents
from tests.llm.texts import ODD, prose, table

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def ranked(docs, items, k):
    """(item, rank, document, score), every document scored for every item."""
    counted = [(i, Counter(terms(t))) for i, t in docs]
    n, total = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc, c in counted:
            score = 0
            for t in set(terms(text)) & set(c):
                m = 100 - 50 + (50 * c.total() * n) // total
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                score += weight * ((1_000_000_000 * c[t]) // (1000 * c[t] + 20 * m))
            if score > 0:
                scores.append((-score, doc))
        out += [(item, r, doc, -s) for r, (s, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("cells", [lexical_search.CELLS, 7])
def test_search_equals_scoring_every_pair(spark, monkeypatch, cells):
    monkeypatch.setattr(lexical_search, "CELLS", cells)
    monkeypatch.setattr(lexical_search, "ITEMS", 3)
    texts = [prose(i % 30, 5 + 7 * (i % 30)) for i in range(80)] + ODD + ["Élan x élan\u0085 ÉLAN\x00oak-OAK_oak", "oak" * 9]
    items = [(1, "oak elm"), (2, "the"), (3, None), (4, "ÉLAN élan x"), (5, prose(3, 30)), (6, "same\n\nsame"), (7, "")]
    docs = list(enumerate(texts, 1))
    found = lexical_search.best_documents(
        table(spark, texts).repartition(5), spark.createDataFrame(items, "item_id int, text string"), k=9
    )
    assert sorted(map(tuple, found.collect())) == ranked(docs, items, 9)


def test_repeated_items_are_one_and_empty_tables_give_no_rows(spark):
    docs = table(spark, ["oak elm", "oak", "ash", None])
    items = spark.createDataFrame([(1, "oak"), (1, "elm"), (1, "oak"), (None, "ash")], "item_id long, text string")
    found = lexical_search.best_documents(docs, items).select("item_id", "rank", "doc_id").collect()
    assert sorted(found, key=str) == [(1, 1, 1), (1, 2, 2), (None, 1, 3)]
    for d, i in ((docs.limit(0), items), (docs, items.limit(0)), (docs.where("doc_id = 4"), items)):
        assert lexical_search.best_documents(d, i).collect() == []


def test_search_of_a_folder(spark, sf0001):
    found = rank_documents(spark, f"{sf0001}")
    read = lambda name, *columns: map(tuple, spark.read.parquet(f"{sf0001}/{name}.parquet").select(*columns).collect())
    expected = ranked(list(read("documents", "doc_id", "text")), list(read("benchmark", "item_id", "text")), 50)
    assert sorted(map(tuple, found.collect())) == expected
