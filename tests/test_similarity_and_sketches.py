"""Pair similarity jobs against hand-worked cases, and the approximate
reports against exact counts computed by brute force."""

import difflib
import lzma
import math

import duckdb
import pytest
from relevo.plans import search_reports as sr


def _exact_terms(root):
    return duckdb.sql(f"""
      WITH p AS (SELECT DISTINCT id, product_uid, search_term FROM read_parquet('{root}/judged_pairs.parquet')
                 UNION ALL SELECT id, product_uid, search_term FROM read_parquet('{root}/unjudged_pairs.parquet')),
      k AS (SELECT product_uid, nullif(trim(regexp_replace(lower(search_term), '\\s+', ' ', 'g')), '') AS term FROM p)
      SELECT product_uid, term FROM k WHERE term IS NOT NULL""").df()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_top_terms_bounds(spark, folder, request):
    root = request.getfixturevalue(folder)
    exact = _exact_terms(root)["term"].value_counts()
    n = int(exact.sum())
    got = {r.term: r.pairs_estimate for r in sr.approx_top_search_terms(spark, root).collect()}
    assert len(got) <= 100
    for term, c in exact.items():
        if c > n / 100:
            assert term in got
        if c < n / 200:
            assert term not in got
    for term, est in got.items():
        assert abs(est - exact[term]) <= n / 1000


def test_frequent_items_tiny_counters(spark):
    # With 3 counters per task the estimates still never exceed the truth.
    from relevo.operators.sketches import frequent_items

    vals = ["a"] * 50 + ["b"] * 30 + [f"z{i}" for i in range(40)]
    df = spark.createDataFrame([(v,) for v in vals], "x string").repartition(4)
    rows = frequent_items(df, "x", counters=3).collect()
    assert [r.estimate for r in rows if r.item is None] == [len(vals)]
    est = {r.item: r.estimate for r in rows if r.item is not None}
    n = len(vals)
    assert est["a"] <= 50 and est["a"] >= 50 - 4 * n / 4
    assert all(v <= vals.count(k) for k, v in est.items())


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_distinct_per_product(spark, folder, request):
    root = request.getfixturevalue(folder)
    exact = _exact_terms(root).groupby("product_uid")["term"].nunique()
    got = {r.product_uid: r.terms_estimate for r in sr.approx_distinct_queries_per_product(spark, root).collect()}
    assert set(got) == set(exact.index)
    for uid, c in exact.items():
        if c <= 10:
            assert got[uid] == c
        assert abs(got[uid] - c) <= 0.08 * c


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_quantiles_ranks(spark, folder, request):
    root = request.getfixturevalue(folder)
    rel = duckdb.sql(f"""SELECT DISTINCT id, product_uid, relevance FROM read_parquet('{root}/judged_pairs.parquet')
                         WHERE relevance BETWEEN 1 AND 3 AND NOT isnan(relevance)""").df()
    groups = {uid: sorted(g["relevance"]) for uid, g in rel.groupby("product_uid")}
    got = sr.approx_relevance_quantiles(spark, root).collect()
    assert {r.product_uid for r in got} == set(groups)
    for r in got:
        vals = groups[r.product_uid]
        n = len(vals)
        assert r.n == n and r.p25 <= r.p50 <= r.p75
        for f, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert v in vals
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            target = math.ceil(f * n)
            assert lo - (0.01 * n + 1) <= target <= hi + (0.01 * n + 1)
