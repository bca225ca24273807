"""Related searches against SQL that compares all phrases."""

import itertools

import numpy as np
import pytest

from relevo.plans import related_searches as rs
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0001", "sf001", "odd"])
def test_matches_sql(spark, folder, request):
    root = request.getfixturevalue(folder)
    assert_same(rs.related_searches(spark, root), root, rs.RELATED_SEARCHES_SQL)


def test_popular_products_change_no_result(spark):
    rng = np.random.default_rng(3)
    rows = {(f"t{t}", int(p)) for t in range(150) for p in rng.choice(40, int(rng.integers(1, 5)), p=np.r_[0.5, 0.2, [0.3 / 38] * 38])}
    members = spark.createDataFrame(sorted(rows), "term string, product_uid long")
    found = [sorted(map(tuple, rs.most_alike(members, 4, popular).collect())) for popular in (1, 8, 1000)]
    assert found[0] == found[1] == found[2] and len(found[0]) > 400


def test_contenders_keep_every_possible_winner(spark):
    rng = np.random.default_rng(4)
    rows = [("g", float(s), f"{t:03}") for t, s in enumerate(rng.integers(1, 60, 400))]
    kept = {r.term for r in rs.contenders(spark.createDataFrame(rows, "group string, size double, term string").repartition(5), 3).collect()}
    for digits in itertools.chain(range(1, 60, 7)):
        best = sorted(rows, key=lambda r: (r[1] // digits, r[2]))[:3]
        assert {r[2] for r in best} <= kept
    assert len(kept) < 60
