"""Nearest-neighbour regression against a search over all rows."""

import numpy as np
import pytest
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from relevo.operators import neighbors
from relevo.operators.design import FEATURES, design
from relevo.plans import kernel_jobs


def by_hand(train, test, k):
    train = train.sort_values("id")
    x, y = train[FEATURES].to_numpy(float), train["relevance"].to_numpy(float)
    out = {}
    for row in test.itertuples():
        distance = sum(np.abs(x[:, j] - float(getattr(row, f))) for j, f in enumerate(FEATURES))
        out[row.id] = y[np.argsort(distance, kind="stable")[:k]].mean()
    return out


def predictions(df):
    return {r["id"]: r["prediction"] for r in df.collect()}


def test_blocks_find_the_nearest_rows(spark, sf0001, monkeypatch):
    train, test = design(spark, sf0001)
    monkeypatch.setattr(neighbors, "BLOCK_ROWS", 70)
    found = predictions(neighbors.neighbor_means(train, test, FEATURES, 9))
    assert found == pytest.approx(by_hand(train.toPandas(), test.toPandas(), 9))


def test_searched_rows_are_split_more_finely(spark, sf0001, monkeypatch):
    sizes, apply = [], PandasCogroupedOps.applyInPandas
    monkeypatch.setattr(PandasCogroupedOps, "applyInPandas", lambda groups, f, schema: sizes.append(groups._gd1._df.groupBy("_known", "_asked").count()) or apply(groups, f, schema))
    monkeypatch.setattr(neighbors, "SEARCHED_ROWS", 20)
    train, test = design(spark, sf0001)
    found = predictions(neighbors.neighbor_means(train, test, FEATURES, 9))
    assert found == pytest.approx(by_hand(train.toPandas(), test.toPandas(), 9))
    assert max(r["count"] for r in sizes[0].collect()) < 60


def test_a_block_returns_four_numbers_for_each_neighbour(spark, sf0001, monkeypatch):
    search, apply = [], PandasCogroupedOps.applyInPandas
    monkeypatch.setattr(PandasCogroupedOps, "applyInPandas", lambda groups, f, schema: search.append(f) or apply(groups, f, schema))
    train, test = (df.limit(50) for df in design(spark, sf0001))
    neighbors.neighbor_means(train, test, FEATURES, 9)
    queries, rows = test.toPandas().assign(_row=range(50)), train.toPandas().rename(columns={"relevance": "_y"})
    found = search[0](queries, rows)
    assert len(found) == 50 * 9 and found.memory_usage(index=False).sum() == 4 * 8 * len(found)


def test_fewer_rows_than_neighbours(spark, sf0001):
    train, test = design(spark, sf0001)
    few = train.orderBy("id").limit(3)
    mean = few.toPandas()["relevance"].mean()
    assert set(np.round(list(predictions(neighbors.neighbor_means(few, test, FEATURES, 80)).values()), 9)) == {round(mean, 9)}


def test_rounded_search_stays_close(spark, sf001):
    exact, near = predictions(kernel_jobs.knn_regress(spark, sf001)), predictions(kernel_jobs.knn_regress_approx(spark, sf001))
    assert exact.keys() == near.keys()
    apart = np.array([abs(exact[i] - near[i]) for i in exact])
    assert apart.mean() <= 0.05 and (apart <= 0.1).mean() >= 0.9
