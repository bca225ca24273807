"""Whitening against NumPy's own eigenvectors and exact integers."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from relevo.llm import whitening
from relevo.llm.jobs import whiten_embeddings
from relevo.llm.whitening import fit_whitening, leading_eigenpairs, minres, whitened


def matrix(size, spectrum, seed=0):
    basis = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))[0]
    return basis * spectrum @ basis.T


def test_minres_solves_with_as_many_steps_as_columns():
    a = matrix(8, np.array([-3.0, -1, 0.5, 1, 2, 3, 5, 8]))
    target = np.random.default_rng(1).standard_normal((8, 3))
    assert np.allclose(a @ minres(lambda x: a @ x, target, 8), target)


@pytest.mark.parametrize("size,largest", [(3, 96), (40, 96), (300, 96), (300, 40)])
def test_eigenpairs_reach_double_precision(monkeypatch, size, largest):
    monkeypatch.setattr(whitening, "LARGEST", largest)
    spectrum = np.sort(np.random.default_rng(2).gamma(2, 100, size))[::-1]
    a = matrix(size, spectrum)
    values, vectors = leading_eigenpairs(lambda x: a @ x, size, 4)
    assert np.allclose(values, spectrum[:4], rtol=1e-13)
    assert np.abs(a @ vectors - vectors * values).max() < 1e-12 * spectrum[0]
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)


def test_equal_and_missing_eigenvalues():
    for spectrum in ([5.0] * 6 + [1.0] * 30, [3.0, 2.0] + [0.0] * 34):
        a = matrix(36, np.array(spectrum))
        values, vectors = leading_eigenpairs(lambda x: a @ x, 36, 4)
        assert np.allclose(values, spectrum[:4], atol=1e-12)
        assert np.abs(a @ vectors - vectors * values).max() < 1e-11


def check(rows, vectors, k):
    """rows: (id, deviation, whitened); vectors: usable ones by id."""
    whole = {i: [int(np.floor(256 * float(c))) for c in v] for i, v in vectors.items()}
    fit = np.array(sorted({tuple(x) for x in whole.values()}), dtype=object)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit.astype(float) - np.array([s / n for s in sums])
    values, basis = np.linalg.eigh(centred.T @ centred / n)
    values, basis = values[::-1][:k], basis[:, ::-1][:, :k]
    assert {r[0] for r in rows} == set(whole)
    found = np.array([r[2] for r in rows])
    expected = np.array([(np.array(whole[r[0]], dtype=float) - np.array([s / n for s in sums])) @ basis / np.sqrt(values) for r in rows])
    signs = np.sign((found * expected).sum(axis=0))
    assert np.allclose(found, expected * signs, atol=1e-9)
    for i, deviation, _ in rows:
        exact = sum((n * x - s) ** 2 for x, s in zip(whole[i], sums))
        assert deviation == (exact if exact < 2**63 - 1024 else None)
    return values / (centred**2).sum() * n


def test_whitening_of_odd_rows(spark):
    rng = np.random.default_rng(4)
    good = {i: rng.standard_normal(6) * [1, 2, 3, 4, 5, 6] for i in range(60)}
    good |= {i: good[i - 60] for i in range(60, 70)} | {70: np.array([1e5, -300.0, 0, 0, 0, -0.0])}
    odd = [None, [], [1.0], [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("-inf")] + [0.0] * 5]
    rows = [(i, [float(c) for c in v]) for i, v in good.items()] + [(100 + i, v) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(5)
    model = fit_whitening(F.col("embedding"), table, 3)
    of = table.select("vec_id", whitened(F.col("embedding"), model).alias("w")).where("w is not null").select("vec_id", "w.*")
    assert np.allclose(model.explained, check(of.collect(), good, 3))
    assert model.identity_error < 1e-9


def test_tables_without_variance(spark):
    kind = "vec_id long, embedding array<float>"
    for rows in ([], [(1, None)], [(1, [])], [(1, [0.5, 1.0]), (2, [0.5, 1.0])]):
        assert fit_whitening(F.col("embedding"), spark.createDataFrame(rows, kind)) is None
    flat = spark.createDataFrame([(1, [0.5, 1.0]), (2, [1.5, 1.0])], kind)
    assert fit_whitening(F.col("embedding"), flat).components.shape == (2, 1)


def test_whitening_of_a_folder(spark, sf0001):
    found = whiten_embeddings(spark, sf0001).toPandas().sort_values(["vec_id", "component"])
    vectors = {r[0]: r[1] for r in spark.read.parquet(f"{sf0001}/embeddings.parquet").select("vec_id", "embedding").collect()}
    rows = [(i, int(g["deviation"].iloc[0]), g["whitened"].tolist()) for i, g in found.groupby("vec_id")]
    explained = check(rows, vectors, 4)
    assert np.allclose(found["explained"].to_numpy()[:4], explained, rtol=1e-9)
    assert found["identity_error"].nunique() == 1 and found["identity_error"].iloc[0] < 1e-9
    assert set(found["n"]) == {len({tuple(np.floor(256 * np.array(v, dtype=float))) for v in vectors.values()})}
