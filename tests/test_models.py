"""Model jobs against NumPy solutions, exact rules and rows held out of the fit."""

import os
import shutil

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from relevo.operators.design import FEATURES, design
from relevo.plans import ensemble_jobs, feature_jobs, kernel_jobs, model_jobs, text_jobs


@pytest.fixture(scope="module")
def rows(spark, sf0001):
    train, test = (df.toPandas().sort_values("id").reset_index(drop=True) for df in design(spark, sf0001))
    return train, test


def matrix(df):
    return df[list(FEATURES)].to_numpy(dtype=float)


def by_id(df, column="prediction"):
    return df.toPandas().sort_values("id")[column].to_numpy()


def penalised(x, y, l1, l2):
    """Minimiser of RSS / 2n + l1 |w|_1 + l2 |w|^2 / 2 by projected gradient on w = p - m."""
    x0, y0 = x - x.mean(0), y - y.mean()
    gram, cross, w = x0.T @ x0 / len(y), x0.T @ y0 / len(y), np.zeros(x.shape[1])
    step = 1 / (np.linalg.eigvalsh(gram)[-1] + l2)
    ahead, t = w, 1.0
    for _ in range(60_000):
        new = ahead - step * (gram @ ahead - cross + l2 * ahead)
        new = np.sign(new) * np.maximum(np.abs(new) - step * l1, 0)
        after = (1 + (1 + 4 * t * t) ** 0.5) / 2
        ahead, w, t = new + (t - 1) / after * (new - w), new, after
    return y.mean() - x.mean(0) @ w, w


def test_linear_models_reach_their_minimum(spark, sf0001, rows):
    (train, test), clip = rows, lambda p: np.clip(p, 1, 3)
    x, y = matrix(train), train["relevance"].to_numpy()
    x0 = x - x.mean(0)
    w = np.linalg.solve(x0.T @ x0 + 0.5 * np.eye(x.shape[1]), x0.T @ (y - y.mean()))
    expected = y.mean() + (matrix(test) - x.mean(0)) @ w
    assert np.allclose(by_id(model_jobs.ridge(spark, sf0001), "raw"), expected)
    assert np.allclose(by_id(model_jobs.ridge(spark, sf0001)), clip(expected))
    for job, l1, l2 in ((model_jobs.lasso, 0.001, 0), (model_jobs.elastic_net, 0.0001, 0.0099)):
        b, w = penalised(x, y, l1, l2)
        assert np.allclose(by_id(job(spark, sf0001)), clip(b + matrix(test) @ w), atol=1e-4)


def test_cross_validation_equals_refitting(spark, sf0001, rows):
    import hashlib

    train, unit = rows[0], lambda i, seed: int(hashlib.md5(f"{seed}:{i}".encode()).hexdigest()[:13], 16) / 16**13
    x, y = matrix(train), train["relevance"].to_numpy()

    def errors(k, seed, alpha):
        fold, out = np.array([int(unit(i, seed) * k) for i in train["id"]]), []
        for f in range(k):
            a, b = x[fold != f], y[fold != f]
            w = np.linalg.solve((a - a.mean(0)).T @ (a - a.mean(0)) + alpha * np.eye(a.shape[1]), (a - a.mean(0)).T @ (b - b.mean()))
            p = np.clip(b.mean() + (x[fold == f] - a.mean(0)) @ w, 1, 3)
            out.append((f, int((fold == f).sum()), float(np.sqrt(np.mean((p - y[fold == f]) ** 2)))))
        return out

    grid = model_jobs.grid_search(spark, sf0001, grid=(0.001, 1.0, 50.0)).collect()
    scores = {a: np.mean([e for *_, e in errors(2, 11, a)]) for a in (0.001, 1.0, 50.0)}
    assert {r.alpha: r.cv_rmse for r in grid} == pytest.approx(scores)
    assert [r.alpha for r in grid if r.best] == [min(scores, key=scores.get)]


def test_blend_equals_trying_every_model(spark, sf0001, rows):
    (train, test), y = rows, rows[0]["relevance"].to_numpy()
    library = lambda df: {f"c{k}": np.full(len(df), k / 10) for k in range(10, 31)} | {c: 1 + 2 * df[f].to_numpy() for c, f in (("overlap", "overlap_ratio"), ("jaccard", "jaccard"))}
    models, ahead, error = library(train), library(test), lambda p: np.sqrt(np.mean((p - y) ** 2))
    start = min(sorted(models), key=lambda m: error(models[m]))
    blend, applied, record = models[start], ahead[start], [(0, start, error(models[start]), ahead[start])]
    for r in range(1, 121):
        best = min(sorted(models), key=lambda m: error(0.99 * blend + 0.01 * models[m]))
        blend, applied = 0.99 * blend + 0.01 * models[best], 0.99 * applied + 0.01 * ahead[best]
        record.append((r, best, error(blend), applied))
    last = min(range(len(record)), key=lambda i: record[i][2])
    found = ensemble_jobs.select_ensemble(spark, sf0001, rounds=120).orderBy("round").collect()
    assert len(found) == last + 1 and np.allclose([r.rmse for r in found], [r[2] for r in record[: last + 1]])
    assert np.allclose(by_id(ensemble_jobs.blend_predictions(spark, sf0001, rounds=120)), record[last][3])


def test_standardized_columns(spark, sf0001):
    table = model_jobs.standardize_features(spark, sf0001).toPandas()
    plain = feature_jobs.basic_pair_features(spark, sf0001).toPandas().set_index("id").loc[table["id"]]
    for c in FEATURES:
        x = plain[c].to_numpy(dtype=float)
        assert np.allclose(table[c], (x - x.mean()) / x.std() if x.std() else 0)


@pytest.fixture(scope="module")
def held_out(sf001, tmp_path_factory):
    """A folder in which a fifth of the labelled pairs are to be scored, and their labels."""
    folder = str(tmp_path_factory.mktemp("held-out"))
    for name in os.listdir(sf001):
        if name != "documents.parquet" and os.path.isfile(f"{sf001}/{name}"):
            shutil.copyfile(f"{sf001}/{name}", f"{folder}/{name}")
    judged = pq.read_table(f"{sf001}/judged_pairs.parquet")
    out = np.array([i % 5 == 0 for i in judged["id"].to_pylist()])
    pq.write_table(judged.filter(~out), f"{folder}/judged_pairs.parquet")
    held = judged.filter(out).to_pandas().drop_duplicates("id")
    pq.write_table(judged.filter(out).drop(["relevance"]).take(np.unique(judged.filter(out)["id"].to_numpy(), return_index=True)[1]), f"{folder}/unjudged_pairs.parquet")
    held = held[held["relevance"].between(1, 3)]
    fitted = judged.filter(~out)["relevance"].to_pandas()
    return folder, held, fitted[fitted.between(1, 3)].mean()


@pytest.mark.parametrize("job", [lambda s, r: model_jobs.random_forest(s, r, num_trees=40), kernel_jobs.kernel_ridge, kernel_jobs.support_vector_regress])
def test_models_beat_the_mean_on_held_out_pairs(spark, held_out, job):
    folder, held, mean = held_out
    found = pd.merge(held, job(spark, folder).toPandas(), on="id")
    assert len(found) == len(held) and found["prediction"].between(1, 3).all()
    error = lambda p: np.sqrt(np.mean((found["relevance"] - p) ** 2))
    assert error(found["prediction"]) < 0.99 * error(mean)


def test_importance_ranks_the_feature_that_matters(spark, sf0001):
    found = model_jobs.feature_importance(spark, sf0001, num_trees=20).collect()
    assert {r.feature for r in found} == set(FEATURES) and sum(r.importance for r in found) == pytest.approx(1)
    assert [r["rank"] for r in sorted(found, key=lambda r: (-r.importance, r.feature))] == list(range(1, len(found) + 1))


def test_boosting_curve_ends_below_the_mean(spark, sf001):
    curve = model_jobs.boosting_curve(spark, sf001).orderBy("round").collect()
    labels = design(spark, sf001)[0].toPandas()["relevance"]
    assert [r.round for r in curve] == list(range(1, 31)) and curve[-1].rmse_mean < labels.std(ddof=0) and curve[-1].rmse_mean < curve[0].rmse_mean


def test_segments_and_brands_of_a_made_up_folder(spark, sf0001, tmp_path):
    pairs = [(1, 1, "Shower Head x", "big red showerhead"), (2, 1, "Shower Head x", "showerhead"), (3, 2, "Bolts", "acme ACME kit"), (4, 3, "Bolts", "the kit"), (5, 4, "Bolts", None)]
    folder = str(tmp_path)
    for name in os.listdir(sf0001):
        if os.path.isfile(f"{sf0001}/{name}"):
            shutil.copyfile(f"{sf0001}/{name}", f"{folder}/{name}")
    names = ["id", "product_uid", "product_title", "search_term"]
    pd.DataFrame(pairs, columns=names).assign(relevance=2.0).to_parquet(f"{folder}/judged_pairs.parquet")
    pd.DataFrame([(9, 9, "t", "q")], columns=names).to_parquet(f"{folder}/unjudged_pairs.parquet")
    brands = [(2, "MFG Brand Name", " Acme Tools "), (3, "MFG Brand Name", "THE"), (1, "Color", "red")]
    pd.DataFrame(brands, columns=["product_uid", "name", "value"]).to_parquet(f"{folder}/product_attributes.parquet")
    cut = {r.id: r.segmented for r in text_jobs.segment_query(spark, folder).collect()}
    assert cut == {1: "big red shower head", 2: "showerhead", 3: "acme acme kit", 4: "the kit", 5: "", 9: "q"}
    matched = {r.id: (r["count"], r.ratio) for r in feature_jobs.brand_match(spark, folder).collect()}
    assert matched == {1: (0, 0), 2: (0, 0), 3: (2, 1), 4: (1, 0), 5: (0, 0), 9: (0, 0)}
