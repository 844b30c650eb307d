import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from staffcast.operators import  features, knn, linear


def _brute_knn(train: pd.DataFrame, test: pd.DataFrame, feats, tie, target, k):
    out = {}
    for _, q in test.iterrows():
        d = sum((train[f] - q[f]) ** 2 for f in feats)
        t = train.assign(_d=d).sort_values(["_d", *tie], kind="mergesort")
        out[q["id"]] = t[target].head(k).mean()
    return out


@pytest.mark.parametrize("cells", [4, 64])
def test_knn_equals_brute_force_with_ties_and_repeats(spark, cells):
    rng = np.random.default_rng(7)
    n = 600
    train = pd.DataFrame({
        "a": rng.integers(0, 20, n).astype(float),
        "b": np.round(rng.normal(100, 30, n), 1),
        "c": rng.integers(0, 3, n).astype(float),
    })
    train["key"] = np.arange(n)
    train["y"] = rng.integers(0, 50, n)
    # identical feature vectors and an outlier far from everything
    train = pd.concat([train, train.iloc[:40].assign(key=lambda d: d.key + 10000, y=lambda d: d.y + 1)], ignore_index=True)
    train.loc[len(train)] = [1000.0, 5000.0, 2.0, 99999, 7]
    test = pd.DataFrame({"a": rng.integers(-5, 25, 80).astype(float), "b": np.round(rng.normal(100, 60, 80), 1), "c": rng.integers(0, 3, 80).astype(float)})
    test["id"] = np.arange(80)
    test.loc[len(test)] = [900.0, 4000.0, 1.0, 80]
    feats = ["a", "b", "c"]
    got = knn.knn_regression(spark.createDataFrame(train), spark.createDataFrame(test), feats, ["y"], ["id"], ["key"], k=7, rows_per_cell=cells)
    got = {r["id"]: r["prediction_y"] for r in got.collect()}
    want = _brute_knn(train, test, feats, ["key"], "y", 7)
    assert set(got) == set(want)
    for i in want:
        assert got[i] == pytest.approx(want[i])


def test_knn_over_many_even_boxes_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(knn, "TEST_ROWS_IN_TASK", 16)
    rng = np.random.default_rng(5)
    feats = [f"f{i}" for i in range(7)]
    train, test = (pd.DataFrame(np.round(rng.normal(size=(n, 7)), 1), columns=feats) for n in (5000, 200))
    train, test = train.assign(key=range(5000), y=rng.integers(0, 50, 5000)), test.assign(id=range(200))
    axes, borders = knn._halve(train[feats].to_numpy(), 5)
    boxes = spark.createDataFrame(train).select(knn._box_of(axes, borders, 5, feats).alias("box")).groupBy("box").count()
    assert {r["box"] for r in boxes.collect()} == set(range(32, 64))
    assert boxes.agg(F.max("count")).first()[0] < 400
    got = knn.knn_regression(spark.createDataFrame(train), spark.createDataFrame(test), feats, ["y"], ["id"], ["key"], rows_per_cell=160)
    want = _brute_knn(train, test, feats, ["key"], "y", 7)
    assert {r["id"]: r["prediction_y"] for r in got.collect()} == pytest.approx(want)


def test_knn_needs_k_rows(spark):
    train = spark.createDataFrame([(1, 0.0, 10.0), (2, 2.0, 20.0), (3, 9.0, 90.0)], "key int, x double, y double")
    test = spark.createDataFrame([(1, 1.0)], "id int, x double")
    one = knn.knn_regression(train, test, ["x"], ["y"], ["id"], ["key"], k=1).first()["prediction_y"]
    two = knn.knn_regression(train, test, ["x"], ["y"], ["id"], ["key"], k=2).first()["prediction_y"]
    assert one == 10.0 and two == 15.0
    with pytest.raises(Exception):
        knn.knn_regression(train, test, ["x"], ["y"], ["id"], ["key"], k=4).collect()


def test_knn_plan_has_no_cartesian_product(spark):
    train = spark.createDataFrame([(i, float(i), float(i)) for i in range(200)], "key int, x double, y double")
    test = spark.createDataFrame([(i, i + 0.5) for i in range(20)], "id int, x double")
    out = knn.knn_regression(train, test, ["x"], ["y"], ["id"], ["key"], k=3, rows_per_cell=8)
    assert "CartesianProduct" not in out._jdf.queryExecution().executedPlan().toString()


def test_least_squares_recovers_planted_lines(spark):
    x = np.arange(30, dtype=float)
    df = spark.createDataFrame(pd.DataFrame({"x": x, "c": 5.0, "ft": 2 * x + 1, "pt": 10 - x}))
    models = linear.fit_least_squares(df, ["x", "c"], ["ft", "pt"])
    assert models["ft"].coefficients[0] == pytest.approx(2.0) and models["ft"].intercept == pytest.approx(1.0)
    assert models["pt"].coefficients[0] == pytest.approx(-1.0) and models["pt"].intercept == pytest.approx(10.0)
    assert models["ft"].coefficients[1] == pytest.approx(0.0, abs=1e-9)


def test_ridge_from_moments_matches_closed_form(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(200, 3)) * [1, 10, 100]
    y = x @ [1.0, -0.5, 0.02] + rng.normal(size=200)
    pdf = pd.DataFrame(x, columns=["a", "b", "c"]).assign(y=y, g=0)
    df = spark.createDataFrame(pdf)
    shift = {c: float(pdf[c].mean()) for c in ["a", "b", "c", "y"]}
    m = linear.moments_by(df, F.col("g"), ["a", "b", "c"], ["y"], shift)[0]
    beta, b0 = linear.solve_ridge(m, 10.0)
    xc, yc = x - x.mean(0), y - y.mean()
    want = np.linalg.solve(xc.T @ xc + 10.0 * np.eye(3), xc.T @ yc)
    assert beta[:, 0] == pytest.approx(want, rel=1e-6)
    sse = linear.sse_from_moments(m, beta, b0)[0]
    pred = (x - [shift[c] for c in "abc"]) @ beta[:, 0] + b0[0]
    assert sse == pytest.approx(((y - shift["y"] - pred) ** 2).sum(), rel=1e-6)
