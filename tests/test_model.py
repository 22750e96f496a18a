"""The rain model against an independent pandas/numpy computation, and small hand cases."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pluvial import spec
from pluvial.operators import logistic
from pluvial.plans import modelling as M


@pytest.fixture(scope="module")
def national(spark, sf_dir):
    rows = M.prepare(spark, sf_dir)
    model = M.fit_national(rows)
    pdf = rows.toPandas()
    return rows, model, pdf


def _dictionaries(train: pd.DataFrame) -> dict:
    out = {}
    for c in spec.CATEGORICALS:
        counts = train[c].value_counts()
        order = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))
        out[c] = {v: i for i, (v, _) in enumerate(order)}
    return out


def _design(pdf: pd.DataFrame, dicts: dict, means=None, stds=None):
    cols = []
    for c in spec.CATEGORICALS:
        cols.append(pdf[c].map(lambda v, d=dicts[c]: d.get(v, len(d))).astype(float).to_numpy())
    for c in spec.NUMERIC_FEATURES:
        cols.append(pdf[c].astype(float).to_numpy())
    x = np.column_stack(cols)
    if means is None:
        means, stds = x.mean(axis=0), x.std(axis=0, ddof=1)
    z = np.where(stds > 0, (x - means) / np.where(stds > 0, stds, 1), 0.0)
    return z, means, stds


def _newton(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Plain numpy Newton fit of the same estimator: log-likelihood with the library's vanishing ridge."""
    x = np.column_stack([np.ones(len(y)), x])
    w = np.zeros(x.shape[1])
    ridge = np.full(x.shape[1], logistic.RIDGE)
    ridge[0] = 0.0

    def ll(w):
        eta = x @ w
        return float(np.sum(y * eta - np.logaddexp(0, eta))) - 0.5 * float(np.sum(ridge * w * w))

    for _ in range(100):
        p = 1 / (1 + np.exp(-(x @ w)))
        g = x.T @ (y - p) - ridge * w
        h = (x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge)
        step = np.linalg.lstsq(h, g, rcond=None)[0]
        t, base = 1.0, ll(w)
        while ll(w + t * step) < base and t > 1e-6:
            t /= 2
        w = w + t * step
        if np.max(np.abs(t * step)) < 1e-10:
            break
    return w


def test_dictionaries_match_pandas(spark, sf_dir, national):
    _, _, pdf = national
    train = pdf[pdf["in_training"] & pdf["label"].notna()]
    want = _dictionaries(train)
    got = M.category_dictionaries(spark, sf_dir).collect()
    assert len(got) == sum(len(d) for d in want.values())
    for r in got:
        assert want[r["column_name"]][r["value"]] == r["category_index"]
        assert int((train[r["column_name"]] == r["value"]).sum()) == r["n_train"]


def test_fit_matches_numpy(national):
    _, model, pdf = national
    train = pdf[pdf["in_training"] & pdf["label"].notna()]
    dicts = _dictionaries(train)
    z, means, stds = _design(train, dicts)
    want = _newton(z, train["label"].to_numpy(dtype=float))
    row = model.table.first()
    np.testing.assert_allclose(row["means"], means, rtol=1e-9)
    np.testing.assert_allclose(row["stds"], stds, rtol=1e-9)
    np.testing.assert_allclose(row["coefficients"], want, rtol=1e-6, atol=1e-8)

    test = pdf[~pdf["in_training"]]
    zt, _, _ = _design(test, dicts, means, stds)
    p = 1 / (1 + np.exp(-(want[0] + zt @ want[1:])))
    scored = logistic.score(model, national[0].where(~F.col("in_training")))
    got = scored.select("station_id", "Date", "received_at", "probability").toPandas()
    merged = test[["station_id", "Date", "received_at"]].assign(want=p).merge(
        got, on=["station_id", "Date", "received_at"])
    assert len(merged) == len(test)
    np.testing.assert_allclose(merged["probability"], merged["want"], rtol=1e-6)


def test_holdout_answer(spark, sf_dir, national):
    _, model, pdf = national
    out = M.holdout_rain_probability(spark, sf_dir).first()
    test = pdf[~pdf["in_training"]]
    assert out["n_test"] == len(test)
    assert out["n_train"] == int((pdf["in_training"] & pdf["label"].notna()).sum())
    assert 0 < out["probability"] < 1 and 0 < out["mean_probability"] < 1


def test_two_point_fit(spark):
    # x = 0: one of four rows is positive; x = 1: three of four are.
    rows = [(0.0, 0.0), (0.0, 0.0), (0.0, 0.0), (0.0, 1.0), (1.0, 0.0), (1.0, 1.0), (1.0, 1.0), (1.0, 1.0)]
    df = spark.createDataFrame(rows, "x double, label double").withColumn("scope", F.lit("s"))
    model = logistic.fit(df, categoricals=(), numerics=("x",))
    p = sorted(r["probability"] for r in logistic.score(model, df).select("probability").distinct().collect())
    assert p == pytest.approx([0.25, 0.75], abs=1e-9)


def test_one_class_is_a_clear_error(spark):
    df = spark.createDataFrame([(0.0, 1.0), (1.0, 1.0)], "x double, label double").withColumn("scope", F.lit("s"))
    with pytest.raises(logistic.ModelFitError):
        logistic.fit(df, categoricals=(), numerics=("x",))
    model = logistic.fit(df, categoricals=(), numerics=("x",), require_all=False)
    assert model.unfitted and model.table.count() == 0


def test_leaky_layout_echoes_label(spark, sf_dir):
    r = M.leaky_layout_check(spark, sf_dir).first()
    assert r["n_eval"] > 0 and r["n_agree"] == r["n_eval"]


def test_cross_validation_folds(spark, sf_dir):
    rows = M.cross_validated_auc(spark, sf_dir).collect()
    assert sorted(r["fold"] for r in rows) == [0, 1, 2, 3, 4]
    total = sum(r["n_eval"] for r in rows)
    for r in rows:
        assert r["n_train"] + r["n_eval"] == total
        assert 0.6 < r["auc"] < 0.9


def test_brier_score_matches_pandas(spark, sf_dir):
    got = M.holdout_brier_score(spark, sf_dir).first()
    pdf = M.holdout_scores(spark, sf_dir).where(F.col("target").isin("Yes", "No")).toPandas()
    y = (pdf["target"] == "Yes").astype(float)
    p = pdf["probability"]
    assert got["n_eval"] == len(pdf)
    assert got["brier"] == pytest.approx(float(((p - y) ** 2).mean()), rel=1e-9)
    band = np.minimum(np.floor(p * 10), 9)
    g = pd.DataFrame({"b": band, "p": p, "y": y}).groupby("b").agg(n=("y", "size"), mp=("p", "mean"), my=("y", "mean"))
    share = y.mean()
    assert got["reliability"] == pytest.approx(float((g.n * (g.mp - g.my) ** 2).sum() / len(y)), rel=1e-9)
    assert got["resolution"] == pytest.approx(float((g.n * (g.my - share) ** 2).sum() / len(y)), rel=1e-9)
    assert got["uncertainty"] == pytest.approx(share * (1 - share), rel=1e-9)


def test_vector_helpers(spark):
    from pyspark.ml.linalg import Vectors

    from pluvial.operators.vectors import array_to_columns, vector_as_array
    df = spark.createDataFrame([(Vectors.dense([0.25, 0.75]),), (Vectors.dense([0.9, 0.1]),)], ["v"])
    out = array_to_columns(vector_as_array(df, "v", "a"), "a", ["No", "Si", "Extra"]).collect()
    assert [(r["No"], r["Si"], r["Extra"]) for r in out] == [(0.25, 0.75, None), (0.9, 0.1, None)]


def test_stored_rows_are_shared_until_the_feed_changes(spark, sf_small, tmp_path):
    feed = spark.read.parquet(f"{sf_small}/observations.parquet")
    feed.where("station_id % 2 = 0").write.parquet(f"{tmp_path}/observations.parquet")
    first = M.prepare(spark, str(tmp_path))
    assert M.prepare(spark, str(tmp_path)).inputFiles() == first.inputFiles()
    feed.where("station_id % 2 = 1").write.mode("append").parquet(f"{tmp_path}/observations.parquet")
    keys = feed.where("Location IS NOT NULL").select(*spec.ROW_KEY).distinct()
    assert M.prepare(spark, str(tmp_path)).count() == keys.count() > first.count()


def test_rows_that_train_several_scopes_are_cached_once(spark, sf_dir, national):
    """Shared rows give each scope the model of its own copy of them, missing numbers included."""
    rows = M.training_rows(national[0]).withColumns({
        "scope": (F.col("station_id") % 3).cast("string"), "Sunshine": F.when(F.col("Sunshine") < 9, F.col("Sunshine"))})
    trains = {"0": ["a", "b"], "1": ["b"], "2": ["a"]}
    fills = {s: dict.fromkeys(spec.NUMERIC_FEATURES, at) for s, at in (("a", 2.0), ("b", 11.0))}
    shared = {r["scope"]: r for r in logistic.fit(rows, trains=trains, fills=fills).table.collect()}
    assert set(shared) == {"a", "b"}
    for s, r in shared.items():
        own = rows.where(F.col("scope").isin([k for k, v in trains.items() if s in v])).fillna(fills[s]["Sunshine"], ["Sunshine"])
        want = logistic.fit(own.withColumn("scope", F.lit(s))).table.first()
        assert (r["n_train"], r["n_yes"], r["dictionaries"]) == (want["n_train"], want["n_yes"], want["dictionaries"])
        for c in ("means", "stds", "coefficients"):
            np.testing.assert_allclose(r[c], want[c], rtol=1e-6, atol=1e-8)
    packed = logistic.pack(rows.select("scope", "label", *spec.NUMERIC_FEATURES))
    assert packed.agg(F.sum("n")).first()[0] == rows.count()
