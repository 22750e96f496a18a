"""Jobs without a SQL statement, checked against plain pandas/Python computations of the same rules."""

from __future__ import annotations

import datetime as dt
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from pluvial.plans import modelling as M
from pluvial.plans import quality as Q
from pluvial.plans.cleaning import cleaned, national_scope
from pluvial.sources.tables import observations


@pytest.fixture(scope="module")
def rows_pdf(spark, sf_dir):
    return national_scope(cleaned(spark, sf_dir)).toPandas()


@pytest.fixture(scope="module")
def scores_pdf(spark, sf_dir):
    return M.holdout_scores(spark, sf_dir).toPandas()


def test_approx_distinct_stations_within_error(spark, sf_dir):
    got = {(r["Location"], r["year"]): r["approx_stations"] for r in Q.approx_distinct_stations(spark, sf_dir).collect()}
    exact = observations(spark, sf_dir).groupBy("Location", F.year("Date").alias("year")) \
        .agg(F.countDistinct("station_id").alias("n")).collect()
    assert len(got) == len(exact)
    for r in exact:
        assert abs(got[(r["Location"], r["year"])] - r["n"]) <= 0.05 * r["n"]


def test_scope_sizes(spark, sf_dir, rows_pdf):
    got = {r["Location"]: r for r in M.scope_sizes(spark, sf_dir).collect()}
    for loc, g in rows_pdf.groupby("Location"):
        tr, te = g[g["in_training"]], g[~g["in_training"]]
        r = got[loc]
        assert (r["n_rows"], r["n_train"], r["n_test"]) == (len(g), len(tr), len(te))
        assert r["n_train_yes"] == (tr["target"] == "Yes").sum() and r["n_train_no"] == (tr["target"] == "No").sum()
        assert r["n_test_labelled"] == te["target"].isin(["Yes", "No"]).sum()


def test_label_index(spark, sf_dir, rows_pdf):
    got = {r["target"]: (r["n_rows"], r["label"]) for r in M.label_index(spark, sf_dir).collect()}
    want = rows_pdf[rows_pdf["in_training"]]["target"].value_counts()
    assert set(got) == set(want.index)
    for t, n in want.items():
        assert got[t] == (n, 1 if t == "Yes" else 0 if t == "No" else None)


def test_first_test_row(spark, sf_dir, rows_pdf):
    got = M.first_test_row(spark, sf_dir).first()
    test = rows_pdf[~rows_pdf["in_training"]].sort_values(["station_id", "Date", "received_at"])
    want = test.iloc[0]
    assert (got["station_id"], got["Date"], got["target"]) == (want["station_id"], want["Date"], want["target"])


def test_confusion_and_calibration(spark, sf_dir, scores_pdf):
    s = scores_pdf[scores_pdf["target"].isin(["Yes", "No"])]
    yes, pred = s["target"] == "Yes", s["probability"] > 0.5
    c = M.confusion_counts(spark, sf_dir).first()
    assert (c["tp"], c["fp"], c["tn"], c["fn"]) == ((pred & yes).sum(), (pred & ~yes).sum(),
                                                    (~pred & ~yes).sum(), (~pred & yes).sum())
    band = np.minimum(np.floor(s["probability"] * 10), 9).astype(int)
    got = {r["band"]: r for r in M.calibration_deciles(spark, sf_dir).collect()}
    for b, g in s.groupby(band):
        r = got[b]
        assert r["n_rows"] == len(g)
        assert r["mean_probability"] == pytest.approx(g["probability"].mean(), rel=1e-9)
        assert r["yes_share"] == pytest.approx((g["target"] == "Yes").mean(), rel=1e-9)


def test_coefficient_ranking(spark, sf_dir):
    coefs = [r for r in M.rain_model_fit(spark, sf_dir).collect() if r["position"] > 0]
    order = sorted(coefs, key=lambda r: (-abs(r["coefficient"]), r["position"]))
    got = {r["term"]: r["rank"] for r in M.coefficient_ranking(spark, sf_dir).collect()}
    assert got == {r["term"]: i + 1 for i, r in enumerate(order)}


def test_log_loss(spark, sf_dir, scores_pdf):
    s = scores_pdf[scores_pdf["target"].isin(["Yes", "No"])]
    p_true = np.where(s["target"] == "Yes", s["probability"], 1 - s["probability"])
    r = M.national_model_evaluation(spark, sf_dir).first()
    assert r["n_eval"] == len(s) and r["n_yes"] == (s["target"] == "Yes").sum()
    assert r["log_loss"] == pytest.approx(float(np.mean(-np.log(p_true))), rel=1e-9)


def _python_type(values):
    vals = [v for v in values if v != ""]
    if not vals:
        return "string"
    if all(re.fullmatch(r"[+-]?[0-9]+", v) and -2**31 <= int(v) < 2**31 for v in vals):
        return "int"
    if all(re.fullmatch(r"[+-]?[0-9]+", v) and -2**63 <= int(v) < 2**63 for v in vals):
        return "bigint"
    if all(re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", v) for v in vals):
        return "double"

    def is_date(v):
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
            return False
        try:
            dt.date.fromisoformat(v)
            return True
        except ValueError:
            return False

    return "date" if all(is_date(v) for v in vals) else "string"


def test_rain_probability_by_month(spark, sf_dir, scores_pdf):
    """Each month's rows and averages follow from the held-out scores."""
    got = M.rain_probability_by_month(spark, sf_dir).toPandas()
    known = scores_pdf[scores_pdf["target"].isin(["Yes", "No"])]
    assert got["n_rows"].sum() == len(known)
    want = (known["target"] == "Yes").sum()
    assert (got["yes_share"] * got["n_rows"]).sum() == pytest.approx(want)
    assert (got["mean_probability"] * got["n_rows"]).sum() == pytest.approx(known["probability"].sum())
