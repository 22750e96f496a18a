"""Jobs from CSV lines, saved models, yearly models and place suggestions, against plain computations."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from pluvial import spec
from pluvial.operators import logistic
from pluvial.operators.clean import clean_observations, column_means, distinct_rows, parse_numbers
from pluvial.operators.features import feature_columns, standardized
from pluvial.operators.saved_model import load_model, save_model
from pluvial.plans import history
from pluvial.plans.cleaning import with_label
from pluvial.plans.modelling import fit_national, prepare, training_rows
from pluvial.session import run_dir
from pluvial.sources.tables import observations


def errors_between(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_saved_model_scores_as_the_fitted_one(spark, sf_small):
    raw = observations(spark, sf_small)
    early = raw.where(F.col("received_at") < F.lit("2023-01-01").cast("timestamp_ntz"))
    means = column_means(parse_numbers(early.distinct()), spec.NUMERIC_FEATURES)
    usable = with_label(clean_observations(early)).where("Location IS NOT NULL AND label IS NOT NULL")
    model = logistic.fit(usable.withColumn("scope", F.lit("all")))
    path = run_dir(spark, "test-saved-model")
    save_model(model, means, path)
    later = distinct_rows(raw.join(early, list(spec.ROW_KEY), "left_anti"), spec.FEATURES)
    want = logistic.score(model, clean_observations(later.withColumn("RainTomorrow", F.lit(None).cast("string")), means)
                          .withColumn("scope", F.lit("all")))
    key = [*spec.ROW_KEY]
    want = {tuple(r)[:3]: r["probability"] for r in want.select(*key, "probability").collect()}
    got = {tuple(r)[:3]: r["probability"] for r in history.saved_model_scoring(spark, sf_small).collect()}
    assert got.keys() == want.keys() and got
    assert all(got[k] == pytest.approx(want[k], rel=1e-6) for k in got)
    alone = later.orderBy(*key).limit(1)  # one row scored by itself
    row = load_model(spark, path).score(alone, "all").first()
    assert row["probability"] == pytest.approx(want[(row["station_id"], row["Date"], row["received_at"])], rel=1e-9)


def test_backtest_uses_earlier_years_only(spark, sf_dir, tmp_path):
    whole = {r["year"]: r for r in history.yearly_backtest(spark, sf_dir).collect()}
    year = sorted(whole)[2]
    raw = observations(spark, sf_dir).where(F.year("Date") <= year)
    raw.write.parquet(str(tmp_path / "observations.parquet"))
    part = {r["year"]: r for r in history.yearly_backtest(spark, str(tmp_path)).collect()}
    assert part.keys() == {y for y in whole if y <= year}
    past = raw.where(F.year("Date") < year)
    means = column_means(parse_numbers(past.distinct()), spec.NUMERIC_FEATURES)

    def usable(rows):
        return with_label(clean_observations(rows, means)).where("Location IS NOT NULL AND label IS NOT NULL") \
            .withColumn("scope", F.lit("all"))

    train = usable(past)
    scored = logistic.score(logistic.fit(train), usable(raw.where(F.year("Date") == year))).toPandas()
    share = train.agg(F.avg("label")).first()[0]
    want = (train.count(), len(scored), ((scored["probability"] - scored["label"]) ** 2).mean(),
            ((share - scored["label"]) ** 2).mean())
    for r in (whole[year], part[year]):
        assert (r["n_train"], r["n_eval"], r["brier"], r["base_brier"]) == pytest.approx(want, rel=1e-6)


def test_yearly_coefficients_maximise_each_years_likelihood(spark, sf_dir):
    drift = history.model_drift_by_year(spark, sf_dir).toPandas()
    assert (drift.groupby("year").size() == 22).all()
    train = training_rows(prepare(spark, sf_dir))
    shared = fit_national(train).table.select("scope", "dictionaries", "dict_sizes", "means", "stds")
    rows = train.join(shared, "scope").select(F.year("Date").alias("year"), "label",
                                              F.array(*standardized(feature_columns())).alias("z")).toPandas()
    for year, part in rows.groupby("year"):
        w = drift[drift["year"] == year].sort_values("position")["coefficient"].to_numpy()
        x = np.column_stack([np.ones(len(part)), np.stack(part["z"])])
        gap = x.T @ (part["label"].to_numpy() - 0.5 * (1 + np.tanh(0.5 * (x @ w))))
        assert np.abs(gap).max() < 1e-3 * len(part), year  # the likelihood's slope is zero at its maximum
