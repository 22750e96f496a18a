"""Monthly profiles against exact distributions."""

from __future__ import annotations

import datetime as dt

import numpy as np

from pluvial import spec
from pluvial.operators.clean import distinct_rows, parse_numbers
from pluvial.operators.profiles import add_months
from pluvial.plans.quality import reading_drift_monitor
from pluvial.sources.tables import observations


def exact_gap(a, b):
    at = np.union1d(a, b)
    return np.max(np.abs(np.searchsorted(np.sort(a), at, "right") / len(a) - np.searchsorted(np.sort(b), at, "right") / len(b)))


def test_drift_equals_exact_difference(spark, tmp_path):
    rng = np.random.default_rng(1)
    months = [dt.date(2021, m, 1) for m in range(1, 6)]
    values = [rng.normal(m, 2, 30_000 // (m + 1)).round(1) for m in range(4)] + [np.array([3.0] * 9)]
    rows = spark.createDataFrame([(d, float(v), None) for d, vs in zip(months, values) for v in vs],
                                 "month date, a double, b double")
    path = f"{tmp_path}/profiles"
    add_months(rows.where("month < '2021-03-01'"), ["a", "b"], path)
    first = spark.read.parquet(path).drop("so_far").collect()
    add_months(rows, ["a", "b"], path)
    add_months(rows, ["a", "b"], path)  # a second time changes nothing
    stored = spark.read.parquet(path).drop("so_far").collect()
    assert len(stored) == 10 and set(first) <= set(stored)
    for r in stored:
        own = values[r.month.month - 1]
        assert r.n_rows == len(own)
        if r.column_name == "b":
            assert r[3:] == (0, None, None, None, 0, None)
            continue
        assert r.n_values == len(own) and r.n_earlier == sum(map(len, values[:r.month.month - 1]))
        for q, share in ((r.q25, 0.25), (r.q50, 0.5), (r.q75, 0.75)):
            assert np.mean(own < q) - 0.01 <= share <= np.mean(own <= q) + 0.01
        if r.month.month > 1:
            assert abs(r.drift - exact_gap(own, np.concatenate(values[:r.month.month - 1]))) < 0.01
        else:
            assert r.drift is None


def test_a_later_run_reads_only_new_months(spark, sf_small, tmp_path):
    feed = observations(spark, sf_small)
    (feed.where("received_at < '2021-06-01'")).write.parquet(f"{tmp_path}/early/observations.parquet")
    early = reading_drift_monitor(spark, f"{tmp_path}/early", f"{tmp_path}/profiles").collect()
    got = reading_drift_monitor(spark, sf_small, f"{tmp_path}/profiles").collect()
    assert set(early) < set(got)
    rows = parse_numbers(distinct_rows(feed, spec.READINGS)).toPandas()
    rows["month"] = rows["received_at"].dt.to_period("M").dt.to_timestamp().dt.date
    assert len(got) == rows["month"].nunique() * len(spec.READINGS)
    for r in got:
        own, before = (rows.loc[m, r.column_name].dropna().to_numpy(float)
                       for m in (rows["month"] == r.month, rows["month"] < r.month))
        assert (r.n_rows, r.n_values, r.n_earlier) == ((rows["month"] == r.month).sum(), len(own), len(before))
        if len(own) and len(before):
            assert abs(r.drift - exact_gap(own, before)) < 0.01
        else:
            assert r.drift is None
