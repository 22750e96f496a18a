"""Quality, climate, station and request jobs against their SQL statements."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pluvial.plans import climate as K
from pluvial.plans import quality as Q
from pluvial.plans import stations as S


def test_missing_profile_adds_up(spark, sf_dir):
    df = Q.missing_value_profile(spark, sf_dir)
    rows = {r["column_name"]: r for r in df.collect()}
    assert len(rows) == 24
    assert rows["RISK_MM"]["n_na"] == 0 and rows["Location"]["n_unparsed"] == 0
    assert rows["MinTemp"]["n_na"] > 0 and rows["MinTemp"]["n_unparsed"] > 0


def test_missing_profile_shuffles_no_cell_texts(spark, sf_small):
    plan = Q.missing_value_profile(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    dealt = [line for line in plan.splitlines() if "HashAggregate(keys=[station_id" in line]
    assert dealt and all("states" in line and "MinTemp" not in line for line in dealt)


def test_unparseable_values_are_not_numbers(spark, sf_dir):
    df = Q.unparseable_value_report(spark, sf_dir)
    texts = {r["raw_text"] for r in df.collect()}
    assert "NA" not in texts and " 12 " not in texts
    assert texts & {"n/a", "?", "-", "NaN", "#VALUE!"}


def test_implausible_values_are_out_of_range(spark, sf_dir):
    df = Q.implausible_readings(spark, sf_dir)
    bad = df.where(F.col("value") == -9999.0).count()
    assert bad > 0
    from pluvial import spec
    for r in df.collect():
        lo, hi = spec.PLAUSIBLE_RANGES[r["column_name"]]
        assert not lo <= r["value"] <= hi


def test_resend_conflicts_list_changed_columns(spark, sf_dir):
    rows = Q.resend_conflicts(spark, sf_dir).collect()
    assert rows
    for r in rows:
        assert r["n_versions"] >= 2 and r["first_received_at"] < r["last_received_at"]
        assert list(r["changed_columns"]) == sorted(r["changed_columns"])
        assert "received_at" not in r["changed_columns"] and "source_file" not in r["changed_columns"]


def test_streaks_match_brute_force(spark, sf_dir):
    got = {r["station_id"]: (r["longest_run"], r["run_start"]) for r in K.rain_streaks(spark, sf_dir).collect()}
    cur = K.current_rows(spark, sf_dir, ["RainToday"]).select("station_id", "Date", "RainToday").collect()
    import datetime as dt
    by: dict = {}
    for r in cur:
        by.setdefault(r["station_id"], {})[r["Date"]] = r["RainToday"] == "Yes"
    for sid, days in by.items():
        best, start = 0, None
        for d in sorted(days):
            if days[d] and not days.get(d - dt.timedelta(days=1), False):
                n = 0
                while days.get(d + dt.timedelta(days=n), False):
                    n += 1
                if n > best:
                    best, start = n, d
        assert got[sid] == (best, start)


def test_quantiles_within_rank_error(spark, sf_dir):
    df = Q.approx_numeric_quantiles(spark, sf_dir)
    assert df.count() == 16
    from pluvial.operators.clean import drop_exact_duplicates, parse_numbers
    from pluvial.sources.tables import observations
    vals = sorted(v for (v,) in parse_numbers(drop_exact_duplicates(observations(spark, sf_dir)))
                  .select("Rainfall").collect() if v is not None)
    r = df.where(F.col("column_name") == "Rainfall").first()
    n = len(vals)
    assert r["n_values"] == n
    import bisect
    for q, v in ((0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"])):
        lo, hi = bisect.bisect_left(vals, v), bisect.bisect_right(vals, v)
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_spelling_variants(spark, sf_dir):
    rows = S.location_spelling_variants(spark, sf_dir).collect()
    assert rows
    for r in rows:
        assert r["Location"] != r["canonical"]
        assert r["Location"].strip().lower() == r["canonical"].lower()
