"""Operators on small hand-built rows, odd rows included (nulls, NaN, repeats, empty lists)."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from pluvial.functions.parse import number_of, parse_number
from pluvial.functions.text import normalize_name, two_decimals
from pluvial.operators import logistic
from pluvial.operators.clean import (add_target, distinct_rows, drop_exact_duplicates, fill_categories, fill_with_means,
                                     parse_numbers, without_copies)
from pluvial.operators import clean
from pluvial.operators.current import latest_per_key
from pluvial.operators.features import feature_columns, standardized
from pluvial.operators.scope import filter_equals, filter_in, scope_or_all, value_found
from pluvial.operators.split import assign_split, first_by_key


def test_mean_fill_keeps_values_and_nan(spark):
    df = spark.createDataFrame([(1.0,), (3.0,), (None,)], "x double")
    assert [r.x for r in fill_with_means(df, ["x"]).collect()] == [1.0, 3.0, 2.0]
    nan = spark.createDataFrame([(1.0,), (3.0,), (None,), (float("nan"),)], "x double")
    got = [r.x for r in fill_with_means(nan, ["x"]).collect()]
    assert got[:2] == [1.0, 3.0] and math.isnan(got[2]) and math.isnan(got[3])
    empty = spark.createDataFrame([(None,), (None,)], "x double")
    assert [r.x for r in fill_with_means(empty, ["x"]).collect()] == [0.0, 0.0]


def test_means_can_come_from_elsewhere(spark):
    df = spark.createDataFrame([("A", 1.0), ("A", None), ("B", 5.0)], "city string, x double")
    national = df.agg(F.avg("x").alias("mean_x"))
    scoped = fill_with_means(df.where("city = 'A'"), ["x"], national)
    assert [r.x for r in scoped.collect()] == [1.0, 3.0]


def test_category_fill_and_label(spark):
    df = spark.createDataFrame([("N",), ("NA",), (None,), (" n",)], "x string")
    assert [r.x for r in fill_categories(df, ["x"]).collect()] == ["N", "NA", "unknown", " n"]
    y = spark.createDataFrame([("Yes",), (None,)], "y string")
    out = add_target(y, "y").collect()
    assert [(r.y, r.target) for r in out] == [("Yes", "Yes"), (None, "unknown")]


def test_exact_duplicates(spark):
    rows = [(0.0, "1.0"), (-0.0, "1.00"), (None, None), (None, None), (float("nan"), "a"), (float("nan"), "a")]
    df = spark.createDataFrame(rows, "x double, t string")
    out = drop_exact_duplicates(df)
    assert out.count() == 4
    assert drop_exact_duplicates(out).count() == out.count()
    texts = {r.t for r in out.collect()}
    assert {"1.0", "1.00"} <= texts


def test_place_filters(spark):
    df = spark.createDataFrame([("A",), ("B",), (None,), ("a",), ("A ",)], "city string")
    assert [r.city for r in filter_equals(df, "city", "A").collect()] == ["A"]
    assert filter_equals(df, "city", None).count() == 0
    assert sorted(r.city for r in filter_in(df, "city", ["A", "B", "A", None]).collect()) == ["A", "B"]
    assert filter_in(df, "city", []).count() == 0
    assert value_found(df, "city", "a").first().found is True
    assert value_found(df, "city", "Z").first().found is False
    assert value_found(df, "city", None).first().found is False


@pytest.mark.parametrize("asked,want,matched", [
    ("A", ["A"], True), ("a", ["A", "B"], False), ("Z", ["A", "B"], False),
    ("null", ["A", "B"], False), (None, ["A", "B"], False),
])
def test_scope_or_all(spark, asked, want, matched):
    df = spark.createDataFrame([("A",), ("B",), (None,)], "city string")
    out = scope_or_all(df, "city", asked).collect()
    assert sorted(r.city for r in out) == want
    assert {r.matched for r in out} == {matched}


def test_split_ignores_partitioning(spark):
    base = spark.range(1000).select(
        F.col("id").alias("station_id"), F.date_add(F.lit(dt.date(2020, 1, 1)), (F.col("id") % 365).cast("int")).alias("Date"),
        F.lit(dt.datetime(2020, 1, 2, 3, 4, 5)).cast("timestamp_ntz").alias("received_at"))
    one = assign_split(base.coalesce(1)).collect()
    four = assign_split(base.repartition(4)).collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, four))


def test_first_by_key_and_empty(spark):
    df = spark.createDataFrame([(2, "b"), (1, "z"), (1, "a")], "k int, v string")
    r = first_by_key(df, ["k", "v"], ["k", "v"]).collect()
    assert [(x.k, x.v) for x in r] == [(1, "a")]
    assert first_by_key(df.where("k > 5"), ["k", "v"], ["k"]).count() == 0


def test_latest_arrival_wins(spark):
    rows = [(1, "2020-01-01", 10, "old"), (1, "2020-01-01", 30, "new"), (1, "2020-01-01", 20, "mid"),
            (1, "2020-01-01", 30, "new"), (2, "2020-01-01", 5, "only")]
    df = spark.createDataFrame(rows, "station_id int, Date string, received_at int, v string")
    out = {(r.station_id, r.v) for r in latest_per_key(df).collect()}
    assert out == {(1, "new"), (2, "only")}


def test_text_helpers(spark):
    df = spark.createDataFrame([("  Canberra ",), ("CANBERRA ",), (None,), ("",), ("Zürich",)], "c string")
    assert [r[0] for r in df.select(normalize_name(F.col("c"))).collect()] == ["canberra", "canberra", None, "", "zürich"]
    p = spark.createDataFrame([(0.125,), (0.285,), (0.1,), (None,)], "p double")
    assert [r[0] for r in p.select(two_decimals(F.col("p"))).collect()] == ["0.13", "0.29", "0.10", None]


def test_copies_go_after_rows_are_dealt_by_key(spark):
    """No reading task holds its rows in memory to look for copies; one exchange serves dealing and deduplication."""
    # made-up readings
    rows = spark.createDataFrame([(1, "2020-01-01", "a", "1"), (1, "2020-01-01", "a", "1"), (1, "2020-01-02", "a", None)],
                                 "station_id long, Date string, received_at string, x string").repartition(3)
    found = distinct_rows(rows, ["x"])
    assert sorted(found.collect(), key=str) == sorted(set(rows.collect()), key=str)
    steps = found._jdf.queryExecution().sparkPlan().toString().splitlines()
    dealt = next(i for i, line in enumerate(steps) if "hashpartitioning(station_id" in line)
    assert all(i < dealt for i, line in enumerate(steps) if "Aggregate" in line)


def test_only_repeated_rows_are_shuffled(spark, monkeypatch):
    # made-up readings; a missing key part is a value like any other
    rows = spark.createDataFrame([(1, "2020-01-01", "a", "1"), (1, "2020-01-01", "a", "1"), (1, "2020-01-02", "a", None),
                                  (2, None, "a", "3"), (2, None, "a", "3"), (3, "2020-01-02", "b", "4")],
                                 "station_id long, Date string, received_at string, x string").repartition(3).cache()
    want = sorted(set(rows.collect()), key=str)
    found = without_copies(rows)
    assert sorted(found.collect(), key=str) == want
    steps = found._jdf.queryExecution().optimizedPlan().toString().splitlines()
    joins = [i for i, line in enumerate(steps) if "Join" in line]
    dealt = [i for i, line in enumerate(steps) if "RepartitionByExpression" in line and "station_id" in line]
    assert len(joins) == 2 and joins[0] < dealt[0] < joins[1] and "LeftSemi" in steps[joins[1]]
    monkeypatch.setattr(clean, "MAX_REPEATED_KEYS", 1)
    assert sorted(without_copies(rows).collect(), key=str) == want


def test_texts_parse_alike_alone_and_in_columns(spark):
    texts = [None, "", " ", "NA", "1", " 1.5 ", "〃1", "+.5", "-3.", "1e3", "1e400", "1e-400", "1,5", "NaN", "Infinity", "0x1",
             "1_000", "١", "1 2", "-9999", "1\n", "\x001", "1d", "1f", "9007199254740993", "0.1e+2", "e5"]
    rows = spark.createDataFrame([(t, t) for t in texts], "t string, x string").coalesce(1)
    found = parse_numbers(rows.withColumn("want", parse_number(F.col("t"))), ["x"]).collect()
    assert [r["x"] for r in found] == [r["want"] for r in found] == [number_of(t) for t in texts]


def test_scores_of_several_scopes_equal_the_written_out_model(spark):
    """Unseen categories, missing readings and constant features included."""
    table = spark.createDataFrame([
        ("a", [{"x": 0, "y": 1}], [2], [0.5, 3.0, 1.0], [0.5, 2.0, 0.0], [0.1, 1.0, -2.0, 5.0], 9, 4, 1),
        ("b", [{"y": 0}], [1], [0.2, 1.0, 0.0], [0.4, 1.5, 2.0], [-0.3, 0.5, 0.7, 0.2], 9, 4, 1)], logistic.MODEL_SCHEMA)
    model = logistic.ScopedLogisticModel(table, None, categoricals=("c",), numerics=("u", "v"))
    rows = spark.createDataFrame([(s, c, u, v) for s in ("a", "b", "none", None) for c in ("x", "y", "z", None)
                                  for u in (1.0, None) for v in (2.0, None)], "scope string, c string, u double, v double")
    eta = logistic.linear_score(standardized(feature_columns(("c",), ("u", "v"))), F.col("coefficients"))
    want = rows.join(table, "scope").select("scope", "c", "u", "v", eta.alias("e"), logistic.sigmoid(eta).alias("p"))
    found = logistic.score(model, rows, name="p", linear="e").select(*want.columns)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    assert found.count() == 32
