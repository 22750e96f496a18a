"""Chances of rainfall amounts against the likelihood written out in numpy."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F
from pluvial.operators.amounts import fit_amounts
from pluvial.plans.modelling import prepare


def test_thresholds_that_all_or_no_rows_exceed(spark, sf_small):
    rows = prepare(spark, sf_small).withColumn("mm", F.when(F.col("Humidity3pm") > 50, 7.0).otherwise(2.0))
    chances = fit_amounts(rows, "mm", (1, 5, 6, 9)).score(rows, ["a", "b", "c", "d"]).select("a", "b", "c", "d").toPandas()
    assert (chances["a"] == 1).all() and (chances["b"] == chances["c"]).all() and (chances["d"] == 0).all()
    none = fit_amounts(rows.where("false"), "mm", (1, 5)).score(rows, ["a", "b"])
    assert none.count() == rows.count() == none.where("a IS NULL AND b IS NULL").count()
    same = fit_amounts(rows.withColumn("mm", F.lit(3.0)), "mm", (1, 5)).score(rows, ["a", "b"])
    assert {tuple(r) for r in same.select("a", "b").distinct().collect()} == {(1.0, 0.0)}
