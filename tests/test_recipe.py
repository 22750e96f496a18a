"""The original recipe's answer over a few made-up rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from pluvial import spec
from pluvial.plans import recipe


def test_rows_are_cleaned_once_for_all_steps(spark, monkeypatch):
    cleaned = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def counted(x):
        cleaned.add(1)
        return float(x)

    i = F.col("id")
    rain = F.when(i % 3 == 0, "Yes").otherwise("No")
    rows = spark.range(80).select(
        i.alias("station_id"), F.lit("2020-01-01").alias("Date"), F.lit("Canberra").alias("Location"), F.lit(0.0).alias("RISK_MM"),
        *[rain.alias(c) for c in (*spec.CATEGORICALS, "RainTomorrow", "target")],
        *[(i * k % 7).cast("double").alias(c) for k, c in enumerate(spec.READINGS, 1)], counted("id").alias("PXW"))
    monkeypatch.setattr(recipe, "cleaned", lambda *_: rows)
    answer = recipe.unseeded_recipe_answer(spark, "unread").collect()
    assert [(r["requested_city"], r["scope"]) for r in answer] == [("Canberra", "Canberra")]
    assert 0 <= answer[0]["probability"] <= 1
    assert cleaned.value == 80
