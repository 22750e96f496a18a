"""The original rain-probability recipe, step for step, for comparison with the maintained model.

The recipe splits with an unseeded random 80/20 split, indexes every string
column (the label source among the features, so it leaks the label), indexes
the label by frequency, fits logistic regression for ten iterations on the
unscaled vector and reports the second class's probability of whichever test
row Spark returns first.  Its number changes from run to run by design; the
maintained jobs (``rain_probability_for_city``) fix each of those choices.
Cleaning uses this library's rules, since the recipe's plain cast cannot read
the feed's missing-value tokens.  Cleaned rows are stored once: every step of the
recipe reads them again, and a split repeats itself only over rows in a fixed order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvial import spec
from pluvial.operators.scope import scope_or_all
from pluvial.operators.vectors import array_to_columns, vector_as_array
from pluvial.plans.cleaning import cleaned
from pluvial.sources.tables import stage


def unseeded_recipe_answer(spark: SparkSession, data_dir: str, city: str | None = "Canberra") -> DataFrame:
    """One row: the requested city, its scope and the recipe's probability of the second label class."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler

    rows = scope_or_all(stage(cleaned(spark, data_dir), "recipe_rows"), "Location", city)
    rows = rows.withColumn("RainTomorrowFilled", F.coalesce(F.col("RainTomorrow"), F.lit(spec.UNKNOWN)))
    model_rows = rows.drop("RISK_MM", "Date", "Location")
    train, test = model_rows.randomSplit([0.8, 0.2])
    cats = [*spec.CATEGORICALS, "RainTomorrowFilled", spec.TARGET]
    indexer = StringIndexer(inputCols=cats, outputCols=[f"{c}Index" for c in cats], handleInvalid="keep")
    features = [f"{c}Index" for c in cats[:-1]] + list(spec.NUMERIC_FEATURES)
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    scaler = StandardScaler(inputCol="features", outputCol="scaled_features", withMean=True, withStd=True)
    lr = LogisticRegression(maxIter=10, labelCol=f"{spec.TARGET}Index")
    model = Pipeline(stages=[indexer, assembler, scaler, lr]).fit(train)
    scored = vector_as_array(model.transform(test), "probability", "prob_array")
    # The recipe names the first two probability positions "No" and "Si"; it reports "Si".
    first = array_to_columns(scored, "prob_array", ["No", "Si"], keep=["matched"]).limit(1)
    scope = F.when(F.col("matched"), F.lit(city)).otherwise(F.lit("all"))
    return first.select(F.lit(city).cast("string").alias("requested_city"), scope.alias("scope"),
                        F.col("Si").alias("probability"))
