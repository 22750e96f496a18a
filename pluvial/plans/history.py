"""Rain models through time: scoring later arrivals, yearly backtests and yearly coefficients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pluvial import spec
from pluvial.operators import logistic
from pluvial.operators.clean import (add_target, column_means, fill_categories, fill_with_means, parse_numbers,
                                     without_copies)
from pluvial.operators.evaluate import exact_auc
from pluvial.operators.features import feature_columns, standardized
from pluvial.operators.saved_model import SavedModel, load_model, save_model
from pluvial.plans.cleaning import with_label
from pluvial.plans.modelling import NATIONAL, fit_national, prepare, training_rows
from pluvial.session import run_dir
from pluvial.sources.tables import observations, stage

KEY = list(spec.ROW_KEY)


def model_before(raw: DataFrame, cutoff: str, path: str) -> SavedModel:
    """The national rain model of everything that arrived before ``cutoff``, saved under ``path`` and read back."""
    past = F.col("received_at") < F.lit(cutoff).cast(raw.schema["received_at"].dataType)
    history = stage(parse_numbers(without_copies(raw.where(past).select(*KEY, "Location", *spec.FEATURES, "RainTomorrow"))),
                    "history")
    means = stage(column_means(history, spec.NUMERIC_FEATURES), "fill-means")
    clean = with_label(add_target(fill_categories(fill_with_means(history, spec.NUMERIC_FEATURES, means))))
    usable = clean.where(F.col("Location").isNotNull() & F.col("label").isNotNull())
    save_model(logistic.fit(usable.withColumn("scope", F.lit(NATIONAL))), means, path)
    return load_model(raw.sparkSession, path)


def saved_model_scoring(spark: SparkSession, data_dir: str, cutoff: str = "2023-01-01 00:00:00",
                        model_dir: str | None = None) -> DataFrame:
    """Train on what arrived before ``cutoff``, save the model, and score all later arrivals from the saved copy.

    Later rows take their fill means and dictionaries from the saved model, so
    a row's probability does not depend on what else arrived.
    """
    raw = observations(spark, data_dir)
    saved = model_before(raw, cutoff, model_dir or run_dir(spark, "saved_model"))
    past = F.col("received_at") < F.lit(cutoff).cast(raw.schema["received_at"].dataType)
    return saved.score(without_copies(raw.where(~past).select(*KEY, *spec.FEATURES)), NATIONAL).select(*KEY, "probability")


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each year, a model of all earlier years scored on that year, against their share of rain.

    Fill means, dictionaries and statistics of a year's model come from earlier
    years alone.  All years' models are fitted in the same passes, and each row is
    stored once, although it trains every later year's model.
    """
    parsed = parse_numbers(without_copies(observations(spark, data_dir).select(*KEY, "Location", *spec.FEATURES, "RainTomorrow")))
    rows = stage(with_label(add_target(fill_categories(parsed))).withColumn("year", F.year("Date")), "yearly-rows")

    # One row per year: means of all earlier years from running sums and counts.
    sums = rows.groupBy("year").agg(*[f(c).alias(f"{n}_{c}") for c in spec.NUMERIC_FEATURES
                                      for n, f in (("sum", F.sum), ("n", F.count))])
    earlier = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    means = stage(sums.select("year", F.row_number().over(Window.orderBy("year")).alias("nth"), *[
        F.coalesce(F.try_divide(F.sum(f"sum_{c}").over(earlier), F.sum(f"n_{c}").over(earlier)), F.lit(0.0))
        .alias(f"mean_{c}") for c in spec.NUMERIC_FEATURES]).where("nth > 1").drop("nth"), "yearly-means")
    fills = {str(r["year"]): {c: r[f"mean_{c}"] for c in spec.NUMERIC_FEATURES} for r in means.collect()}
    years = [str(r["year"]) for r in sums.select("year").collect()]

    usable = rows.where(F.col("Location").isNotNull() & F.col("label").isNotNull())

    def filled(part: DataFrame) -> DataFrame:
        """Rows with the fill means of the year named by ``scope``."""
        joined = part.join(F.broadcast(means.withColumnRenamed("year", "scope")), "scope")
        return joined.withColumns({c: F.coalesce(F.col(c), F.col(f"mean_{c}")) for c in spec.NUMERIC_FEATURES}) \
            .drop(*[f"mean_{c}" for c in spec.NUMERIC_FEATURES]).withColumn("scope", F.col("scope").cast("string"))

    later = {y: [s for s in fills if int(s) > int(y)] for y in years}
    model = logistic.fit(usable, by="year", require_all=False, trains=later, fills=fills)
    scored = stage(logistic.score(model, filled(usable.withColumn("scope", F.col("year"))))
                   .select("scope", "label", "probability"), "backtest-scores")
    quality = scored.groupBy("scope").agg(F.avg((F.col("probability") - F.col("label")) ** 2).alias("brier")) \
        .join(exact_auc(scored).select("scope", "auc"), "scope")

    per_year = usable.groupBy("year").agg(F.count("*").alias("n"), F.sum("label").alias("yes"))
    known = per_year.select("year", F.col("n").alias("n_eval"), "yes",
                            F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_train"),
                            F.sum("yes").over(earlier).alias("yes_before"))
    share, observed = F.try_divide("yes_before", "n_train"), F.col("yes") / F.col("n_eval")
    # Outcomes are 0 or 1, so the mean of (share - outcome)^2 needs only their own share.
    base = observed * (1 - share) ** 2 + (1 - observed) * share ** 2
    return (known.join(means.select("year"), "year").withColumn("scope", F.col("year").cast("string"))
            .join(quality, "scope", "left")
            .select("year", "n_train", "n_eval", "auc", "brier", base.alias("base_brier")))


def model_drift_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each year's own coefficients beside those of all years, on one common scale.

    Every year's model sees features encoded and standardised over all years.
    The solver standardises again within a year; its coefficients are turned back
    to the common scale, which leaves the fitted model the same.
    """
    train = stage(training_rows(prepare(spark, data_dir)), "training-rows")
    overall = fit_national(train)
    names = [f"z{i}" for i in range(len(spec.FEATURES))]
    shared = overall.table.select("scope", "dictionaries", "dict_sizes", "means", "stds")
    by_year = train.join(F.broadcast(shared), "scope").select(
        F.year("Date").cast("string").alias("scope"), "label",
        *[z.alias(n) for z, n in zip(standardized(feature_columns()), names)])
    yearly = logistic.fit(by_year, categoricals=(), numerics=names, require_all=False)

    slopes = F.transform("stds", lambda s, i: F.when(s > 0, F.col("coefficients")[i + 1] / s).otherwise(0.0))
    shift = F.aggregate(F.zip_with("slopes", "means", lambda b, m: b * m), F.lit(0.0), lambda a, x: a + x)
    own = (yearly.table.withColumn("slopes", slopes)
           .select(F.col("scope").cast("int").alias("year"),
                   F.posexplode(F.concat(F.array(F.col("coefficients")[0] - shift), "slopes"))
                   .alias("position", "coefficient")))
    years = train.groupBy(F.year("Date").alias("year")).agg(F.count("*").alias("n_train"))
    terms = logistic.coefficient_rows(overall).select("position", "term",
                                                      F.col("coefficient").alias("overall_coefficient"))
    return (years.crossJoin(F.broadcast(terms)).join(own, ["year", "position"], "left")
            .select("year", "position", "term", "n_train", "coefficient", "overall_coefficient"))
