"""Rain-tomorrow model jobs: features, fit, scoring and held-out quality.

The national scope is every cleaned row with a known place.  Rows are split
by the key hash; the model trains on training rows whose target is exactly
Yes or No (label 1 and 0) and scores every test row, whatever its target.
All model jobs share the rows that :func:`prepare` stores once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pluvial import spec
from pluvial.functions.hashing import row_hash
from pluvial.operators import logistic
from pluvial.operators.clean import (add_target, column_means, distinct_rows, fill_categories, fill_with_means,
                                     parse_numbers, without_copies)
from pluvial.operators.evaluate import calibration_bands, confusion, exact_auc, log_loss
from pluvial.operators import features
from pluvial.operators.saved_model import load_model, save_model
from pluvial.operators.split import assign_split, first_by_key
from pluvial.plans.cleaning import national_scope, with_label
from pluvial.session import run_dir
from pluvial.sources.tables import observations, stage, stage_once, write_table

KEY = list(spec.ROW_KEY)
NATIONAL = "all"


def _parsed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rows, parsed but with their missing readings, with target, label and split flag.

    Columns that no model job reads (remarks, file names) are never shuffled.
    """
    def make() -> DataFrame:
        columns = ["Location", *spec.READINGS, "PXW", *spec.CATEGORICALS, "RainTomorrow", "RISK_MM"]
        parsed = parse_numbers(without_copies(observations(spark, data_dir).select(*KEY, *columns)))
        return assign_split(with_label(add_target(fill_categories(parsed))))

    return stage_once(make, "parsed_rows", spark, data_dir, "observations")


def fill_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-row table of national means that fill missing readings."""
    return stage_once(lambda: column_means(_parsed_rows(spark, data_dir), spec.NUMERIC_FEATURES),
                      "fill_means", spark, data_dir, "observations")


def clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All cleaned rows with label and split flag, from a stored copy that the model jobs share."""
    return fill_with_means(_parsed_rows(spark, data_dir), spec.NUMERIC_FEATURES, fill_means(spark, data_dir))


def prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """National rows: cleaned, known place, split flag, 0/1 label, scope 'all'."""
    return clean_rows(spark, data_dir).where(F.col("Location").isNotNull()).withColumn("scope", F.lit(NATIONAL))


def training_rows(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("in_training") & F.col("label").isNotNull())


def fit_national(rows: DataFrame) -> logistic.ScopedLogisticModel:
    return logistic.fit(training_rows(rows), by="scope")


def scope_answers(rows: DataFrame, model: logistic.ScopedLogisticModel,
                  extra: tuple[str, ...] = (), key: Sequence[str] = KEY) -> DataFrame:
    """Per scope: n_train, n_test, first test row's probability, mean test probability.

    ``rows`` carries ``scope``, ``in_training`` and ``label``.  Scopes the
    model could not fit keep their counts with null probabilities.
    """
    counts = rows.groupBy("scope", *extra).agg(
        F.sum((F.col("in_training") & F.col("label").isNotNull()).cast("long")).alias("n_train"),
        F.sum((~F.col("in_training")).cast("long")).alias("n_test"))
    scored = logistic.score(model, rows.where(~F.col("in_training")), by="scope")
    probs = scored.groupBy("scope").agg(
        F.min_by("probability", F.struct(*[F.col(k) for k in key])).alias("probability"),
        F.avg("probability").alias("mean_probability"))
    return counts.join(probs, "scope", "left")


def holdout_rain_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """National model: training rows used, test rows, first test row's and mean probability."""
    rows = prepare(spark, data_dir)
    model = fit_national(rows)
    return scope_answers(rows, model).select("n_train", "n_test", "probability", "mean_probability")


def holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every national test row with its Yes probability and predicted class."""
    rows = prepare(spark, data_dir)
    model = fit_national(rows)
    scored = logistic.score(model, rows.where(~F.col("in_training")))
    return scored.select(*KEY, "target", "probability",
                         F.when(F.col("probability") > 0.5, "Yes").otherwise("No").alias("prediction"))


def rain_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The national model's coefficients on standardised features, intercept first."""
    model = fit_national(prepare(spark, data_dir))
    return logistic.coefficient_rows(model).select("position", "term", "coefficient")


def coefficient_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features ranked by absolute standardised coefficient (1 is the largest)."""
    coefs = rain_model_fit(spark, data_dir).where(F.col("position") > 0)
    # 21 rows: a single-partition window is bounded by the feature count.
    w = Window.orderBy(F.abs("coefficient").desc(), F.col("position").asc())
    return coefs.select("term", "coefficient", F.row_number().over(w).cast("int").alias("rank"))


def category_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category-to-number dictionaries of the four categorical features, national training rows."""
    train = training_rows(prepare(spark, data_dir))
    return features.category_dictionaries(train, spec.CATEGORICALS, ("scope",)).select(
        "column_name", "value", "n_train", "category_index")


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training-part target values, their counts and class (1 Yes, 0 No, else null)."""
    rows = prepare(spark, data_dir).where("in_training")
    return rows.groupBy("target").agg(F.count(F.lit(1)).alias("n_rows")).withColumn(
        "label", F.when(F.col("target") == spec.POSITIVE, 1).when(F.col("target") == spec.NEGATIVE, 0)
        .cast("int"))


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each national row's 21 raw features in vector order (category indexes, then numerics)."""
    rows = prepare(spark, data_dir)
    model = fit_dictionaries(rows)
    joined = rows.join(F.broadcast(model), "scope")
    return joined.select(*KEY, F.array(*features.feature_columns()).alias("features"))


def fit_dictionaries(rows: DataFrame) -> DataFrame:
    """Per-scope dictionary maps and sizes as one small row per scope."""
    d = features.category_dictionaries(training_rows(rows), spec.CATEGORICALS, ("scope",))
    per_col = d.groupBy("scope", "column_name").agg(
        F.map_from_entries(F.collect_list(F.struct("value", "category_index"))).alias("m"),
        F.count(F.lit(1)).cast("int").alias("n"))
    pivot = per_col.groupBy("scope").agg(
        F.map_from_entries(F.collect_list(F.struct("column_name", "m"))).alias("_maps"),
        F.map_from_entries(F.collect_list(F.struct("column_name", "n"))).alias("_sizes"))
    return pivot.select(
        "scope",
        F.array(*[F.coalesce(F.col("_maps")[c], F.create_map().cast("map<string,int>"))
                  for c in spec.CATEGORICALS]).alias("dictionaries"),
        F.array(*[F.coalesce(F.col("_sizes")[c], F.lit(0)) for c in spec.CATEGORICALS]).alias("dict_sizes"))


def feature_standardization_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training mean and sample standard deviation of each of the 21 features."""
    model = logistic.fit(training_rows(prepare(spark, data_dir)), max_iter=0)
    return logistic.standardization_rows(model).select("position", "feature", "mean", "stddev")


def _scored_test(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = prepare(spark, data_dir)
    model = fit_national(rows)
    return logistic.score(model, rows.where(~F.col("in_training")))


def _one_row_auc(spark: SparkSession, scored: DataFrame) -> DataFrame:
    """AUC of the national scope as exactly one row, counts 0 when no labelled row was scored."""
    base = spark.createDataFrame([(NATIONAL,)], "scope string")
    auc = exact_auc(scored)
    return base.join(auc, "scope", "left").select(
        F.coalesce("n_pos", F.lit(0)).cast("long").alias("n_pos"),
        F.coalesce("n_neg", F.lit(0)).cast("long").alias("n_neg"), "auc")


def holdout_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact area under the ROC curve of the national model on labelled test rows."""
    return _one_row_auc(spark, _scored_test(spark, data_dir))


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """True/false positives and negatives of the national model at 0.5."""
    return confusion(_scored_test(spark, data_dir))


def calibration_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted versus observed rain share per tenth of probability."""
    return calibration_bands(_scored_test(spark, data_dir))


def rain_probability_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean held-out probability against the observed share of rain, per place and calendar month.

    A lasting gap between the two shows where and when the model is biased.
    """
    scored = _scored_test(spark, data_dir).where(F.col("label").isNotNull())
    return scored.groupBy("Location", F.month("Date").alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("probability").alias("mean_probability"),
        F.avg("label").alias("yes_share"))


def holdout_brier_score(spark: SparkSession, data_dir: str, bands: int = 10) -> DataFrame:
    """Mean squared error of held-out probabilities, split into reliability, resolution and uncertainty.

    Over labelled national test rows: brier = mean((p - y)^2).  With rows
    grouped in probability bands (tenths), reliability = sum n_k (mean p_k -
    share_k)^2 / N, resolution = sum n_k (share_k - share)^2 / N and
    uncertainty = share (1 - share); brier is close to reliability -
    resolution + uncertainty, exactly so when probabilities are constant
    within bands.  One grouped pass for the bands, one for the totals.
    """
    scored = _scored_test(spark, data_dir).where(F.col("label").isNotNull())
    per_band = calibration_bands(scored, bands=bands)
    totals = scored.agg(F.count(F.lit(1)).alias("n_eval"),
                        F.avg((F.col("probability") - F.col("label")) ** 2).alias("brier"),
                        F.avg("label").alias("share"))
    joined = per_band.crossJoin(F.broadcast(totals))
    return joined.groupBy("n_eval", "brier", "share").agg(
        (F.sum(F.col("n_rows") * (F.col("mean_probability") - F.col("yes_share")) ** 2)
         / F.first("n_eval")).alias("reliability"),
        (F.sum(F.col("n_rows") * (F.col("yes_share") - F.col("share")) ** 2) / F.first("n_eval"))
        .alias("resolution")) \
        .select("n_eval", "brier", "reliability", "resolution",
                (F.col("share") * (F.lit(1.0) - F.col("share"))).alias("uncertainty"))


def national_model_evaluation(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit, save and reload the national model; report held-out AUC and log loss.

    The model is written with the means that fill missing readings, so that
    the stored copy can score raw rows later.  Read back, it must reproduce the
    in-memory scores exactly before the report is made.
    """
    rows = prepare(spark, data_dir)
    model = fit_national(rows)
    path = model_dir or run_dir(spark, "national_model")
    save_model(model, fill_means(spark, data_dir), path)
    reloaded = load_model(spark, path).model
    test = rows.where(~F.col("in_training") & F.col("label").isNotNull())
    both_scores = logistic.score(reloaded, logistic.score(model, test, name="in_memory"), linear="linear")
    scored = stage(both_scores.select("scope", "label", "in_memory", "probability", "linear"), "evaluation")
    mismatches = scored.where(~F.col("in_memory").eqNullSafe(F.col("probability"))).count()
    if mismatches:
        raise RuntimeError(f"reloaded model scores {mismatches} rows differently")
    auc = _one_row_auc(spark, scored)
    quality = scored.agg(F.count(F.lit(1)).alias("n_eval"),
                         F.sum(F.col("label").cast("long")).alias("n_yes"),
                         log_loss().alias("log_loss"))
    n_train = reloaded.table.select("n_train")
    out = n_train.crossJoin(quality).crossJoin(auc)
    both = (F.col("n_pos") > 0) & (F.col("n_neg") > 0)
    return out.select("n_train", "n_eval", "n_yes", F.when(both, F.col("auc")).alias("auc"),
                      F.when(both, F.col("log_loss")).alias("log_loss"))


def batch_rain_scoring(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Score every national cleaned row, training and test alike, and write the scores."""
    rows = prepare(spark, data_dir)
    model = fit_national(rows)
    scored = logistic.score(model, rows).select(
        *KEY, "Location", "in_training", "probability",
        F.when(F.col("probability") > 0.5, "Yes").otherwise("No").alias("predicted"))
    return write_table(scored, output or run_dir(spark, "batch_rain_scoring"))


def out_of_fold_scores(labelled: DataFrame, folds: int = 5) -> DataFrame:
    """scope (the fold), label and probability of every labelled row, from a model that never saw its fold.

    Folds go by key hash.  Every fold's model is fitted in the same optimiser
    passes, and each row is stored once, however many models it trains.
    """
    names = [str(k) for k in range(folds)]
    fold = (row_hash(labelled) % folds).cast("string")
    rows = stage(labelled.select(fold.alias("scope"), "label", *spec.FEATURES), "fold_rows")
    model = logistic.fit(rows, expected=names, trains={k: [other for other in names if other != k] for k in names})
    return stage(logistic.score(model, rows).select("scope", "label", "probability"), "out-of-fold-scores")


def cross_validated_auc(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Five-fold cross-validation of the national model by key hash; AUC per fold."""
    scored = out_of_fold_scores(prepare(spark, data_dir).where(F.col("label").isNotNull()), folds)
    auc = exact_auc(scored, by=["scope"])
    sizes = scored.groupBy("scope").agg(F.count(F.lit(1)).alias("n_eval"))
    total = scored.count()
    return sizes.join(auc, "scope", "left").select(
        F.col("scope").cast("int").alias("fold"), (F.lit(total) - F.col("n_eval")).alias("n_train"),
        "n_eval", "auc")


def per_location_models(spark: SparkSession, data_dir: str, min_per_class: int = 20) -> DataFrame:
    """A separate model for every place with enough labelled training rows, and its quality.

    All places' models are fitted together: the scope is the place.  A place
    is fitted when its training rows hold at least ``min_per_class`` Yes and
    as many No rows.
    """
    rows = prepare(spark, data_dir).withColumn("scope", F.col("Location"))
    train = training_rows(rows)
    sizes = rows.groupBy("scope").agg(
        F.sum((F.col("in_training") & F.col("label").isNotNull()).cast("long")).alias("n_train"),
        F.sum((~F.col("in_training") & F.col("label").isNotNull()).cast("long")).alias("n_eval"),
        F.sum((F.col("in_training") & (F.col("label") == 1.0)).cast("long")).alias("_yes"),
        F.sum((F.col("in_training") & (F.col("label") == 0.0)).cast("long")).alias("_no"))
    eligible = sizes.where((F.col("_yes") >= min_per_class) & (F.col("_no") >= min_per_class)).select("scope")
    # The fit holds one model per such place in memory anyway; sent to every task, their names keep rows from being shuffled.
    model = logistic.fit(train.join(F.broadcast(eligible), "scope", "left_semi"), by="scope", require_all=False)
    scored = logistic.score(model, rows.where(~F.col("in_training")))
    auc = exact_auc(scored).select("scope", "auc")
    mean_p = scored.groupBy("scope").agg(F.avg("probability").alias("mean_probability"))
    fitted = model.table.select("scope", F.lit(True).alias("fitted"))
    out = sizes.join(fitted, "scope", "left").join(auc, "scope", "left").join(mean_p, "scope", "left")
    return out.select(F.col("scope").alias("Location"), F.coalesce("fitted", F.lit(False)).alias("fitted"),
                      "n_train", "n_eval", "auc", "mean_probability")


def leaky_layout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The original 22-feature layout, with RainTomorrow also a feature, merely echoes the label.

    Built as a stock Spark ML pipeline: indexers for five categoricals (the
    label source fifth), vector assembler, scaler and logistic regression.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler

    rows = prepare(spark, data_dir).withColumn(
        "RainTomorrowFilled", F.coalesce(F.col("RainTomorrow"), F.lit(spec.UNKNOWN)))
    cats = list(spec.CATEGORICALS) + ["RainTomorrowFilled"]
    indexer = StringIndexer(inputCols=cats, outputCols=[f"{c}Index" for c in cats],
                            handleInvalid="keep", stringOrderType="frequencyDesc")
    assembler = VectorAssembler(inputCols=[f"{c}Index" for c in cats] + list(spec.NUMERIC_FEATURES),
                                outputCol="features")
    scaler = StandardScaler(inputCol="features", outputCol="scaled", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="scaled", labelCol="label", maxIter=100)
    model = Pipeline(stages=[indexer, assembler, scaler, lr]).fit(training_rows(rows))
    test = rows.where(~F.col("in_training") & F.col("label").isNotNull())
    pred = model.transform(test)
    return pred.agg(F.count(F.lit(1)).alias("n_eval"),
                    F.sum((F.col("prediction") == F.col("label")).cast("long")).alias("n_agree"))


def first_test_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """The national test row with the smallest key, whose probability answers the question."""
    return first_by_key(_split_targets(spark, data_dir).where(~F.col("in_training")), [*KEY, "Location", "target"])


def _split_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, place, target and training flag of the national rows, without cleaning their readings."""
    return national_scope(add_target(distinct_rows(observations(spark, data_dir), ["Location", "RainTomorrow"])))


def scope_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per place: cleaned rows, training and test rows, and labelled counts of each."""
    rows = _split_targets(spark, data_dir)

    def n(cond):
        return F.sum(cond.cast("long"))

    tr, te = F.col("in_training"), ~F.col("in_training")
    return rows.groupBy("Location").agg(
        F.count(F.lit(1)).alias("n_rows"), n(tr).alias("n_train"), n(te).alias("n_test"),
        n(tr & (F.col("target") == "Yes")).alias("n_train_yes"),
        n(tr & (F.col("target") == "No")).alias("n_train_no"),
        n(te & F.col("target").isin("Yes", "No")).alias("n_test_labelled"))


