"""A rain model stored with everything that scoring raw observations needs.

One Parquet row per scope: category dictionaries, standardisation statistics,
coefficients and the means that fill missing readings.  A loaded copy scores new
rows without the data that it was trained on.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvial import spec
from pluvial.operators import logistic
from pluvial.operators.clean import fill_categories, fill_with_means, parse_numbers
from pluvial.sources.tables import write_table


@dataclass
class SavedModel:
    """A fitted model and the one-row table of its fill means."""

    model: logistic.ScopedLogisticModel
    means: DataFrame

    def score(self, raw: DataFrame, scope: str) -> DataFrame:
        """Raw observations, readings still text, with the Yes probability of one scope's model."""
        filled = fill_with_means(parse_numbers(raw), spec.NUMERIC_FEATURES, self.means)
        rows = fill_categories(filled).withColumn("scope", F.lit(scope))
        return logistic.score(self.model, rows)


def save_model(model: logistic.ScopedLogisticModel, means: DataFrame, path: str) -> None:
    """Write the model and the ``mean_<column>`` row that filled its training data."""
    write_table(model.table.crossJoin(F.broadcast(means)), path, mode="errorifexists")


def load_model(spark: SparkSession, path: str) -> SavedModel:
    """The model stored under ``path``."""
    stored = spark.read.parquet(path)
    table = stored.select(*logistic.MODEL_SCHEMA.fieldNames())
    means = stored.select(*[f"mean_{c}" for c in spec.NUMERIC_FEATURES]).limit(1)  # the same in every row
    return SavedModel(logistic.ScopedLogisticModel(table=table, dictionaries=None), means)
