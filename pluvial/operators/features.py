"""Feature preparation per scope: category dictionaries and standardisation.

A *scope* is a set of rows that gets its own model (the whole country, one
place, one cross-validation fold).  Every statistic here is computed for all
scopes in one grouped Spark aggregate, so many models cost one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pluvial import spec


def stack_categories(df: DataFrame, cols: Sequence[str] = spec.CATEGORICALS,
                     by: Sequence[str] = ("scope",)) -> DataFrame:
    """Long form: one row per input row and categorical column (``column_name``, ``value``)."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])
    return df.select(*by, F.inline(pairs))


def category_dictionaries(train: DataFrame, cols: Sequence[str] = spec.CATEGORICALS,
                          by: Sequence[str] = ("scope",)) -> DataFrame:
    """Category-to-number dictionaries from training rows, per scope.

    Rows: scope, column_name, value, n_train, category_index.  Values rank by
    falling training count from 0; equal counts go by code-point order of the
    value.  The ranking window is partitioned by (scope, column), whose size
    is the number of distinct values, never the number of rows.
    """
    counts = stack_categories(train, cols, by).groupBy(*by, "column_name", "value") \
        .agg(F.count(F.lit(1)).alias("n_train"))
    w = Window.partitionBy(*by, "column_name").orderBy(F.col("n_train").desc(), F.col("value").asc())
    return counts.withColumn("category_index", (F.row_number().over(w) - 1).cast("int"))


def encode_category(c: Column, mapping: Column, size: Column) -> Column:
    """Dictionary index of a value as double; unseen values get the dictionary size."""
    return F.coalesce(F.try_element_at(mapping, c), size).cast("double")


def feature_columns(cols_cat: Sequence[str] = spec.CATEGORICALS,
                    cols_num: Sequence[str] = spec.NUMERIC_FEATURES) -> list[Column]:
    """Raw feature expressions in vector order, given dictionary maps joined as columns.

    Expects ``dictionaries`` (array of maps) and ``dict_sizes`` (array of int)
    from a model row joined to the data.
    """
    out = [encode_category(F.col(c), F.col("dictionaries")[i], F.col("dict_sizes")[i])
           for i, c in enumerate(cols_cat)]
    out += [F.col(c).cast("double") for c in cols_num]
    return out


def standardized(features: list[Column]) -> list[Column]:
    """(x - mean) / stddev per feature, 0 when the deviation is 0 or undefined.

    Expects ``means`` and ``stds`` arrays from a model row joined to the data.
    """
    out = []
    for i, f in enumerate(features):
        sd = F.col("stds")[i]
        out.append(F.when(sd > 0, (f - F.col("means")[i]) / sd).otherwise(F.lit(0.0)))
    return out
