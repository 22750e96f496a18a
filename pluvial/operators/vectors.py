"""ML vector helpers: unpack class probabilities into plain columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def vector_as_array(df: DataFrame, column: str, name: str) -> DataFrame:
    """Add ``name``: the ML vector ``column`` as an array of doubles (a JVM function, no Python UDF)."""
    return df.withColumn(name, vector_to_array(F.col(column)))


def array_to_columns(df: DataFrame, column: str, names: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """One column per array position, named in order; positions past the end give null."""
    return df.select(*keep, *[F.try_element_at(F.col(column), F.lit(i + 1)).alias(n) for i, n in enumerate(names)])
