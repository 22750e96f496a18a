"""Reproducible train/test assignment and row picking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvial import spec
from pluvial.functions.hashing import in_training, row_hash


def assign_split(df: DataFrame, seed: int = spec.SPLIT_SEED, name: str = "in_training",
                 keep_hash: bool = False) -> DataFrame:
    """Add a boolean training flag from a hash of each row's key.

    About 80% of rows train.  A row's part depends only on its own key and the
    seed, never on partitioning, scope or other rows, so every job that splits
    the same rows agrees without a shuffle.
    """
    h = row_hash(df, seed)
    out = df.withColumn("_split_hash", h).withColumn(name, in_training(F.col("_split_hash")))
    return out if keep_hash else out.drop("_split_hash")


def train_test_split(df: DataFrame, seed: int = spec.SPLIT_SEED) -> tuple[DataFrame, DataFrame]:
    """The two parts of :func:`assign_split` as separate DataFrames."""
    flagged = assign_split(df, seed)
    return (flagged.where("in_training").drop("in_training"),
            flagged.where("NOT in_training").drop("in_training"))


def first_by_key(df: DataFrame, cols: Sequence[str], order_by: Sequence[str] = spec.ROW_KEY) -> DataFrame:
    """The row with the smallest ``order_by`` key, as one row of ``cols``.

    An aggregate (``min_by`` on a struct), not a global sort: each partition
    keeps its own minimum and only those meet in the final step.  No row when
    ``df`` is empty.
    """
    picked = df.agg(F.min_by(F.struct(*[F.col(c) for c in cols]),
                             F.struct(*[F.col(c) for c in order_by])).alias("_first"))
    return picked.where(F.col("_first").isNotNull()).select("_first.*")
