"""Place filters and the one-place-or-whole-country scope."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_equals(df: DataFrame, column: str, value: str | None) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly; null never matches."""
    if value is None:
        return df.where(F.lit(False))
    return df.where(F.col(column) == F.lit(value))


def filter_in(df: DataFrame, column: str, values: Sequence[str | None]) -> DataFrame:
    """Rows whose ``column`` is one of ``values``; null never matches, an empty list keeps nothing."""
    wanted = sorted({v for v in values if v is not None})
    if not wanted:
        return df.where(F.lit(False))
    return df.where(F.col(column).isin(wanted))


def value_found(df: DataFrame, column: str, value: str | None) -> DataFrame:
    """One row, one boolean column ``found``: does ``value`` occur in ``column``?"""
    cond: Column = F.col(column) == F.lit(value) if value is not None else F.lit(False)
    return df.agg(F.coalesce(F.max(cond), F.lit(False)).alias("found"))


def scope_or_all(df: DataFrame, column: str, value: str | None) -> DataFrame:
    """The rows of ``value`` if it occurs, else every row with a non-null ``column``.

    Adds ``matched`` (the same for every row).  The existence test is a
    one-row aggregate joined as a broadcast; nothing is collected to the
    driver, and the whole decision stays inside one plan.
    """
    flag = value_found(df, column, value).withColumnRenamed("found", "matched")
    joined = df.crossJoin(F.broadcast(flag))
    keep = F.col(column).isNotNull() & (~F.col("matched") | (F.col(column) == F.lit(value)))
    return joined.where(keep)
