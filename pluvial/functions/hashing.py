"""Deterministic row hashing for reproducible, partition-independent splits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

from pluvial import spec


def epoch_micros(df: DataFrame, column: str) -> Column:
    """Whole microseconds since 1970-01-01 00:00:00 of a timestamp column.

    For a wall-clock (NTZ) timestamp this is its stored value and does not
    depend on the session time zone.
    """
    dtype = df.schema[column].dataType
    if isinstance(dtype, TimestampNTZType):
        return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `{column}`)")
    if isinstance(dtype, TimestampType):
        return F.unix_micros(F.col(column))
    raise TypeError(f"{column} is {dtype}, not a timestamp")


def row_hash(df: DataFrame, seed: int = spec.SPLIT_SEED) -> Column:
    """Unsigned 32-bit hash of '<seed>|station_id|Date|received_at micros'."""
    s = F.concat_ws(
        "|",
        F.lit(str(seed)),
        F.col("station_id").cast("string"),
        F.date_format(F.col("Date"), "yyyy-MM-dd"),
        epoch_micros(df, "received_at").cast("string"),
    )
    return text_hash(s)


def text_hash(text: Column) -> Column:
    """Unsigned 32-bit hash of a text: the first eight hex digits of its MD5 digest."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def in_training(h: Column,
                buckets: int = spec.SPLIT_BUCKETS,
                train_buckets: int = spec.SPLIT_TRAIN_BUCKETS) -> Column:
    """True for the training part: hash bucket below the training share."""
    return (h % F.lit(buckets)) < F.lit(train_buckets)
