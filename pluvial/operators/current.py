"""Latest-arrival-wins reduction of a feed to its current table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvial import spec


def latest_per_key(df: DataFrame, keys: Sequence[str] = spec.DAY_KEY,
                   order: str = "received_at") -> DataFrame:
    """One row per key: the row with the greatest ``order`` value.

    Written as ``max_by`` over a struct, an aggregate with a map-side partial
    step: re-sends and exact repeats collapse before the shuffle, and the
    shuffle spreads by (station, day), which no single place can dominate.
    Rows equal in key and ``order`` must be copies of each other.
    """
    rest = [c for c in df.columns if c not in keys]
    packed = df.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in rest]), F.col(order)).alias("_row"))
    return packed.select(*[F.col(k) for k in keys], *[F.col(f"_row.{c}").alias(c) for c in rest]) \
        .select(*df.columns)
