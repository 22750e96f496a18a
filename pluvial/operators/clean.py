"""Table cleaning: exact-duplicate removal, text parsing and missing-value filling.

Every function takes and returns a DataFrame and names no weather column
unless it is passed one; the defaults come from ``pluvial.spec``.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvial import spec
from pluvial.functions.parse import number_of
from pluvial.sources.tables import stage

#: Hashes of repeated keys that are sent to every task, about 100 MB.
MAX_REPEATED_KEYS = 4_000_000


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """Keep one copy of rows equal in every column (nulls equal, text exact).

    One shuffle on the hash of the whole row: a hot key cannot concentrate it,
    and partial deduplication runs before the exchange.
    """
    return df.dropDuplicates()


def distinct_rows(df: DataFrame, cols: Sequence[str], key: Sequence[str] = spec.ROW_KEY) -> DataFrame:
    """The deduplicated rows projected to ``key`` and ``cols``.

    Valid when rows equal in ``key`` are copies of each other, as the feed
    guarantees for (station_id, Date, received_at): deduplicating the narrow
    projection then gives exactly the projected deduplicated rows, and the
    shuffle carries a few columns instead of whole rows.  Rows are dealt by key
    before copies go: few copies meet in one reading task, which would otherwise
    hold, and beyond its memory sort, every row it reads.
    """
    keep = list(dict.fromkeys([*key, *cols]))
    return df.select(*keep).repartition(*key).distinct()


def without_copies(df: DataFrame, key: Sequence[str] = spec.ROW_KEY) -> DataFrame:
    """``df`` without repeated rows, where rows equal in ``key`` are copies of each other.

    Only a hash of each key is shuffled, to find the keys that occur again; a row
    of any other key stays where it was read.  A feed with more than
    ``MAX_REPEATED_KEYS`` of them is shuffled whole.
    """
    named = df.withColumn("_key", F.xxhash64(*key))
    repeated = stage(named.groupBy("_key").count().where("count > 1").select("_key"), "repeated-keys")
    if repeated.count() > MAX_REPEATED_KEYS:
        return distinct_rows(df, df.columns, key)
    once = named.join(F.broadcast(repeated), "_key", "left_anti")
    again = named.join(F.broadcast(repeated), "_key", "left_semi")
    return once.drop("_key").unionByName(distinct_rows(again.drop("_key"), df.columns, key)).select(*df.columns)


def parse_numbers(df: DataFrame, cols: Sequence[str] = spec.READINGS) -> DataFrame:
    """Parse text columns into doubles in place; junk and missing tokens become null.

    The rule is that of ``functions.parse.parse_number``.  Readings repeat a few
    hundred texts, so each batch parses its distinct texts once.
    """
    cols = list(cols)

    @F.arrow_udf(", ".join(f"c{i} double" for i in range(len(cols))))
    def numbers(*texts: pa.Array) -> pa.Array:
        coded = [t.dictionary_encode() for t in texts]
        parsed = [pa.array(map(number_of, c.dictionary.to_pylist()), pa.float64()).take(c.indices) for c in coded]
        return pa.StructArray.from_arrays(parsed, [f"c{i}" for i in range(len(parsed))])

    parsed = df.withColumn("_numbers", numbers(*[F.col(c).cast("string") for c in cols]))
    return parsed.withColumns({c: F.col("_numbers")[f"c{i}"] for i, c in enumerate(cols)}).drop("_numbers")


def column_means(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row: ``mean_<c>`` for every column, over non-null values.

    A single aggregate for all columns, partial sums map-side.
    """
    return df.agg(*[F.avg(c).alias(f"mean_{c}") for c in cols])


def fill_with_means(df: DataFrame, cols: Sequence[str], means: DataFrame | None = None) -> DataFrame:
    """Replace nulls by the column mean, or 0.0 when the column has no value.

    ``means`` is a one-row table from :func:`column_means`; by default it is
    taken over ``df`` itself.  It joins as a one-row broadcast, so the plan
    never collects a value to the driver.  NaN is a value and stays NaN.
    """
    if means is None:
        means = column_means(df, cols)
    means = means.select(*[F.col(f"mean_{c}") for c in cols])
    joined = df.crossJoin(F.broadcast(means))
    filled = joined.withColumns({
        c: F.coalesce(F.col(c), F.col(f"mean_{c}"), F.lit(0.0)) for c in cols
    })
    return filled.drop(*[f"mean_{c}" for c in cols])


def fill_categories(df: DataFrame, cols: Sequence[str] = spec.CATEGORICALS,
                    value: str = spec.UNKNOWN) -> DataFrame:
    """Replace null text with a category name; every other text is kept as sent."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(value)) for c in cols})


def add_target(df: DataFrame, source: str = spec.LABEL_SOURCE, name: str = spec.TARGET,
               fill: str = spec.UNKNOWN) -> DataFrame:
    """Add the label column: a copy of ``source`` with null named ``fill``."""
    return df.withColumn(name, F.coalesce(F.col(source), F.lit(fill)))


def clean_observations(raw: DataFrame, means: DataFrame | None = None) -> DataFrame:
    """Raw observations to the cleaned model table.

    Exact repeats go first, readings are parsed, every null numeric feature
    (PXW included) takes its national mean over all remaining rows, null
    categories become ``unknown`` and ``target`` copies ``RainTomorrow``.
    No row is dropped.  Mean and fill read the same deduplicated exchange, so
    the raw table is scanned and shuffled once.
    """
    parsed = parse_numbers(drop_exact_duplicates(raw), spec.READINGS)
    filled = fill_with_means(parsed, spec.NUMERIC_FEATURES, means)
    return add_target(fill_categories(filled, spec.CATEGORICALS))


CLEAN_COLUMNS = (
    "station_id", "Date", "received_at", "Location", *spec.READINGS,
    *spec.CATEGORICALS, "RainTomorrow", "target", "RISK_MM", "PXW", "source_file", "remarks",
)
