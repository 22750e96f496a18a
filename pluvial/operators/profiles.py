"""Profiles of numeric columns that are kept up to date month by month.

A profile is a mergeable quantile sketch.  Each stored month carries its own
results and a sketch of everything up to its end, so the next month needs the
last stored one and its own rows, and no later month changes an earlier result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

#: Sketch size: ranks are off by about 0.2 % of the values, in some 30 kB a column and month.
SKETCH_SIZE = 2000
#: Distributions are compared at this many evenly spaced ranks.
COMPARED_RANKS = 400


def _quantiles(sketch: str, ranks: Sequence[float]) -> Column:
    return F.kll_sketch_get_quantile_double(F.col(sketch), F.array(*[F.lit(float(r)) for r in ranks]))


def largest_gap(a: str, b: str) -> Column:
    """The largest difference between two sketched distribution functions.

    Each is taken as COMPARED_RANKS equal steps.  In order of value, a's steps count up
    and b's down; the difference is read wherever the value changes.
    """
    middles = [(i + 0.5) / COMPARED_RANKS for i in range(COMPARED_RANKS)]

    def steps(sketch: str, by: int) -> Column:
        return F.transform(_quantiles(sketch, middles), lambda q: F.struct(q.alias("at"), F.lit(by).alias("by")))

    def add(so_far: Column, step: Column) -> Column:
        ended = F.when(so_far["at"] != step["at"], F.abs(so_far["height"])).otherwise(0)
        return F.struct(step["at"].alias("at"), (so_far["height"] + step["by"]).alias("height"),
                        F.greatest(so_far["gap"], ended).alias("gap"))

    start = F.struct(F.lit(0.0).alias("at"), F.lit(0).alias("height"), F.lit(0).alias("gap"))
    return F.aggregate(F.array_sort(F.concat(steps(a, 1), steps(b, -1))), start, add, lambda end: end["gap"] / COMPARED_RANKS)


def stored_months(spark, path: str) -> DataFrame | None:
    """The months stored under ``path``, or None before the first."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def month_profiles(rows: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per month and column: n_rows, n_values and a sketch of the values, in one pass."""
    wide = rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.count(c).alias(f"n_{c}") for c in cols],
        *[F.kll_sketch_agg_double(c, SKETCH_SIZE).alias(f"sketch_{c}") for c in cols])
    return wide.select("month", "n_rows", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n_{c}").alias("n_values"), F.col(f"sketch_{c}").alias("sketch"))
        for c in cols])))


def add_months(rows: DataFrame, cols: Sequence[str], path: str) -> None:
    """Store the profile of every month of ``rows`` (month and ``cols``) after the last stored one.

    Months are added whole and in order; those up to the last stored one are left as they are.
    """
    stored = stored_months(rows.sparkSession, path)
    new = month_profiles(rows, cols)
    if stored is not None:
        last = stored.agg(F.max("month")).first()[0]
        before = stored.where(F.col("month") == F.lit(last)).select(
            "month", F.lit(None).cast("long").alias("n_rows"), "column_name",
            (F.col("n_earlier") + F.col("n_values")).alias("n_values"), F.col("so_far").alias("sketch"))
        new = new.where(F.col("month") > F.lit(last)).unionByName(before)
    by_month = Window.partitionBy("column_name").orderBy("month")  # one small row a month
    earlier = by_month.rowsBetween(Window.unboundedPreceding, -1)
    merged = new.withColumns({
        "n_earlier": F.coalesce(F.sum("n_values").over(earlier), F.lit(0)),
        "earlier": F.kll_merge_agg_double("sketch", SKETCH_SIZE).over(earlier),
        "so_far": F.kll_merge_agg_double("sketch", SKETCH_SIZE).over(by_month.rowsBetween(Window.unboundedPreceding, 0)),
    }).where("n_rows IS NOT NULL")
    known = F.col("n_values") > 0
    (merged.withColumns({"quartiles": F.when(known, _quantiles("sketch", (0.25, 0.5, 0.75))),
                         "drift": F.when(known & (F.col("n_earlier") > 0), largest_gap("sketch", "earlier"))})
     .select("month", "column_name", "n_rows", "n_values", *[F.col("quartiles")[i].alias(q) for i, q in
                                                             enumerate(("q25", "q50", "q75"))],
             "n_earlier", "drift", "so_far")
     .write.mode("append").parquet(path))
