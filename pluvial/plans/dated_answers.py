"""Rain requests answered for their own date, with what was known when they were asked.

Requests and arriving reports are put on one time line per place and day.  A report
adds its probability to its place's total, and takes away that of the version it
replaces; a request reads the total at its moment.  No request is paired with the
stations it covers, so the work grows with requests plus reports.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pluvial import spec
from pluvial.operators.clean import without_copies
from pluvial.operators.logistic import ModelFitError
from pluvial.plans.history import model_before
from pluvial.plans.modelling import NATIONAL
from pluvial.session import run_dir
from pluvial.sources.tables import observations, read_table, stage, write_table

#: A request uses reports of its own date and of this many days before it.
DAYS_BACK = 7


def scored_versions(raw: DataFrame, years: list[int], models: str) -> DataFrame:
    """Every version of a report with the probability of each yearly model that a request may ask of it.

    A year's model knows what had arrived by its first day; where that cannot
    train one, the probability is null.
    """
    rows = without_copies(raw.select(*spec.ROW_KEY, "Location", *spec.FEATURES))
    parts = []
    for year in years:
        asked = rows.where(F.col("Date").between(F.lit(f"{year}-01-01").cast("date") - DAYS_BACK,
                                                 F.lit(f"{year}-12-31").cast("date")))
        try:
            scored = model_before(raw, f"{year}-01-01 00:00:00", f"{models}/{year}").score(asked, NATIONAL)
        except ModelFitError:
            scored = asked.withColumn("probability", F.lit(None).cast("double"))
        parts.append(scored.select(*spec.ROW_KEY, "Location", "probability", F.lit(year).alias("year")))
    return reduce(DataFrame.unionByName, parts)


def changes(versions: DataFrame) -> DataFrame:
    """What each version adds to, and takes from, the totals of its place (and of null, the whole country)."""
    order = Window.partitionBy("year", "station_id", "Date").orderBy("received_at")  # one report's versions
    both = versions.withColumn("old", F.lag(F.struct("Location", "probability")).over(order))
    parts = F.array(F.struct("Location", F.lit(1).alias("n"), F.col("probability").alias("p")),
                    F.struct(F.col("old.Location").alias("Location"), F.lit(-1).alias("n"), (-F.col("old.probability")).alias("p")))
    placed = both.select("year", "Date", F.col("received_at").alias("at"), F.inline(parts)).where("Location IS NOT NULL")
    return placed.unionByName(placed.withColumn("Location", F.lit(None).cast("string"))).withColumnRenamed("Location", "place")


def answer_requests(requests: DataFrame, versions: DataFrame) -> DataFrame:
    """One answer per request: request_id, scope, matched, forecast_date, n_stations and probability."""
    days = F.sequence(F.to_date("requested_at") - DAYS_BACK, F.to_date("requested_at"))
    by_day = requests.select("request_id", "city", F.year("requested_at").alias("year"), F.col("requested_at").alias("at"),
                             F.explode(days).alias("Date"))
    asked = (by_day.where("city IS NOT NULL").withColumn("place", F.col("city"))
             .unionByName(by_day.withColumn("place", F.lit(None).cast("string"))))
    line = changes(versions).unionByName(asked, allowMissingColumns=True)
    # The frame ends with all rows of the same moment: what arrives at it is known.
    until = Window.partitionBy("year", "place", "Date").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    known = (line.withColumns({"n_stations": F.sum("n").over(until), "total": F.sum("p").over(until)})
             .where("request_id IS NOT NULL AND n_stations > 0"))
    best = known.groupBy("request_id").agg(F.max(F.struct(
        F.col("place").isNotNull().alias("matched"), "Date", "n_stations", "total")).alias("best"))
    matched = F.coalesce("best.matched", F.lit(False))
    return requests.join(best, "request_id", "left").select(
        "request_id", F.when(matched, F.col("city")).otherwise(NATIONAL).alias("scope"), matched.alias("matched"),
        F.date_add("best.Date", 1).alias("forecast_date"), F.coalesce("best.n_stations", F.lit(0)).cast("long").alias("n_stations"),
        (F.col("best.total") / F.col("best.n_stations")).alias("probability"))


def dated_request_answers(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Answer every stored request for its own date and write the answers, one row per request_id.

    What arrives after a request never changes its answer.  One model is fitted per
    calendar year of requests.
    """
    output = output or run_dir(spark, "dated_request_answers")
    requests = read_table(spark, data_dir, "forecast_requests").select("request_id", "city", "requested_at")
    years = sorted(r[0] for r in requests.select(F.year("requested_at")).distinct().collect())
    if not years:
        years = [1970]
    versions = stage(scored_versions(observations(spark, data_dir), years, f"{output}/models"), "scored-versions")
    return write_table(answer_requests(requests, versions), f"{output}/answers")
