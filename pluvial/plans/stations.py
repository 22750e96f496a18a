"""Station register checks and reporting completeness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pluvial.functions.parse import parse_number, strip_space
from pluvial.operators.clean import distinct_rows
from pluvial.plans.climate import current_rows
from pluvial.sources.tables import observations, read_table


def _count(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def station_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: first and last day, days reported, days missing in between, missing rainfall."""
    cur = current_rows(spark, data_dir, ["Rainfall"])
    out = cur.groupBy("station_id").agg(
        F.min("Date").alias("first_date"), F.max("Date").alias("last_date"),
        F.count(F.lit(1)).alias("n_days"), _count(parse_number(F.col("Rainfall")).isNull()).alias("rainfall_missing"))
    span = F.datediff("last_date", "first_date") + 1
    return out.select("station_id", "first_date", "last_date", "n_days",
                      (span - F.col("n_days")).cast("long").alias("missing_days"), "rainfall_missing")


def date_gaps_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run of missing days inside each station's reporting period."""
    cur = current_rows(spark, data_dir, [], by_station=True)
    w = Window.partitionBy("station_id").orderBy("Date")
    rows = cur.select("station_id", "Date", F.lead("Date").over(w).alias("next"))
    gaps = rows.where(F.datediff("next", "Date") > 1)
    return gaps.select("station_id", F.date_add("Date", 1).alias("gap_start"), F.date_sub("next", 1).alias("gap_end"),
                       (F.datediff("next", "Date") - 1).cast("int").alias("gap_days"))


def station_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reporting station: registered or not, its home place, rows, rows sent under another place.

    Rows are first counted per (station, place as sent), so the register join
    sees a handful of rows per station.
    """
    dedup = distinct_rows(observations(spark, data_dir), ["Location"])
    per = dedup.groupBy("station_id", "Location").agg(F.count(F.lit(1)).alias("n"))
    reg = read_table(spark, data_dir, "stations").select("station_id", F.col("location").alias("home_location"),
                                                         F.lit(True).alias("_known"))
    joined = per.join(reg, "station_id", "left")
    mismatch = F.col("Location").isNull() | F.col("home_location").isNull() \
        | (F.col("Location") != F.col("home_location"))
    return joined.groupBy("station_id").agg(
        F.coalesce(F.max("_known"), F.lit(False)).alias("known"), F.max("home_location").alias("home_location"),
        F.sum("n").alias("n_rows"), F.sum(F.when(mismatch, F.col("n")).otherwise(0)).cast("long")
        .alias("n_location_mismatch"))


def location_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per known location: registered stations, current days of those stations and their date range."""
    cur = current_rows(spark, data_dir, [])
    per_station = cur.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("Date").alias("first"), F.max("Date").alias("last"))
    stations = read_table(spark, data_dir, "stations").select("station_id", "location")
    per_loc = stations.join(per_station, "station_id", "left").groupBy("location").agg(
        F.count(F.lit(1)).alias("n_stations"), F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_rows"),
        F.min("first").alias("first_date"), F.max("last").alias("last_date"))
    locations = read_table(spark, data_dir, "locations").select("location", "state")
    return locations.join(per_loc, "location", "left").select(
        "location", "state", F.coalesce("n_stations", F.lit(0)).cast("long").alias("n_stations"),
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"), "first_date", "last_date")


def location_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place names as sent that match a known location only after trimming and case folding."""
    per = distinct_rows(observations(spark, data_dir), ["Location"]).where(F.col("Location").isNotNull()) \
        .groupBy("Location").agg(F.count(F.lit(1)).alias("n_rows"))
    known = read_table(spark, data_dir, "locations").select(F.col("location").alias("canonical"))
    exact = per.join(known, per["Location"] == known["canonical"], "left_anti")
    folded = exact.join(known, F.lower(strip_space(F.col("Location"))) == F.lower(F.col("canonical")))
    return folded.select("Location", "canonical", "n_rows")


STATION_COMPLETENESS_SQL = """
SELECT station_id, min(Date) AS first_date, max(Date) AS last_date, count(*) AS n_days,
       (max(Date) - min(Date) + 1) - count(*) AS missing_days,
       count(*) FILTER (WHERE r IS NULL) AS rainfall_missing
FROM (SELECT station_id, Date, {rain} AS r FROM {cur}) GROUP BY station_id
"""

STATION_REFERENCE_CHECK_SQL = """
SELECT o.station_id, s.station_id IS NOT NULL AS known, s.location AS home_location, count(*) AS n_rows,
       count(*) FILTER (WHERE o.Location IS NULL OR s.location IS NULL OR o.Location <> s.location)
         AS n_location_mismatch
FROM (SELECT DISTINCT * FROM observations) o LEFT JOIN stations s USING (station_id)
GROUP BY o.station_id, s.station_id, s.location
"""

LOCATION_COVERAGE_SQL = """
SELECT l.location, l.state, count(DISTINCT s.station_id) AS n_stations, count(c.station_id) AS n_rows,
       min(c.Date) AS first_date, max(c.Date) AS last_date
FROM locations l LEFT JOIN stations s ON s.location = l.location
LEFT JOIN {cur} c ON c.station_id = s.station_id
GROUP BY l.location, l.state
"""

DATE_GAPS_PER_STATION_SQL = """
SELECT station_id, Date + 1 AS gap_start, nxt - 1 AS gap_end, CAST(nxt - Date - 1 AS INTEGER) AS gap_days
FROM (SELECT station_id, Date, lead(Date) OVER (PARTITION BY station_id ORDER BY Date) AS nxt FROM {cur})
WHERE nxt - Date > 1
"""


def _fill(sql: str) -> str:
    from pluvial.plans.climate import _current_sql
    from pluvial.plans.cleaning import parsed_sql
    return sql.format(cur=_current_sql("*"), rain=parsed_sql("Rainfall"))


STATION_COMPLETENESS_SQL = _fill(STATION_COMPLETENESS_SQL)
LOCATION_COVERAGE_SQL = _fill(LOCATION_COVERAGE_SQL)
DATE_GAPS_PER_STATION_SQL = _fill(DATE_GAPS_PER_STATION_SQL)
