"""Climate summaries over the current table (latest arrival per station and day).

Per-station sequences (streaks, rolling sums, next-day labels, gaps) use
windows partitioned by station: a partition holds one station's days, which
grow with the time span, not with the number of stations or places, so a hot
place spreads over its many stations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pluvial import spec
from pluvial.functions.parse import parse_number
from pluvial.operators.current import latest_per_key
from pluvial.sources.tables import observations, read_table


def _count(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def current_rows(spark: SparkSession, data_dir: str, cols: Sequence[str] | None = None,
                 by_station: bool = False) -> DataFrame:
    """The current table: one row per (station_id, Date), the latest arrival.

    Only ``cols`` (plus the key and arrival time) are carried through the
    shuffle.  Equal to the final table of the incremental upsert load, which
    does not depend on batch boundaries.  ``by_station`` brings each station's
    rows together first, so that windows per station need no further shuffle.
    Plain aggregates do better without it: their second shuffle moves totals only.
    """
    raw = observations(spark, data_dir)
    if cols is not None:
        keep = list(dict.fromkeys([*spec.DAY_KEY, "received_at", *cols]))
        raw = raw.select(*keep)
    if by_station:
        raw = raw.repartition("station_id")
    return latest_per_key(raw, spec.DAY_KEY, "received_at")


def location_monthly_climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per place and calendar month: days, labelled days, rain-day share, mean rainfall and max temperature."""
    cur = current_rows(spark, data_dir, ["Location", "RainToday", "Rainfall", "MaxTemp"])
    labelled = F.col("RainToday").isin("Yes", "No")
    out = cur.where(F.col("Location").isNotNull()).groupBy("Location", F.month("Date").alias("month")).agg(
        F.count(F.lit(1)).alias("n_days"), _count(labelled).alias("n_labelled"),
        _count(F.col("RainToday") == "Yes").alias("_yes"),
        F.avg(parse_number(F.col("Rainfall"))).alias("mean_rainfall"),
        F.avg(parse_number(F.col("MaxTemp"))).alias("mean_max_temp"))
    share = F.when(F.col("n_labelled") > 0, F.col("_yes") / F.col("n_labelled"))
    return out.select("Location", "month", "n_days", "n_labelled", share.alias("rain_day_share"),
                      "mean_rainfall", "mean_max_temp")


def national_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day across all stations: reports, rain days, mean and largest rainfall."""
    cur = current_rows(spark, data_dir, ["RainToday", "Rainfall"])
    rain = parse_number(F.col("Rainfall"))
    return cur.groupBy("Date").agg(
        F.count(F.lit(1)).alias("n_stations"), _count(F.col("RainToday") == "Yes").alias("n_rain_days"),
        F.avg(rain).alias("mean_rainfall"), F.max(rain).alias("max_rainfall"))


def rain_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's longest run of consecutive rainy days and where it starts.

    Gaps and islands: over a station's days in order, the day number minus the
    rainy days so far is constant within a run and differs between runs.
    """
    cur = current_rows(spark, data_dir, ["RainToday"], by_station=True)
    wet = F.coalesce(F.col("RainToday") == "Yes", F.lit(False))
    w = Window.partitionBy("station_id").orderBy("Date")
    runs = cur.withColumn("_run", F.when(wet, F.unix_date("Date") - F.count_if(wet).over(w))) \
        .groupBy("station_id", "_run").agg(F.count(F.lit(1)).cast("int").alias("len"), F.min("Date").alias("start"))
    # A station's other days form a group without a run number, which keeps dry stations in the result.
    run = F.when(F.col("_run").isNotNull(), F.struct((-F.col("len")).alias("minus"), "start"))
    return runs.groupBy("station_id").agg(F.min(run).alias("b")).select(
        "station_id", F.coalesce(-F.col("b.minus"), F.lit(0)).alias("longest_run"), F.col("b.start").alias("run_start"))


def rolling_rainfall_7day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station-day's rainfall total over the seven calendar days ending that day."""
    cur = current_rows(spark, data_dir, ["Rainfall"], by_station=True).withColumn("_rain", parse_number(F.col("Rainfall")))
    w = Window.partitionBy("station_id").orderBy(F.unix_date("Date")).rangeBetween(-6, 0)
    return cur.select("station_id", "Date", F.sum("_rain").over(w).alias("rain_7d"),
                      F.count("_rain").over(w).cast("int").alias("n_values"))


def next_day_label_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each day's rain-tomorrow label and amount from the station's next-day row."""
    cur = current_rows(spark, data_dir, ["RainTomorrow", "RainToday", "Rainfall"], by_station=True)
    w = Window.partitionBy("station_id").orderBy("Date")
    nxt = F.lead(F.struct("Date", "RainToday", "Rainfall")).over(w)
    rows = cur.select("station_id", "Date", "RainTomorrow", nxt.alias("n"))
    has_next = F.col("n.Date") == F.date_add("Date", 1)
    label = F.when(has_next & F.col("n.RainToday").isin("Yes", "No"), F.col("n.RainToday"))
    risk = F.when(has_next, parse_number(F.col("n.Rainfall")))
    return rows.select("station_id", "Date", "RainTomorrow", label.alias("derived_label"),
                       risk.alias("derived_risk_mm"))


def label_next_day_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: day pairs whose RainTomorrow and next-day RainToday are both Yes/No, and agreements."""
    cur = current_rows(spark, data_dir, ["RainTomorrow", "RainToday"], by_station=True)
    w = Window.partitionBy("station_id").orderBy("Date")
    nxt = F.lead(F.struct("Date", "RainToday")).over(w)
    rows = cur.select("station_id", "Date", "RainTomorrow", nxt.alias("n"))
    pair = (F.col("n.Date") == F.date_add("Date", 1)) & F.col("RainTomorrow").isin("Yes", "No") \
        & F.col("n.RainToday").isin("Yes", "No")
    pair = F.coalesce(pair, F.lit(False))
    return rows.groupBy("station_id").agg(
        _count(pair).alias("n_pairs"), _count(pair & (F.col("RainTomorrow") == F.col("n.RainToday"))).alias("n_agree"))


def top_wet_locations(spark: SparkSession, data_dir: str, k: int = 10, min_labelled: int = 100) -> DataFrame:
    """The ten places with the highest share of rainy days among labelled days (top-k report)."""
    cur = current_rows(spark, data_dir, ["Location", "RainToday"]).where(F.col("Location").isNotNull())
    per = cur.groupBy("Location").agg(_count(F.col("RainToday").isin("Yes", "No")).alias("n_labelled"),
                                      _count(F.col("RainToday") == "Yes").alias("_yes"))
    per = per.where(F.col("n_labelled") >= min_labelled) \
        .withColumn("share", F.col("_yes") / F.col("n_labelled"))
    top = per.orderBy(F.col("share").desc(), F.col("Location").asc()).limit(k)
    # At most k rows: the ranking window is bounded by k.
    w = Window.orderBy(F.col("share").desc(), F.col("Location").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "Location", "n_labelled", "share")


def wind_direction_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per place: share of days per gust direction (exact text, null its own value)."""
    cur = current_rows(spark, data_dir, ["Location", "WindGustDir"]).where(F.col("Location").isNotNull())
    counts = cur.groupBy("Location", "WindGustDir").agg(F.count(F.lit(1)).alias("n_rows"))
    # One window partition per place over its distinct directions (a few dozen rows).
    w = Window.partitionBy("Location")
    return counts.withColumn("share", F.col("n_rows") / F.sum("n_rows").over(w))


def state_rollup_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rainfall totals by location, by state and nationally, placed through the station register.

    Current rows are first reduced to one row per station, so the joins with
    the register and the location table touch one row per station.
    """
    cur = current_rows(spark, data_dir, ["Rainfall"])
    per_station = cur.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(parse_number(F.col("Rainfall"))).alias("rain"))
    stations = read_table(spark, data_dir, "stations").select("station_id", "location")
    locations = read_table(spark, data_dir, "locations").select("location", "state")
    placed = per_station.join(stations, "station_id").join(locations, "location")
    rolled = placed.rollup("state", "location").agg(
        F.sum("n").alias("n_rows"), F.sum("rain").alias("total_rainfall"),
        F.grouping_id().alias("_g"))
    level = F.when(F.col("_g") == 0, "location").when(F.col("_g") == 1, "state").otherwise("all")
    return rolled.select(level.alias("level"), "state", "location", "n_rows", "total_rainfall")


def _current_sql(cols: str) -> str:
    return f"""(SELECT {cols} FROM (SELECT *, row_number() OVER (PARTITION BY station_id, Date
               ORDER BY received_at DESC) AS _rn FROM observations) WHERE _rn = 1)"""


def _parsed(c: str) -> str:
    from pluvial.plans.cleaning import parsed_sql
    return parsed_sql(c)


LOCATION_MONTHLY_CLIMATOLOGY_SQL = f"""
SELECT Location, CAST(month(Date) AS INTEGER) AS month, count(*) AS n_days,
       count(*) FILTER (WHERE RainToday IN ('Yes', 'No')) AS n_labelled,
       CASE WHEN count(*) FILTER (WHERE RainToday IN ('Yes', 'No')) > 0 THEN
         (count(*) FILTER (WHERE RainToday = 'Yes'))::DOUBLE / count(*) FILTER (WHERE RainToday IN ('Yes', 'No'))
       END AS rain_day_share,
       avg({_parsed('Rainfall')}) AS mean_rainfall, avg({_parsed('MaxTemp')}) AS mean_max_temp
FROM {_current_sql('*')} WHERE Location IS NOT NULL GROUP BY 1, 2
"""

NATIONAL_DAILY_SUMMARY_SQL = f"""
SELECT Date, count(*) AS n_stations, count(*) FILTER (WHERE RainToday = 'Yes') AS n_rain_days,
       avg({_parsed('Rainfall')}) AS mean_rainfall, max({_parsed('Rainfall')}) AS max_rainfall
FROM {_current_sql('*')} GROUP BY Date
"""

ROLLING_RAINFALL_7DAY_SQL = f"""
SELECT station_id, Date, sum(r) OVER w AS rain_7d, CAST(count(r) OVER w AS INTEGER) AS n_values
FROM (SELECT station_id, Date, {_parsed('Rainfall')} AS r FROM {_current_sql('*')})
WINDOW w AS (PARTITION BY station_id ORDER BY Date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""

NEXT_DAY_LABEL_BUILD_SQL = f"""
SELECT a.station_id, a.Date, a.RainTomorrow,
       CASE WHEN b.RainToday IN ('Yes', 'No') THEN b.RainToday END AS derived_label,
       {_parsed('b.Rainfall')} AS derived_risk_mm
FROM {_current_sql('*')} a LEFT JOIN {_current_sql('*')} b
  ON a.station_id = b.station_id AND b.Date = a.Date + INTERVAL 1 DAY
"""

LABEL_NEXT_DAY_CONSISTENCY_SQL = f"""
SELECT a.station_id,
       count(b.station_id) FILTER (WHERE a.RainTomorrow IN ('Yes', 'No') AND b.RainToday IN ('Yes', 'No')) AS n_pairs,
       count(b.station_id) FILTER (WHERE a.RainTomorrow IN ('Yes', 'No') AND b.RainToday IN ('Yes', 'No')
                                   AND a.RainTomorrow = b.RainToday) AS n_agree
FROM {_current_sql('*')} a LEFT JOIN {_current_sql('*')} b
  ON a.station_id = b.station_id AND b.Date = a.Date + INTERVAL 1 DAY
GROUP BY a.station_id
"""

WIND_DIRECTION_DISTRIBUTION_SQL = f"""
SELECT Location, WindGustDir, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY Location) AS share
FROM {_current_sql('*')} WHERE Location IS NOT NULL GROUP BY 1, 2
"""

TOP_WET_LOCATIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY share DESC, Location) AS INTEGER) AS rank, Location, n_labelled, share
FROM (SELECT Location, count(*) FILTER (WHERE RainToday IN ('Yes', 'No')) AS n_labelled,
             (count(*) FILTER (WHERE RainToday = 'Yes'))::DOUBLE
               / count(*) FILTER (WHERE RainToday IN ('Yes', 'No')) AS share
      FROM {_current_sql('*')} WHERE Location IS NOT NULL GROUP BY 1
      HAVING count(*) FILTER (WHERE RainToday IN ('Yes', 'No')) >= 100)
ORDER BY share DESC, Location LIMIT 10
"""

STATE_ROLLUP_RAINFALL_SQL = f"""
SELECT CASE WHEN grouping(l.state, l.location) = 0 THEN 'location'
            WHEN grouping(l.state, l.location) = 1 THEN 'state' ELSE 'all' END AS level,
       l.state, l.location, count(*) AS n_rows, sum({_parsed('c.Rainfall')}) AS total_rainfall
FROM {_current_sql('*')} c JOIN stations s USING (station_id) JOIN locations l ON l.location = s.location
GROUP BY ROLLUP (l.state, l.location)
"""
