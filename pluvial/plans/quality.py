"""Feed quality reports: repeats, missing values, junk text, implausible values, re-sends.

Each report is one grouped aggregate over the (deduplicated) feed.  Wide
per-column profiles are computed in a single pass and then unpivoted, so the
feed is scanned once however many columns are profiled.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvial import spec
from pluvial.functions.parse import WHITE_SPACE, is_na_token, number_of, parse_number
from pluvial.operators.clean import distinct_rows, drop_exact_duplicates, parse_numbers
from pluvial.operators.profiles import add_months, stored_months
from pluvial.session import run_dir
from pluvial.sources.tables import observations

KEY = list(spec.ROW_KEY)
PROFILED = ("Location", *spec.READINGS, *spec.CATEGORICALS, "RainTomorrow", "RISK_MM", "PXW")


def _count(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def unpivot(df: DataFrame, ids: list[str], cols: list[str], name: str = "column_name",
            value: str = "value") -> DataFrame:
    """Long form of ``cols``: one row per input row and column."""
    return df.unpivot(ids, cols, name, value)


def duplicate_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source file: rows, distinct rows and exact repeats."""
    raw = observations(spark, data_dir)
    total = raw.groupBy("source_file").agg(F.count(F.lit(1)).alias("n_rows"))
    distinct = distinct_rows(raw, ["source_file"]).groupBy("source_file").agg(F.count(F.lit(1)).alias("n_distinct"))
    return total.join(distinct, "source_file", "left").select(
        "source_file", "n_rows", "n_distinct", (F.col("n_rows") - F.col("n_distinct")).alias("n_repeats"))


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column: rows, null cells, NA tokens, unparseable text and the missing share."""
    raw = observations(spark, data_dir)

    def state(c: str, text: str) -> str:
        if text.strip(WHITE_SPACE).upper() == "NA":
            return "a"
        return "u" if c in spec.READINGS and number_of(text) is None else "."

    @F.arrow_udf("string")
    def states(*cells: pa.Array) -> pa.Array:
        """One character for each cell of a row: n null, a NA token, u unparseable, or a dot."""
        signs = []
        for c, coded in zip(PROFILED, (cell.dictionary_encode() for cell in cells)):
            known = pa.array([state(c, text) for text in coded.dictionary.to_pylist()], pa.string())
            signs.append(pc.fill_null(known.take(coded.indices), "n"))
        return pc.binary_join_element_wise(*signs, "")

    # Of cells that are not text, only their presence counts.
    cells = [F.col(c) if raw.schema[c].dataType.simpleString() == "string" else F.when(F.col(c).isNotNull(), "") for c in PROFILED]
    # Copies have equal states, so rows travel as their key and one short text, whatever their cells hold.
    dedup = distinct_rows(raw.withColumn("states", states(*cells)), ["states"])
    wide = dedup.agg(F.count(F.lit(1)).alias("n_rows"), *[
        _count(F.substring("states", i + 1, 1) == sign).alias(f"{c}__{name}")
        for i, c in enumerate(PROFILED) for name, sign in (("null", "n"), ("na", "a"), ("unparsed", "u"))])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__null").alias("n_null"),
                              F.col(f"{c}__na").alias("n_na"), F.col(f"{c}__unparsed").alias("n_unparsed"))
                     for c in PROFILED])
    long = wide.select("n_rows", F.inline(rows))
    share = (F.col("n_null") + F.col("n_na") + F.col("n_unparsed")) / F.col("n_rows")
    return long.select("column_name", "n_rows", "n_null", "n_na", "n_unparsed", share.alias("missing_share"))


def unparseable_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct junk texts in numeric readings (not NA, not a number), with counts."""
    dedup = distinct_rows(observations(spark, data_dir), spec.READINGS)
    long = unpivot(dedup.withColumn("_id", F.lit(0)), ["_id"], list(spec.READINGS), "column_name", "raw_text")
    junk = long.where(F.col("raw_text").isNotNull() & ~is_na_token(F.col("raw_text"))
                      & parse_number(F.col("raw_text")).isNull())
    return junk.groupBy("column_name", "raw_text").agg(F.count(F.lit(1)).alias("n_rows"))


def implausible_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed readings outside their physically plausible closed range, one row per cell."""
    parsed = parse_numbers(distinct_rows(observations(spark, data_dir), spec.READINGS))
    flagged = F.array(*[
        F.when(~F.col(c).between(lo, hi), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))
        for c, (lo, hi) in spec.PLAUSIBLE_RANGES.items()])
    return parsed.select(*KEY, F.explode(F.filter(flagged, lambda x: x.isNotNull())).alias("f")) \
        .select(*KEY, "f.column_name", "f.value")


def source_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per received file: rows, stations, covered dates and arrival times (repeats counted)."""
    return observations(spark, data_dir).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("station_id").alias("n_stations"),
        F.min("Date").alias("first_date"), F.max("Date").alias("last_date"),
        F.min("received_at").alias("first_received_at"), F.max("received_at").alias("last_received_at"))


def resend_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-days received in more than one version, and which columns differ.

    A column differs when its non-null values are not all equal, or when some
    versions are null and some are not.  Min, max and counts are constant-size
    aggregates, so a day with many versions needs no list in memory.  Only days
    whose keys show several versions are read in full.
    """
    raw = observations(spark, data_dir)
    resent = raw.groupBy("station_id", "Date").agg(F.min("received_at").alias("a"), F.max("received_at").alias("b")) \
        .where("a < b").select("station_id", "Date")
    dedup = drop_exact_duplicates(raw.join(resent, ["station_id", "Date"], "left_semi"))
    compared = [c for c in dedup.columns if c not in ("received_at", "source_file", "station_id", "Date")]
    aggs = [F.count(F.lit(1)).alias("n_versions"), F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at")]
    for c in compared:
        differs = (F.min(c) != F.max(c)) | ((F.count(c) > 0) & (F.count(c) < F.count(F.lit(1))))
        aggs.append(F.coalesce(differs, F.lit(False)).alias(f"_d_{c}"))
    grouped = dedup.groupBy("station_id", "Date").agg(*aggs).where(F.col("n_versions") >= 2)
    names = F.array(*[F.when(F.col(f"_d_{c}"), F.lit(c)) for c in compared])
    changed = F.array_sort(F.filter(names, lambda x: x.isNotNull()))
    return grouped.select("station_id", "Date", "n_versions", "first_received_at", "last_received_at",
                          changed.alias("changed_columns"))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per place and month: rows, rows arriving over 48 hours after the day began, largest delay."""
    from pluvial.functions.hashing import epoch_micros

    dedup = distinct_rows(observations(spark, data_dir), ["Location"])
    day_start = F.unix_date("Date").cast("long") * F.lit(86_400_000_000)
    delay = (epoch_micros(dedup, "received_at") - day_start) / F.lit(3_600_000_000.0)
    rows = dedup.select("Location", F.trunc("Date", "month").alias("month"), delay.alias("delay"))
    return rows.groupBy("Location", "month").agg(
        F.count(F.lit(1)).alias("n_rows"), _count(F.col("delay") > spec.LATE_AFTER_HOURS).alias("n_late"),
        F.max("delay").alias("max_delay_hours"))


def rain_today_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per place: rows whose RainToday can be checked against Rainfall, and those that disagree."""
    dedup = distinct_rows(observations(spark, data_dir), ["Location", "RainToday", "Rainfall"])
    rain = parse_number(F.col("Rainfall"))
    checked = F.col("RainToday").isin("Yes", "No") & rain.isNotNull()
    disagree = checked & (((F.col("RainToday") == "Yes") & (rain <= spec.RAIN_DAY_MM))
                          | ((F.col("RainToday") == "No") & (rain > spec.RAIN_DAY_MM)))
    return dedup.groupBy("Location").agg(_count(checked).alias("n_checked"), _count(disagree).alias("n_disagree"))


def approx_distinct_stations(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct stations per place and year (HyperLogLog++, 1% standard error)."""
    return observations(spark, data_dir).groupBy("Location", F.year("Date").alias("year")).agg(
        F.approx_count_distinct("station_id", rsd).alias("approx_stations"))


def approx_numeric_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Quartiles of each parsed reading over the deduplicated feed, rank error 1/accuracy."""
    parsed = parse_numbers(distinct_rows(observations(spark, data_dir), spec.READINGS))
    aggs = []
    for c in spec.READINGS:
        aggs.append(F.count(c).alias(f"{c}__n"))
        aggs.append(F.percentile_approx(c, [0.25, 0.5, 0.75], accuracy).alias(f"{c}__q"))
    wide = parsed.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("n_values"),
                              F.col(f"{c}__q")[0].alias("q25"), F.col(f"{c}__q")[1].alias("q50"),
                              F.col(f"{c}__q")[2].alias("q75")) for c in spec.READINGS])
    return wide.select(F.inline(rows))


def reading_drift_monitor(spark: SparkSession, data_dir: str, profiles: str | None = None) -> DataFrame:
    """Per arrival month and reading: counts, quartiles and how far the values drift from all earlier months'.

    Months already stored under ``profiles`` are neither read nor changed, so a
    monthly run costs one month.  A month should be complete when it is added.
    """
    profiles = profiles or run_dir(spark, "reading_drift_monitor")
    raw = observations(spark, data_dir)
    stored = stored_months(spark, profiles)
    if stored is not None:
        following = F.add_months(F.lit(stored.agg(F.max("month")).first()[0]), 1)
        raw = raw.where(F.col("received_at") >= following.cast(raw.schema["received_at"].dataType))
    parsed = parse_numbers(distinct_rows(raw, spec.READINGS))
    add_months(parsed.withColumn("month", F.trunc("received_at", "month")), spec.READINGS, profiles)
    return stored_months(spark, profiles).drop("so_far")


def distinct_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct place names as sent (variants separate, null included), with row counts."""
    return distinct_rows(observations(spark, data_dir), ["Location"]).groupBy("Location") \
        .agg(F.count(F.lit(1)).alias("n_rows"))


DUPLICATE_ROW_REPORT_SQL = """
SELECT t.source_file, t.n_rows, d.n_distinct, t.n_rows - d.n_distinct AS n_repeats
FROM (SELECT source_file, count(*) AS n_rows FROM observations GROUP BY 1) t
JOIN (SELECT source_file, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM observations) GROUP BY 1) d
USING (source_file)
"""

SOURCE_FILE_SUMMARY_SQL = """
SELECT source_file, count(*) AS n_rows, count(DISTINCT station_id) AS n_stations, min(Date) AS first_date,
       max(Date) AS last_date, min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM observations GROUP BY source_file
"""

DISTINCT_LOCATIONS_SQL = """
SELECT Location, count(*) AS n_rows FROM (SELECT DISTINCT * FROM observations) GROUP BY Location
"""

LATE_ARRIVAL_REPORT_SQL = """
SELECT Location, CAST(date_trunc('month', Date) AS DATE) AS month, count(*) AS n_rows,
       count(*) FILTER (WHERE delay > 48) AS n_late, max(delay) AS max_delay_hours
FROM (SELECT Location, Date, (epoch_us(received_at) - epoch_us(CAST(Date AS TIMESTAMP))) / 3600000000.0 AS delay
      FROM (SELECT DISTINCT * FROM observations))
GROUP BY 1, 2
"""


def _rainfall_sql() -> str:
    from pluvial.plans.cleaning import parsed_sql
    return parsed_sql("Rainfall")


RAIN_TODAY_CONSISTENCY_SQL = f"""
SELECT Location,
       count(*) FILTER (WHERE RainToday IN ('Yes', 'No') AND r IS NOT NULL) AS n_checked,
       count(*) FILTER (WHERE (RainToday = 'Yes' AND r <= 1.0) OR (RainToday = 'No' AND r > 1.0)) AS n_disagree
FROM (SELECT Location, RainToday, {_rainfall_sql()} AS r FROM (SELECT DISTINCT * FROM observations))
GROUP BY Location
"""
