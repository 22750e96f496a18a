"""Cleaning jobs: from raw observations to the model's input table.

Each job takes a Spark session and the folder holding the feed tables and
returns a DataFrame.  The ``*_SQL`` constants state the same results in plain
SQL over the raw tables; the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvial import spec
from pluvial.operators.clean import (CLEAN_COLUMNS, add_target, clean_observations,
                                     column_means, distinct_rows, drop_exact_duplicates, fill_categories,
                                     fill_with_means, parse_numbers)
from pluvial.operators.split import assign_split
from pluvial.session import run_dir
from pluvial.sources.tables import observations, write_table

KEY = list(spec.ROW_KEY)


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned model table (not written), columns in table order."""
    return clean_observations(observations(spark, data_dir)).select(*CLEAN_COLUMNS)


def national_scope(clean: DataFrame) -> DataFrame:
    """Cleaned rows with a known place, flagged by the hash split, with a 0/1 label.

    ``label`` is 1.0 for exactly Yes, 0.0 for exactly No and null otherwise;
    rows with a null label are scored but never fitted or evaluated.
    """
    return assign_split(with_label(clean.where(F.col("Location").isNotNull())))


def with_label(clean: DataFrame) -> DataFrame:
    """Add ``label``: 1.0 for exactly Yes, 0.0 for exactly No, else null."""
    return clean.withColumn("label", F.when(F.col("target") == spec.POSITIVE, 1.0)
                                      .when(F.col("target") == spec.NEGATIVE, 0.0))


def cast_numeric_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every observation's sixteen text readings parsed as doubles; repeats kept."""
    raw = observations(spark, data_dir)
    return parse_numbers(raw.select(*KEY, *spec.READINGS), spec.READINGS)


def exact_duplicate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations with exact repeats removed, values unchanged."""
    return drop_exact_duplicates(observations(spark, data_dir)).select(*spec.OBSERVATION_COLUMNS)


def numeric_column_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """National mean of each parsed reading and PXW over the deduplicated feed."""
    dedup = parse_numbers(distinct_rows(observations(spark, data_dir), spec.NUMERIC_FEATURES))
    return column_means(dedup, spec.NUMERIC_FEATURES)


def impute_numeric_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed readings and PXW with every null replaced by its national mean."""
    dedup = parse_numbers(distinct_rows(observations(spark, data_dir), spec.NUMERIC_FEATURES))
    filled = fill_with_means(dedup, spec.NUMERIC_FEATURES)
    return filled.select(*KEY, *spec.NUMERIC_FEATURES)


def fill_categorical_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wind directions and RainToday with null named ``unknown``, other text as sent."""
    return fill_categories(distinct_rows(observations(spark, data_dir), spec.CATEGORICALS), spec.CATEGORICALS)


def derive_target_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """The label column ``target``: RainTomorrow with null named ``unknown``."""
    return add_target(distinct_rows(observations(spark, data_dir), ["RainTomorrow"]))


def clean_observation_table(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the cleaned model table and return it as stored.

    ``output`` defaults to a new folder under the session's shared folder.
    """
    path = output or run_dir(spark, "clean_observation_table")
    return write_table(cleaned(spark, data_dir), path)


def model_input_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """National model input: cleaned rows with a place, minus columns the model must not see."""
    clean = cleaned(spark, data_dir).where(F.col("Location").isNotNull())
    return clean.drop(*spec.NOT_FEATURES)


def hashed_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training flag of every cleaned row, from a hash of its key (about 80% train)."""
    # Rows equal in key are copies of each other, so the distinct keys are
    # exactly the cleaned rows; only three columns are read and shuffled.
    keys = observations(spark, data_dir).select(*KEY).distinct()
    return assign_split(keys)


NUMERIC_TEXT_SQL = """
CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
          AND isfinite(TRY_CAST(trim({c}) AS DOUBLE))
     THEN TRY_CAST(trim({c}) AS DOUBLE) END
"""


def parsed_sql(c: str) -> str:
    """SQL of the number rule for one text column."""
    return NUMERIC_TEXT_SQL.format(c=c).strip()


CAST_NUMERIC_TEXT_SQL = (
    "SELECT station_id, Date, received_at, "
    + ", ".join(f"{parsed_sql(c)} AS {c}" for c in spec.READINGS)
    + " FROM observations"
)

NUMERIC_COLUMN_MEANS_SQL = (
    "WITH d AS (SELECT DISTINCT * FROM observations) SELECT "
    + ", ".join(f"avg({parsed_sql(c)}) AS mean_{c}" for c in spec.READINGS)
    + ", avg(PXW) AS mean_PXW FROM d"
)

IMPUTE_NUMERIC_MEANS_SQL = (
    "WITH d AS (SELECT DISTINCT * FROM observations), p AS (SELECT station_id, Date, received_at, "
    + ", ".join(f"{parsed_sql(c)} AS {c}" for c in spec.READINGS)
    + ", PXW FROM d), m AS (SELECT "
    + ", ".join(f"avg({c}) AS m_{c}" for c in spec.NUMERIC_FEATURES)
    + " FROM p) SELECT station_id, Date, received_at, "
    + ", ".join(f"coalesce({c}, m_{c}, 0.0) AS {c}" for c in spec.NUMERIC_FEATURES)
    + " FROM p, m"
)

FILL_CATEGORICAL_UNKNOWN_SQL = (
    "SELECT station_id, Date, received_at, "
    + ", ".join(f"coalesce({c}, 'unknown') AS {c}" for c in spec.CATEGORICALS)
    + " FROM (SELECT DISTINCT * FROM observations)"
)

DERIVE_TARGET_LABEL_SQL = """
SELECT station_id, Date, received_at, RainTomorrow, coalesce(RainTomorrow, 'unknown') AS target
FROM (SELECT DISTINCT * FROM observations)
"""

EXACT_DUPLICATE_REMOVAL_SQL = "SELECT DISTINCT * FROM observations"

CLEANED_SQL = (
    "WITH d AS (SELECT DISTINCT * FROM observations), p AS (SELECT station_id, Date, received_at, Location, "
    + ", ".join(f"{parsed_sql(c)} AS {c}" for c in spec.READINGS)
    + ", WindGustDir, WindDir9am, WindDir3pm, RainToday, RainTomorrow, RISK_MM, PXW, source_file, remarks FROM d), "
    + "m AS (SELECT " + ", ".join(f"avg({c}) AS m_{c}" for c in spec.NUMERIC_FEATURES) + " FROM p) "
    + "SELECT station_id, Date, received_at, Location, "
    + ", ".join(f"coalesce({c}, m_{c}, 0.0) AS {c}" for c in spec.READINGS)
    + ", " + ", ".join(f"coalesce({c}, 'unknown') AS {c}" for c in spec.CATEGORICALS)
    + ", RainTomorrow, coalesce(RainTomorrow, 'unknown') AS target, RISK_MM, coalesce(PXW, m_PXW, 0.0) AS PXW, "
    + "source_file, remarks FROM p, m"
)

MODEL_INPUT_TABLE_SQL = (
    "SELECT * EXCLUDE (RISK_MM, Date, Location, source_file, remarks) FROM (" + CLEANED_SQL
    + ") WHERE Location IS NOT NULL"
)

SPLIT_HASH_SQL = """
CAST(concat('0x', substr(md5(concat('42|', CAST(station_id AS VARCHAR), '|', strftime(Date, '%Y-%m-%d'), '|',
     CAST(epoch_us(received_at) AS VARCHAR))), 1, 8)) AS BIGINT)
"""

HASHED_TRAIN_TEST_SPLIT_SQL = f"""
SELECT station_id, Date, received_at, ({SPLIT_HASH_SQL}) % 10000 < 8000 AS in_training
FROM (SELECT DISTINCT station_id, Date, received_at FROM observations)
"""
