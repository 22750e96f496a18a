"""Cleaning jobs against their SQL statements, and the number rule on odd text."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from pluvial.functions.parse import parse_number
from pluvial.plans import cleaning as C
from tests.compare import assert_same_rows

KEY = ["station_id", "Date", "received_at"]


def test_number_rule(spark):
    texts = ["NA", "", " 1.5 ", "1e2", "1,5", "NaN", "-9999", "+3", ".5", "5.", "1E-2", "Infinity",
             "-", "?", "#VALUE!", "1e400", "12 5", " 7 ", None, "1d", "0x10", "--1"]
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    got = [r[0] for r in df.select(parse_number(F.col("x"))).collect()]
    want = [None, None, 1.5, 100.0, None, None, -9999.0, 3.0, 0.5, 5.0, 0.01, None,
            None, None, None, None, None, 7.0, None, None, None, None]
    assert len(got) == len(want)
    for t, g, w in zip(texts, got, want):
        assert (g is None and w is None) or (g is not None and w is not None and math.isclose(g, w)), t


@pytest.mark.parametrize("job,sql,key", [
    (C.cast_numeric_text, C.CAST_NUMERIC_TEXT_SQL, None),
    (C.numeric_column_means, C.NUMERIC_COLUMN_MEANS_SQL, None),
    (C.impute_numeric_means, C.IMPUTE_NUMERIC_MEANS_SQL, KEY),
    (C.fill_categorical_unknown, C.FILL_CATEGORICAL_UNKNOWN_SQL, KEY),
    (C.derive_target_label, C.DERIVE_TARGET_LABEL_SQL, KEY),
    (C.exact_duplicate_removal, C.EXACT_DUPLICATE_REMOVAL_SQL, KEY),
    (C.cleaned, C.CLEANED_SQL, KEY),
    (C.model_input_table, C.MODEL_INPUT_TABLE_SQL, None),
    (C.hashed_train_test_split, C.HASHED_TRAIN_TEST_SPLIT_SQL, KEY),
])
def test_job_matches_sql(spark, duck, sf_dir, job, sql, key):
    assert_same_rows(job(spark, sf_dir), duck, sql, key=key)


def test_clean_table_is_written_and_complete(spark, sf_dir):
    df = C.clean_observation_table(spark, sf_dir)
    from pluvial import spec
    nulls = df.select(*[F.sum(F.col(c).isNull().cast("int")).alias(c)
                        for c in spec.NUMERIC_FEATURES + spec.CATEGORICALS + ("target",)]).first()
    assert all(v == 0 for v in nulls)
    assert df.count() == C.exact_duplicate_removal(spark, sf_dir).count()


def test_dedup_is_idempotent(spark, sf_dir):
    once = C.exact_duplicate_removal(spark, sf_dir)
    assert once.dropDuplicates().count() == once.count()


def test_split_ignores_partitioning(spark, sf_dir):
    a = C.hashed_train_test_split(spark, sf_dir)
    b = C.hashed_train_test_split(spark, sf_dir).repartition(3)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    share = a.agg(F.avg(F.col("in_training").cast("double"))).first()[0]
    assert 0.77 < share < 0.83
