"""The penalised rain model: optimality of every step, and its two ends."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pluvial.operators import logistic
from pluvial.operators.sparse import fit_path
from pluvial.plans.modelling import prepare, training_rows


def test_missing_class_and_constant_features(spark, sf_small):
    train = training_rows(prepare(spark, sf_small))
    with pytest.raises(logistic.ModelFitError):
        fit_path(train.where("label = 0"))
    flat = train.withColumns({c: F.lit(1.0) for c in logistic.spec.NUMERIC_FEATURES} |
                             {c: F.lit("N") for c in logistic.spec.CATEGORICALS})
    assert not fit_path(flat).coefficients[:, 1:].any()
