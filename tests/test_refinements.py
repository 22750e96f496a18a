"""Previous reports, neighbours' readings and calibration against brute force."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest

from pluvial import spec
from pluvial.operators.calibration import Calibration
from pluvial.operators.logistic import ModelFitError
from pluvial.plans.modelling import holdout_scores


def kilometres(a, b):
    la, lb = math.radians(a[0]), math.radians(b[0])
    h = math.sin((la - lb) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin(math.radians(a[1] - b[1]) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(h))


def pooled(scores, labels):
    """Isotonic regression by pooling adjacent violators, one block at a time."""
    blocks = []
    for s in np.unique(scores):
        own = labels[scores == s]
        blocks.append([s, own.sum(), len(own)])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            _, total, n = blocks.pop()
            blocks[-1][1] += total
            blocks[-1][2] += n
    return np.array([b[0] for b in blocks]), np.array([b[1] / b[2] for b in blocks])


def test_calibration_equals_pooling_by_hand(spark):
    rng = np.random.default_rng(4)
    scores = rng.random(800).round(2)
    labels = (rng.random(800) < scores ** 2).astype(float)
    df = spark.createDataFrame([(float(s), float(y)) for s, y in zip(scores, labels)], "probability double, label double")
    starts, values = pooled(scores, labels)
    asked = [(float(p),) for p in [-1, 0, 1, 2, *starts, *rng.random(50)]]
    got = Calibration(df.repartition(7)).apply(spark.createDataFrame(asked, "probability double")).collect()
    assert len(got) == len(asked)
    for r in got:
        want = values[max(0, np.searchsorted(starts, r.probability, "right") - 1)]
        assert r.calibrated == pytest.approx(want, abs=1e-9)
    flat = Calibration(spark.createDataFrame([(0.2, 1.0), (0.9, 0.0)], "probability double, label double"))
    assert {r.calibrated for r in flat.apply(df).select("calibrated").distinct().collect()} == {0.5}
