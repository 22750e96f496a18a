"""Logistic regression that drops features: a penalty on the coefficients' absolute values.

The models of all penalties advance together.  Each pass over the cached training
rows takes every model's log-likelihood, gradient and Hessian (the sums of the
unpenalised fit); on the driver, coordinate descent minimises each model's
quadratic approximation plus its penalty, over 22 numbers.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pluvial.operators import logistic

#: A model is done when every slope meets its condition within this share of the penalty.
SLOPE_RTOL = 1e-6


@dataclass
class SparsePath:
    """Models under falling penalties: ``coefficients`` has one row per penalty, intercept first."""

    base: logistic.ScopedLogisticModel
    penalties: np.ndarray
    coefficients: np.ndarray

    def score(self, rows: DataFrame) -> DataFrame:
        """step, label and probability of every row under every step's model.

        Only these three columns are repeated, not the rows.
        """
        z = logistic.training_design(rows, self.base.table, 1, self.base.categoricals, self.base.numerics)
        columns = [F.col(f"z{i}") for i in range(self.coefficients.shape[1] - 1)]
        scores = [logistic.sigmoid(logistic.linear_score(columns, [F.lit(float(v)) for v in w])) for w in self.coefficients]
        return z.select("label", F.posexplode(F.array(*scores)).alias("step", "probability"))


def slope_error(slopes: np.ndarray, w: np.ndarray, penalty: float) -> float:
    """How far the mean log-likelihood's slopes are from those of an optimum."""
    kept = np.abs(slopes[1:] - penalty * np.sign(w[1:]))
    dropped = np.maximum(np.abs(slopes[1:]) - penalty, 0.0)
    return max(abs(slopes[0]), float(np.max(np.where(w[1:] != 0, kept, dropped), initial=0.0)))


def descend(w: np.ndarray, slopes: np.ndarray, curvature: np.ndarray, penalty: float) -> np.ndarray:
    """Minimum of the quadratic approximation at ``w`` plus the penalty, one coordinate at a time."""
    new, change = w.copy(), np.zeros_like(w)  # change: curvature @ (new - w)
    for _ in range(10_000):
        largest = 0.0
        for j in np.flatnonzero(np.diag(curvature) > 1e-12):  # a constant feature keeps 0
            target = new[j] + (slopes[j] - change[j]) / curvature[j, j]
            if j:
                target = np.sign(target) * max(abs(target) - penalty / curvature[j, j], 0.0)
            step = target - new[j]
            if step:
                new[j] = target
                change += curvature[:, j] * step
                largest = max(largest, abs(step))
        if largest < 1e-13:
            break
    return new


def fit_path(train: DataFrame, halvings: int = 10, max_passes: int = 200) -> SparsePath:
    """Models from the smallest penalty that drops every feature down through ``halvings`` halvings of it.

    ``train`` is one scope's training rows, as for the unpenalised fit; that a
    class is missing is the same error.
    """
    base = logistic.fit(train, max_iter=0)
    row = base.table.first()
    n, d = row["n_train"], len(row["means"])
    design = logistic.pack(logistic.training_design(train, base.table, 1, base.categoricals, base.numerics)).persist()

    def sums(points: list[np.ndarray]) -> list[tuple]:
        lls, slopes = logistic.newton_sums(design, {row["scope"]: points}, d, len(points))[row["scope"]]
        return [(-ll / n, g / n, h / n) for ll, (g, h) in zip(lls, slopes)]

    try:
        start = np.array(row["coefficients"])
        at_start = sums([start])[0]
        penalties = np.max(np.abs(at_start[1][1:])) / 2.0 ** np.arange(halvings + 1)
        best = [start] * len(penalties)
        state = [at_start] * len(penalties)
        length = np.ones(len(penalties))

        def open_steps() -> list[int]:
            return [i for i, p in enumerate(penalties) if slope_error(state[i][1], best[i], p) > SLOPE_RTOL * p + 1e-13]

        def cost(i: int, loss: float, w: np.ndarray) -> float:
            return loss + penalties[i] * np.abs(w[1:]).sum()

        for _ in range(max_passes):
            left = open_steps()
            if not left:
                break
            tried = [best[i] + length[i] * (descend(best[i], *state[i][1:], penalties[i]) - best[i]) for i in left]
            for i, w, reached in zip(left, tried, sums(tried)):
                if cost(i, reached[0], w) <= cost(i, state[i][0], best[i]) + 1e-14:
                    best[i], state[i], length[i] = w, reached, 1.0
                else:
                    length[i] /= 2
        else:
            raise logistic.ModelFitError(f"no optimum after {max_passes} passes for steps {open_steps()}")
    finally:
        design.unpersist()
    return SparsePath(base, penalties, np.array(best))
