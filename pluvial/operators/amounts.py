"""Chances that an amount exceeds each of several thresholds, from one shared linear score.

The log-odds of exceeding threshold k are t_k + s, with s linear in the features.  A
row between thresholds k and k+1 has the likelihood

    p(t_k + s) * (1 - p(t_k+1 + s)) * (1 - exp(t_k+1 - t_k)),    p: logistic function,

so it counts as one Yes at the threshold below it and one No at the threshold above
it, and the last factor needs only the number of rows in the band.  The sums of the
plain logistic fit therefore do all passes over the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvial.operators import logistic


@dataclass
class AmountModel:
    """``offsets`` has each threshold's t_k: infinite where all or no rows exceed it, None without rows."""

    thresholds: tuple[float, ...]
    offsets: list[float | None]
    shared: logistic.ScopedLogisticModel | None

    def score(self, rows: DataFrame, names: Sequence[str]) -> DataFrame:
        """Add the chance of exceeding each threshold under its name."""
        scored = rows if self.shared is None else logistic.score(self.shared, rows, name="_p", linear="_score")

        def chance(offset: float | None) -> Column:
            if offset is None or np.isinf(offset):
                return F.lit(None if offset is None else float(offset > 0)).cast("double")
            return logistic.sigmoid(F.col("_score") + F.lit(offset))

        return scored.withColumns({n: chance(t) for n, t in zip(names, self.offsets, strict=True)}).drop("_p", "_score")


def band_design(rows: DataFrame, base: logistic.ScopedLogisticModel, amount: str, levels: Sequence[float]) -> DataFrame:
    """One Yes row at the threshold below each amount and one No row at the threshold above it.

    The first features tell the thresholds after the first apart.
    """
    above = sum((F.col(amount) > level).cast("int") for level in levels)
    z = logistic.training_design(rows.withColumn("label", above), base.table, 1, base.categoricals, base.numerics)
    more = len(levels) - 1
    sides = F.array(F.when(F.col("label") > 0, F.struct(F.lit(1.0).alias("y"), (F.col("label") - 1).alias("k"))),
                    F.when(F.col("label") <= more, F.struct(F.lit(0.0).alias("y"), F.col("label").alias("k"))))
    return (z.withColumn("side", F.explode(F.filter(sides, lambda s: s.isNotNull())))
            .select("scope", F.col("side.y").alias("label"),
                    *[(F.col("side.k") == k + 1).cast("double").alias(f"z{k}") for k in range(more)],
                    *[F.col(c).alias(f"z{i + more}") for i, c in enumerate(z.columns[2:])]))


def fit_amounts(rows: DataFrame, amount: str, thresholds: Sequence[float], max_iter: int = 50) -> AmountModel:
    """The most likely thresholds' offsets and shared coefficients over one scope's rows with an ``amount``."""
    thresholds = tuple(sorted(thresholds))
    n, *above = rows.agg(F.count(F.lit(1)), *[F.count(F.when(F.col(amount) > t, 1)) for t in thresholds]).first()
    # Thresholds that the same rows exceed are one level.
    counts = sorted({a for a in above if 0 < a < n}, reverse=True)
    if not counts:
        return AmountModel(thresholds, [None if not n else np.inf if a else -np.inf for a in above], None)
    levels = [thresholds[above.index(a)] for a in counts]
    base = logistic.fit(rows.withColumn("label", (F.col(amount) > levels[0]).cast("double")), max_iter=0)
    row = base.table.first()
    k, d = len(levels), len(row["means"]) + len(levels) - 1

    offsets = np.zeros((k, d + 1))  # offsets @ w: every level's t
    offsets[:, 0] = 1.0
    offsets[range(1, k), range(1, k)] = 1.0
    gaps, between = offsets[:-1] - offsets[1:], -np.diff(counts)
    ridge = np.where(np.arange(d + 1) < k, 0.0, logistic.RIDGE)
    odds = np.log(np.array(counts) / (n - np.array(counts)))
    w = np.concatenate([odds[:1], odds[1:] - odds[0], np.zeros(d + 1 - k)])

    def value(w: np.ndarray, ll: float) -> float:
        if (gaps @ w <= 0).any():
            return -np.inf
        return float(ll + between @ np.log(-np.expm1(-(gaps @ w))) - 0.5 * ridge @ (w * w))

    design = logistic.pack(band_design(rows, base, amount, levels)).persist()

    def sums(points: list[np.ndarray]) -> tuple[list[float], tuple]:
        lls, slopes = logistic.newton_sums(design, {row["scope"]: points}, d)[row["scope"]]
        return [value(p, ll) for p, ll in zip(points, lls)], slopes[0]

    try:
        (now,), (g, h) = sums([w])
        for _ in range(max_iter):
            grown = np.expm1(gaps @ w)
            slope = g + gaps.T @ (between / grown) - ridge * w
            curvature = h + (gaps.T * (between * (grown + 1) / grown ** 2)) @ gaps + np.diag(ridge)
            step = logistic._newton_step(slope, curvature)
            tried = [w + t * step for t in logistic.STEP_LENGTHS]
            reached, (g, h) = sums(tried)
            best = int(np.argmax(reached))
            if reached[best] <= now:
                break
            gain, now, w = reached[best] - now, reached[best], tried[best]
            if gain < logistic.LL_TOL * abs(now):
                break
            if best:  # the slopes were taken at the full step
                _, (g, h) = sums([w])
    finally:
        design.unpersist()
    coefficients = F.array(*[F.lit(float(v)) for v in [0.0, *w[k:]]])
    shared = replace(base, table=base.table.withColumn("coefficients", coefficients))
    at = dict(zip(counts, (offsets @ w).tolist())) | {0: -np.inf, n: np.inf}
    return AmountModel(thresholds, [at[a] for a in above], shared)
