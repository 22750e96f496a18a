"""Probabilities corrected by what happened at such scores before."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Calibration:
    """The step function of a score that never falls and is closest to the outcomes, by squared difference."""

    def __init__(self, scored: DataFrame, score: str = "probability", label: str = "label"):
        """Fitted on rows with a score and a 0/1 label.

        Every task pools its own violations, so only steps reach the driver.
        """
        model = IsotonicRegression(featuresCol=score, labelCol=label).fit(scored.select(score, label))
        #: The smallest score of each step, and its value.
        self.steps: list[tuple[float, float]] = []
        for at, value in zip(model.boundaries.toArray().tolist(), model.predictions.toArray().tolist(), strict=True):
            if not self.steps or value > self.steps[-1][1]:
                self.steps.append((at, value))

    def apply(self, scored: DataFrame, score: str = "probability", name: str = "calibrated") -> DataFrame:
        """Add the value of the last step that begins at or below each score, or of the first step."""
        table = scored.sparkSession.createDataFrame([(float(i), v) for i, (_, v) in enumerate(self.steps)],
                                                    f"_step double, {name} double")
        splits = [-float("inf"), *[s for s, _ in self.steps[1:]], float("inf")]
        if len(splits) == 2:
            return scored.withColumn(name, F.lit(self.steps[0][1]))
        return (Bucketizer(splits=splits, inputCol=score, outputCol="_step").transform(scored)
                .join(F.broadcast(table), "_step").drop("_step"))
