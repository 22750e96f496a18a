"""pluvial: cleaning, feature preparation and rain-tomorrow models on Spark.

The package turns raw daily weather observation feeds into cleaned model tables,
data-quality reports, climate summaries and calibrated probabilities of rain
tomorrow for one place or the whole country.  Everything runs as Spark
DataFrame jobs: operators in ``pluvial.operators`` take and return DataFrames,
jobs in ``pluvial.plans`` read tables and compose operators, and
``pluvial.streaming`` holds the Structured Streaming versions.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Send this package's functions to Python workers by value.

    Functions that run inside tasks (the per-partition model sums, the
    streaming state function) then work on executors that do not have the
    package installed; clusters may still ship it with ``--py-files``.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
