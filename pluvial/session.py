"""Shared storage locations taken from the Spark session.

Jobs that write tables or keep streaming state put them under the shared
folder the cluster names in ``spark.checkpoint.dir``.  Each run gets its own
new sub-folder, so a job never has to delete anything to start clean.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of one job under the shared folder."""
    return f"{shared_dir(spark)}/pluvial/{job}/{uuid.uuid4().hex}"
