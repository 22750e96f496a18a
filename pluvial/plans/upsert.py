"""Incremental load of the observation feed into the current (latest arrival) table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvial import spec
from pluvial.operators.upsert import LatestArrivalTable
from pluvial.session import run_dir
from pluvial.sources.tables import observations


def arrival_day(col: str = "received_at"):
    """Batch name of a row: its arrival day, yyyy-MM-dd (sorts in arrival order)."""
    return F.date_format(F.col(col), "yyyy-MM-dd")


def arrival_month(col: str = "received_at"):
    """Batch name of a row: its arrival month, yyyy-MM (sorts in arrival order)."""
    return F.date_format(F.col(col), "yyyy-MM")


def observation_upsert_load(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Apply the feed in arrival-month batches to a persistent current table and return that table.

    Calling it again with the same ``state_dir`` merges only what is newer than
    the table, wherever an earlier load ended.
    """
    table = LatestArrivalTable(spark, state_dir or run_dir(spark, "observation_upsert_load"))
    feed = observations(spark, data_dir)
    table.load(feed, arrival_month())
    table.compact()
    return table.current().select(*spec.OBSERVATION_COLUMNS)
