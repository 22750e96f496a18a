"""Reading the feed tables and writing result tables as Parquet."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Folders of the rows that ``stage_once`` has stored, by application, job and version of the source table.
_stored: dict[tuple, str] = {}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; filters and projections push into the scan."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "observations")


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = (),
                mode: str = "overwrite") -> DataFrame:
    """Write a DataFrame as Parquet and return the written table, read back.

    Reading back cuts the lineage: later steps start from the stored files and
    an executor lost afterwards does not force the upstream plan to rerun.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def stage(df: DataFrame, job: str) -> DataFrame:
    """Write an intermediate result to a new folder under the shared folder and read it back.

    Used where several passes read the same expensive input (a model fit
    reads the cleaned rows for dictionaries, statistics, every optimiser step
    and scoring): the upstream shuffle runs once, and a lost executor costs a
    re-read of stored files instead of recomputing the whole lineage.
    """
    from pluvial.session import run_dir

    return write_table(df, run_dir(df.sparkSession, job))


def stage_once(make: Callable[[], DataFrame], job: str, spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """What ``make`` derives from one table, stored by the first call and shared by later ones.

    Other jobs of the same application read the stored rows until a file of
    the source table is added, removed or rewritten.
    """
    path = f"{data_dir.rstrip('/')}/{source}.parquet"
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    state = F.xxhash64("path", "length", "modificationTime") % (1 << 40)
    key = (spark.sparkContext.applicationId, job, path, *files.agg(F.count("*"), F.sum(state)).first())
    if key not in _stored:
        from pluvial.session import run_dir

        folder = run_dir(spark, job)
        write_table(make(), folder)
        _stored[key] = folder
    return spark.read.parquet(_stored[key])
