"""Per place and day: distinct reports and stations from the streamed feed.

A row is on time when it arrives before 00:00 of its day plus the allowance
(three days); later rows go to a side table with their delay.  A day closes once
a row received at or after that time has been read; its counts are written then
and never change.  The clock is the arrival time, so a row with a mistaken day,
however far ahead, closes nothing.

Each micro-batch adds its rows to those of the days still open, writes the counts
of the days that close and hands the rest on.  What is handed on is bounded by the
arrivals of a few days, and as a plain table it has no group that must fit into one
task.  A replayed batch starts from the same predecessor and writes the same folders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvial import spec
from pluvial.functions.hashing import epoch_micros
from pluvial.streaming.feeds import run_to_end

ALLOWANCE_DAYS = 3


def deadline(days: int = ALLOWANCE_DAYS) -> Column:
    """00:00 of Date plus the allowance, as a wall-clock timestamp."""
    return F.date_add(F.col("Date"), days).cast("timestamp_ntz")


def count_reports(rows: DataFrame) -> DataFrame:
    """Distinct reports and stations per place and day."""
    stations = rows.groupBy("Location", "Date", "station_id").agg(F.countDistinct("received_at").alias("n"))
    return stations.groupBy("Location", "Date").agg(F.sum("n").alias("n_rows"), F.count("*").alias("n_stations"))


def daily_location_counts(stream: DataFrame, output: str, checkpoint_dir: str, days: int = ALLOWANCE_DAYS) -> None:
    """Run the stream to its end, writing ``counts``, ``late``, ``open`` and ``clock`` under ``output``.

    Files must land in arrival order; an on-time row that is read after its day
    closed goes to the late rows.
    """
    def write(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession

        def put(df: DataFrame, name: str) -> None:
            df.write.mode("overwrite").parquet(f"{output}/{name}/batch={number}")

        before = None
        if number:
            before = spark.read.parquet(f"{output}/clock/batch={number - 1}").first()["clock"]
        put(batch.agg(F.greatest(F.max("received_at"), F.lit(before).cast("timestamp_ntz")).alias("clock")), "clock")
        clock = F.lit(spark.read.parquet(f"{output}/clock/batch={number}").first()["clock"]).cast("timestamp_ntz")

        closed_before = F.coalesce(deadline(days) <= F.lit(before).cast("timestamp_ntz"), F.lit(False))
        on_time = (F.col("received_at") < deadline(days)) & ~closed_before
        day_start = F.unix_date("Date").cast("long") * F.lit(86_400_000_000)
        delay = (epoch_micros(batch, "received_at") - day_start) / F.lit(3_600_000_000.0)
        put(batch.where(~on_time).withColumn("delay_hours", delay), "late")

        rows = batch.where(on_time & F.col("Location").isNotNull()).select(*spec.ROW_KEY, "Location")
        if number:
            rows = rows.unionByName(spark.read.parquet(f"{output}/open/batch={number - 1}"))
        put(count_reports(rows.where(deadline(days) <= clock)), "counts")
        put(rows.where(deadline(days) > clock).distinct(), "open")

    run_to_end(stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
               .trigger(availableNow=True).start())


def closed_counts(spark: SparkSession, output: str) -> DataFrame:
    """Counts of the days closed so far."""
    return spark.read.parquet(f"{output}/counts").select("Location", "Date", "n_rows", "n_stations")


def final_counts(spark: SparkSession, output: str) -> DataFrame:
    """Counts of all days once the feed has ended, which closes the days still open."""
    last = spark.read.parquet(f"{output}/clock").agg(F.max("batch")).first()[0]
    return closed_counts(spark, output).unionByName(
        count_reports(spark.read.parquet(f"{output}/open/batch={last}")))
