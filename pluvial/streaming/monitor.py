"""Arrival monitor: per arrival day, volume, late rows and re-sends of days already received.

Whether a row re-sends a day depends on every earlier arrival of the same
(station_id, Date), however long ago.  The stream therefore keeps the key of each
row in a table, one partition per micro-batch (rewritten whole on replay), and the
daily figures are an aggregate over these three narrow columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pluvial import spec
from pluvial.functions.hashing import epoch_micros
from pluvial.streaming.feeds import run_to_end


def monitor_arrivals(stream: DataFrame, seen_dir: str, checkpoint_dir: str) -> None:
    """Run the monitor over the stream to its end, adding the arrived keys to ``seen_dir``."""
    def write(batch: DataFrame, number: int) -> None:
        batch.distinct().write.mode("overwrite").parquet(f"{seen_dir}/batch={number}")

    run_to_end(stream.select(*spec.ROW_KEY).writeStream.foreachBatch(write)
               .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())


def daily_arrivals(spark: SparkSession, seen_dir: str) -> DataFrame:
    """Per arrival day: distinct rows, late rows and re-sends."""
    rows = spark.read.parquet(seen_dir).select(*spec.ROW_KEY).distinct()
    day_start = F.unix_date("Date").cast("long") * F.lit(86_400_000_000)
    late = epoch_micros(rows, "received_at") - day_start > F.lit(spec.LATE_AFTER_HOURS * 3_600_000_000)
    first = F.min("received_at").over(Window.partitionBy(*spec.DAY_KEY))
    return rows.select(F.to_date("received_at").alias("arrival_date"), late.alias("late"),
                       (F.col("received_at") > first).alias("resend")) \
        .groupBy("arrival_date").agg(F.count("*").alias("n_rows"), F.sum(F.col("late").cast("long")).alias("n_late"),
                                     F.sum(F.col("resend").cast("long")).alias("n_resends"))
