"""Alerts for stations that have stopped reporting, from the streamed feed.

Time is the feed's own: the latest arrival from any station.  A station is silent
once that time lies more than the allowance (72 hours) past its last arrival, and
its alert is raised in the micro-batch that brings time there, however long the
silence goes on.  A station that reports again and stops again gets a new alert.

Each micro-batch hands on one row per station: its last arrival, and whether that
has raised an alert.  A replayed batch starts from the same predecessor and writes
the same folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pluvial.functions.hashing import epoch_micros
from pluvial.streaming.feeds import run_to_end

SILENT_HOURS = 72


def silences(arrivals: DataFrame, hours: int = SILENT_HOURS) -> DataFrame:
    """Alerts that ``arrivals`` raise, and every station's last arrival.

    ``arrivals`` has station_id, received_at and alerted.  Two arrivals within one
    slot of ``hours`` have no silence between them, so only a slot's first and last
    arrival are shuffled, however many rows a station sends.
    """
    slot = F.floor(epoch_micros(arrivals, "received_at") / F.lit(hours * 3_600_000_000))
    slots = arrivals.groupBy("station_id", slot.alias("slot")).agg(
        F.min("received_at").alias("first"), F.max(F.struct("received_at", "alerted")).alias("last"))
    clock = arrivals.agg(F.max("received_at").alias("clock"))
    following = F.lead("first").over(Window.partitionBy("station_id").orderBy("slot"))
    due = F.col("last.received_at") + F.make_dt_interval(hours=F.lit(hours))
    silent = F.coalesce("following", "clock") > due
    return (slots.withColumn("following", following).crossJoin(F.broadcast(clock))
            .select("station_id", F.col("last.received_at").alias("last_received_at"),
                    F.when(silent & ~F.col("last.alerted"), due).alias("alert_at"),
                    (silent | F.col("last.alerted")).alias("alerted"), F.col("following").isNull().alias("latest"))
            .where(F.col("latest") | F.col("alert_at").isNotNull()))


def watch_stations(stream: DataFrame, output: str, checkpoint_dir: str, hours: int = SILENT_HOURS) -> None:
    """Run the stream to its end, writing alerts and last arrivals under ``output``.

    Files must land in arrival order; a row older than its station's last known
    arrival is left out, since whether it ended a silence is already decided.
    """
    def write(batch: DataFrame, number: int) -> None:
        rows = batch.withColumn("alerted", F.lit(False))
        if number:
            known = (batch.sparkSession.read.parquet(f"{output}/batch={number - 1}").where("latest")
                     .select("station_id", F.col("last_received_at").alias("received_at"), "alerted"))
            last = known.select("station_id", F.col("received_at").alias("known"))
            in_order = F.col("known").isNull() | (F.col("received_at") >= F.col("known"))
            rows = rows.join(last, "station_id", "left").where(in_order).drop("known").unionByName(known)
        silences(rows, hours).write.mode("overwrite").parquet(f"{output}/batch={number}")

    run_to_end(stream.select("station_id", "received_at").writeStream.foreachBatch(write)
               .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())


def alerts(spark: SparkSession, output: str) -> DataFrame:
    """Every alert raised so far: station_id, last_received_at and alert_at."""
    return spark.read.parquet(output).where("alert_at IS NOT NULL").select("station_id", "last_received_at", "alert_at")
