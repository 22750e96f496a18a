"""Keep the current observation table up to date from the streamed feed.

Each micro-batch is merged into a :class:`LatestArrivalTable` under the
stream's own id and batch id, so a stream begun anew on an existing table adds to it.  Structured Streaming replays a batch with the same id
and the same rows after a failure, and the table skips batches already in its
log or rewrites exactly that batch's partition, so a replay changes nothing.
Latest arrival wins whatever the delay: an older version never replaces a
newer one.  Each micro-batch costs work proportional to its own rows: it is
written as it came and logged; when the run ends the
batches are folded into a snapshot, so reads merge the snapshot with any
later batches only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pluvial.operators.upsert import LatestArrivalTable
from pluvial.streaming.feeds import run_to_end


def stream_id(spark: SparkSession, checkpoint_dir: str) -> str:
    """The id that a stream keeps in its checkpoint for as long as that exists."""
    return spark.read.json(f"{checkpoint_dir}/metadata").first()["id"]


def maintain_current_table(stream: DataFrame, table_dir: str, checkpoint_dir: str) -> LatestArrivalTable:
    """Run the stream until its input is exhausted, merging every micro-batch; return the table."""
    table = LatestArrivalTable(stream.sparkSession, table_dir)

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.apply_once(batch, f"{stream_id(table.spark, checkpoint_dir)}-{batch_id:012d}")

    query = (stream.writeStream.foreachBatch(merge)
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    run_to_end(query)
    table.compact()
    return table
