"""Score arriving observations with a saved rain model.

The model and the fill means are fixed before the stream starts and held as
small in-memory tables, so each micro-batch joins them (broadcast) without
reading or fitting anything.  Scores land in one partition per arrival month and
micro-batch, rewritten whole on replay.  Exact repeats carry the same arrival time,
so a row is a repeat only if its own batch or an earlier batch's partition of its
month holds its key: no other scores are read, and no list of all keys is kept.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from pluvial import spec
from pluvial.operators.saved_model import SavedModel
from pluvial.streaming.feeds import run_to_end

KEY = list(spec.ROW_KEY)


def frozen(df: DataFrame) -> DataFrame:
    """A small table pinned in the driver's plan: read once, never re-read per batch."""
    return df.sparkSession.createDataFrame(df.collect(), df.schema)


def _stored(spark: SparkSession, sink_dir: str, schema: StructType) -> DataFrame:
    """The scores written so far (none before the first batch)."""
    try:
        return spark.read.schema(schema).parquet(sink_dir)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def score_stream(stream: DataFrame, saved: SavedModel, sink_dir: str, checkpoint_dir: str, scope: str) -> None:
    """Clean and score every distinct arriving row with the saved model; run to the end of input."""
    fixed = SavedModel(replace(saved.model, table=frozen(saved.model.table)), frozen(saved.means))
    month = F.coalesce(F.date_format("received_at", "yyyy-MM"), F.lit("none"))
    scored = fixed.score(stream, scope).select(*KEY, "probability", month.alias("month"))

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.dropDuplicates(KEY).withColumn("batch", F.lit(batch_id).cast("long")).persist()
        try:
            months = [r.month for r in rows.select("month").distinct().collect()]
            earlier = _stored(rows.sparkSession, sink_dir, rows.schema).where(F.col("month").isin(months) & (F.col("batch") < batch_id))
            held = earlier.select(*[F.col(k).alias(f"_{k}") for k in KEY])
            new = rows.join(held, reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in KEY]), "left_anti")
            (new.hint("rebalance", "month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("month", "batch").parquet(sink_dir))
        finally:
            rows.unpersist()

    query = (scored.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    run_to_end(query)
