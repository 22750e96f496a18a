"""Answer rain-probability requests as they arrive.

Observations are a fixed table.  Each micro-batch of requests finds the
exact place names it asks for; only scopes never answered before are fitted
(all new ones together, in one multi-scope fit), and their answers are
appended to a per-scope answer table that outlives restarts.  Requests then
join that table, falling back to the national answer.  Answers are written
in one partition per micro-batch, rewritten whole on replay, so a restarted
stream never answers a request twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from pluvial.plans.answers import answer_table, join_answers, matched_cities, place_names
from pluvial.streaming.scoring import frozen
from pluvial.streaming.feeds import run_to_end

ANSWER_COLUMNS = ("request_id", "city", "scope", "matched", "n_test", "probability", "mean_probability")


def _known_scopes(spark: SparkSession, scopes_dir: str) -> DataFrame | None:
    try:
        return spark.read.parquet(scopes_dir)
    except AnalysisException:
        return None


def answer_stream(requests: DataFrame, rows: DataFrame, answers_dir: str, scopes_dir: str,
                  checkpoint_dir: str) -> None:
    """Answer the request stream to its end, fitting each scope at most once."""
    spark = rows.sparkSession
    # The observations are fixed: their place names are found once, not per batch.
    places = frozen(place_names(rows))

    def handle(batch: DataFrame, batch_id: int) -> None:
        known = _known_scopes(spark, scopes_dir)
        have = set() if known is None else {r["scope"] for r in known.select("scope").collect()}
        wanted = matched_cities(rows, batch, places)
        new = [c for c in wanted if f"place:{c}" not in have]
        need_national = "national" not in have
        if new or need_national:
            fresh = answer_table(rows, new, include_national=need_national)
            fresh.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite") \
                .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(scopes_dir)
            known = _known_scopes(spark, scopes_dir)
        table = known.drop("batch").dropDuplicates(["scope"])
        out = join_answers(batch.select("request_id", "city"), table, len(have | set(new)) + 1) \
            .select(*ANSWER_COLUMNS)
        out.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite") \
            .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(answers_dir)

    query = (requests.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    run_to_end(query)
