"""Exact duplicate removal by a tree merge of sorted digest runs.

Every input partition becomes one run: its texts' SHA-256 digests, sorted, with
the identifier to keep and the number of copies.  Runs then merge in rounds,
``FAN_IN`` at a time, so a text that fills a third of the corpus reaches the
last round as a handful of rows instead of one row per copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvial.sources.tables import read_table, stage

#: Runs merged into one in a round: four binary rounds folded into a multiway merge.
FAN_IN = 16


def digest_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: run, digest, two further properties that verify it, identifier.

    A null text counts as empty.  Only the two named columns are read, so extra
    columns of any name do no harm.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    return (docs.select(F.col(id_col).alias("id"), text.alias("body"))
            .select(F.spark_partition_id().alias("run"), F.unhex(F.sha2("body", 256)).alias("digest"),
                    F.octet_length("body").alias("n_bytes"), F.xxhash64("body").alias("probe"), "id")
            .sortWithinPartitions("digest"))


def merge_runs(runs: DataFrame, keep: str = "min") -> DataFrame:
    """Merge digest runs round by round until each text has one row: keep_id and copies.

    Digests count as equal only if the texts' lengths and a second hash agree.
    ``keep`` is ``min`` or ``max``: which identifier of equal texts stays.
    """
    best = {"min": F.min, "max": F.max}[keep]
    key = ["digest", "n_bytes", "probe"]
    last = runs.agg(F.max("run")).first()[0] or 0
    merged = runs.groupBy("run", *key).agg(best("id").alias("keep_id"), F.count("*").alias("copies"))
    while last > 0:
        last //= FAN_IN
        merged = (merged.withColumn("run", F.floor(F.col("run") / FAN_IN).cast("int"))
                  .groupBy("run", *key).agg(best("keep_id").alias("keep_id"), F.sum("copies").alias("copies")))
    return merged.drop("run")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     keep: str = "min") -> DataFrame:
    """Each document with the one that stays of its equal texts.

    Columns: the identifier, keep_id, group_size, kept, text_sha256.  An empty
    table gives an empty result.  Repeated rows count as copies; rows that also
    share the kept identifier are all marked kept.  Null identifiers stay only
    where all copies lack one.
    """
    runs = stage(digest_runs(docs, id_col, text_col), "digest-runs")
    winners = merge_runs(runs, keep)
    return (runs.join(winners, ["digest", "n_bytes", "probe"])
            .select(F.col("id").alias(id_col), "keep_id", F.col("copies").alias("group_size"),
                    F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of identical texts; the largest doc_id of a group stays."""
    return exact_duplicates(read_table(spark, data_dir, "documents"), keep="max")


DUPLICATE_DOCUMENTS_SQL = """
SELECT doc_id, max(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       doc_id = max(doc_id) OVER g AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW g AS (PARTITION BY coalesce(text, ''))
"""
