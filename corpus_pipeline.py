"""Raw documents to packed training sequences, stage by stage.

Each stage takes what its predecessor kept and returns the documents it keeps,
with all their columns; the last returns the packed pieces.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvial.llm.exact_dedup import exact_duplicates
from pluvial.llm.language import UNDETERMINED, identify, train
from pluvial.llm.near_duplicates import near_duplicates
from pluvial.llm.packing import pack
from pluvial.llm.phrase_index import contamination
from pluvial.llm.vocabulary import default_path
from pluvial.session import run_dir
from pluvial.sources.tables import read_table, stage, write_table


#: Score from which a text counts as foreign.  A lower limit drops more clean texts with unusual words.
SURELY_FOREIGN = 0.9


def row_key(docs: DataFrame) -> Callable[[Column], Column]:
    """What names a document, given its text's digest: its doc_id, if each has one of its own.

    Otherwise a hash of doc_id and digest, so that texts under one doc_id or
    none are judged apart.
    """
    if docs.groupBy("doc_id").count().filter("count > 1 OR doc_id IS NULL").isEmpty():
        return lambda digest: F.col("doc_id")
    return lambda digest: F.xxhash64("doc_id", digest)


def text_digest() -> Column:
    return F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)


def without(docs: DataFrame, find: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Documents but those that ``find`` returns by doc_id; it is given documents whose doc_id names one text."""
    key = row_key(docs)(text_digest())
    return unlisted(docs.withColumn("_row", key), find(docs.withColumn("doc_id", key)).select(F.col("doc_id").alias("_row"))
                    ).drop("_row")


def unlisted(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """Rows whose ``_row`` is not in ``dropped``.

    The identifiers are written first, so Spark knows their size and moves the
    documents only when the identifiers are too many to broadcast.
    """
    return rows.join(stage(dropped.select("_row"), "dropped"), "_row", "left_anti")


def wanted_language(spark: SparkSession, docs: DataFrame, data_dir: str,
                    languages: Collection[str] = ("en",)) -> DataFrame:
    """Keep texts in the given languages; null texts and those without letters have none.

    A text goes only if it is surely in another language (``SURELY_FOREIGN``),
    so short, odd and mixed ones stay.  Without given languages, or without labelled
    texts to learn from, every text with letters stays.
    """
    network = train(docs) if languages else None
    if network is None:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    if not set(languages) & set(network.languages):
        raise ValueError(f"no labelled text in {', '.join(languages)} to learn from")
    other = ~F.col("lang_pred").isin(*languages) & (F.col("score") > SURELY_FOREIGN)
    return without(docs, lambda rows: identify(rows, network).filter(other | (F.col("lang_pred") == UNDETERMINED)))


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text; rows repeated under one doc_id are kept once."""
    key = row_key(docs)
    found = stage(exact_duplicates(docs, keep="max").withColumn("_row", key(F.col("text_sha256"))), "copies")
    kept = unlisted(docs.withColumn("_row", key(text_digest())), found.filter(~F.col("kept")))
    repeated = stage(found.filter("kept").groupBy("_row").count().filter("count > 1").select("_row"), "repeated")
    if not repeated.isEmpty():
        kept = unlisted(kept, repeated).unionByName(kept.join(repeated, "_row", "left_semi").dropDuplicates(["_row"]))
    return kept.select(*docs.columns)


def distinct_content(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without(docs, lambda rows: near_duplicates(rows).filter("component_id <> doc_id"))


def unseen_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    items = read_table(spark, data_dir, "benchmark")
    return without(docs, lambda rows: contamination(rows, items).filter("contaminated"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the remaining documents into token sequences."""
    return pack(docs, default_path())


STAGES = [("language", wanted_language), ("exact duplicates", distinct_texts), ("near duplicates", distinct_content),
          ("benchmark passages", unseen_benchmarks), ("packing", packed)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table, each written before the next begins."""
    docs, folder = read_table(spark, data_dir, "documents"), run_dir(spark, "corpus")
    for number, (_, step) in enumerate(STAGES, 1):
        docs = write_table(step(spark, docs, data_dir), f"{folder}/{number}")
    return docs
