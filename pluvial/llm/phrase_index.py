"""Benchmark passages in a corpus, found through a positional inverted index.

The index stores postings of chosen terms: document, position and the words
around it.  A phrase is looked up by its rarest term; the offset-adjusted
neighbours of that posting then decide whether the phrase stands there word for
word, or whether its words stand near each other in another order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvial.sources.tables import read_table, stage

#: Everything but digits, lower-case letters and non-ASCII characters separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: The same words before lower-casing, for counting.
ANY_CASE_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Terms broadcast at once (well under 100 MB); more are looked up in further passes.
MAX_TERMS = 200_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """The words of a text, with A-Z lower-cased; none for null."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), SEPARATORS), "")


def windows(items: DataFrame, size: int, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Distinct runs of ``size`` consecutive words with the items that hold them.

    A shorter item is one window; an item without words has none.
    """
    last = F.greatest(F.size("words") - size, F.lit(0))
    return (items.select(F.col(id_col).cast("string").alias("item"), words_of(F.col(text_col)).alias("words"))
            .filter(F.size("words") > 0)
            .select("item", F.explode(F.transform(F.sequence(F.lit(0), last),
                                                  lambda i: F.slice("words", i + 1, size))).alias("phrase"))
            .groupBy("phrase").agg(F.collect_set("item").alias("items")))


def _lookups(docs: DataFrame, terms: DataFrame, n_terms: int) -> list[DataFrame]:
    """Documents' word positions that hold one of the terms, by blocks of terms small enough to broadcast."""
    blocks = -(-n_terms // MAX_TERMS) or 1
    placed = docs.select("id", "words", F.posexplode("words").alias("position", "term"))
    block = F.pmod(F.xxhash64("term"), F.lit(blocks))
    return [placed.join(F.broadcast(terms.filter(block == b)), "term") for b in range(blocks)]


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def term_counts(docs: DataFrame, terms: DataFrame, n_terms: int) -> DataFrame:
    """Occurrences in the corpus of each given term; terms that never occur are left out."""
    return _union([p.groupBy("term").count() for p in _lookups(docs, terms, n_terms)])


def posting_index(docs: DataFrame, terms: DataFrame, n_terms: int, reach: int) -> DataFrame:
    """Postings of the given terms: term, id, position, and the words up to ``reach`` away.

    ``left`` is the number of words stored before the term.
    """
    left = F.least(F.col("position"), F.lit(reach))
    return _union([p.select("term", "id", "position", left.alias("left"),
                            F.slice("words", F.col("position") - left + 1, left + reach + 1).alias("around"))
                   for p in _lookups(docs, terms, n_terms)])


def phrase_matches(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """Where phrases stand in documents: id, start, length, items, exact.

    ``docs`` has id and words, ``phrases`` has phrase and items.  A match that is
    not ``exact`` is a proximity match: all words of the phrase stand within its
    length on either side of its rarest word, but not in the phrase's order.
    """
    phrases = stage(phrases, "phrases")
    terms = phrases.select(F.explode("phrase").alias("term")).distinct()
    n_terms, reach = terms.count(), (phrases.agg(F.max(F.size("phrase"))).first()[0] or 1) - 1
    counts = stage(term_counts(docs, terms, n_terms), "term-counts")
    # A phrase with a term that never occurs has fewer counted places than words and drops out here.
    rarest = (phrases.select("phrase", "items", F.posexplode("phrase").alias("offset", "term"))
              .join(counts, "term").groupBy("phrase")
              .agg(F.min(F.struct("count", "term", "offset")).alias("rare"), F.count("*").alias("found"),
                   F.first("items").alias("items"))
              .filter(F.col("found") == F.size("phrase"))
              .select("phrase", "items", "rare.term", "rare.offset"))
    rarest = stage(rarest, "rarest-terms")
    anchors = rarest.select("term").distinct()
    index = stage(posting_index(docs, anchors, n_terms, reach), "postings")
    length = F.size("phrase")
    first = F.col("left") - F.col("offset")
    exact = (first >= 0) & (F.slice("around", F.greatest(first, F.lit(0)) + 1, length) == F.col("phrase"))
    near = F.slice("around", F.greatest(F.col("left") - length + 1, F.lit(0)) + 1, 2 * length - 1)
    return (index.join(rarest, "term")
            .withColumn("exact", exact)
            .filter(F.col("exact") | (F.size(F.array_except("phrase", near)) == 0))
            .select("id", (F.col("position") - F.col("offset")).alias("start"), length.alias("length"),
                    "items", "exact"))


def contamination(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """How much of each document repeats passages of the items.

    Columns: doc_id, n_words, n_hit (words inside any exact match), n_items,
    items_sha256, contaminated, n_near (proximity matches, which do not
    contaminate).  A null or empty text has no words and no hits; empty tables
    give empty results or clean documents; a null item_id is found but not named.
    Only doc_id, item_id and text are read.  Repeated document rows count once
    for hits and keep their row each.
    """
    source = docs.select(F.col("doc_id").alias("id"), words_of(F.col("text")).alias("words"))
    found = phrase_matches(source, windows(items, size))
    covered = F.aggregate(  # starts in order; each match adds what lies beyond the last covered word
        F.array_sort("spots"), F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda acc, s: F.struct(
            F.greatest(acc["end"], s["start"] + s["length"]).alias("end"),
            (acc["n"] + F.greatest(s["start"] + s["length"] - F.greatest(acc["end"], s["start"]), F.lit(0))).alias("n")),
        lambda acc: acc["n"])
    per_doc = (found.groupBy("id")
               .agg(F.collect_set(F.when(F.col("exact"), F.struct("start", "length"))).alias("spots"),
                    F.array_sort(F.array_distinct(F.flatten(
                        F.collect_set(F.when(F.col("exact"), F.col("items")))))).alias("named"),
                    F.count_if(~F.col("exact")).alias("near"))
               .select(F.col("id").alias("doc_id"), covered.alias("hit"), "named", "near"))
    none = F.array().cast("array<string>")
    sizes = docs.select("doc_id", F.regexp_count(F.coalesce(F.col("text"), F.lit("")), F.lit(ANY_CASE_WORD))
                        .cast("long").alias("n_words"))
    named, hit = F.coalesce("named", none), F.coalesce("hit", F.lit(0).cast("long"))
    return (sizes.join(per_doc, "doc_id", "left")
            .select("doc_id", "n_words", hit.alias("n_hit"), F.size(named).cast("long").alias("n_items"),
                    F.sha2(F.array_join(named, ",").cast("binary"), 256).alias("items_sha256"),
                    (hit > 0).alias("contaminated"), F.coalesce("near", F.lit(0).cast("long")).alias("n_near")))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages of ten words in every document."""
    return contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
