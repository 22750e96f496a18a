"""Phrases whose words stand together more often than their parts explain.

Counts of phrases form streams that are kept in two orders: by their first
words and by their last ones.  A phrase cut in two finds the count of its left
part by merging the stream in prefix order, and that of its right part by
merging the one in suffix order; both sides advance in lockstep, with no hash
table.  Extension counts, of phrases one word longer, come the same way.

Frequent phrases are found by length.  Runs of one, two, three and four words
are counted by hash, each only where both shorter runs in it are frequent; a bit
map remembers what is.  A last pass counts the runs in the map by their words, so
a false hit costs a row and changes no count.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pluvial.llm.batches import rows_of
from pluvial.llm.shingles import mixed
from pluvial.sources.tables import read_table, stage

#: Bytes of text counted at once; longer texts are cut where phrases end anyway.
CHUNK = 1 << 20
#: Bits of the map of frequent runs (32 MB).  A fuller map lets more rare phrases through to be counted.
MAP_BITS = 28
MOST_WORDS = 4

#: No phrase goes on beyond these bytes.
ENDS = b".,;:!?\n\x0b\x0c\r"
_SPACE, _END = (np.isin(np.arange(256), list(signs)) for signs in (b" \t", ENDS))
_FACTOR, _BASE = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD1342543DE82EF95)
#: A random number for each byte of a word.
_CODE = np.where(_SPACE | _END, 0, np.random.default_rng(12).integers(1, 2**63, 256)).astype(np.uint64)


def cut(text: bytes) -> Iterator[bytes]:
    """A text in parts of about ``CHUNK`` bytes, each up to the end of a phrase."""
    at = 0
    while len(text) - at > CHUNK:
        end = next((i for i in range(at + CHUNK, len(text)) if text[i] in ENDS), len(text))
        yield text[at:end]
        at = end
    yield text[at:]


class Words:
    """The words of joined texts: where they start and end, their piece, language and hash."""

    def __init__(self, texts: list[tuple[str, bytes]]):
        self.data = b"\n".join([text for _, text in texts])
        b = np.frombuffer(self.data, np.uint8)
        edges = np.flatnonzero(np.diff(_CODE[b] > 0, prepend=False, append=False))
        self.start, self.end = edges[::2], edges[1::2]
        self.piece = np.cumsum(_END[b])[self.start]
        self.langs, code = np.unique([lang for lang, _ in texts], return_inverse=True)
        lasts = np.cumsum([len(text) + 1 for _, text in texts])
        self.lang = code[np.searchsorted(lasts, self.start, "right")]
        seeds = np.array([int.from_bytes(blake2b(str(x).encode(), digest_size=8).digest()) for x in self.langs], np.uint64)
        self.hash = mixed(self._hashes(b) + seeds[self.lang])

    def _hashes(self, b: np.ndarray) -> np.ndarray:
        """Each word's bytes as the digits of one number, modulo 2 ** 64."""
        if not len(self.start):
            return np.zeros(0, np.uint64)
        sizes = self.end - self.start
        first = np.cumsum(sizes) - sizes
        place = np.arange(sizes.sum()) - np.repeat(first, sizes)
        power = np.cumprod(np.full(sizes.max(), _BASE))
        return np.add.reduceat(_CODE[b[_CODE[b] > 0]] * power[place], first)

    def runs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For one, two and more words: the hash of the run from each word on, and whether it stands in one piece."""
        runs = self.hash
        for n in range(1, MOST_WORDS + 1):
            last = max(0, len(self.hash) - n + 1)
            if n > 1:
                runs = mixed(runs[:last] * _FACTOR + self.hash[n - 1:])
            yield runs, self.piece[:last] == self.piece[n - 1:][:last]

    def phrases(self, first: np.ndarray, n: int) -> list[bytes]:
        """The ``n`` words from each of ``first`` on, with one space between them."""
        return [b" ".join(self.data[a:b].split())
                for a, b in zip(self.start[first].tolist(), self.end[first + n - 1].tolist(), strict=True)]


def words_of(batches) -> Iterator[Words]:
    """Words of texts given as Arrow batches of lang and text, A-Z lower-cased, a chunk at a time."""
    held, size = [], 0
    for lang, text in rows_of(batches):
        for part in cut(text.encode().lower()):
            held.append((lang, part))
            size += len(part)
            if size >= CHUNK:
                yield Words(held)
                held, size = [], 0
    if held:
        yield Words(held)


def on_map(runs: np.ndarray, known: np.ndarray) -> np.ndarray:
    bit = runs >> np.uint64(64 - MAP_BITS)
    return known[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1) > 0


def frequent_runs(docs: DataFrame, least: int) -> np.ndarray:
    """Bit map of the hashes of all runs of words with ``least`` places or more; others may fall on the same bits."""
    import pyarrow as pa

    known = np.zeros(1 << (MAP_BITS - 6), np.uint64)
    for length in range(1, MOST_WORDS + 1):
        shared = docs.sparkSession.sparkContext.broadcast(known)

        def count(batches, length=length, shared=shared) -> Iterator[pa.RecordBatch]:
            for words in words_of(batches):
                likely = None
                for n, (runs, together) in enumerate(words.runs(), 1):
                    if n == length:
                        found, times = np.unique(runs[together if n == 1 else together & likely], return_counts=True)
                        yield pa.record_batch([pa.array(found.view(np.int64)), pa.array(times)], ["run", "n"])
                        break
                    if n == length - 1:
                        inside = on_map(runs, shared.value)
                        likely = inside[:-1] & inside[1:]

        bits = (docs.mapInArrow(count, "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))
                .filter(F.col("n") >= least).select(F.shiftrightunsigned("run", 64 - MAP_BITS).alias("bit"))
                .groupBy(F.shiftright("bit", 6).alias("at"))
                .agg(F.expr("bit_or(shiftleft(1L, int(bit & 63)))").alias("bits"))
                .toArrow())  # at most 2 ** (MAP_BITS - 6) rows
        known[bits["at"].to_numpy()] |= bits["bits"].to_numpy().view(np.uint64)
        shared.unpersist()
    return known


def phrase_counts(docs: DataFrame, least: int) -> DataFrame:
    """Phrases of one to four words with ``least`` places or more: lang, phrase, words, n.

    A row without a phrase has the number of all words of its language.  ``docs``
    has lang and text.  Within a chunk, phrases are told apart by 64-bit hashes.
    """
    import pyarrow as pa

    shared = docs.sparkSession.sparkContext.broadcast(frequent_runs(docs, least))

    def rows(langs, phrases: list, words: int, n: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([pa.array(langs, pa.string()), pa.array(phrases, pa.binary()).cast(pa.string()),
                                pa.array(np.full(len(n), words, np.int32)), pa.array(n)], ["lang", "phrase", "words", "n"])

    def count(batches) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for words in words_of(batches):
            totals = np.bincount(words.lang, minlength=len(words.langs))
            yield rows(words.langs, [None] * len(totals), 0, totals)
            for n, (runs, together) in enumerate(words.runs(), 1):
                at = np.flatnonzero(together & on_map(runs, known))
                _, first, times = np.unique(runs[at], return_index=True, return_counts=True)
                first = at[first]
                yield rows(words.langs[words.lang[first]], words.phrases(first, n), n, times)

    return (docs.mapInArrow(count, "lang string, phrase string, words int, n long")
            .groupBy("lang", "phrase").agg(F.first("words").alias("words"), F.sum("n").alias("n"))
            .filter((F.col("n") >= least) | F.col("phrase").isNull()))


def part(phrase: str, first: Column, n: Column) -> Column:
    """``n`` words of a phrase, from word ``first`` (from 1) on."""
    return F.array_join(F.slice(F.split(phrase, " "), first, n), " ")


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, inside: int = 80) -> DataFrame:
    """Each language's phrases of two to four words that are tied most closely.

    Columns: lang, rank, phrase, a (its places), l and r (those of its two
    parts where it is cut best), n (all words of the language) and score, which
    is 2 000 000 a / (l + r), rounded down.  Phrases need ``least`` places; one
    is left out if a longer one has ``inside`` per cent of its places or more.  A null
    lang is ``und``; null and empty texts have no words; repeated rows count
    each; only lang and text are read.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    counts = stage(phrase_counts(texts, least), "phrase-counts")
    stream = counts.filter(F.col("phrase").isNotNull())
    found = stream.filter("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"))

    def counted(key: str, name: str) -> DataFrame:
        """The stream of counts in the order of ``key``, to be merged with phrases in the same order."""
        return stream.select("lang", F.col("phrase").alias(key), F.col("n").alias(name)).hint("merge")

    k, words = F.col("k"), F.col("words")
    cuts = (found.withColumn("k", F.explode(F.sequence(F.lit(1), words - 1)))
            .withColumns({"prefix": part("phrase", F.lit(1), k), "suffix": part("phrase", k + 1, words - k)}))
    score = F.expr("cast(a as decimal(20, 0)) * 2000000 div (l + r)")
    scored = (cuts.join(counted("prefix", "l"), ["lang", "prefix"]).join(counted("suffix", "r"), ["lang", "suffix"])
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))
    # A phrase inside a much longer one is also inside one that is a single word longer and as frequent.
    shorter = F.array(part("phrase", F.lit(1), words - 1), part("phrase", F.lit(2), words - 1))
    longer = (found.filter("words > 2").select("lang", F.explode(shorter).alias("phrase"), F.col("a").alias("extended"))
              .groupBy("lang", "phrase").agg(F.max("extended").alias("extended")))
    whole = F.col("extended").cast("decimal(20, 0)") * 100 >= F.col("a").cast("decimal(20, 0)") * inside
    kept = (scored.join(longer.hint("merge"), ["lang", "phrase"], "left").filter(~F.coalesce(whole, F.lit(False)))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    totals = counts.filter(F.col("phrase").isNull()).select("lang", "n")
    return (kept.withColumn("rank", F.row_number().over(best).cast("long")).filter(F.col("rank") <= top)
            .join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 closest phrases of every language of the stored documents."""
    return collocations(read_table(spark, data_dir, "documents"))
