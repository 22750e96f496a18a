"""Alignment of two tokenizers' tokens over the same texts.

Both token sequences of a text end at certain bytes.  Where ends coincide they
cut the text into groups, found by a galloping intersection: the shorter list
of ends drives an exponential and then a binary search through the longer one.
Tokens of one group are linked, and a pair of token ids counts in how many
documents it is linked.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvial.llm.batches import batches_of, rows_of
from pluvial.llm.vocabulary import default_path, encoder
from pluvial.session import run_dir
from pluvial.sources.tables import read_table, stage

#: At most so many pairs can each hold more than this part of all links, so the pairs above it fit a broadcast.
FREQUENT_PAIRS = 500_000


class Tokens:
    """A tokenizer as a function from a text to its ids, with what each id stands for."""

    def __init__(self, encode: Callable[[str], list[int]], content: list[bytes]):
        self.encode, self.content = encode, content
        self.lengths = np.array([len(c) for c in content], np.int64)

    def holds(self, ids: list[int], text: bytes) -> bool:
        return b"".join(map(self.content.__getitem__, ids)) == text

    @classmethod
    def byte_level(cls, path: str) -> Tokens:
        """A byte-level vocabulary; texts get a space in front, and special tokens' strings are plain text."""
        own = encoder(path)
        content = [b""] * own.n_vocab
        for token in own.token_byte_values():
            content[own.encode_single_token(token)] = token
        return cls(lambda text: own.encode_ordinary(" " + text), content)

    @classmethod
    def pieces(cls, model: bytes) -> Tokens:
        """A sentencepiece model, which puts a space in front by itself."""
        import sentencepiece

        own = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [own.id_to_piece(i) for i in range(own.get_piece_size())]
        return cls(own.encode, [bytes([int(name[1:-1], 16)]) if own.is_byte(i) else name.replace("▁", " ").encode()
                                for i, name in enumerate(names)])


def common_ends(shorter: list[int], longer: list[int]) -> tuple[list[int], list[int]]:
    """Where two rising lists hold the same values: the places in each."""
    found_short, found_long, at, size = [], [], 0, len(longer)
    longer = [*longer, 1 << 62]
    for i, end in enumerate(shorter):
        if longer[at] < end:
            step = 1
            while at + step < size and longer[at + step] < end:  # leap on, twice as far each time
                at += step
                step *= 2
            at = bisect_left(longer, end, at + 1, min(at + step, size))
        if longer[at] == end:
            found_short.append(i)
            found_long.append(at)
            at += 1
    return found_short, found_long


def group_sizes(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of either side each group has: the rank differences of the common ends."""
    a, b = ends_a.tolist(), ends_b.tolist()
    if len(a) <= len(b):
        in_a, in_b = common_ends(a, b)
    else:
        in_b, in_a = common_ends(b, a)
    return np.diff(in_a, prepend=-1), np.diff(in_b, prepend=-1)


def linked_pairs(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct linked id pairs (``a << 32 | b``) and the links of each.

    Equal tokens of a group are taken together, so a long group without a common
    end costs its distinct ids, not its length squared.
    """
    group, low = np.arange(len(size_a)) << 32, (1 << 32) - 1
    own_a, times_a = np.unique(np.repeat(group, size_a) | a, return_counts=True)
    own_b, times_b = np.unique(np.repeat(group, size_b) | b, return_counts=True)
    bounds = np.searchsorted(own_b, np.append(group, len(group) << 32))
    of = own_a >> 32
    width = bounds[of + 1] - bounds[of]
    i = np.repeat(np.arange(len(own_a)), width)
    j = np.arange(len(i)) + np.repeat(bounds[of] - np.cumsum(width) + width, width)
    pairs, code = np.unique((own_a[i] & low) << 32 | own_b[j] & low, return_inverse=True)
    return pairs, np.bincount(code, times_a[i] * times_b[j], len(pairs)).astype(np.int64)


def written_groups(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, names: list[str]) -> str:
    """Groups as ``a1,a2|b1;a3|b2,b3``.

    ``names`` holds every id followed by a comma, then by a bar, then by a semicolon.
    """
    third = len(names) // 3
    until_a, until_b = np.cumsum(size_a), np.cumsum(size_b)
    code = np.empty(len(a) + len(b), np.int64)
    first, second = a.copy(), b.copy()
    first[until_a - 1] += third
    second[until_b - 1] += 2 * third
    code[np.arange(len(a)) + np.repeat(until_b - size_b, size_a)] = first
    code[np.arange(len(b)) + np.repeat(until_a, size_b)] = second
    return "".join(map(names.__getitem__, code.tolist()))[:-1]


def aligned(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Per document: row, doc_id, n_a, n_b, n_groups, n_links, groups_sha256, pairs, links.

    ``row`` numbers the rows; ``pairs`` are the distinct linked ids and ``links``
    how often each is linked.  Null and empty texts, and texts that a tokenizer
    does not give back byte for byte, have no tokens.
    """
    import pyarrow as pa

    with open(path_b, "rb") as f:
        model = f.read()
    none = (0, 0, 0, 0, "", [], [])

    def align(text: str, a: Tokens, b: Tokens, names: list[str]) -> tuple:
        if not text:
            return none
        ids, whole = (a.encode(text), b.encode(text)), b" " + text.encode()
        if not (a.holds(ids[0], whole) and b.holds(ids[1], whole)):
            return none
        ids = [np.array(own) for own in ids]
        sizes = group_sizes(np.cumsum(a.lengths[ids[0]]), np.cumsum(b.lengths[ids[1]]))
        pairs, links = linked_pairs(*ids, *sizes)
        told = hashlib.sha256(written_groups(*ids, *sizes, names).encode())
        return *map(len, ids), len(sizes[0]), int(links.sum()), told.hexdigest(), pairs, links

    def rows(batches) -> Iterator[tuple]:
        from pyspark import TaskContext

        a, b = Tokens.byte_level(path_a), Tokens.pieces(model)
        names = [f"{i}{sign}" for sign in ",|;" for i in range(max(len(a.content), len(b.content)))]
        for row, (doc, text) in enumerate(rows_of(batches), TaskContext.get().partitionId() << 33):
            yield (row, doc, *align(text, a, b, names))

    counts = [(n, pa.int64()) for n in ("row", "doc_id", "n_a", "n_b", "n_groups", "n_links")]
    schema = [*counts, ("groups_sha256", pa.string()), ("pairs", pa.list_(pa.int64())), ("links", pa.list_(pa.int64()))]
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(lambda batches: batches_of(rows(batches), schema, 500),
                        ", ".join(f"{n} long" for n, _ in counts)
                        + ", groups_sha256 string, pairs array<long>, links array<long>"))


def pair_counts(documents: DataFrame) -> DataFrame:
    """Per linked id pair: pair, count (documents that link it), best (no pair of the same first id has more)."""
    counts = stage(documents.select(F.explode("pairs").alias("pair")).groupBy("pair").count(), "pair-counts")
    first = F.shiftright("pair", 32)
    most = counts.groupBy(first.alias("first")).agg(F.max("count").alias("most"))  # a row per id of the vocabulary
    return (counts.join(F.broadcast(most), first == F.col("first"))
            .select("pair", "count", (F.col("count") == F.col("most")).alias("best")))


def alignment(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Per document how its tokens align, and how common its links are in the corpus.

    Columns: doc_id, n_a, n_b, n_groups, n_links, n_best (links to the second
    id that the first is most often linked with), count_sum (documents that hold
    each link's pair, over all links), groups_sha256 ('' without tokens).
    Repeated rows and null identifiers count as documents of their own; other
    columns are ignored.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "aligned")
    aligned(docs, path_a, path_b).write.option("compression", "zstd").parquet(folder)
    documents = spark.read.parquet(folder)
    counts = stage(pair_counts(documents), "best-pairs")
    # What is left after the frequent pairs has few documents a pair, so no task of the join gets a hot one.
    limit = (counts.agg(F.sum("count")).first()[0] or 0) // FREQUENT_PAIRS
    frequent = F.broadcast(counts.filter(F.col("count") > limit))
    rare = counts.filter(F.col("count") <= limit)
    held = documents.select("row", F.inline(F.arrays_zip("pairs", "links"))).withColumnRenamed("pairs", "pair")

    def sums(found: DataFrame) -> DataFrame:
        return found.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"),
                                        F.sum(F.col("links") * F.col("count")).alias("count_sum"))

    known = sums(held.join(frequent, "pair")).unionByName(
        sums(held.join(frequent, "pair", "left_anti").join(rare, "pair")))
    total = known.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    none = F.lit(0).cast("long")
    return (documents.drop("pairs", "links").join(total, "row", "left")
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", none).alias("n_best"),
                    F.coalesce("count_sum", none).alias("count_sum"), "groups_sha256"))


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens under a byte-level vocabulary and a sentencepiece model, aligned."""
    return alignment(read_table(spark, data_dir, "documents"), default_path(), default_path("piece_bpe_32k.model"))
