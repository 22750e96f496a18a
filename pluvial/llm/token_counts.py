"""Token counts without token ids: byte-pair merging on a heap and a linked list.

A word's bytes form a linked list; its adjacent pairs wait in a heap by rank.
Each merge joins two symbols, so the count is the number of bytes less the
number of merges, and no identifier is looked up or stored.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvial.llm.vocabulary import SPLIT, byte_letters, default_path, read_vocabulary
from pluvial.sources.tables import read_table

#: Words whose counts a worker remembers; later new words are merged each time they come.
REMEMBERED_WORDS = 1_000_000


class MergeCounter:
    """Counts the tokens of texts under one vocabulary."""

    def __init__(self, path: str):
        vocab, merges, special = read_vocabulary(path)
        self.of_byte = [0] * 256
        for letter, b in byte_letters().items():
            self.of_byte[b] = vocab[letter]
        # Symbols are numbered by the vocabulary; a pair's rank and result are packed into one integer.
        self.pairs = {vocab[a] << 20 | vocab[b]: rank << 20 | vocab[a + b] for rank, (a, b) in enumerate(merges)}
        self.special = re.compile("|".join(map(re.escape, special))) if special else None
        self.known = _Remembered(self.merged)

    def merged(self, word: str) -> int:
        """Tokens of one word: bytes less merges, always joining the lowest-ranked pair, leftmost first."""
        pairs, of_byte = self.pairs, self.of_byte
        symbol = [of_byte[b] for b in word.encode("utf-8")]
        n = count = len(symbol)
        heap = []
        for i in range(n - 1):
            found = pairs.get(symbol[i] << 20 | symbol[i + 1])
            if found is not None:
                heap.append((found >> 20, i, found & 0xFFFFF, i + 1))
        if not heap:
            return count
        heapify(heap)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while heap:
            rank, i, joined, j = heappop(heap)
            # A pair is out of date once either symbol has merged with another.
            if symbol[i] < 0 or after[i] != j or pairs.get(symbol[i] << 20 | symbol[j]) != rank << 20 | joined:
                continue
            symbol[i], symbol[j] = joined, -1
            count -= 1
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                found = pairs.get(joined << 20 | symbol[k])
                if found is not None:
                    heappush(heap, (found >> 20, i, found & 0xFFFFF, k))
            h = before[i]
            if h >= 0:
                found = pairs.get(symbol[h] << 20 | joined)
                if found is not None:
                    heappush(heap, (found >> 20, h, found & 0xFFFFF, i))
        return count

    def count(self, text: str, words) -> int:
        """Tokens of a text; a special token's string counts as one and separates what surrounds it."""
        parts = self.special.split(text) if self.special else [text]
        return sum(sum(map(self.known.__getitem__, words(part))) for part in parts) + len(parts) - 1


class _Remembered(dict):
    """Token counts by word, computed when first asked for."""

    def __init__(self, compute):
        super().__init__()
        self.compute = compute

    def __missing__(self, word: str) -> int:
        n = self.compute(word)
        if len(self) < REMEMBERED_WORDS:
            self[word] = n
        return n

    def __reduce__(self):  # sent to workers empty
        return _Remembered, (self.compute,)


def token_counts(docs: DataFrame, path: str, limit: int = 1024) -> DataFrame:
    """Per document: doc_id, n_bytes, n_tokens, over_limit.

    Whole texts are counted; null counts as empty, with no bytes and no tokens.
    Rows are independent, so repeated rows repeat their counts and other columns
    are ignored.
    """
    # Each worker process unpacks the counter once and keeps the words it has met from task to task.
    shared = docs.sparkSession.sparkContext.broadcast({"packed": cloudpickle.dumps(MergeCounter(path))})

    @F.pandas_udf("long")
    def tokens(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        import regex

        own = shared.value
        if "packed" in own:
            own["counter"] = pickle.loads(own.pop("packed"))
        words, count = regex.compile(SPLIT).findall, own["counter"].count
        for batch in texts:
            yield pd.Series([count(t, words) for t in batch], dtype="int64")

    text = F.coalesce("text", F.lit(""))
    return (docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), tokens(text).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level BPE token counts of every document."""
    return token_counts(read_table(spark, data_dir, "documents"), default_path())
