"""Near-duplicate documents: a Jaccard join of word n-gram sets on prefix trees.

Texts with equal sets first become one.  Documents that can be similar meet in
a block, where their sets, with elements in one global order, form a prefix
tree.  A set is compared with the whole tree at once: overlap with a shared
prefix is counted once for all sets below it, and a subtree is left as soon as
its remaining length cannot reach the threshold.  Sets found similar leave the
tree, so a block of thousands of near copies costs about as much as it has text.

Blocks come from minwise hashes in bands.  The number of bands follows from the
threshold: a pair exactly at it shares no band with a chance below ``MISS``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvial.llm.components import connected_components
from pluvial.llm.shingles import mixed, shingle_sets, text_buffers
from pluvial.sources.tables import read_table, stage

#: Minwise hashes per band, and the chance of a linked pair to share no band.
BAND_ROWS, MISS = 6, 1e-10
#: Set elements of a block's half; larger blocks are split and every two halves meet.
BLOCK_ELEMENTS = 4_000_000


def band_count(share: float) -> int:
    return math.ceil(math.log(MISS) / math.log1p(-min(share, 0.999) ** BAND_ROWS))


def band_keys(elements: np.ndarray, bands: int) -> np.ndarray:
    """One key per band; sets of similarity s have equal keys in a band with probability s ** BAND_ROWS."""
    rng = np.random.default_rng(5)
    flips, factors = (rng.integers(0, 2**32, (bands * BAND_ROWS, 1), dtype=np.uint32) for _ in range(2))
    low = np.full(bands * BAND_ROWS, 2**32 - 1, np.uint32)
    short = (elements >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(short), 1024):
        np.minimum(low, ((short[None, i:i + 1024] ^ flips) * (factors | np.uint32(1))).min(1), out=low)
    key = np.arange(1, bands + 1, dtype=np.uint64)
    for column in low.reshape(bands, BAND_ROWS).T:
        key = mixed(key + column)
    return key.view(np.int64)


class PrefixTree:
    """Sets as sorted element numbers in a tree whose nodes hold runs of elements."""

    def __init__(self, sets: list[np.ndarray]):
        self.sets = sets
        keys = [s.astype(">u4").tobytes() for s in sets]
        order = sorted(range(len(sets)), key=keys.__getitem__)
        self.end, self.parent, self.holder, self.leaf = [0], [-1], [order[0]], [0] * len(sets)
        stack, before = [0], None
        for i in order:
            shared = 0 if before is None else common_prefix(sets[before], sets[i])
            while self.end[stack[-1]] > shared:
                below = stack.pop()
                if self.end[stack[-1]] < shared:  # the run parts in its middle
                    self.parent[below] = self._add(shared, before, stack[-1])
                    stack.append(self.parent[below])
            self.leaf[i] = self._add(len(sets[i]), i, stack[-1])
            stack.append(self.leaf[i])
            before = i
        self.children: list[list[int]] = [[] for _ in self.end]
        self.least, self.most = [1 << 60] * len(self.end), [0] * len(self.end)
        self.alive, self.at = [0] * len(self.end), {node: i for i, node in enumerate(self.leaf)}
        for i, node in enumerate(self.leaf):
            self.least[node] = self.most[node] = len(sets[i])
            self.alive[node] = 1
        for node in sorted(range(1, len(self.end)), key=lambda x: -self.end[x]):
            up = self.parent[node]
            self.children[up].append(node)
            self.least[up] = min(self.least[up], self.least[node])
            self.most[up] = max(self.most[up], self.most[node])
            self.alive[up] += self.alive[node]

    def _add(self, end: int, holder: int, parent: int) -> int:
        self.end.append(end)
        self.holder.append(holder)
        self.parent.append(parent)
        return len(self.end) - 1

    def remove(self, i: int) -> None:
        node = self.leaf[i]
        del self.at[node]
        while node >= 0:
            self.alive[node] -= 1
            node = self.parent[node]

    def similar(self, own: np.ndarray, present: np.ndarray, part: int, whole: int) -> list[int]:
        """Sets left in the tree whose intersection with ``own`` is part/whole of the union or more.

        ``present`` marks the elements of ``own``.
        """
        found, size = [], len(own)
        todo = [(child, 0) for child in self.children[0]]
        while todo:
            node, overlap = todo.pop()
            if not self.alive[node]:
                continue
            start, end = self.end[self.parent[node]], self.end[node]
            run = self.sets[self.holder[node]][start:end]
            overlap += int(np.count_nonzero(present[run]))
            left = min(size - int(own.searchsorted(run[-1], "right")), self.most[node] - end)
            if (overlap + left) * (part + whole) < part * (size + self.least[node]):
                continue
            i = self.at.get(node)
            if i is not None and overlap * (part + whole) >= part * (size + end):
                found.append(i)
            todo += [(child, overlap) for child in self.children[node]]
        return found


def common_prefix(a: np.ndarray, b: np.ndarray) -> int:
    n = min(len(a), len(b))
    differ = a[:n] != b[:n]
    return int(differ.argmax()) if differ.any() else n


def linked_groups(sets: list[np.ndarray], part: int, whole: int) -> np.ndarray:
    """For each distinct, non-empty set the number of its group of directly or indirectly similar sets."""
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    # One order for all: what many sets share comes first, so that the tree shares it too.
    rank = np.empty(len(values), np.int64)
    rank[np.argsort(-np.bincount(codes), kind="stable")] = np.arange(len(values))
    numbered = [np.sort(x) for x in np.split(rank[codes], np.cumsum([len(s) for s in sets])[:-1])]
    tree, present = PrefixTree(numbered), np.zeros(len(values), bool)
    group = np.full(len(sets), -1)
    for first in range(len(sets)):
        if group[first] >= 0:
            continue
        tree.remove(first)
        group[first], todo = first, [first]
        while todo:
            own = numbered[todo.pop()]
            present[own] = True
            for i in tree.similar(own, present, part, whole):
                tree.remove(i)
                group[i] = first
                todo.append(i)
            present[own] = False
    return group


def sketches(docs: DataFrame, n: int, bands: int) -> DataFrame:
    """Per document: id, n_shingles, a digest of the set, band keys."""
    import pyarrow as pa

    schema = pa.schema([("id", pa.int64()), ("n_shingles", pa.int64()), ("digest", pa.binary()),
                        ("bands", pa.list_(pa.int64()))])

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 2000):
                rows = batch.slice(first, 2000)
                found = list(shingle_sets(*text_buffers(rows.column("text")), n))
                yield pa.record_batch([
                    rows.column("id"), pa.array([len(s) for s in found], pa.int64()),
                    pa.array([blake2b(s.tobytes(), digest_size=16).digest() for s in found], pa.binary()),
                    pa.array([band_keys(s, bands) if len(s) else None for s in found], pa.list_(pa.int64()))],
                    schema=schema)

    return (docs.select(F.col("doc_id").cast("long").alias("id"), F.coalesce("text", F.lit("")).alias("text"))
            .mapInArrow(sketch, "id long, n_shingles long, digest binary, bands array<long>"))


def candidate_blocks(sets: DataFrame, block_elements: int) -> DataFrame:
    """Blocks in which every two documents that share a band meet: id, block, i, j.

    A block of more than ``block_elements`` elements is dealt into parts by hash,
    and every two parts form a block of their own, so its size stays bounded.
    """
    keys = sets.select("id", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.min("id").alias("lead"), F.max("id").alias("last")).filter("lead < last")
    edges = keys.join(shared, "key").filter("id <> lead").select(F.col("id").alias("a"), F.col("lead").alias("b"))
    member = connected_components(edges).select(F.col("node").alias("id"), F.col("root").alias("block"))
    member = member.join(sets.select("id", "n_shingles"), "id")
    parts = member.groupBy("block").agg(F.ceil(F.sum("n_shingles") / block_elements).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    return (member.join(parts, "block").withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .select("id", "block", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "parts"))


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80,
                    block_elements: int = BLOCK_ELEMENTS) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id.

    Two documents are linked when ``percent`` of the union of their sets of ``n``
    consecutive words is common to both; a component's name is its smallest
    doc_id.  Null, empty and blank texts have no set and stand alone; repeated
    rows share a component; only doc_id and text are read.
    """
    sketch = stage(sketches(docs, n, band_count(percent / 100)), "sketches")
    sets = stage(sketch.filter("n_shingles > 0").groupBy("digest")
                 .agg(F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")),
                 "distinct-sets")
    blocks = stage(candidate_blocks(sets, block_elements), "blocks")

    def links(block: pd.DataFrame) -> pd.DataFrame:
        import pyarrow as pa

        block = block.sort_values("id").drop_duplicates("id")
        found = list(shingle_sets(*text_buffers(pa.array(block["text"], pa.large_string())), n))
        ids = block["id"].to_numpy()
        return pd.DataFrame({"a": ids, "b": ids[linked_groups(found, percent, 100)]})

    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    linked = stage(blocks.join(texts, "id").select("id", "text", "block", "i", "j")
                   .groupBy("block", "i", "j").applyInPandas(links, "a long, b long"), "links")
    if blocks.filter("parts > 1").isEmpty():  # each document was in one block, which knows its whole component
        roots = linked.select(F.col("a").alias("id"), F.col("b").alias("root"))
    else:
        roots = connected_components(linked).select(F.col("node").alias("id"), "root")
    named = sets.join(roots, "id", "left").select("digest", F.coalesce("root", "id").alias("root"))
    return (sketch.select("id", "n_shingles", "digest").join(named, "digest", "left")
            .select(F.col("id").alias("doc_id"), "n_shingles", F.coalesce("root", "id").alias("component_id")))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all documents: four-word runs, 85 per cent in common."""
    return near_duplicates(read_table(spark, data_dir, "documents"), n=4, percent=85)
