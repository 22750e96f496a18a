"""Harmonic packing of documents into token sequences of one length.

Lengths fall into classes by the reciprocal of the capacity: class ``j`` holds
pieces of which exactly ``j`` fill a sequence.  Every task keeps one open
sequence per class and closes it after its fixed number of pieces, so packing
needs no shuffle and no view of other tasks' documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvial.llm.batches import batches_of, rows_of
from pluvial.llm.vocabulary import default_path, encoder
from pluvial.sources.tables import read_table

CAPACITY = 2048
#: Added to every document's tokens to mark its end.
END_ID = 1
#: A class may leave this share of a sequence empty before a document is cut to fit better.
SLACK = 1 / 32

PIECES = ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


class HarmonicPacker:
    """Packs one task's documents; every method yields finished sequences as lists of pieces.

    A piece is (document, first token, tokens, tokens of the whole document).
    """

    def __init__(self, capacity: int = CAPACITY):
        self.capacity = capacity
        self.slack = int(capacity * SLACK)
        self.open: dict[int, list] = {}

    def lengths(self, n: int) -> Iterator[tuple[int, int]]:
        """Cut ``n`` tokens into pieces, each with its class.

        A piece that would waste its class's slots gives up a head that exactly
        fills a slot of the next class; the remainder is much shorter.
        """
        while n:
            j = max(1, self.capacity // n)
            slot = self.capacity // j
            if slot - n > self.slack // j:
                j += 1
                slot = self.capacity // j
            yield min(slot, n), j
            n -= min(slot, n)

    def add(self, doc, ids: np.ndarray) -> Iterator[list]:
        at = 0
        for length, j in self.lengths(len(ids)):
            bin_ = self.open.setdefault(j, [])
            bin_.append((doc, at, ids[at:at + length], len(ids)))
            at += length
            if len(bin_) == j:
                yield self.open.pop(j)

    def close(self) -> Iterator[list]:
        """The sequences that a task's last documents left open, joined and cut anew.

        Their pieces fill whole sequences end to end; what remains at the very end
        goes into sequences whose lengths are powers of two, which need no padding.
        """
        rest = [piece for j in sorted(self.open) for piece in self.open[j]]
        self.open = {}
        left, room, out = sum(len(p[2]) for p in rest), 0, []
        for doc, at, ids, total in rest:
            while len(ids):
                if not room:
                    room = self.capacity if left >= self.capacity else 1 << (left.bit_length() - 1)
                take = min(room, len(ids))
                if out and out[-1][0] is doc and out[-1][1] + len(out[-1][2]) == at:
                    out[-1] = (doc, out[-1][1], np.concatenate([out[-1][2], ids[:take]]), total)
                else:
                    out.append((doc, at, ids[:take], total))
                at, ids, room, left = at + take, ids[take:], room - take, left - take
                if not room:
                    yield out
                    out = []


def packed_sequences(batches, path: str, capacity: int) -> Iterator[tuple[int, list]]:
    """Sequence ids and pieces of one task's documents, given as Arrow batches of doc_id and text."""
    from pyspark import TaskContext

    tokens, packer = encoder(path), HarmonicPacker(capacity)
    number = TaskContext.get().partitionId() << 33

    def sequences():
        for doc, text in rows_of(batches):
            ids = tokens.encode(text, allowed_special="all")
            ids.append(END_ID)
            yield from packer.add((doc,), np.array(ids, dtype="<u4"))
        yield from packer.close()

    for pieces in sequences():
        yield number, pieces
        number += 1


def pack(docs: DataFrame, path: str, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset.

    Null and empty texts are documents of the end mark alone.  Texts are packed
    whole, however long; repeated rows are packed again each; a null doc_id is
    kept.  Only doc_id and text are read.
    """
    def pieces(batches):
        for number, sequence in packed_sequences(batches, path, capacity):
            offset = 0
            for (doc,), start, ids, total in sequence:
                yield doc, start, len(ids), zlib.crc32(ids.tobytes()), total, number, offset
                offset += len(ids)

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
            .mapInArrow(lambda batches: batches_of(pieces(batches), [(n, "int64") for n in PIECES]),
                        ", ".join(f"{n} long" for n in PIECES)))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document packed into sequences of 2048 tokens."""
    return pack(read_table(spark, data_dir, "documents"), default_path())
