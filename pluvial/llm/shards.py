"""Token sequences written in training order to fixed-stride binary shards.

A keyed Feistel permutation gives every sequence its slot in the training
order.  Slots are a permutation of 0..N-1, so nothing needs sorting by random
numbers, and the slot alone tells shard and byte offset: a reader that stopped
at slot s goes on at slot s + 1 without any index.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pluvial.llm.batches import batches_of, rows_of
from pluvial.llm.files import new_name, one_task_each, open_folder
from pluvial.llm.packing import CAPACITY, packed_sequences
from pluvial.llm.vocabulary import default_path, read_vocabulary
from pluvial.session import run_dir
from pluvial.sources.tables import read_table, stage

#: Sequences in a shard: 32 MiB of two-byte tokens at 2048 tokens a sequence.
SHARD_SEQUENCES = 8192
#: Two bytes hold every id of the vocabularies in use, and an id that pads.
DTYPE, PAD = "<u2", 65535
ROUNDS = 4
#: Tasks that write shards; beyond that, a task writes several shards one after the other.
MOST_WRITERS = 10_000


def permuted(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """Each number's place in a keyed pseudo-random permutation of 0..size-1.

    A balanced Feistel network permutes the next even number of bits; results
    of ``size`` or more are permuted again until they fall inside (on average
    less than four times).
    """
    half = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
    mask, mix = np.uint64((1 << int(half)) - 1), np.uint64(0x9E3779B97F4A7C15)
    keys = np.random.default_rng(key).integers(0, 2**63, ROUNDS, dtype=np.uint64)
    out = np.asarray(numbers, np.uint64).copy()
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for k in keys:
            f = (right ^ k) * mix
            f = (f ^ (f >> np.uint64(29))) * mix
            left, right = right, left ^ (f >> np.uint64(33)) & mask
        out[todo] = left << half | right
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)


def token_sequences(docs: DataFrame, path: str, capacity: int = CAPACITY) -> DataFrame:
    """Packed sequences: run, number within the run, n_tokens, ids as two-byte numbers.

    A vocabulary with larger ids is an error.
    """
    if max(read_vocabulary(path)[0].values()) >= PAD:
        raise ValueError(f"{path} has token ids of {PAD} or more, which two bytes cannot hold")

    def rows(batches):
        for number, pieces in packed_sequences(batches, path, capacity):
            ids = np.concatenate([p[2] for p in pieces]).astype(DTYPE)
            yield number >> 33, number & (1 << 33) - 1, len(ids), ids.tobytes()

    schema = [("run", "int64"), ("number", "int64"), ("n_tokens", "int64"), ("ids", "binary")]
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
            .mapInArrow(lambda batches: batches_of(rows(batches), schema, 500),
                        "run long, number long, n_tokens long, ids binary"))


def write_shards(sequences: DataFrame, folder: str, key: int, capacity: int = CAPACITY,
                 shard_sequences: int = SHARD_SEQUENCES) -> DataFrame:
    """Write sequences in training order; returns shard, file, first_slot, n_sequences per shard.

    The returned table is the manifest: a shard's file is the one it names, and
    files of failed attempts are never named.  No sequences give no shards.
    """
    runs = sequences.groupBy("run").count()  # one row per input partition
    first = F.coalesce(F.sum("count").over(Window.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    size = sequences.count()

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Slot and shard of each sequence, its ids compressed for the way to the shard's writer."""
        import zstandard

        squeeze = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            slots = permuted(batch["place"].to_numpy(), size, key)
            yield pd.DataFrame({"slot": slots, "shard": slots // shard_sequences, "ids": batch["ids"].map(squeeze)})

    def write(batches) -> Iterator[tuple]:
        import zstandard

        expand = zstandard.ZstdDecompressor().decompress
        fs, base = open_folder(folder)
        sink = done = None
        for s, ids in rows_of(batches):
            if done is None or s // shard_sequences != done[0]:
                if sink:
                    sink.close()
                    yield tuple(done)
                shard = s // shard_sequences
                done = [shard, new_name(f"shard-{shard:08d}", ".bin"), shard * shard_sequences, 0]
                sink = fs.open_output_stream(f"{base}/{done[1]}", compression=None)
            ids = np.frombuffer(expand(ids), DTYPE)
            sink.write(np.pad(ids, (0, capacity - len(ids)), constant_values=PAD).tobytes())
            done[3] += 1
        if sink:
            sink.close()
            yield tuple(done)

    manifest = [("shard", "int64"), ("file", "string"), ("first_slot", "int64"), ("n_sequences", "int64")]
    fs, base = open_folder(folder)
    fs.create_dir(base, recursive=True)
    placed = (sequences.join(F.broadcast(runs.select("run", first.alias("before"))), "run")
              .select((F.col("before") + F.col("number")).alias("place"), "ids")
              .mapInPandas(place, "slot long, shard long, ids binary"))
    shards = max(1, -(-size // shard_sequences))
    written = (placed.repartitionByRange(min(shards, MOST_WRITERS), "shard").sortWithinPartitions("slot").select("slot", "ids")
               .mapInArrow(lambda batches: batches_of(write(batches), manifest),
                           "shard long, file string, first_slot long, n_sequences long"))
    return stage(written, "shard-manifest")


def read_sequences(manifest: DataFrame, folder: str, capacity: int = CAPACITY, start: int = 0) -> DataFrame:
    """Sequences from slot ``start`` on: slot, shard, byte_offset, n_tokens, ids_crc32.

    Each shard is read from front to back, from the first wanted slot's offset.
    """
    stride = capacity * np.dtype(DTYPE).itemsize

    def read(batches):
        fs, base = open_folder(folder)
        for shard, name, first, n in rows_of(batches):
            with fs.open_input_file(f"{base}/{name}") as f:
                f.seek(max(0, start - first) * stride)
                for s in range(max(start, first), first + n):
                    ids = np.frombuffer(f.read(stride), DTYPE)
                    ids = ids[ids != PAD]
                    yield s, shard, (s - first) * stride, len(ids), zlib.crc32(ids.astype("<u4").tobytes())

    names = ("slot", "shard", "byte_offset", "n_tokens", "ids_crc32")
    wanted = manifest.filter(F.col("first_slot") + F.col("n_sequences") > start)
    return (one_task_each(wanted.select("shard", "file", "first_slot", "n_sequences"))
            .mapInArrow(lambda batches: batches_of(read(batches), [(n, "int64") for n in names]),
                        ", ".join(f"{n} long" for n in names)))


def training_order(spark: SparkSession, data_dir: str, key: int = 20_240_229) -> DataFrame:
    """All documents as training shards of 2048-token sequences, read back slot by slot."""
    packed, folder = run_dir(spark, "sequences"), run_dir(spark, "training-shards")
    # Pages of many sequences compress better than each sequence alone.
    (token_sequences(read_table(spark, data_dir, "documents"), default_path())
     .write.option("compression", "zstd").option("parquet.compression.codec.zstd.level", "9").parquet(packed))
    sequences = spark.read.parquet(packed)
    return read_sequences(write_shards(sequences, folder, key), folder)
