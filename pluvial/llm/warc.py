"""WARC archives of pages, compressed record by record with a shared dictionary.

Each ``.warc.zst`` file starts with a skippable frame that holds a Zstandard
dictionary trained on the file's own first records; every record after it is a
frame of its own, so readers can start at any record.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvial.llm.batches import batches_of, rows_of
from pluvial.llm.files import new_name, one_task_each, open_folder
from pluvial.session import run_dir
from pluvial.sources.tables import read_table, stage

#: The frame type that the format reserves for an embedded dictionary.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES, SAMPLE_BYTES = 64 << 10, 2 << 20
#: A new file begins after so many compressed bytes.
FILE_BYTES = 1 << 30
#: Shorter payloads are always stored, as a reference would save nothing.
LEAST_SHARED_BYTES = 100

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(page_id, url, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    """A response record, or a revisit record of the page that ``refers_to`` names."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if revisit else payload)
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url) if url else f"urn:page:{page_id}"
    fields = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{page_id}>",
              f"WARC-Target-URI: {target}", f"WARC-Date: {date}", "Content-Type: application/http;msgtype=response",
              f"WARC-Payload-Digest: sha256:{digest}", f"Content-Length: {len(block)}"]
    if revisit:
        fields += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    return "\r\n".join(fields).encode("utf-8") + b"\r\n\r\n" + block + b"\r\n\r\n"


def revisits(pages: DataFrame) -> DataFrame:
    """Pages with payload and digest, and the first page of an equal payload where that is another.

    Pages without a page_id are stored whole.  The shared payloads are written
    first, so the join can split a payload that very many pages have.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    shared = (rows.filter(F.octet_length("payload") >= LEAST_SHARED_BYTES).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    return (rows.join(stage(shared, "shared-payloads"), "digest", "left")
            .select("page_id", "url", "payload", "digest",
                    F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("refers_to")))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write page records (see ``revisits``) as archives; returns the manifest: file, records.

    A failed attempt's file is never named in the manifest.  A null url is
    written as a URN, a null page_id as an empty one; an empty partition writes no file.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches) -> Iterator[tuple]:
        import zstandard

        fs, base = open_folder(folder)
        records = (record("" if page is None else page, *rest, date) for page, *rest in rows_of(batches))
        sample, size = [], 0
        for r in records:
            sample.append(r)
            size += len(r)
            if size >= SAMPLE_BYTES:
                break
        if not sample:
            return
        try:
            known = zstandard.train_dictionary(min(DICTIONARY_BYTES, size // 8), [r[:65536] for r in sample])
        except zstandard.ZstdError:  # too few or too uniform records to learn from
            known = zstandard.ZstdCompressionDict(b"")
        squeeze = zstandard.ZstdCompressor(level=3, dict_data=known).compress
        frame = struct.pack("<II", DICTIONARY_FRAME, len(known.as_bytes())) + known.as_bytes()
        sink, done = None, []
        for source in (sample, records):
            for r in source:
                if sink is None or sink.tell() >= FILE_BYTES:
                    if sink:
                        sink.close()
                    done.append([new_name("pages", ".warc.zst"), 0])
                    sink = fs.open_output_stream(f"{base}/{done[-1][0]}", compression=None)
                    sink.write(frame)
                sink.write(squeeze(r))
                done[-1][1] += 1
        sink.close()
        yield from map(tuple, done)

    fs, base = open_folder(folder)
    fs.create_dir(base, recursive=True)
    written = (pages.select("page_id", "url", "payload", "digest", "refers_to")
               .mapInArrow(lambda batches: batches_of(write(batches), [("file", "string"), ("records", "int64")]),
                           "file string, records long"))
    return stage(written, "archive-manifest")


def parse_archive(source) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """Records of an open archive: WARC fields, HTTP fields, payload."""
    import io

    import zstandard

    _, size = struct.unpack("<II", source.read(8))
    known = zstandard.ZstdCompressionDict(source.read(size))
    plain = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=known)
                              .stream_reader(source, read_across_frames=True), 1 << 20)

    def fields(lines: Iterator[bytes]) -> dict[str, str]:
        out = {}
        for line in lines:
            if line in (b"\r\n", b""):
                return out
            name, _, value = line.decode("utf-8").partition(": ")
            out[name] = value.rstrip("\r\n")
        return out

    while plain.readline():
        warc = fields(iter(plain.readline, None))
        block = plain.read(int(warc["Content-Length"]))
        head, _, payload = block.partition(b"\r\n\r\n")
        plain.read(4)
        yield warc, fields(iter([x + b"\r\n" for x in head.split(b"\r\n")[1:]] + [b""])), payload


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """Records of all archives: page_id, payload_bytes, payload_digest, record_type, refers_to, url, html.

    Digest and length of a response are computed from what was read; a revisit
    has those its record states, and no html.
    """
    def page(named: str) -> int | None:
        number = named.removeprefix("<urn:page:").rstrip(">")
        return int(number) if number else None

    def read(batches):
        fs, base = open_folder(folder)
        for name in (n for batch in batches for n in batch["file"]):
            rows = []
            size = 0
            with fs.open_input_file(f"{base}/{name}") as source:
                for warc, http, payload in parse_archive(source):
                    again = warc["WARC-Type"] == "revisit"
                    stated = warc["WARC-Payload-Digest"].removeprefix("sha256:")
                    rows.append((page(warc["WARC-Record-ID"]), int(http["Content-Length"]) if again else len(payload),
                                 stated if again else hashlib.sha256(payload).hexdigest(), warc["WARC-Type"],
                                 page(warc["WARC-Refers-To"]) if again else None, warc["WARC-Target-URI"],
                                 None if again else payload.decode("utf-8")))
                    size += len(payload)
                    if size >= SAMPLE_BYTES:
                        yield frame(rows)
                        rows, size = [], 0
            yield frame(rows)

    def frame(rows):
        out = pd.DataFrame(rows, columns=names)
        return out.astype({"page_id": "Int64", "refers_to": "Int64"})

    schema = ("page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
              "url string, html string")
    names = [c.split()[0] for c in schema.split(", ")]
    return one_task_each(manifest.select("file")).mapInPandas(read, schema)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored page written to archives and read back; equal payloads are stored once."""
    folder = run_dir(spark, "archives")
    manifest = write_archives(revisits(read_table(spark, data_dir, "pages")), folder)
    return read_archives(manifest, folder).drop("url", "html")
