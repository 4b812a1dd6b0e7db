"""Writes web pages as WARC archives compressed with a shared dictionary, and reads them.

Each archive starts with a skippable Zstandard frame that holds the dictionary, built from
a sample of the records; every record is a frame of its own, so a reader can start at any
record. Pages with the same payload are stored once: the newest is a ``response`` record,
the others are ``revisit`` records that refer to it.

Archives are written through Spark's text writer, which reaches any file system that the
cluster knows. The separator that it puts after each record is an empty skippable frame,
which every Zstandard reader ignores.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veeduria.llm.texts import pieces
from veeduria.session import stored

EMPTY_FRAME = "P*M\x18\x00\x00\x00\x00"  # magic number 0x184D2A50, length 0
DICTIONARY_MAGIC = 0x184D2A5D
DICTIONARY_BYTES = 64 * 1024
SAMPLED_PAGES = 500
SAMPLED_CHARS = 50_000  # of each of these
RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def record(page_id: int, url: str | None, payload: bytes | None, digest: str, length: int, refers_to: int | None, date: str) -> bytes:
    """One WARC record; without ``payload`` it is a revisit of page ``refers_to``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode()
    block = http + (payload or b"")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>",
             f"WARC-Date: {date}", f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%') if url else f'urn:page:{page_id}'}",
             f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
             f"Content-Length: {len(block)}"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def page_record(page_id: int, url: str | None, html: str | None, refers_to: int | None, digest: str, length: int, date: str) -> bytes:
    payload = (html or "").encode() if refers_to is None else None
    return record(page_id, url, payload, base64.b32encode(bytes.fromhex(digest)).decode(), length, refers_to, date)


def trained_dictionary(records: list[bytes]) -> bytes:
    """A dictionary for ``records``; where they are too few to train on, their own bytes."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records).as_bytes()
    except zstandard.ZstdError:
        return b"".join(records)[-DICTIONARY_BYTES:]


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, date: datetime | None = None) -> None:
    """Writes one record per row of ``pages`` (``page_id, url, html``; null html is empty).

    Of pages with equal payloads of at least ``least_bytes`` bytes the one with the largest
    ``page_id`` is a response and the others revisit it. The dictionary is trained on at
    most 500 pages, chosen by a hash of ``page_id``, and on at most 50,000 characters of each;
    every page is archived whole. Other columns are not read; an empty table gives archives
    without records.
    """
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", "html", F.sha1(html).alias("digest"), F.octet_length(html).cast("long").alias("length"))
    shared = stored(rows.where(F.col("length") >= least_bytes).groupBy(F.col("digest").alias("same"))
                    .agg(F.max("page_id").alias("newest"), F.count(F.lit(1)).alias("copies")).where("copies > 1"), "archives")
    rows = rows.join(shared, rows["digest"] == shared["same"], "left")
    refers_to = F.when((F.col("length") >= least_bytes) & (F.col("newest") != F.col("page_id")), F.col("newest"))
    rows = rows.select("page_id", "url", F.when(refers_to.isNull(), F.col("html")).alias("html"), refers_to.alias("refers_to"), "digest", "length")
    chosen = [row[0] for row in pages.select("page_id").orderBy(F.xxhash64("page_id")).limit(SAMPLED_PAGES).collect()]  # numbers only
    sample = (pages.where(F.col("page_id").isin(chosen))
              .select("page_id", "url", F.substring(html, 1, SAMPLED_CHARS), F.lit(None).cast("long"), F.sha1(html), F.octet_length(html)).collect())
    dictionary = trained_dictionary([page_record(*row, stamp) for row in sample])

    def frames(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        compressor = zstandard.ZstdCompressor(level=6, dict_data=zstandard.ZstdCompressionDict(dictionary))
        started = False
        for part in pieces(parts, "html"):
            out = [] if started else [struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary]
            started = True
            for row in part.itertuples(index=False):
                refers = None if pd.isna(row.refers_to) else int(row.refers_to)
                out.append(compressor.compress(page_record(row.page_id, row.url, row.html, refers, row.digest, row.length, stamp)))
            yield pd.DataFrame({"value": out})

    (rows.mapInPandas(frames, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", EMPTY_FRAME).option("compression", "none").option("maxRecordsPerFile", 0).text(path))


def records_of(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (by lower-case name) and block of every record of one archive."""
    magic, length = struct.unpack_from("<II", archive) if len(archive) >= 8 else (0, 0)
    dictionary = zstandard.ZstdCompressionDict(archive[8:8 + length]) if magic == DICTIONARY_MAGIC and length else None
    reader = zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(io.BytesIO(archive), read_across_frames=True)
    with io.BufferedReader(reader, 1 << 20) as lines:
        while lines.readline():
            headers = {}
            while (line := lines.readline().decode().rstrip("\r\n")):
                name, _, value = line.partition(": ")
                headers[name.lower()] = value
            yield headers, lines.read(int(headers["content-length"]))
            lines.read(4)


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """One row per record: ``page_id, url, record_type, refers_to, payload_bytes,
    payload_digest, payload``. Length and digest of a response are taken from the payload
    itself; a revisit record has no payload of its own, and reports those it refers to."""

    def page(urn: str) -> int:
        return int(urn.strip("<>").rpartition(":")[2])

    def rows(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for archive in part["content"]:
                out = []
                for headers, block in records_of(archive):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    if headers["warc-type"] == "response":
                        found = (None, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), payload if with_payload else None)
                    else:
                        length = int(http.rpartition(b"Content-Length: ")[2])
                        found = (page(headers["warc-refers-to"]), length, headers["warc-payload-digest"].partition(":")[2], None)
                    out.append((page(headers["warc-record-id"]), headers["warc-target-uri"], headers["warc-type"], *found))
                frame = pd.DataFrame(out, columns=[c.split()[0] for c in RECORD.split(", ")])
                yield frame.astype({"refers_to": "Int64"})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    return files.mapInPandas(rows, RECORD)
