"""Web archives of zstandard-compressed WARC records, written and read back by Spark.

An archive is a file of zstandard frames: first a skippable frame that holds a dictionary built from the
archive's own records, then one frame per record, compressed with that dictionary. Any record can
so be read on its own, and small records compress nearly as well as large ones.

Archives are written by Spark's text writer, one row per file, so they can lie in any store
that Spark writes to and only appear once their task has succeeded. The line separator that
the writer adds is an empty skippable frame, which readers pass over.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.llm.storage import map_texts, shared_path

MIN_REVISIT_BYTES = 1000
ARCHIVE_BYTES = 32 << 20        # of records in one archive, before compression
DICTIONARY_BYTES = 64 << 10
SAMPLE_BYTES = 4 << 20          # of records that a dictionary is built from
DICTIONARY_MAGIC = bytes.fromhex("5d2a4d18")
EMPTY_FRAME = "P*M\x18\0\0\0\0"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, "
           "payload binary")


def mark_revisits(pages: DataFrame) -> DataFrame:
    """Add ``digest`` and ``original``: for a page whose payload another one archives, that page's id, else NULL.

    Of equal payloads of at least MIN_REVISIT_BYTES bytes, the page with the largest id is archived in full.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    marked = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload")).withColumn(
        "digest", F.sha2("payload", 256))
    copies = (marked.where(F.octet_length("payload") >= MIN_REVISIT_BYTES).groupBy(F.col("digest").alias("of_digest"))
              .agg(F.max("page_id").alias("latest"), F.count("*").alias("copies")).where("copies > 1"))
    original = F.when(F.col("latest") != F.coalesce("page_id", F.lit(-1)), F.col("latest"))
    return (marked.join(copies, F.col("digest") == F.col("of_digest"), "left")
            .select("page_id", "url", original.alias("original"), "payload"))


def warc_record(page_id: int | None, url: str | None, original: int | None, payload: bytes, date: str) -> bytes:
    """A response record, or a revisit record that has the response's HTTP header but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    digest = hashlib.sha1(payload).hexdigest()
    header = ["WARC/1.1", f"WARC-Type: {'response' if original is None else 'revisit'}",
              f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
              f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response"]
    if url is not None:
        header.append("WARC-Target-URI: " + "".join(c if c > " " else f"%{ord(c):02X}" for c in url))
    if original is not None:
        header += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <urn:page:{original}>"]
        payload = b""
    header.append(f"Content-Length: {len(http) + len(payload)}")
    return "\r\n".join(header).encode() + b"\r\n\r\n" + http + payload + b"\r\n\r\n"


def _dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    step = max(1, sum(map(len, records)) // SAMPLE_BYTES)
    samples = [r[:DICTIONARY_BYTES] for r in records[::step]]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8)
    except zstandard.ZstdError:     # too few records to count on: their own beginning serves
        return zstandard.ZstdCompressionDict(b"".join(samples)[:DICTIONARY_BYTES], zstandard.DICT_TYPE_RAWCONTENT)


def archive(records: list[bytes]) -> bytes:
    """One archive file of the given records."""
    dictionary = _dictionary(records)
    content = dictionary.as_bytes()
    compress = zstandard.ZstdCompressor(level=3, dict_data=dictionary).compress
    return b"".join([DICTIONARY_MAGIC, len(content).to_bytes(4, "little"), content, *map(compress, records)])


def _frame_end(data: memoryview, start: int) -> int:
    """Where the zstandard frame that begins at ``start`` ends, from the sizes of its blocks."""
    head = bytes(data[start:start + 18])
    at, last = start + zstandard.frame_header_size(head), 0
    while not last:
        block = int.from_bytes(data[at:at + 3], "little")
        last, kind, size = block & 1, block >> 1 & 3, block >> 3
        at += 3 + (1 if kind == 1 else size)
    return at + 4 * zstandard.get_frame_parameters(head).has_checksum


def archived_records(content: bytes) -> Iterator[bytes]:
    """The records of one archive file."""
    data, at, decompress = memoryview(content), 0, zstandard.ZstdDecompressor().decompress
    while at < len(data):
        magic = int.from_bytes(data[at:at + 4], "little")
        if magic >> 4 == 0x184D2A5:     # a skippable frame
            end = at + 8 + int.from_bytes(data[at + 4:at + 8], "little")
            if data[at:at + 4] == DICTIONARY_MAGIC:
                dictionary = zstandard.ZstdCompressionDict(bytes(data[at + 8:end]))
                decompress = zstandard.ZstdDecompressor(dict_data=dictionary).decompress
        else:
            end = _frame_end(data, at)
            yield decompress(data[at:end])
        at = end


def write_archives(pages: DataFrame, path: str, date: str | None = None) -> None:
    """Write a record for every page into archives below the new folder ``path``."""
    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, size = [], 0
        for batch in batches:
            for page_id, url, original, payload in zip(*(c.to_pylist() for c in batch.columns)):
                records.append(warc_record(page_id, url, original, payload, date))
                size += len(records[-1])
                if size >= ARCHIVE_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array([archive(records)])], ["archive"])
                    records, size = [], 0
        if records:
            yield pa.RecordBatch.from_arrays([pa.array([archive(records)])], ["archive"])

    (mark_revisits(pages).transform(map_texts, pack, "archive binary").select(F.col("archive").cast("string"))
     .write.option("maxRecordsPerFile", 1).option("lineSep", EMPTY_FRAME).text(path))


def _parse(record: bytes) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, body = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = int(http.rpartition(b"Content-Length: ")[2])
    page_id = fields["WARC-Record-ID"][len("<urn:page:"):-1]
    url = fields.get("WARC-Target-URI")
    if fields["WARC-Type"] == "revisit":
        refers_to = int(fields["WARC-Refers-To"][len("<urn:page:"):-1])
        return (int(page_id) if page_id else None, length, fields["WARC-Payload-Digest"][5:], "revisit", refers_to, url, None)
    return int(page_id) if page_id else None, len(body), hashlib.sha1(body).hexdigest(), "response", None, url, body


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """One row per archived record. The digest of a response is computed anew from its payload."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                            ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()),
                            ("payload", pa.binary())])
        for batch in batches:
            for content in batch.column(0):
                rows = [_parse(record) for record in archived_records(content.as_py())]
                if not with_payload:
                    rows = [(*row[:-1], None) for row in rows]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return spark.read.format("binaryFile").load(path).select("content").transform(map_texts, unpack, RECORDS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, then list what the archives hold.

    A NULL html is an empty payload. A page without an id keeps none. Repeated pages are archived each.
    """
    path = shared_path(spark, "web-archives")
    write_archives(spark.read.parquet(f"{folder.rstrip('/')}/pages.parquet"), path)
    return read_archives(spark, path, with_payload=False).drop("url", "payload")
