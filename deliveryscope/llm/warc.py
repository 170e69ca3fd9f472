"""Zstandard-compressed WARC archives, written and read in parallel.

An archive starts with a skippable frame that holds a compression dictionary;
every record after it is a frame of its own, compressed with that dictionary.
Small pages compress well that way, and any record can be decoded alone.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO, NamedTuple

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .shipping import send_package

#: Magic number of the skippable frame that holds a dictionary, and that of a compressed frame.
DICTIONARY_FRAME = 0x184D2A5D
COMPRESSED_FRAME = 0xFD2FB528
DICTIONARY_BYTES = 65_536
SAMPLE_PAGES = 400
SAMPLE_CHARACTERS = 20_000
READ_BYTES = 1 << 20
VERSION = b"WARC/1.1"
PAGE_URN = "urn:page:"


class Record(NamedTuple):
    headers: dict[str, str]
    block: bytes


def digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(headers: dict[str, str], block: bytes) -> bytes:
    """A record with its length and closing lines; control characters in header values become spaces."""
    lines = [VERSION, *(f"{name}: {re.sub(r'[\x00-\x1f\x7f]+', ' ', value)}".encode() for name, value in headers.items()),
             f"Content-Length: {len(block)}".encode(), b"", b""]
    return b"\r\n".join(lines) + block + b"\r\n\r\n"


def parse_record(data: bytes) -> Record:
    """Check and take apart one record; raises ValueError where it breaks the format."""
    head, gap, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.split(b"\r\n")
    if not gap or not version.startswith(b"WARC/1."):
        raise ValueError("a record does not start with WARC headers")
    headers = {}
    for line in lines:
        name, colon, value = line.decode(errors="replace").partition(":")
        if not colon:
            raise ValueError(f"no header: {line!r}")
        headers[name.strip().lower()] = value.strip()
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - headers.keys()
    if missing:
        raise ValueError(f"a record lacks {', '.join(sorted(missing))}")
    length = int(headers["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"record {headers['warc-record-id']} does not have the {length} bytes it announces")
    return Record(headers, rest[:length])


def read_archive(file: BinaryIO) -> Iterator[Record]:
    """All records of an archive, decoded frame by frame; holds one record at a time."""
    decompressor, data = zstandard.ZstdDecompressor(), file.read(READ_BYTES)
    if len(data) >= 8 and struct.unpack_from("<I", data)[0] == DICTIONARY_FRAME:
        size = struct.unpack_from("<I", data, 4)[0]
        while len(data) < 8 + size:
            more = file.read(READ_BYTES)
            if not more:
                raise ValueError("the archive ends within its dictionary")
            data += more
        dictionary, data = data[8 : 8 + size], data[8 + size :]
        if len(dictionary) >= 4 and struct.unpack_from("<I", dictionary)[0] == COMPRESSED_FRAME:
            dictionary = decompressor.decompress(dictionary)
        decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
    while data := data or file.read(READ_BYTES):
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if not data:
                data = file.read(READ_BYTES)
                if not data:
                    raise ValueError("the archive ends within a record")
            parts.append(frame.decompress(data))
            data = frame.unused_data
        yield parse_record(b"".join(parts))


def train_dictionary(pages: DataFrame, *, text_column: str = "html") -> bytes:
    """A compression dictionary from the beginnings of at most ``SAMPLE_PAGES`` pages; empty if they are too few."""
    rows = pages.where(F.length(pages[text_column]) > 0).select(F.substring(pages[text_column], 1, SAMPLE_CHARACTERS).alias("text"))
    samples = [row.text.encode() for row in rows.limit(SAMPLE_PAGES).collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, level=3).as_bytes()
    except (ValueError, zstandard.ZstdError):  # it takes more text than there is
        return b""


def write_archives(pages: DataFrame, folder: str, *, id_column: str = "page_id", url_column: str = "url", text_column: str = "html",
                   date: datetime | None = None) -> None:
    """Write a record for every page into archives below ``folder``, a new folder that all executors reach.

    Of pages with equal content, the one with the smallest id becomes a
    response; the others become revisits, which keep the HTTP headers and the
    digest and refer to it.  A null text counts as empty, a null address is
    left out.  A null id never serves as the one referred to, unless all ids
    of that content are null.  ``manifest`` in the folder is Parquet with the
    archives of successful tasks; an empty table gives an empty manifest.
    """
    send_package(pages.sparkSession)
    dictionary = train_dictionary(pages, text_column=text_column)
    written = (date or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(pages[id_column].cast("long").alias("id"), pages[url_column].alias("url"), F.coalesce(pages[text_column], F.lit("")).alias("text"))
    rows = rows.withColumn("sha1", F.sha1(F.col("text").cast("binary")))
    first = rows.groupBy("sha1").agg(F.min("id").alias("first"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        path, file, records = f"archives/{uuid.uuid4().hex}.warc.zst", None, 0
        trained = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(level=3, dict_data=trained)
        for batch in batches:
            for page, url, text, original in zip(*(batch.column(i) for i in range(4))):
                if file is None:
                    store.create_dir(f"{root}/archives", recursive=True)
                    file = store.open_output_stream(f"{root}/{path}", compression=None)
                    if dictionary:
                        file.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
                page, original, payload = page.as_py(), original.as_py(), text.as_py().encode()
                revisit = page != original
                headers = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<{PAGE_URN}{'' if page is None else page}>",
                           "WARC-Date": written, "Content-Type": "application/http;msgtype=response", "WARC-Payload-Digest": f"sha1:{digest(payload)}"}
                if url.is_valid:
                    headers["WARC-Target-URI"] = url.as_py()
                if revisit:
                    headers |= {"WARC-Refers-To": f"<{PAGE_URN}{original}>",
                                "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
                http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
                file.write(compressor.compress(format_record(headers, http if revisit else http + payload)))
                records += 1
        if file is not None:
            file.close()
            yield pa.RecordBatch.from_pylist([{"path": path, "records": records}])

    known = rows.join(first, "sha1").select("id", "url", "text", "first")
    known.mapInArrow(write, "path string, records long").write.parquet(f"{folder}/manifest")


def describe(record: Record) -> dict:
    """The row that :func:`read_records` gives for a record."""
    headers, payload, http = record.headers, record.block, b""
    if headers.get("content-type", "").lower().startswith("application/http"):
        http, _, payload = record.block.partition(b"\r\n\r\n")
    stated = re.search(rb"(?i)\ncontent-length: *(\d+)", http)
    algorithm, _, named = headers.get("warc-payload-digest", "").rpartition(":")
    row = {"record_id": headers["warc-record-id"].strip("<>"), "record_type": headers["warc-type"], "date": headers["warc-date"],
           "url": headers.get("warc-target-uri"), "refers_to": headers["warc-refers-to"].strip("<>") if "warc-refers-to" in headers else None,
           "stated_bytes": int(stated[1]) if stated else None}
    if headers["warc-type"] == "revisit":
        return row | {"payload": None, "payload_bytes": row["stated_bytes"], "payload_digest": named or None, "intact": None}
    own = digest(payload)
    return row | {"payload": payload, "payload_bytes": len(payload), "payload_digest": named or own,
                  "intact": named == own if algorithm.lower() == "sha1" else None}


def _read_files(archives: DataFrame) -> DataFrame:
    """Rows of all records in ``archives``: the address of each archive, and how many records it must have (null: any number)."""
    send_package(archives.sparkSession)
    types = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("date", pa.string()), ("url", pa.string()), ("refers_to", pa.string()),
                       ("stated_bytes", pa.int64()), ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("intact", pa.bool_())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(archive["path"])
                with store.open_input_stream(path, compression=None) as file:
                    waiting, size, records = [], 0, 0
                    for record in read_archive(file):
                        waiting.append(describe(record))
                        size, records = size + len(record.block), records + 1
                        if size > 8 * READ_BYTES or len(waiting) == 5000:
                            yield pa.RecordBatch.from_pylist(waiting, schema=types)
                            waiting, size = [], 0
                    if waiting:
                        yield pa.RecordBatch.from_pylist(waiting, schema=types)
                if archive["records"] not in (None, records):
                    raise ValueError(f"{archive['path']} has {records} records instead of {archive['records']}")

    schema = ("record_id string, record_type string, date string, url string, refers_to string, stated_bytes long, payload binary, "
              "payload_bytes long, payload_digest string, intact boolean")
    # a fixed number of tasks: by their few bytes in a list, all archives would end up in one
    return archives.repartition(max(1, archives.count()), "path").mapInArrow(read, schema)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the records of any ``.warc.zst`` archives; ``path`` is a file, a folder or a pattern.

    Returns for records of every type ``record_id``, ``record_type``, ``date``,
    ``url``, ``refers_to`` (the id of another record), ``payload`` (the content
    after HTTP headers, or else the whole block; null for revisits),
    ``payload_bytes``, ``payload_digest`` (as stated, or else SHA-1),
    ``stated_bytes`` (length in the HTTP headers) and ``intact``: whether a
    stated SHA-1 digest fits, null if there is none.  A broken record or frame
    fails the read.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").option("recursiveFileLookup", "true").load(path)
    return _read_files(files.select("path", F.lit(None).cast("long").alias("records")))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the pages below ``folder`` back, as :func:`write_archives` wrote them.

    Returns ``page_id``, ``url``, ``payload`` (null for revisits),
    ``payload_bytes`` and ``payload_digest`` (both of the full content),
    ``record_type`` and ``refers_to``.  A record with a wrong header, length or
    digest fails the read, and so does an archive with records missing.
    """
    archives = spark.read.schema("path string, records long").parquet(f"{folder}/manifest")
    records = _read_files(archives.select(F.concat(F.lit(f"{folder}/"), "path").alias("path"), "records"))
    whole = F.coalesce("intact", F.lit(True)) & (F.col("stated_bytes") == F.col("payload_bytes"))
    broken = F.raise_error(F.concat(F.lit("the payload does not match its length and digest: "), "record_id"))

    def page(urn: str) -> Column:
        return F.nullif(F.substring(urn, len(PAGE_URN) + 1, 20), F.lit("")).cast("long")

    return records.select(page("record_id").alias("page_id"), "url", "payload", "payload_bytes",
                          F.when(whole, F.col("payload_digest")).otherwise(broken.cast("string")).alias("payload_digest"),
                          "record_type", page("refers_to").alias("refers_to"))
