"""Round trips of web archives."""

import hashlib
import io
import random
import struct
from base64 import b32encode
from pathlib import Path

import pytest
import zstandard

from deliveryscope.llm.warc import DICTIONARY_FRAME, format_record, parse_record, read_archive, read_archives, read_records, write_archives

PAGES = "page_id long, url string, html string, payload string"
HEADERS = {"WARC-Type": "response", "WARC-Record-ID": "<urn:page:1>", "WARC-Date": "2024-01-01T00:00:00Z"}


def test_pages_read_back_with_revisits(spark, scratch_dir):
    chosen = random.Random(1)
    pages = [(i, f"http://site{i % 9}.example/\r\n{i}", "<html>" + " ".join(chosen.choices(["<p>", "word", "é", "\r\n\r\n"], k=200)), "x") for i in range(300)]
    pages += [(1000 + i, None, "equal", "x") for i in range(20)] + [(1, "u", None, "x"), (2000, "u", "", "x"), (2001, "u", "long " * 100_000, "x")]
    pages = [p for p in pages if p[0] != 1 or p[2] is None]
    write_archives(spark.createDataFrame(pages, PAGES).repartition(3), f"{scratch_dir}/web")
    for archive in Path(scratch_dir, "web/archives").glob("*.warc.zst"):
        assert struct.unpack_from("<I", archive.read_bytes())[0] == DICTIONARY_FRAME
    found = {r.page_id: r for r in read_archives(spark, f"{scratch_dir}/web").collect()}
    assert len(found) == len(pages)
    first = {}
    for key, _, html, _ in pages:
        first[html or ""] = min(key, first.get(html or "", key))
    for key, url, html, _ in pages:
        row, payload = found[key], (html or "").encode()
        assert (row.payload_bytes, row.payload_digest) == (len(payload), b32encode(hashlib.sha1(payload).digest()).decode())
        if first[html or ""] == key:
            assert (row.record_type, row.refers_to, bytes(row.payload)) == ("response", None, payload)
        else:
            assert (row.record_type, row.refers_to, row.payload) == ("revisit", first[html or ""], None)
        assert row.url == (url and url.replace("\r\n", " "))


def test_archives_of_other_writers(spark, scratch_dir):
    ids, date = [f"<urn:uuid:00000000-0000-0000-0000-00000000000{i}>" for i in range(4)], {"WARC-Date": "2024-01-01T00:00:00Z"}
    http = {"Content-Type": "application/http; msgtype=response", "WARC-Target-URI": "http://a.example/"}
    sha1 = b32encode(hashlib.sha1(b"body").digest()).decode()
    records = [({"WARC-Type": "warcinfo", "WARC-Record-ID": ids[0], "Content-Type": "application/warc-fields"}, b"software: x\r\n"),
               ({"WARC-Type": "response", "WARC-Record-ID": ids[1], "WARC-Payload-Digest": f"sha1:{sha1}"} | http, b"HTTP/1.1 200 OK\r\n\r\nbody"),
               ({"WARC-Type": "response", "WARC-Record-ID": ids[2], "WARC-Payload-Digest": f"sha1:{sha1}"} | http, b"HTTP/1.1 200 OK\r\n\r\nother"),
               ({"WARC-Type": "revisit", "WARC-Record-ID": ids[3], "WARC-Refers-To": ids[1]} | http, b"HTTP/1.1 200 OK\r\nContent-Length: 4\r\n\r\n")]
    Path(scratch_dir, "others").mkdir(parents=True)
    Path(scratch_dir, "others/a.warc.zst").write_bytes(b"".join(zstandard.compress(format_record(headers | date, block)) for headers, block in records))
    found = {r.record_id: r for r in read_records(spark, f"{scratch_dir}/others").collect()}
    rows = [found[i.strip("<>")] for i in ids]
    assert [r.record_type for r in rows] == ["warcinfo", "response", "response", "revisit"]
    assert [r.payload and bytes(r.payload) for r in rows] == [b"software: x\r\n", b"body", b"other", None]
    assert [r.intact for r in rows] == [None, True, False, None]
    assert [r.payload_bytes for r in rows] == [13, 4, 5, 4] and rows[3].refers_to == rows[1].record_id


def test_no_pages_give_no_records(spark, scratch_dir):
    write_archives(spark.createDataFrame([], PAGES), f"{scratch_dir}/none")
    assert read_archives(spark, f"{scratch_dir}/none").collect() == []


@pytest.mark.parametrize("packed", [False, True])
def test_dictionary_frame_may_itself_be_compressed(packed):
    samples = [f"record {i} with shared words {i * 7}".encode() * 5 for i in range(500)]
    dictionary = zstandard.train_dictionary(2000, samples)
    stored = zstandard.ZstdCompressor().compress(dictionary.as_bytes()) if packed else dictionary.as_bytes()
    writer = zstandard.ZstdCompressor(dict_data=dictionary)
    data = struct.pack("<II", DICTIONARY_FRAME, len(stored)) + stored + b"".join(writer.compress(format_record(HEADERS, s)) for s in samples)
    assert [r.block for r in read_archive(io.BytesIO(data))] == samples
    with pytest.raises(ValueError, match="ends within"):
        list(read_archive(io.BytesIO(data[:-3])))


@pytest.mark.parametrize("change", [lambda r: r[:-1], lambda r: r.replace(b"WARC/1.1", b"HTTP/1.1"), lambda r: r.replace(b"WARC-Date", b"Date"), lambda r: r + b"x"])
def test_broken_records_are_refused(change):
    record = format_record(HEADERS, b"block")
    assert parse_record(record).block == b"block"
    with pytest.raises(ValueError):
        parse_record(change(record))
