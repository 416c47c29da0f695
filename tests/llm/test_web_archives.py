"""ARC parsing and conversion to WARC; the archives are made up for the tests."""

import gzip
import os

import pytest
from pyspark.sql import functions as F

from courierlens.llm import web_archives

HTTP = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"


def _arc(version: int, records: list[tuple[str, bytes]]) -> bytes:
    more = "" if version == 1 else "200 - - 0 a.arc "
    text = f"{version} 0 Test\nURL ...\n".encode()
    parts = [f"filedesc://a.arc 0.0.0.0 2003 text/plain {more}{len(text)}\n".encode() + text]
    parts += [f"{url} 10.0.0.1 20030405 text/html {more}{len(block)}\n".encode() + block for url, block in records]
    return b"\n".join(parts) + b"\n"


@pytest.mark.parametrize("version", [1, 2])
def test_arc_records(version):
    blocks = [("http://a/b c", HTTP + b"x\n\nhttp://fake 1 2 3 4\n"), ("dns:a", b"\xff\x00"), ("http://e", HTTP)]
    found = list(web_archives.read_arc_records("a.arc", _arc(version, blocks)))
    assert [(r["target_uri"], r["record_type"], r["payload"]) for r in found] == [
        ("http://a/b c", "response", b"x\n\nhttp://fake 1 2 3 4\n"), ("dns:a", "resource", b"\xff\x00"), ("http://e", "response", b""),
    ]
    assert {r["date"] for r in found} == {"2003-04-05T00:00:00Z"} and not any(r["truncated"] for r in found)
    assert found == list(web_archives.read_arc_records("a.arc", _arc(version, blocks)))
    assert [r["truncated"] for r in web_archives.read_arc_records("a.arc", _arc(version, blocks)[:-10])] == [False, False, True]


def test_unreadable_headers_are_named():
    with pytest.raises(ValueError, match="a.arc"):
        list(web_archives.read_arc_records("a.arc", b"http://a 1 2 3 4\nabcd\n"))
    with pytest.raises(ValueError, match="at byte"):
        list(web_archives.read_arc_records("a.arc", _arc(1, []) + b"broken\n"))


def test_conversion_keeps_payloads_and_refers_to_the_newest(spark, scratch):
    os.makedirs(f"{scratch}/arc")
    pages = [("http://a/1", b"same"), ("http://a/2", b"same"), ("http://a/3", b""), ("http://a/4", b""), ("http://a/5", b"\r\n\r\nWARC/1.0\r\n\xfe")]
    records = [(url, HTTP + payload) for url, payload in pages]
    with open(f"{scratch}/arc/one.arc", "wb") as file:
        file.write(_arc(1, records[:2]))
    with open(f"{scratch}/arc/two.arc.gz", "wb") as file:  # one gzip member per half
        data = _arc(2, records[2:])
        file.write(gzip.compress(data[:150]) + gzip.compress(data[150:]))
    web_archives.convert_arc(spark, f"{scratch}/arc", f"{scratch}/warc", newest=F.col("target_uri"), min_bytes=1)
    found = {r.target_uri: r for r in web_archives.read_warc(spark, f"{scratch}/warc").collect()}
    assert {url: found[url].record_type for url, _ in pages} == {
        "http://a/1": "revisit", "http://a/2": "response", "http://a/3": "response", "http://a/4": "response", "http://a/5": "response",
    }
    assert found["http://a/1"].refers_to == found["http://a/2"].record_id
    assert found["http://a/1"].payload_digest == found["http://a/2"].payload_digest
    assert all(bytes(found[url].payload) == payload for url, payload in pages[1:])
    assert all(bytes(r.http_header) == HTTP for r in found.values())


def test_an_archive_without_records(spark, scratch):
    os.makedirs(f"{scratch}/arc")
    with open(f"{scratch}/arc/none.arc", "wb") as file:
        file.write(_arc(1, []))
    web_archives.convert_arc(spark, f"{scratch}/arc", f"{scratch}/warc")
    assert web_archives.read_warc(spark, f"{scratch}/warc").count() == 0
