"""Archives read back whole: made-up pages, also such that look like archives themselves."""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections import Counter

from kerbside.llm import warc

SCHEMA = "page_id long, url string, html string, holder string, digest string"


def archived(spark, rows, tmp_path):
    pages = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(3)
    warc.write_archives(pages, str(tmp_path / "archive"))
    return warc.captures(warc.read_records(spark, str(tmp_path / "archive")))


def test_pages_come_back_whole(spark, tmp_path):
    record = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello"
    texts = ["<p>one</p>", "<p>two\r\n\r\n</p>\r\n", "\n", "\r\n\r\n", record, record + "\r\n\r\n" + record, "é ß" * 9, "",
             None, "a\x00b\r", "<p>one</p>", "x\n" * 30000, "\n\n", "<p>one</p>", " "]
    rows = [(i, f"https://site{i}.example.com/a b?q={i}\r\nX: y", t) for i, t in enumerate(texts)] + [(99, None, "no address"), (None, "u", "no id")]
    last = {}
    for i, _, t in rows:
        last[t or ""] = i
    found = archived(spark, rows, tmp_path).collect()
    assert len(found) == len(rows)
    by_page = {r.metadata.fields.get("page"): r for r in found}
    for i, url, text in rows:
        own, data = by_page[None if i is None else str(i)], (text or "").encode()
        holder = last[text or ""]
        assert own.response.type == ("response" if holder == i else "revisit")
        assert own.response.payload == (data if holder == i else None)
        assert own.metadata.fields.get("same-payload-as-page") == (None if holder == i else str(holder))
        assert own.response.payload_bytes == len(data)
        assert own.response.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert own.request.fields["request"].startswith("GET ") and (url is None) == (own.target_uri is None)


def test_repeated_rows_and_empty_tables(spark, tmp_path):
    rows = [(1, "http://a.example/", "same")] * 3 + [(2, "http://b.example/", "same")]
    found = archived(spark, rows, tmp_path).collect()
    assert Counter(r.response.type for r in found) == {"revisit": 3, "response": 1}
    assert archived(spark, [], tmp_path / "none").count() == 0


def test_foreign_archive_with_a_member_per_record(spark, tmp_path):
    body = bytes(range(256))
    http = b"HTTP/1.1 200 OK\r\n\r\n" + body

    def record(kind, name, content, more=b""):
        head = b"WARC/1.0\r\nWARC-Type: %s\r\nWARC-Record-ID: <%s>\r\n%sContent-Length: %d\r\n\r\n" % (kind, name, more, len(content))
        return gzip.compress(head + content + b"\r\n\r\n")
    folder = tmp_path / "crawl"
    folder.mkdir()
    (folder / "a.warc.gz").write_bytes(record(b"warcinfo", b"i", b"software: x\r\n") + record(b"response", b"r", http)
                                       + record(b"request", b"q", b"GET / HTTP/1.1\r\n\r\n", b"WARC-Concurrent-To: <r>\r\n"))
    found, = warc.captures(warc.read_records(spark, str(folder))).collect()
    assert found.capture_id == "<r>" and bytes(found.response.payload) == body
    assert found.request.record_id == "<q>" and found.metadata is None


def test_captures_read_the_archives_once(spark, tmp_path, capsys):
    found = archived(spark, [(1, "http://a.example/", "one")], tmp_path)
    capsys.readouterr()
    found.explain()
    assert capsys.readouterr().out.count("FileScan text") == 1


def test_captures_with_missing_or_several_companions(spark):
    rows = [("a", "response", None), (None, "response", None), (None, "revisit", None), ("q1", "request", "a"),
            ("q2", "request", "a"), ("m", "metadata", None), ("n", "metadata", "gone"), ("i", "warcinfo", "a")]
    records = spark.createDataFrame([(*r, None, None, 0, None, {}, None) for r in rows], warc.RECORD)
    found = [(r.capture_id, r.request and r.request.record_id, r.metadata) for r in warc.captures(records).collect()]
    assert Counter(found) == {("a", "q1", None): 1, ("a", "q2", None): 1, (None, None, None): 2}
