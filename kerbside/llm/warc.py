"""Web archives: write a page table as WARC files, and read captures back from any WARC files.

Each page becomes a transaction of three records: the request, the response (or a revisit, where another
page's response already holds the same payload) and metadata.  Request and metadata name the response in
``WARC-Concurrent-To``.  Reading joins the three through these identifiers and gives one nested row per
capture.

Archives are gzip files written by Spark's text writer, whose line separator is the end of a record.  Gzip
files aren't split, so one task reads a file from its start, line by line, and takes each record's length
from its header: payloads may hold anything, record boundaries included.  A task keeps one record in memory.

Null pages are archived with an empty payload.  Pages without an id or address lack that header.  Pages
that share an id and payload are all responses; repeated rows each give a capture.  Captures whose request
or metadata is missing have nulls there.  An archive of an empty table has no captures.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.llm.text import read_table
from kerbside.session import new_run_dir

VERSION = "WARC/1.1"
END = "\r\n\r\n"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Payloads from this size on are stored once; smaller ones always in full.
SMALLEST_SHARED = 0
# What a record holds after reading: its header fields, and the payload as it is or as its header states it.
RECORD = ("record_id string, type string, concurrent_to string, target_uri string, date string, "
          "payload_bytes long, payload_digest string, fields map<string,string>, payload binary")


def base32(digest: Column) -> Column:
    """Upper-case base32 of a SHA-1 digest in hexadecimal: 160 bits make 32 letters of 5 bits."""
    letters = F.lit("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")
    parts = []
    for start in range(0, 40, 10):
        bits = F.conv(F.substring(digest, start + 1, 10), 16, 10).cast("long")
        parts += [F.substr(letters, (F.shiftright(bits, shift).bitwiseAND(31) + 1).cast("int"), F.lit(1))
                  for shift in range(35, -1, -5)]
    return F.concat(*parts)


def _header(name: str, value: Column) -> Column:
    """A header line, or nothing for a null; characters that would end the line are percent-encoded."""
    clean = value
    for code in (32, 9, 10, 13):
        clean = F.replace(clean, F.lit(chr(code)), F.lit(f"%{code:02X}"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), clean, F.lit("\r\n")), F.lit(""))


def _record(kind: Column, record_id: Column, headers: list[Column], media_type: str, content: Column) -> Column:
    return F.concat(F.lit(f"{VERSION}\r\nWARC-Type: "), kind, F.lit("\r\nWARC-Record-ID: <urn:uuid:"), record_id,
                    F.lit(">\r\n"), *headers, F.lit(f"Content-Type: {media_type}\r\nContent-Length: "),
                    F.octet_length(content).cast("string"), F.lit(END), content)


def records(pages: DataFrame, captured_at: str) -> DataFrame:
    """One row per WARC record of (page_id, url, html) pages, without the record's closing line breaks."""
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("digest", F.sha1("html"))
    # The page that holds each shared payload: one short row per payload reaches the shuffle from every task.
    holders = pages.groupBy(F.col("digest").alias("h_digest")).agg(
        F.max(F.struct("page_id", "url")).alias("holder"), F.count(F.lit(1)).alias("pages")).where("pages > 1")
    found = pages.join(holders, F.col("digest") == F.col("h_digest"), "left")
    size = F.octet_length("html")
    revisit = (F.coalesce(~F.col("holder.page_id").eqNullSafe(F.col("page_id")), F.lit(False))
               & F.col("holder").isNotNull() & (size >= SMALLEST_SHARED))
    found = found.select("page_id", "url", "html", "holder", revisit.alias("revisit"), base32(F.col("digest")).alias("sha1"),
                         *[F.uuid().alias(name) for name in ("response_id", "request_id", "metadata_id")])
    date = _header("WARC-Date", F.lit(captured_at))
    target = _header("WARC-Target-URI", F.col("url"))
    concurrent = F.concat(F.lit("WARC-Concurrent-To: <urn:uuid:"), F.col("response_id"), F.lit(">\r\n"))
    host = F.regexp_extract("url", "^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: "),
                    F.octet_length("html").cast("string"), F.lit(END))
    profile = F.when(F.col("revisit"), F.concat(F.lit(f"WARC-Profile: {IDENTICAL}\r\n"), _header(
        "WARC-Refers-To-Target-URI", F.col("holder.url")))).otherwise("")
    return found.select(F.explode(F.array(
        _record(F.lit("request"), F.col("request_id"), [concurrent, date, target], "application/http;msgtype=request",
                F.concat(F.lit("GET "), F.btrim(_header("", F.col("url")), F.lit(": \r\n")), F.lit(" HTTP/1.1\r\n"),
                         _header("Host", host), F.lit("\r\n"))),
        _record(F.when(F.col("revisit"), "revisit").otherwise("response"), F.col("response_id"),
                [date, target, profile, _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1")))],
                "application/http;msgtype=response", F.concat(http, F.when(F.col("revisit"), "").otherwise(F.col("html")))),
        _record(F.lit("metadata"), F.col("metadata_id"), [concurrent, date, target], "application/warc-fields",
                F.concat(_header("page", F.col("page_id").cast("string")), _header(
                    "same-payload-as-page", F.when(F.col("revisit"), F.col("holder.page_id").cast("string"))))),
    )).alias("value"))


def write_archives(pages: DataFrame, folder: str, captured_at: str = "2024-01-01T00:00:00Z") -> None:
    """Write (page_id, url, html) pages as gzipped WARC files into a new folder."""
    records(pages, captured_at).write.option("lineSep", END).option("compression", "gzip").text(folder)


class Parser:
    """Cuts a file's lines into records by the lengths that their headers state."""

    def __init__(self) -> None:
        self.headers: dict[str, str] | None = None
        self.block: list[bytes] = []
        self.missing = 0

    def feed(self, line: bytes) -> dict | None:
        """Take a line without its line feed; returns a record when this line completes one."""
        if self.missing:
            self.block.append(line)
            self.missing -= len(line) + 1
            # The last line of a block also carries the carriage return that follows the block.
            return self._record() if self.missing <= 0 else None
        if self.headers is None:
            if line.startswith(b"WARC/"):
                self.headers = {}
        elif line.strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            self.headers[name.strip().lower()] = value.strip()
        else:
            self.missing = int(self.headers.get("content-length", 0))
            return None if self.missing else self._record()
        return None

    def _record(self) -> dict:
        headers, size = self.headers, int(self.headers.get("content-length", 0))
        content = b"\n".join(self.block)
        content = content[:size] if len(content) >= size else content + b"\n"
        self.headers, self.block, self.missing = None, [], 0
        kind, fields, payload = headers.get("warc-type"), {}, None
        count = digest = None
        if kind == "metadata":
            lines = (x.partition(":") for x in content.decode("utf-8", "replace").splitlines() if x.strip())
            fields = {name.strip(): value.strip() for name, _, value in lines}
        elif kind in ("response", "revisit"):
            head, _, body = content.partition(b"\r\n\r\n")
            if kind == "response":
                payload, count = body, len(body)
                digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
            else:
                lengths = [x.partition(b":")[2] for x in head.split(b"\r\n") if x.lower().startswith(b"content-length:")]
                count = int(lengths[0]) if lengths else None
                digest = headers.get("warc-payload-digest", "").rpartition(":")[2] or None
        elif kind == "request":
            fields = {"request": content.partition(b"\r\n")[0].decode("utf-8", "replace")}
        return {"record_id": headers.get("warc-record-id"), "type": kind, "concurrent_to": headers.get("warc-concurrent-to"),
                "target_uri": headers.get("warc-target-uri"), "date": headers.get("warc-date"), "payload_bytes": count,
                "payload_digest": digest, "fields": list(fields.items()), "payload": payload}


def read_records(spark: SparkSession, folder: str, batch_bytes: int = 1 << 22) -> DataFrame:
    """All records of the gzipped WARC files in a folder."""
    schema = pa.schema([(name, pa.map_(pa.string(), pa.string()) if name == "fields" else pa.binary() if name == "payload"
                         else pa.int64() if name == "payload_bytes" else pa.string())
                        for name in (part.split()[0] for part in RECORD.split(", "))])

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, parser, done, size = None, Parser(), [], 0
        for batch in batches:
            for own, line in zip(batch.column("path").to_pylist(), batch.column("line").to_pylist()):
                if own != path:
                    path, parser = own, Parser()
                record = parser.feed(line)
                if record:
                    done.append(record)
                    size += 500 + len(record["payload"] or b"")
                    if size > batch_bytes:
                        yield pa.RecordBatch.from_pylist(done, schema)
                        done, size = [], 0
        if done:
            yield pa.RecordBatch.from_pylist(done, schema)
    lines = spark.read.option("lineSep", "\n").text(folder).select(
        F.col("_metadata.file_path").alias("path"), F.col("value").cast("binary").alias("line"))
    return lines.mapInArrow(parsed, RECORD)


def captures(found: DataFrame) -> DataFrame:
    """One row per capture: the response or revisit, with its request and metadata nested beside it.

    The three meet in a window over the capture's identifier, so the archives are read once.
    """
    main = F.col("type").isin("response", "revisit")
    keyed = found.where(main | (F.col("type").isin("request", "metadata") & F.col("concurrent_to").isNotNull())).withColumn(
        "capture_id", F.when(main, F.col("record_id")).otherwise(F.col("concurrent_to")))
    # A capture without an identifier stands alone.
    keyed = keyed.withColumn("alone", F.when(F.col("capture_id").isNull(), F.monotonically_increasing_id()))
    own = Window.partitionBy("capture_id", "alone")

    def side(kind: str) -> Column:
        return F.collect_list(F.when(F.col("type") == kind, F.struct("record_id", "date", "fields"))).over(own)
    joined = keyed.withColumns({"requests": side("request"), "metadatas": side("metadata")}).where(main)
    joined = joined.select("*", F.explode_outer("requests").alias("request")).select(
        "*", F.explode_outer("metadatas").alias("metadata"))
    return joined.select(
        "capture_id", "target_uri", "date", "request",
        F.struct("type", "payload_bytes", "payload_digest", "payload").alias("response"), "metadata")


def page_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the whole page table, read it back, and list what became of each page."""
    folder = new_run_dir(spark, "archives")
    write_archives(read_table(spark, tables_dir, "pages"), folder)
    fields = F.col("metadata.fields")
    return captures(read_records(spark, folder)).select(
        fields["page"].cast("long").alias("page_id"), "response.payload_bytes", "response.payload_digest",
        F.col("response.type").alias("record_type"), fields["same-payload-as-page"].cast("long").alias("refers_to"))
