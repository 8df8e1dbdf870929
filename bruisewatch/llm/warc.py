"""Web archives (WARC): writing crawled pages to them and reading them back whole.

Pages are kept as HTTP responses with a chunked body. A response longer than a segment
is written as one record and its continuations, in any files and order. Reading groups
continuations by the record that they continue, puts them in order, checks the total
length and takes the body out of its chunks. A page whose payload another one has is
written as a revisit that refers to it.

Archives are text files of records to Spark: records are separated by the two line
breaks that end each, so files are read as streams, also where they are compressed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from bruisewatch.llm.text_arrays import blocks

VERSION = b"WARC/1.1"
END = b"\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nTransfer-Encoding: chunked\r\n\r\n"

#: Longest block of a record; longer ones are continued in further records.
SEGMENT_BYTES = 64 << 10
CHUNK_BYTES = 8 << 10

_LENGTH = re.compile(rb"(?i)\r\ncontent-length:\s*(\d+)")

RECORD = T.StructType([
    T.StructField("record_id", T.StringType()), T.StructField("record_type", T.StringType()),
    T.StructField("origin_id", T.StringType()), T.StructField("segment", T.IntegerType()),
    T.StructField("total_length", T.LongType()), T.StructField("refers_to", T.StringType()),
    T.StructField("payload_digest", T.StringType()), T.StructField("uri", T.StringType()),
    T.StructField("block", T.BinaryType())])
PAGE = T.StructType([
    T.StructField("record_id", T.StringType()), T.StructField("record_type", T.StringType()),
    T.StructField("refers_to", T.StringType()), T.StructField("payload_digest", T.StringType()),
    T.StructField("uri", T.StringType()), T.StructField("payload", T.BinaryType())])


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """The payload in the chunks of an HTTP message body."""
    parts = [payload[k : k + size] for k in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%b\r\n" % (len(part), part) for part in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes | None:
    """The payload of a chunked message body; null if a chunk is cut or malformed."""
    out, at = [], 0
    while True:
        line_end = body.find(b"\r\n", at)
        try:
            size = int(body[at:line_end].split(b";")[0], 16) if line_end >= 0 else -1
        except ValueError:
            size = -1
        start = line_end + 2
        if size < 0 or start + size > len(body):
            return None
        if size == 0:
            return b"".join(out)
        out.append(body[start : start + size])
        if body[start + size : start + size + 2] != b"\r\n":
            return None
        at = start + size + 2


def payload_of(block: bytes) -> bytes | None:
    """The payload of an HTTP response, out of its chunks where it has any."""
    head, found, body = block.partition(END)
    if not found:
        return None
    fields = {name.strip().lower(): value.strip().lower() for name, _, value in (line.partition(b":") for line in head.split(b"\r\n")[1:])}
    return unchunked(body) if fields.get(b"transfer-encoding", b"").endswith(b"chunked") else body


def _record(kind: bytes, identity: str, fields: list[tuple[bytes, str]], block: bytes) -> bytes:
    lines = [VERSION, b"WARC-Type: " + kind, b"WARC-Record-ID: <%b>" % identity.encode()]
    lines += [name + b": " + " ".join(value.split()).encode() for name, value in fields if value is not None]
    return b"\r\n".join([*lines, b"Content-Length: %d" % len(block)]) + END + block


def write_archives(pages: DataFrame, path: str, identity: Column, url: Column, payload: Column, refers_to: Column,
                   digest: Column, date: Column | None = None, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Writes a response for each page, or a revisit where ``refers_to`` names the page with its payload.

    ``identity`` and ``refers_to`` are record ids (URIs), ``digest`` is the payload's SHA-1
    in hex and ``date`` the time of the crawl, by default that of writing. A null payload
    is an empty one.
    """
    stamp = F.date_format(F.current_timestamp() if date is None else date, "yyyy-MM-dd'T'HH:mm:ss'Z'")
    rows = pages.select(identity.alias("id"), url.alias("url"), F.coalesce(payload.cast("binary"), F.lit(b"")).alias("payload"),
                        refers_to.alias("refers_to"), digest.alias("digest"), stamp.alias("date"))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "payload"):
                out = []
                for row in block.to_pylist():
                    about = [(b"WARC-Date", row["date"]), (b"WARC-Target-URI", row["url"]),
                             (b"WARC-Payload-Digest", f"sha1:{row['digest']}")]
                    if row["refers_to"] is not None:
                        out.append(_record(b"revisit", row["id"], [*about, (b"WARC-Profile", SAME_PAYLOAD),
                                                                   (b"WARC-Refers-To", f"<{row['refers_to']}>")], b""))
                        continue
                    about.append((b"Content-Type", "application/http; msgtype=response"))
                    message = HTTP_HEAD + chunked(row["payload"])
                    parts = [message[k : k + segment_bytes] for k in range(0, len(message), segment_bytes)]
                    if len(parts) > 1:
                        about.append((b"WARC-Segment-Number", "1"))
                    out.append(_record(b"response", row["id"], about, parts[0]))
                    for number, part in enumerate(parts[1:], 2):
                        more = [(b"WARC-Date", row["date"]), (b"WARC-Segment-Origin-ID", f"<{row['id']}>"), (b"WARC-Segment-Number", str(number))]
                        if number == len(parts):
                            more.append((b"WARC-Segment-Total-Length", str(len(message))))
                        out.append(_record(b"continuation", f"{row['id']}:segment:{number}", more, part))
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["record"])

    (rows.mapInArrow(records, "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", END.decode()).option("compression", "gzip").text(path))


def _parsed(head: bytes, block: bytes) -> dict:
    fields = {name.strip().lower(): value.strip().decode("utf-8", "replace")
              for name, _, value in (line.partition(b":") for line in head.split(b"\r\n")[1:])}

    def number(name: bytes) -> int | None:
        return int(fields[name]) if fields.get(name, "").isdigit() else None

    record_id = fields.get(b"warc-record-id", "").strip("<>")
    return {"record_id": record_id, "record_type": fields.get(b"warc-type"), "uri": fields.get(b"warc-target-uri"),
            "origin_id": fields.get(b"warc-segment-origin-id", record_id).strip("<>"), "segment": number(b"warc-segment-number") or 1,
            "total_length": number(b"warc-segment-total-length"), "refers_to": fields.get(b"warc-refers-to", "").strip("<>") or None,
            "payload_digest": fields.get(b"warc-payload-digest", "").removeprefix("sha1:") or None, "block": block}


class _Stream:
    """Puts the records of one file together from the parts between separators."""

    def __init__(self) -> None:
        self.head, self.parts, self.missing = None, [], 0

    def add(self, part: bytes) -> dict | None:
        """The record that this part completes, if any. After content of a wrong length it waits for the next record."""
        if self.head is None:
            length = _LENGTH.search(part)
            if part.lstrip(b"\r\n").startswith(b"WARC/") and length:
                self.head, self.parts, self.missing = part.lstrip(b"\r\n"), [], int(length[1])
            return None
        if self.parts and self.missing == 2 and part.startswith(b"\r\n"):  # the block ends in a line break, so it was cut there
            record, self.head = _parsed(self.head, END.join(self.parts) + b"\r\n"), None
            self.add(part[2:])
            return record
        self.missing -= len(part) + (len(END) if self.parts else 0)
        self.parts.append(part)
        if self.missing > 0:
            return None
        head, self.head = self.head, None
        return _parsed(head, END.join(self.parts)) if self.missing == 0 else None


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives in a folder, segments apart. The files must be compressed, so that each is read from its start."""
    parts = spark.read.option("lineSep", END.decode()).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("part"))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, stream = None, _Stream()
        for batch in batches:
            for block in blocks(batch, "part"):
                out = []
                for name, part in zip(block.column("file").to_pylist(), block.column("part").to_pylist(), strict=True):
                    if name != file:
                        file, stream = name, _Stream()
                    out.append(stream.add(part))
                yield pa.RecordBatch.from_pylist([x for x in out if x], schema=to_arrow_schema(RECORD))

    return parts.mapInArrow(parse, RECORD)


def _joined(segments: list[dict]) -> dict:
    """The record that these segments, in order, make up. Its payload is null where a segment is missing or damaged."""
    first, last = segments[0], segments[-1]
    block = b"".join(x["block"] for x in segments)
    whole = [x["segment"] for x in segments] == list(range(1, len(segments) + 1)) and first["record_id"] == first["origin_id"]
    whole = whole and (last["total_length"] == len(block) if len(segments) > 1 or last["total_length"] else True)
    payload = payload_of(block) if whole and first["record_type"] == "response" else None
    return {name: first[name] for name in ("record_type", "refers_to", "payload_digest", "uri")} | {
        "record_id": first["origin_id"], "payload": payload}


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Every response and revisit of the archives, with its segments joined and its payload taken out of the chunks.

    A segment that the archives hold twice counts once. The payload is null for revisits
    and for responses with a missing segment, a wrong total length or a broken chunk. 
    """
    records = read_records(spark, path).where(F.col("record_type").isin("response", "revisit", "continuation"))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        for batch in batches:
            for block in blocks(batch, "block"):
                out = []
                for row in block.to_pylist():
                    if held and held[-1]["origin_id"] != row["origin_id"]:
                        out.append(_joined(held))
                        held = []
                    if not held or held[-1]["segment"] != row["segment"]:
                        held.append(row)
                yield pa.RecordBatch.from_pylist(out, schema=to_arrow_schema(PAGE))
        if held:
            yield pa.RecordBatch.from_pylist([_joined(held)], schema=to_arrow_schema(PAGE))

    return records.repartition("origin_id").sortWithinPartitions("origin_id", "segment").mapInArrow(join, PAGE)
