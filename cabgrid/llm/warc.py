"""Web archives: write pages as WARC records, and read archives of any size in parallel.

Every record is a gzip member of its own. Pages whose payload is known already become revisit records that
name the first one. Readers split files at any byte: a task looks for gzip members in its range, takes those
that decode to a record header, and owns the records that start in its range, to their end.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabgrid.llm.files import attempt_name, create, new_folder, open_file

GZIP_MAGIC = b"\x1f\x8b\x08"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as archives name payloads."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _fields(lines: dict[str, object]) -> bytes:
    return "".join(f"{k}: {v}\r\n" for k, v in lines.items() if v is not None).encode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One gzip member. A revisit keeps the HTTP header, which tells the payload's size, and leaves the payload out."""
    http = b"HTTP/1.1 200 OK\r\n" + _fields({"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)}) + b"\r\n"
    revisit = refers_to is not None
    block = http if revisit else http + payload
    target = None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    header = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": target,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Refers-To": f"<urn:page:{refers_to}>" if revisit else None,
        "WARC-Profile": REVISIT_PROFILE if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return gzip.compress(b"WARC/1.1\r\n" + _fields(header) + b"\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def write_archives(
    pages: DataFrame,
    folder: str,
    least_bytes: int = 0,
    date: str = "2024-01-01T00:00:00Z",
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
) -> DataFrame:
    """Write a record per row below ``folder``; returns the manifest (file, bytes, records).

    Of equal payloads of at least ``least_bytes`` bytes, the one with the smallest id is the response and
    the others revisit it; smaller ones are all responses. Null payloads are empty. A row without id is a
    revisit if another row has its payload and an id, else a response. Rows that repeat the smallest id are
    all responses. Columns other than the three named are not read.
    """
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.coalesce(F.encode(payload_col, "UTF-8"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.unhex(F.sha1("payload")))
    known = rows.where(F.length("payload") >= least_bytes).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    linked = rows.join(known.drop("copies"), "digest", "left").select(
        "page_id", "url", "payload", F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first")).alias("refers_to")
    )

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, count = attempt_name(folder, ".warc.gz"), 0
        with create(name) as out:
            for batch in batches:
                for page_id, url, payload, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                    out.write(record(page_id, url, payload, refers_to, date))
                    count += 1
            size = out.tell()
        if count:
            yield pa.RecordBatch.from_pylist([{"file": name, "bytes": size, "records": count}])

    schema = "file string, bytes long, records long"
    linked.mapInArrow(task, schema).write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.schema(schema).parquet(f"{folder}/manifest")


class Window:
    """A piece of a file that moves on as it is read, so that every byte is fetched about once."""

    def __init__(self, source: pa.NativeFile, step: int = 1 << 20) -> None:
        self.source, self.step, self.begin, self.data = source, step, 0, b""

    def place(self, at: int) -> int:
        """Where byte ``at`` of the file lies in ``data``, which then holds it and what follows, if there is any."""
        if not self.begin <= at <= self.begin + len(self.data) - len(GZIP_MAGIC):
            self.begin, self.data = at, self.source.read_at(self.step, at)
        return at - self.begin


class _Member:
    """A gzip member that starts at a byte of a file; reads on past the caller's range where it must."""

    def __init__(self, window: Window, start: int, step: int = 1 << 14) -> None:
        self.window, self.at, self.step = window, start, step
        self.inflate = zlib.decompressobj(31)

    def more(self) -> bytes:
        """The next decoded bytes; empty at the end of the member."""
        while not self.inflate.eof:
            place = self.window.place(self.at)
            data = self.window.data[place : place + self.step]
            if not data:
                raise zlib.error("cut off")
            self.at += len(data)
            if text := self.inflate.decompress(data):
                return text
        return b""

    @property
    def end(self) -> int:
        return self.at - len(self.inflate.unused_data)


def _header(member: _Member) -> tuple[dict[str, str], bytes] | None:
    """Header fields of a record and what was decoded after them; None if the bytes are no record."""
    try:
        text = member.more()
        while b"\r\n\r\n" not in text and text.startswith(b"WARC/"[: len(text)]) and len(text) < 1 << 20:
            if not (next_text := member.more()):
                return None
            text += next_text
    except zlib.error:
        return None
    if not text.startswith(b"WARC/") or b"\r\n\r\n" not in text:
        return None
    head, _, rest = text.partition(b"\r\n\r\n")
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:]), rest


def read_range(source: pa.NativeFile, start: int, end: int) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header and block of every record that starts in the bytes from ``start`` to before ``end``."""
    at, window = start, Window(source)
    while at < end:
        place = window.place(at)
        found = window.data.find(GZIP_MAGIC, place)
        if found < 0:
            if len(window.data) - place < len(GZIP_MAGIC):
                return
            at = window.begin + len(window.data) - len(GZIP_MAGIC) + 1
            continue
        at = window.begin + found
        if at >= end:
            return
        member = _Member(window, at)
        if (parsed := _header(member)) is None:
            at += 1
            continue
        fields, block = parsed
        rest = [block]
        while text := member.more():
            rest.append(text)
        yield fields, b"".join(rest)[: int(fields["Content-Length"])]
        at = member.end


def _page_number(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def read_archives(manifest: DataFrame, range_bytes: int = 8 << 20, payloads: bool = True) -> DataFrame:
    """Every record of the archives in ``manifest`` (file, bytes), read in ranges of ``range_bytes``.

    Size and digest are those of the full payload, also for revisits. Without ``payloads``, that column is null.
    An empty manifest gives an empty result. Ranges are dealt to as many tasks as a shuffle has.
    """
    ranges = manifest.select("file", F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(range_bytes).cast("long"))).alias("start"))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
        for batch in batches:
            for file, start in zip(*(c.to_pylist() for c in batch.columns)):
                rows, held = [], 0
                with open_file(file) as source:
                    for fields, block in read_range(source, start, start + range_bytes):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        full = fields["WARC-Type"] == "response"
                        row = {
                            "page_id": _page_number(fields["WARC-Record-ID"]),
                            "url": fields.get("WARC-Target-URI"),
                            "record_type": fields["WARC-Type"],
                            "refers_to": _page_number(fields.get("WARC-Refers-To")),
                            "payload_bytes": len(payload) if full else int(re.search(rb"Content-Length: (\d+)", http)[1]),
                            "payload_digest": payload_digest(payload) if full else fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                            "payload": payload if full and payloads else None,
                        }
                        rows.append(row)
                        held += len(block)
                        if held > 8 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema=kinds)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=kinds)

    tasks = int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return ranges.repartition(tasks).mapInArrow(task, RECORDS)


def archived(pages: DataFrame, **options: object) -> DataFrame:
    """Write ``pages`` to new archives and read the records' figures back from them."""
    manifest = write_archives(pages, new_folder(pages.sparkSession, "archives"), **options)
    return read_archives(manifest, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
