"""Web archives as seekable Zstandard bundles.

Records are grouped into frames that decompress on their own.  A bundle ends
with a seek table of its frames, in the public seekable format, so a reader
fetches the table, then the one frame that holds a record.  Pages with the same
payload are stored once; the others refer to that record.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import ship_code, text_or_empty, written

FRAME_BYTES = 256 * 1024
BUNDLE_BYTES = 16 * 1024 * 1024
# Constants of the seekable format: a skippable frame, and the last four bytes.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
DATE = "1970-01-01T00:00:00Z"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS = (
    "record_id long, url string, record_type string, refers_to long, payload_bytes long, "
    "payload_digest string, payload binary, frame_start long, frame_bytes long, offset long, "
    "record_bytes long"
)


def record(
    record_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str
) -> bytes:
    """One WARC record; a revisit has the HTTP header of its page but no payload."""
    http = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    block = http if refers_to is not None else http + payload
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<urn:page:{record_id}>"),
        ("WARC-Date", date),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if url is not None:
        fields.insert(2, ("WARC-Target-URI", re.sub(r"[\r\n]", " ", url)))
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<urn:page:{refers_to}>"), ("WARC-Profile", IDENTICAL)]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def bundles(records: Iterable[bytes]) -> Iterator[bytes]:
    """Records as bundles of frames, each with its seek table."""
    press = zstandard.ZstdCompressor(level=3)
    frames, table, waiting, size = [], [], [], 0

    def close_frame() -> None:
        raw = b"".join(waiting)
        frames.append(press.compress(raw))
        table.append(struct.pack("<II", len(frames[-1]), len(raw)))
        waiting.clear()

    def close_bundle() -> bytes:
        footer = struct.pack("<IBI", len(frames), 0, SEEKABLE)
        body = b"".join(table) + footer
        whole = b"".join(frames) + struct.pack("<II", SKIPPABLE, len(body)) + body
        frames.clear()
        table.clear()
        return whole

    in_frame = 0
    for item in records:
        waiting.append(item)
        size, in_frame = size + len(item), in_frame + len(item)
        if in_frame >= FRAME_BYTES:
            close_frame()
            in_frame = 0
        if size >= BUNDLE_BYTES:
            if waiting:
                close_frame()
            yield close_bundle()
            size = in_frame = 0
    if waiting:
        close_frame()
    if frames:
        yield close_bundle()


def frame_places(bundle: bytes) -> list[tuple[int, int]]:
    """Where each frame of a bundle starts and how long it is, from the seek table."""
    count, flags, magic = struct.unpack("<IBI", bundle[-9:])
    if magic != SEEKABLE:
        raise ValueError("not a seekable bundle")
    width = 12 if flags & 0x80 else 8  # with checksums
    table = bundle[-9 - width * count : -9]
    places, at = [], 0
    for i in range(count):
        (size,) = struct.unpack_from("<I", table, i * width)
        places.append((at, size))
        at += size
    return places


def parse(frame: bytes) -> Iterator[dict]:
    """The records of a decompressed frame."""
    at = 0
    while at < len(frame):
        head_end = frame.index(b"\r\n\r\n", at)
        lines = frame[at:head_end].decode().split("\r\n")[1:]
        fields = dict(line.split(": ", 1) for line in lines)
        start = head_end + 4
        end = start + int(fields["Content-Length"])
        http_end = frame.index(b"\r\n\r\n", start) + 4
        revisit = fields["WARC-Type"] == "revisit"
        payload = None if revisit else frame[http_end:end]
        stated = int(re.search(rb"Content-Length: (\d+)", frame[start:http_end])[1])
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        if payload is not None and hashlib.sha1(payload).hexdigest() != digest:
            raise ValueError(f"damaged payload of {fields['WARC-Record-ID']}")
        refers = fields.get("WARC-Refers-To")
        yield {
            "record_id": int(fields["WARC-Record-ID"][10:-1]),
            "url": fields.get("WARC-Target-URI"),
            "record_type": fields["WARC-Type"],
            "refers_to": int(refers[10:-1]) if refers else None,
            "payload_bytes": stated,
            "payload_digest": digest,
            "payload": payload,
            "offset": at,
            "record_bytes": end + 4 - at,
        }
        at = end + 4


def write_archives(
    pages: DataFrame,
    path: str,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
    least_bytes: int = 1000,
    date: str = DATE,
) -> None:
    """Write one record for every row of ``pages`` to bundles under ``path``.

    Of rows with equal payloads of at least ``least_bytes``, the one with the
    largest ``key`` holds the payload and the others revisit it; shorter
    payloads are always stored.  A null html is an empty payload and a null url
    is left out.  Rows that repeat a key each get a record.  ``date`` stands in
    all records.
    """
    ship_code()
    source = pages.select(
        F.col(key).cast("long").alias("record_id"),
        F.col(url).alias("url"),
        text_or_empty(html).cast("binary").alias("payload"),
    ).withColumn("digest", F.sha1("payload"))
    small = source.where(F.length("payload") >= least_bytes).select("record_id", "digest")
    first = small.groupBy("digest").agg(
        F.max("record_id").alias("refers_to"), F.min("record_id").alias("least")
    )
    revisits = written(
        small.join(first.where("least < refers_to"), "digest")
        .where("record_id < refers_to")
        .select("record_id", "digest", "refers_to")
        .distinct(),
        "revisits",
    )

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c for c in batch.columns)))
        records = (record(*(x.as_py() for x in row), date) for row in rows)
        for whole in bundles(records):
            # The writer ends each row with the last byte of the format.
            yield pa.RecordBatch.from_arrays([pa.array([whole[:-1]], pa.binary())], ["value"])

    (
        source.join(revisits, ["record_id", "digest"], "left")
        .select("record_id", "url", "payload", "digest", "refers_to")
        .mapInArrow(bundle, "value binary")
        .select(F.col("value").cast("string"))
        .write.option("maxRecordsPerFile", 1)
        .option("encoding", "ISO-8859-1")
        .option("lineSep", chr(SEEKABLE >> 24))
        .text(path)
    )


def read_archives(spark: SparkSession, path: str, payloads: bool = False) -> DataFrame:
    """The records of all bundles under ``path``, and where each is found.

    ``file``, ``frame_start`` and ``frame_bytes`` tell what to fetch, ``offset``
    and ``record_bytes`` where the record lies in the decompressed frame.
    ``payload`` is null for revisits, and for all records unless ``payloads``.
    Payloads are checked against their digests.
    """
    ship_code()

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened = zstandard.ZstdDecompressor()
        for batch in batches:
            for file, content in zip(batch.column(0), batch.column(1)):
                whole = content.as_py()
                for start, size in frame_places(whole) if whole else []:
                    rows = list(parse(opened.decompress(whole[start : start + size])))
                    for row in rows:
                        row |= {"file": file.as_py(), "frame_start": start, "frame_bytes": size}
                        if not payloads:
                            row["payload"] = None
                    yield pa.RecordBatch.from_pylist(rows, kinds)

    kinds = pa.schema(
        [
            (name, {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[kind])
            for name, kind in (f.split() for f in f"{RECORDS}, file string".split(", "))
        ]
    )
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(unpack, f"{RECORDS}, file string")
