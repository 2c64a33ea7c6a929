import hashlib

import zstandard
from plain import ODD
from pyspark.sql import functions as F

from ctiflow.llm import warc


def test_archives_round_trip(spark, scratch_dir):
    long = "<p>" + "é text " * 300 + "</p>"
    html = [*ODD, long, "other" * 300, long, "short", "short", long]
    pages = spark.createDataFrame(
        [(i, None if i == 3 else f"http://x.example/{i}\r\n", h, "extra") for i, h in enumerate(html)],
        "page_id long, url string, html string, payload string",
    ).repartition(3)
    path = f"{scratch_dir}/archives"
    warc.write_archives(pages, path)
    rows = {r.record_id: r for r in warc.read_archives(spark, path, payloads=True).collect()}
    assert set(rows) == set(range(len(html)))
    for i, h in enumerate(html):
        data, row = (h or "").encode(), rows[i]
        revisits = h == long and i != len(html) - 1
        assert (row.payload_bytes, row.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert row.record_type == ("revisit" if revisits else "response")
        assert row.refers_to == (len(html) - 1 if revisits else None)
        assert row.payload == (None if revisits else data)
    # Any record can be fetched from its frame alone.
    row = rows[len(html) - 1]
    with open(row.file.removeprefix("file:"), "rb") as file:
        file.seek(row.frame_start)
        frame = zstandard.ZstdDecompressor().decompress(file.read(row.frame_bytes))
    record = next(warc.parse(frame[row.offset : row.offset + row.record_bytes]))
    assert record["payload"] == long.encode()


def test_bundles_are_plain_zstandard(monkeypatch):
    monkeypatch.setattr(warc, "FRAME_BYTES", 100)
    monkeypatch.setattr(warc, "BUNDLE_BYTES", 1000)
    records = [bytes([65 + i % 26]) * 40 for i in range(60)]
    whole = list(warc.bundles(records))
    assert len(whole) > 1
    read = b""
    for bundle in whole:
        assert len(warc.frame_places(bundle)) > 1
        with zstandard.ZstdDecompressor().stream_reader(bundle, read_across_frames=True) as stream:
            read += stream.read()
    assert read == b"".join(records)


def test_empty_table(spark, scratch_dir):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archives(pages, f"{scratch_dir}/none")
    assert warc.read_archives(spark, f"{scratch_dir}/none").count() == 0
