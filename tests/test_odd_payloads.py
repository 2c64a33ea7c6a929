"""Odd response bodies, made up for the tests: each costs only itself."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ctiflow import jobs, schemas
from ctiflow.functions import feed_timestamp, utc_date_key
from ctiflow.functions.dates import iso_instant

AT = dt.datetime(2026, 3, 1, 12)


def folder_of(spark, scratch, bodies, parts=1):
    """A landing folder with a payload for each (source, key, body)."""
    rows = [
        (i, 1, source, key, 200, body, None, AT + dt.timedelta(minutes=i), AT + dt.timedelta(minutes=i))
        for i, (source, key, body) in enumerate(bodies)
    ]
    spark.createDataFrame(rows, schemas.PAYLOADS).repartition(parts).write.parquet(f"{scratch}/payloads.parquet")
    lines = spark.createDataFrame([(1, "a.test")], schemas.WATCHLIST_LINES)
    lines.write.parquet(f"{scratch}/watchlist_lines.parquet")
    spark.createDataFrame([], schemas.COLLECTION_RUNS).write.parquet(f"{scratch}/collection_runs.parquet")
    spark.createDataFrame([], schemas.SOURCE_CATALOG).write.parquet(f"{scratch}/source_catalog.parquet")
    return scratch


def feed(date, link="http://f.test/1", after=""):
    return (
        f"<?xml version='1.0'?><rss version='2.0'><channel><item><title>t</title><link>{link}</link>"
        f"<pubDate>{date}</pubDate></item></channel></rss>{after}"
    )


def reputation(stats, score="1"):
    return f'{{"data":{{"attributes":{{"reputation":{score},"last_analysis_stats":{stats}}}}}}}'


def test_impossible_offsets_and_fractions(spark):
    def values(texts, rule):
        df = spark.createDataFrame([(t,) for t in texts], "t string")
        return [r[0] for r in df.select(rule(F.col("t")).cast("string")).collect()]

    assert values([f"Mon, 2 Mar 2026 10:00:00 {z}" for z in ("+9900", "+1900", "+0060", "-0500")], feed_timestamp) == [
        None, None, None, "2026-03-02T15:00:00+00:00"
    ]
    assert values(["2026-03-02T10:00:00+99:00", "2026-03-02T10:00:00+01:00"], feed_timestamp)[0] is None
    assert values(["2026-03-02T10:00:00+99:00"], iso_instant) == [None]
    assert values(
        ["2026-07-01T23:59:59.9999999Z", "2026-07-01\n", "2026-07-01T10:00:00z", "2026-07-01T23:30:00-05:00"],
        utc_date_key,
    ) == ["2026-07-01", None, None, "2026-07-02"]


def test_json_is_judged_by_structure(spark, scratch_dir):
    cve = '{"cve":{"id":"CVE-1","descriptions":[{"lang":"en","value":"d"}],"metrics":"odd"}}'
    bodies = [
        ("virustotal", "a.test", reputation('{"malicious":"3"}')),
        ("virustotal", "a.test", reputation('{"suspicious":2}', score="1.5")),
        ("virustotal", "a.test", '{"data":"none"}'),
        ("virustotal", "a.test", reputation("{}") + " x"),
        ("virustotal", "a.test", "{'data':{}}"),
        ("nvd_cve", "u", '{"vulnerabilities":"none"}'),
        ("nvd_cve", "u", f'{{"vulnerabilities":[7,{cve}]}}'),
        ("nvd_cve", "u", '{"vulnerabilities":[]} trailing'),
        ("crtsh_subdomains", "a.test", '[5,{"name_value":"www.a.test\\nx-a.test"},{"name_value":["odd"]}]'),
        ("crtsh_subdomains", "a.test", "[] []"),
    ]
    folder = folder_of(spark, scratch_dir, bodies)
    assert {r.payload_id for r in jobs.payload_errors(spark, folder).collect()} == {3, 4, 7, 9}
    verdicts = {r.payload_id: r.verdict for r in jobs.reputation_verdict(spark, folder).collect()}
    assert verdicts == {0: "malicious", 1: "suspicious", 2: "harmless"}
    records = jobs.unified_records(spark, folder).where("source_name != 'virustotal'").collect()
    assert {(r.payload_id, r.item_pos, r.external_id) for r in records} == {(6, 1, "CVE-1"), (8, 0, "www.a.test")}


def test_feeds_are_whole_rss_documents(spark, scratch_dir):
    bodies = [
        ("sans_isc", "u", feed("Mon, 2 Mar 2026 10:00 +9900")),
        ("sans_isc", "u", feed("x", link=" http://f.test/2 ", after="<!-- end -->\n")),
        ("sans_isc", "u", feed("x", after="more")),
        ("sans_isc", "u", feed("x").replace("rss", "feed")),
        ("packetstorm", "http://[bad", '<![foo[ x ]]><p><a href="/files/1/a">A</a></p>'),
        ("packetstorm", "http://p.test/", '<![foo[ x ]]><p><a href="/files/1/a">A</a> b</p>'),
    ]
    folder = folder_of(spark, scratch_dir, bodies)
    assert {r.payload_id for r in jobs.payload_errors(spark, folder).collect()} == {2, 3, 4}
    urls = {r.payload_id: r.url for r in jobs.unified_records(spark, folder).collect()}
    assert urls == {0: "http://f.test/1", 1: " http://f.test/2 ", 5: "http://p.test/files/1/a"}


@pytest.mark.parametrize("parts", [1, 3])
def test_streams_read_a_folder_of_part_files(spark, scratch_dir, parts):
    """Also when the files arrive in another order than the payloads landed."""
    from ctiflow.sources.tables import Tables
    from ctiflow.streaming import ingest

    bodies = [("sans_isc", "u", feed("x").replace("<title>t", f"<title>t{i // 3}")) for i in range(9)]
    folder = folder_of(spark, scratch_dir, bodies, parts)
    assert jobs.incremental_ingest(spark, folder).count() == 1
    files = sorted(f for f in os.listdir(f"{folder}/payloads.parquet") if f.endswith(".parquet"))
    for order in (files, files[::-1]):
        for i, name in enumerate(order):
            os.utime(f"{folder}/payloads.parquet/{name}", (1e9 + i, 1e9 + i))
        t = Tables(spark, folder)
        layout = ingest.StreamLayout(f"{folder}/stream-{order == files}-{parts}")
        ingest.run_ingest(
            spark, f"{folder}/payloads.parquet", t.watchlist_lines, t.source_catalog, layout,
            collection_runs=t.collection_runs, max_files_per_trigger=1,
        )
        stored = ingest.read_stream_store(spark, layout).collect()
        assert [(r.payload_id, r.title) for r in stored] == [(0, "t0")]
        stats = ingest.read_latest(spark, layout.run_stats).where("source = 'sans_isc'").first()
        assert (stats.fetched, stats.new, stats.duplicates) == (9, 1, 8)


@pytest.mark.parametrize("body", ['"{oops"', '{"data": {"x": NaN}}', '"[1]"', "NaN"])
def test_json_of_another_kind_is_a_failure(spark, scratch_dir, body):
    """A string that looks like an object is none, and NaN is no JSON."""
    sources = {"nvd_cve": "q", "virustotal": "a.test", "crtsh_subdomains": "a.test"}
    folder = folder_of(spark, scratch_dir, [(source, key, body) for source, key in sources.items()])
    assert {r.source_name for r in jobs.payload_errors(spark, folder).collect()} == set(sources)
    assert jobs.reputation_verdict(spark, folder).count() == 0
