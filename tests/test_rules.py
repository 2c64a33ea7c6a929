"""Rule-level checks on small rows built here, odd cases included."""

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from ctiflow.functions import (
    content_hash,
    cve_severity,
    english_description,
    feed_timestamp,
    keyword_tags,
    reputation_summary,
    reputation_verdict,
    strip_unicode,
    utc_date_key,
)
from ctiflow.functions.hosts import clean_ct_names
from ctiflow.sources.vulnerabilities import CVE_SCHEMA
from ctiflow.sources.reputation import RESPONSE_SCHEMA
from ctiflow.sources.watchlist import watchlist_domains


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_feed_timestamps(spark):
    cases = {
        "Mon, 30 Dec 2024 05:58:05 GMT": "2024-12-30T05:58:05+00:00",
        "30 Dec 2024 05:58:05 +0200": "2024-12-30T03:58:05+00:00",
        "Fri, 03 Jan 2025 15:52:51 -0500": "2025-01-03T20:52:51+00:00",
        "Wed, 02 Jul 2025 10:00:00 EST": "2025-07-02T15:00:00+00:00",
        "Wed, 02 Jul 2025 10:00:00 PDT": "2025-07-02T17:00:00+00:00",
        "Tue, 25 Feb 25 06:37:28 GMT": "2025-02-25T06:37:28+00:00",
        "Sat, 19 Apr 2025 01:36 GMT": "2025-04-19T01:36:00+00:00",
        "Sat, 19 Apr 2025 01:36:00 +0530": "2025-04-18T20:06:00+00:00",
        "2025-05-04T23:51:04Z": "2025-05-04T23:51:04+00:00",
        "2025-05-04T23:51:04+02:00": "2025-05-04T21:51:04+00:00",
        "Wed, 02 Jul 2025 10:00:00 UTC": None,
        "Wed, 02 Jul 2025 10:00:00 ut": "2025-07-02T10:00:00+00:00",
        "sometime last week": None,
        "Mon, 30 Feb 2024 05:58:05 GMT": None,
        "": None,
        None: None,
    }
    got = one_col(spark, list(cases), feed_timestamp)
    assert got == list(cases.values())


def test_keyword_tags(spark):
    cases = {
        "Ransomware and PHISHING wave": ["phishing", "ransomware"],
        "new laptop with EC2 scanner": ["apt", "scan", "c2"],
        "supply chain": ["supply chain"],
        "routine update": [],
        "zero-day 0day": ["zero-day", "0day"],
    }
    assert one_col(spark, list(cases), keyword_tags) == list(cases.values())
    assert one_col(spark, [None], keyword_tags) == [[]]


def test_strip_unicode(spark):
    cases = {"　 example.com\t\r": "example.com", "\xa0a b ": "a b", "\x1cx\x1f": "x", "": ""}
    assert one_col(spark, list(cases), strip_unicode) == list(cases.values())


def test_content_hash_vectors(spark):
    df = spark.createDataFrame(
        [("test_source", "story-123", "t", None), ("wire", "", "Bridge closed", "https://news.test/b"),
         ("wire", None, "Bridge closed", "https://news.test/b")],
        "s string, e string, t string, u string",
    )
    got = [r[0] for r in df.select(content_hash(F.col("s"), F.col("e"), F.col("t"), F.col("u"))).collect()]
    assert got[0] == "9c4d16b04e6a3a998db6ff3273e69b4a570c5950e85a1a579d4da2957bf30b0b"
    assert got[1] == got[2] == hashlib.sha256(b"wire|Bridge closed|https://news.test/b").hexdigest()


def test_cve_rules(spark):
    cves = [
        '{"id":"A","metrics":{"cvssMetricV31":[{"cvssData":{"baseSeverity":"HIGH"}}]},'
        '"descriptions":[{"lang":"EN","value":"no"},{"lang":"en","value":" yes "}]}',
        '{"id":"B","metrics":{"cvssMetricV31":[],"cvssMetricV30":[{"cvssData":{"baseSeverity":"LOW"}}]}}',
        '{"id":"C","metrics":{"cvssMetricV2":[{"cvssData":{},"baseSeverity":"MEDIUM"}]}}',
        '{"id":"D","metrics":{"cvssMetricV31":[{"cvssData":{"baseSeverity":""}}],'
        '"cvssMetricV2":[{"baseSeverity":"HIGH"}]}}',
        '{"id":"E","metrics":{"cvssMetricV31":[{"cvssData":{"baseSeverity":"NONE"}}]}}',
        '{"id":"F"}',
    ]
    df = spark.createDataFrame([(c,) for c in cves], "j string").select(F.from_json("j", CVE_SCHEMA).alias("c"))
    rows = df.select(cve_severity(F.col("c.metrics")), english_description(F.col("c.descriptions"))).collect()
    assert [r[0] for r in rows] == ["high", "low", "medium", None, "none", None]
    assert [r[1] for r in rows] == [" yes ", "", "", "", "", ""]


def test_reputation_rules(spark):
    bodies = [
        '{"data":{"attributes":{"reputation":-3,"last_analysis_stats":{"malicious":12,"suspicious":2,"harmless":5},'
        '"categories":{"b":"phishing","a":"malware","c":"phishing"}}}}',
        '{"data":{"attributes":{"last_analysis_stats":{"malicious":null,"suspicious":1}}}}',
        '{"data":{"attributes":{}}}',
    ]
    df = spark.createDataFrame([(b,) for b in bodies], "j string").select(
        F.from_json("j", RESPONSE_SCHEMA).alias("r")
    )
    a = F.col("r.data.attributes")
    rows = df.select(reputation_verdict(a.getField("last_analysis_stats")), reputation_summary(a)).collect()
    assert [r[0] for r in rows] == ["malicious", "suspicious", "harmless"]
    assert rows[0][1] == (
        "VT reputation score: -3. Detections -- malicious: 12, suspicious: 2, harmless: 5. "
        "Categories: phishing, malware, phishing."
    )
    assert rows[2][1] == "VT reputation score: 0. Detections -- malicious: 0, suspicious: 0, harmless: 0."


def test_hostname_cleaning(spark):
    names = [
        "*.example.com\nwww.example.com\r\nEXAMPLE.com",
        "*.*.mail.example.com\nadmin@example.com\nnot an host\nnotexample.com",
        "bad_host.example.com\nx-.example.com\nok-1.example.com\n" + ".".join(["a"] * 20000) + ".example.com",
    ]
    df = spark.createDataFrame([(names, "example.com")], "n array<string>, d string")
    got = df.select(F.array_sort(clean_ct_names(F.col("n"), F.col("d")))).first()[0]
    long_host = ".".join(["a"] * 20000) + ".example.com"
    assert got == sorted(["example.com", "www.example.com", "mail.example.com", "ok-1.example.com", long_host])
    upper = spark.createDataFrame([(names, "Example.com")], "n array<string>, d string")
    assert upper.select(clean_ct_names(F.col("n"), F.col("d"))).first()[0] == []


def test_utc_date_key(spark):
    cases = {
        "2026-07-01T23:30:00-05:00": dt.date(2026, 7, 2),
        "2026-07-01T23:30:00.123": dt.date(2026, 7, 1),
        "2026-07-01": dt.date(2026, 7, 1),
        "2026-02-30T00:00:00": None,
        "2026-07": None,
        "now": None,
        "": None,
    }
    assert one_col(spark, list(cases), utc_date_key) == list(cases.values())


def test_watchlist(spark):
    lines = [(1, "# comment"), (2, "  Example.COM. "), (3, ""), (4, "　\t"), (5, "a.test # note"),
             (6, "Example.COM."), (7, "#x")]
    df = spark.createDataFrame(lines, "line_no long, line string")
    assert [tuple(r) for r in watchlist_domains(df).orderBy("line_no").collect()] == [
        (2, "Example.COM."), (5, "a.test # note"), (6, "Example.COM.")
    ]
    assert [tuple(r) for r in watchlist_domains(df, limit=1).collect()] == [(2, "Example.COM.")]
