"""Per-rule queries against plain Python over the real landed tables."""

import json

import pytest

import brute_force as bf
from ctiflow import jobs
from test_store_brute_force import folders, python_tables


def usable(payloads, source):
    return [p for p in bf.distinct(payloads) if p["source_name"] == source and p["status"] == 200
            and p["error"] is None and p["body"] is not None]


@pytest.mark.parametrize("folder", folders())
def test_feed_timestamp(spark, folder):
    payloads, _ = python_tables(folder)
    expected = {}
    for p in usable(payloads, "sans_isc"):
        for r in bf.feed_records(p["body"]) or []:
            expected[(p["payload_id"], r["item_pos"])] = r["published_at"]
    got = {(r["payload_id"], r["item_pos"]): r["published_at"] for r in jobs.feed_timestamp(spark, folder).collect()}
    assert expected and got == expected


@pytest.mark.parametrize("folder", folders())
def test_cve_rules(spark, folder):
    payloads, _ = python_tables(folder)
    sev, desc = {}, {}
    for p in usable(payloads, "nvd_cve"):
        if bf.cve_records(p["body"]) is None:
            continue
        for pos, v in enumerate(json.loads(p["body"]).get("vulnerabilities") or []):
            cve = (v or {}).get("cve") or {}
            if not cve.get("id"):
                continue
            sev[(p["payload_id"], pos)] = bf.cve_severity(cve.get("metrics"))
            en = [d.get("value") for d in cve.get("descriptions") or [] if d.get("lang") == "en"]
            desc[(p["payload_id"], pos)] = en[0] if en else ""
    assert sev and {(r["payload_id"], r["item_pos"]): r["severity"] for r in jobs.cve_severity(spark, folder).collect()} == sev
    assert {(r["payload_id"], r["item_pos"]): r["summary"] for r in jobs.english_description(spark, folder).collect()} == desc


@pytest.mark.parametrize("folder", folders())
def test_reputation_summary(spark, folder):
    payloads, _ = python_tables(folder)
    expected = {}
    for p in usable(payloads, "virustotal"):
        rec = bf.reputation_record(p["body"], p["request_key"])
        if rec is not None:
            expected[p["payload_id"]] = rec[0]["summary"]
    got = {r["payload_id"]: r["summary"] for r in jobs.reputation_summary(spark, folder).collect()}
    assert expected and got == expected


@pytest.mark.parametrize("folder", folders())
def test_ct_hostnames(spark, folder):
    payloads, _ = python_tables(folder)
    expected = set()
    for p in usable(payloads, "crtsh_subdomains"):
        for h in bf.hosts(p["body"], p["request_key"]) or []:
            expected.add((p["payload_id"], p["request_key"], h))
    got = {tuple(r) for r in jobs.ct_hostnames(spark, folder).collect()}
    assert expected and got == expected
