"""Histories, alerts, outages and joins on time against plain Python."""

import datetime as dt
import json
import re
from collections import defaultdict

import pytest

import brute_force as bf
from ctiflow import jobs
from ctiflow.operators.clusters import certificate_clusters
from test_store_brute_force import folders, python_tables

each_folder = pytest.mark.parametrize("folder", folders())


def arrival(r):
    return r["fetched_at"], r["payload_id"], r.get("item_pos", 0)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def expect(df, expected):
    assert expected
    assert rows(df) == sorted(expected, key=repr)


def lookups(payloads, lines):
    """Successful lookups of watched domains, by domain in fetch order."""
    watched, found = {d for _, d in bf.watchlist(lines)}, defaultdict(list)
    for p in sorted(bf.distinct(payloads), key=arrival):
        if p["source_name"] == "virustotal" and p["status"] == 200 and p["error"] is None and p["request_key"] in watched:
            record = bf.reputation_record(p["body"], p["request_key"])
            if record:
                stats = (json.loads(p["body"]).get("data", {}).get("attributes") or {}).get("last_analysis_stats") or {}
                counts = [stats.get(k) or 0 for k in ("malicious", "suspicious")]
                found[p["request_key"]].append((p["fetched_at"], p["payload_id"], record[0]["tags"][0], *counts))
    return found


def periods(payloads, lines):
    out = []
    for domain, looked in lookups(payloads, lines).items():
        start = None
        for i, (at, _, verdict, *_) in enumerate([*looked, (None, None, "end")]):
            if verdict == "malicious" and start is None:
                start = i
            elif verdict != "malicious" and start is not None:
                if at != looked[start][0]:
                    out.append((domain, looked[start][0], at, i - start))
                start = None
    return out


def certificates(payloads):
    """(payload, certificate) of usable responses."""
    for p in bf.distinct(payloads):
        if p["source_name"] == "crtsh_subdomains" and p["status"] == 200 and p["error"] is None:
            if bf.hosts(p["body"], "") is not None:
                yield from ((p, c) for c in json.loads(p["body"]) if isinstance(c, dict))


def moment(text):
    try:
        return dt.datetime.strptime(text or "", "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None


@each_folder
def test_domain_alerts(spark, folder):
    rank = ["harmless", "suspicious", "malicious"].index
    expected = []
    for domain, looked in lookups(*python_tables(folder)).items():
        before = None
        for at, payload, verdict, *counts in looked:
            if rank(verdict) > rank(before or "harmless"):
                expected.append((payload, domain, at, before, verdict, *counts))
            before = verdict
    expect(jobs.domain_alerts(spark, folder), expected)


@each_folder
def test_indicator_export(spark, folder, scratch_dir):
    expected = periods(*python_tables(folder))
    got = jobs.indicator_export(spark, folder, scratch_dir + "/stix")
    expect(got.drop("pattern"), expected)
    bundles = [json.loads(r.value) for r in spark.read.text(scratch_dir + "/stix").collect()]
    listed = [i for b in bundles for i in b["objects"]]
    assert len(listed) == len({i["id"] for i in listed}) == len(expected)
    version_5 = r"indicator--[0-9a-f]{8}-[0-9a-f]{4}-5[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}"
    assert all(re.fullmatch(version_5, i["id"]) for i in listed)
    jobs.indicator_export(spark, folder, scratch_dir + "/again")
    assert {r.value for r in spark.read.text(scratch_dir + "/again").collect()} == {
        r.value for r in spark.read.text(scratch_dir + "/stix").collect()
    }


def whole(x):
    return type(x) is int and x >= 0


@each_folder
def test_cve_paging_gaps(spark, folder):
    payloads, _ = python_tables(folder)
    queries = defaultdict(list)
    for p in bf.distinct(payloads):
        if p["source_name"] == "nvd_cve":
            address, mark, rest = p["request_key"].partition("?")
            rest = "&".join(x for x in rest.split("&") if not x.startswith("startIndex="))
            page = None
            if p["status"] == 200 and bf.cve_records(p["body"]) is not None:
                doc = json.loads(p["body"])
                if whole(doc.get("startIndex")) and whole(doc.get("totalResults")):
                    found = doc.get("vulnerabilities")
                    page = doc["startIndex"], len(found) if isinstance(found, list) else 0, doc["totalResults"]
            queries[p["run_id"], address + (mark + rest if rest else "")].append(page)
    expected = []
    for key, fetched in queries.items():
        pages = [p for p in fetched if p]
        total = max((p[2] for p in pages), default=None)
        seen = {i for start, n, _ in pages for i in range(start, start + n) if i < total}
        expected.append((*key, total, len(seen), None if total is None else total - len(seen), len(fetched)))
    expect(jobs.cve_paging_gaps(spark, folder), expected)


@each_folder
def test_malicious_certificates(spark, folder):
    payloads, lines = python_tables(folder)
    bad, watched = periods(payloads, lines), {d for _, d in bf.watchlist(lines)}
    expected = set()
    for p, c in certificates(payloads):
        begin, end = moment(c.get("not_before")), moment(c.get("not_after"))
        if p["request_key"] in watched and type(c.get("id")) is int and begin and end:
            met = [s for d, s, e, _ in bad if d == p["request_key"] and (e is None or begin < e) and end > s]
            if met:
                expected.add((p["request_key"], c["id"], begin, end, len(met), max(begin, min(met))))
    expect(jobs.malicious_certificates(spark, folder), expected)


def outside(payloads, lines):
    """Candidates: the searches that name each host outside the watchlist."""
    watched = {d for _, d in bf.watchlist(lines)}
    compared = {d.lower().rstrip(".") for d in watched} - {""}
    found = defaultdict(dict)
    for p, c in certificates(payloads):
        if p["request_key"] in watched:
            for name in (c.get("name_value") or "").split("\n"):
                host = re.sub(r"^[*.]+", "", name.strip().lower())
                if bf.HOSTNAME.fullmatch(host) and not any(f".{host}".endswith(f".{d}") for d in compared):
                    found[host][p["payload_id"]] = p
    return found, compared


@each_folder
def test_watchlist_candidates(spark, folder):
    found, _ = outside(*python_tables(folder))
    expected = [
        (host, sorted({p["request_key"] for p in some.values()}), min(p["fetched_at"] for p in some.values()), len(some))
        for host, some in found.items()
    ]
    expect(jobs.watchlist_candidates(spark, folder), expected)


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        last, row[0] = row[0], i + 1
        for j, y in enumerate(b):
            last, row[j + 1] = row[j + 1], min(row[j + 1] + 1, row[j] + 1, last + (x != y))
    return row[-1]


def similar(hosts, compared, most):
    """All names compared with all domains."""
    above = {d.split(".", n)[n] for d in compared for n in range(1, d.count(".") + 1)}
    names = defaultdict(list)
    for host, seen in hosts.items():
        # Longer names are too far from every domain.
        labels = host.split(".")[-50:]
        for i in range(len(labels) - 1):
            names[".".join(labels[i:])].append(seen)
    for name, seen in names.items():
        for domain in compared if name not in above else ():
            if abs(len(name) - len(domain)) <= most and 0 < (d := distance(name, domain)) <= most:
                yield name, domain, d, len(seen), min(seen)


@each_folder
@pytest.mark.parametrize("most", [3, 5])
def test_lookalike_domains(spark, folder, most):
    found, compared = outside(*python_tables(folder))
    hosts = {host: min(p["fetched_at"] for p in some.values()) for host, some in found.items()}
    expect(jobs.lookalike_domains(spark, folder, most), list(similar(hosts, compared, most)))


def clusters(groups):
    """The smallest member and size of the cluster of everything in ``groups``."""
    own = {}
    for group in groups:
        merged = set(group).union(*(own.get(x, ()) for x in group))
        own.update(dict.fromkeys(merged, merged))
    return [(x, min(members), len(members)) for x, members in own.items()]


@each_folder
def test_certificate_clusters(spark, folder):
    groups = []
    for _, c in certificates(python_tables(folder)[0]):
        names = {re.sub(r"^[*.]+", "", n.strip().lower()) for n in (c.get("name_value") or "").split("\n")}
        groups.append({n for n in names if bf.HOSTNAME.fullmatch(n)})
    expect(jobs.certificate_clusters(spark, folder), clusters(groups))


def test_clusters_of_long_chains(spark):
    names = [f"h{i * 7919 % 300}.test" for i in range(300)]
    groups = [*zip(names[:200], names[1:200]), *((names[200], n) for n in names[201:])]
    table = spark.createDataFrame([("\n".join(g),) for g in groups], "name_value string")
    expect(certificate_clusters(table), clusters(groups))
