"""Plain-Python versions of the normalizers and first-write-wins, used to
check the Spark jobs on real tables.  Written independently of the Spark
code; only the HTML extractor is shared (there is no second HTML parser)."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import re
import xml.etree.ElementTree as ET

KEYWORDS = [
    "phishing", "ransomware", "malware", "botnet", "exploit", "cve",
    "apt", "credential", "scan", "vulnerability", "backdoor", "c2",
    "ddos", "supply chain", "zero-day", "0day",
]
ZONES = {"GMT": 0, "UT": 0, "Z": 0, "EST": -5, "EDT": -4, "CST": -6, "CDT": -5,
         "MST": -7, "MDT": -6, "PST": -8, "PDT": -7}
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def feed_time(text):
    if text is None:
        return None
    t = " ".join(text.split())
    m = re.fullmatch(r"(?:[A-Za-z]{3},\s*)?(\d{1,2}) ([A-Za-z]{3}) (\d{4}|\d{2}) (\d{1,2}):(\d{2})(?::(\d{2}))? ([+-]\d{4}|[A-Za-z]{1,3})", t)
    try:
        if m:
            day, mon, year, hh, mm, ss, zone = m.groups()
            if mon.lower() not in MONTHS:
                return None
            year = int(year) + (2000 if len(year) == 2 else 0)
            if zone[0] in "+-":
                off = (1 if zone[0] == "+" else -1) * (int(zone[1:3]) * 60 + int(zone[3:5]))
            elif zone.upper() in ZONES:
                off = ZONES[zone.upper()] * 60
            else:
                return None
            local = dt.datetime(year, MONTHS.index(mon.lower()) + 1, int(day), int(hh), int(mm), int(ss or 0))
            utc = local - dt.timedelta(minutes=off)
        else:
            m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})[Tt ](\d{2}):(\d{2})(?::(\d{2})(\.\d+)?)?([Zz]|[+-]\d{2}:?\d{2})", t)
            if not m:
                return None
            y, mo, d, hh, mm, ss, frac, zone = m.groups()
            local = dt.datetime(int(y), int(mo), int(d), int(hh), int(mm), int(ss or 0))
            if zone in "Zz":
                off = 0
            else:
                z = zone.replace(":", "")
                off = (1 if z[0] == "+" else -1) * (int(z[1:3]) * 60 + int(z[3:5]))
            utc = local - dt.timedelta(minutes=off)
    except ValueError:
        return None
    return utc.strftime("%Y-%m-%dT%H:%M:%S") + "+00:00"


def iso_instant(text):
    if text is None:
        return None
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(\.\d+)?)?([Zz]|[+-]\d{2}:\d{2})?)?", text)
    if not m:
        return None
    y, mo, d, hh, mm, ss, frac, zone = m.groups()
    try:
        local = dt.datetime(int(y), int(mo), int(d), int(hh or 0), int(mm or 0), int(ss or 0),
                            int(round(float(frac or 0) * 1e6)) if frac else 0)
    except ValueError:
        return None
    off = 0
    if zone and zone not in "Zz":
        off = (1 if zone[0] == "+" else -1) * (int(zone[1:3]) * 60 + int(zone[4:6]))
    return local - dt.timedelta(minutes=off)


def feed_records(body):
    try:
        root = ET.fromstring(body)
    except ET.ParseError:
        return None
    channel = root.find("channel")
    if channel is None:
        return None
    out = []
    for pos, item in enumerate(channel.findall("item")):
        def text(tag):
            el = item.find(tag)
            return None if el is None else (el.text or "")
        title = (text("title") or "").strip()
        summary = (text("description") or "").strip()
        link = text("link")
        guid = (text("guid") or "").strip()
        tags = [k for k in KEYWORDS if k in (title + " " + summary).lower()]
        out.append(dict(item_pos=pos, title=title, url=link, summary=summary,
                        published_at=feed_time(text("pubDate")), external_id=guid or link, tags=tags))
    return out


def cve_severity(metrics):
    for name in ("cvssMetricV31", "cvssMetricV30", "cvssMetricV2"):
        lst = (metrics or {}).get(name)
        if lst:
            first = lst[0]
            sev = (first.get("cvssData") or {}).get("baseSeverity") or first.get("baseSeverity")
            return sev.lower() if sev else None
    return None


def cve_records(body):
    if not body or not body.lstrip().startswith("{"):
        return None
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    out = []
    for pos, v in enumerate(doc.get("vulnerabilities") or []):
        cve = (v or {}).get("cve") or {}
        cid = cve.get("id")
        if not cid:
            continue
        en = [d.get("value") for d in (cve.get("descriptions") or []) if d.get("lang") == "en"]
        sev = cve_severity(cve.get("metrics"))
        out.append(dict(item_pos=pos, title=cid, url="https://nvd.nist.gov/vuln/detail/" + cid,
                        summary=en[0] if en else "", published_at=cve.get("published"), external_id=cid,
                        tags=["cve"] + ([sev] if sev else [])))
    return out


def reputation_record(body, domain):
    if not body or not body.lstrip().startswith("{"):
        return None
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    a = ((doc.get("data") or {}).get("attributes")) or {}
    s = a.get("last_analysis_stats") or {}
    mal, sus, harm = (s.get(k) or 0 for k in ("malicious", "suspicious", "harmless"))
    verdict = "malicious" if mal > 0 else "suspicious" if sus > 0 else "harmless"
    summary = (f"VT reputation score: {a.get('reputation') or 0}. Detections -- malicious: {mal}, "
               f"suspicious: {sus}, harmless: {harm}.")
    cats = a.get("categories") or {}
    if cats:
        summary += " Categories: " + ", ".join(cats.values()) + "."
    return [dict(item_pos=0, title="VirusTotal domain reputation: " + domain,
                 url="https://www.virustotal.com/gui/domain/" + domain, summary=summary,
                 published_at=None, external_id=domain, tags=[verdict])]


LABEL = r"(?!-)[a-z0-9-]+(?<!-)"
HOSTNAME = re.compile(rf"{LABEL}(?:\.{LABEL})+")


def hosts(body, domain):
    """Valid names at or under the domain; None unless the body is a JSON array."""
    try:
        certificates = json.loads(body or "")
    except ValueError:
        return None
    if not isinstance(certificates, list):
        return None
    names = [c.get("name_value") or "" for c in certificates if isinstance(c, dict)]
    cleaned = {re.sub(r"^[*.]+", "", n.strip().lower()) for n in "\n".join(names).split("\n")}
    return sorted(n for n in cleaned if HOSTNAME.fullmatch(n) and f".{n}".endswith(f".{domain}"))


def subdomain_records(body, domain):
    hs = hosts(body, domain)
    if hs is None:
        return None
    summary = f"Observed in a public CA certificate for {domain}, found via crt.sh."
    return [dict(item_pos=i, title="Subdomain via certificate transparency: " + h, url="https://crt.sh/?q=" + h,
                 summary=summary, published_at=None, external_id=h, tags=["subdomain"]) for i, h in enumerate(hs)]


def watchlist(lines):
    out = []
    for line_no, line in sorted(lines):
        d = line.strip()
        if d and not d.startswith("#"):
            out.append((line_no, d))
    return out


def content_hash(r):
    basis = r["external_id"] if r["external_id"] else f"{r['title']}|{r['url'] or ''}"
    return hashlib.sha256(f"{r['source_name']}|{basis}".encode("utf-8")).hexdigest()


def store(recs):
    first = {}
    for r in sorted(recs, key=lambda r: (r["fetched_at"], r["payload_id"], r["item_pos"])):
        h = content_hash(r)
        if h not in first:
            first[h] = dict(r, content_hash=h, tags=list(dict.fromkeys(r["tags"])))
    return first


SOURCES = ["sans_isc", "nvd_cve", "packetstorm", "virustotal", "crtsh_subdomains"]


def distinct(payload_rows):
    seen, out = set(), []
    for p in payload_rows:
        if p["payload_id"] not in seen:
            seen.add(p["payload_id"])
            out.append(p)
    return out
