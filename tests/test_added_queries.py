"""Queries beyond the collection job's own reports, against plain Python."""

import datetime as dt
import os

import pyarrow.parquet as pq

import brute_force as bf
from ctiflow import jobs


def test_watchlist_coverage(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    payloads = pq.read_table(os.path.join(folder, "payloads.parquet")).to_pylist()
    runs = pq.read_table(os.path.join(folder, "collection_runs.parquet")).to_pylist()
    watched = {r["domain"] for r in jobs.watchlist_domains(spark, folder).collect()}
    looked_up = {(p["run_id"], p["request_key"]) for p in payloads if p["source_name"] in ("virustotal", "crtsh_subdomains")}
    expected = {(r["run_id"], d) for r in [*payloads, *runs] for d in watched} - looked_up
    got = [tuple(r) for r in jobs.watchlist_coverage(spark, folder).collect()]
    assert expected and len(got) == len(expected) and set(got) == expected


def test_trends_of_a_stored_table(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    store = jobs.collection_run(spark, folder)
    got = jobs.stored_trends(spark, folder, store)
    answers = {}
    for r in got.collect():
        answers.setdefault(r["question"], set()).add(tuple(r)[1:])
    volume = {(str(r[1]), r[0], r[2], None) for r in jobs.volume_by_source_day(spark, folder).collect()}
    keywords = {("all", r[0], r[1], None) for r in jobs.top_keywords(spark, folder).collect()}
    assert answers["volume_by_source_day"] == volume
    assert answers["top_keywords"] == keywords
    assert len(answers) == 5
    part = store.where("source_name = 'nvd_cve'")
    assert jobs.stored_trends(spark, folder, part).where("question = 'verdict_by_month'").count() == 0
