"""Approximate queries against exact computations on real tables."""

import os

from pyspark.sql import functions as F

from ctiflow import jobs
from ctiflow.functions.dates import iso_instant
from ctiflow.sources.certificates import ct_hostnames
from ctiflow.sources.tables import Tables
from ctiflow.sources.watchlist import watched_domains


def test_host_estimates_within_bounds(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    t = Tables(spark, folder)
    exact = {
        r["domain"]: r["n"]
        for r in ct_hostnames(t.payloads)
        .join(watched_domains(t.watchlist_lines), "domain", "left_semi")
        .groupBy("domain")
        .agg(F.count_distinct("hostname").alias("n"))
        .collect()
    }
    got = {r["domain"]: r["hosts_estimate"] for r in jobs.approx_distinct_subdomains(spark, folder).collect()}
    assert set(got) == set(exact) and exact
    for domain, n in exact.items():
        if n < 100:
            assert got[domain] == n
        else:
            assert abs(got[domain] - n) <= 0.10 * n


def test_lag_quantiles_rank_bound(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    store = jobs._store(jobs._tables(spark, folder))
    lags = store.select(
        "source_name",
        ((F.unix_micros("collected_at") - F.unix_micros(iso_instant(F.col("published_at")))) / 3.6e9).alias("lag"),
    ).filter(F.col("lag").isNotNull())
    by_source = {}
    for r in lags.collect():
        by_source.setdefault(r["source_name"], []).append(r["lag"])
    got = jobs.publish_lag_quantiles(spark, folder).collect()
    assert {r["source_name"] for r in got} == set(by_source)
    for r in got:
        values = by_source[r["source_name"]]
        n = len(values)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            at_or_below = sum(1 for x in values if x <= v)
            assert n * (q - 0.01) <= at_or_below <= n * (q + 0.01) + 1
