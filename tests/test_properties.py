"""Properties of the whole job and of its physical plan."""

import itertools
import os
import re
from collections import Counter

from pyspark.sql import functions as F

from ctiflow import jobs
from ctiflow.operators import candidates, history
from ctiflow.operators.increments import Increments
from ctiflow.operators.observations import first_records
from ctiflow.sources import router
from ctiflow.sources.tables import Tables


def _store_rows(df):
    return sorted(tuple(r) for r in df.select("content_hash", "payload_id", "item_pos", "title").collect())


def test_repartitioning_changes_nothing(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.01"))
    base = first_records(router.records_from_parsed(router.parse_payloads(t.payloads, t.watchlist_lines)))
    shuffled = t.payloads.repartition(13, "run_id").sortWithinPartitions(F.desc("payload_id"))
    other = first_records(router.records_from_parsed(router.parse_payloads(shuffled, t.watchlist_lines)))
    assert _store_rows(base) == _store_rows(other)


def test_daily_volume_sums_to_store_size(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    total = jobs.volume_by_source_day(spark, folder).agg(F.sum("observations")).first()[0]
    assert total == jobs.corpus_totals(spark, folder).first()["observations"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_python_runs_once_and_only_on_listing_bodies(spark, data_dir):
    plan = _plan(jobs.unified_records(spark, os.path.join(data_dir, "sf0.01")))
    evals = [line for line in plan.split("\n") if "ArrowEvalPython" in line or "BatchEvalPython" in line]
    assert len(evals) == 1
    assert "CASE WHEN" in evals[0] and "packetstorm" in evals[0]


def test_no_window_or_single_partition_exchange(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    for name in ("unified_records", "dedupe_observations", "run_stats", "severity_by_month", "domain_profile",
                 "duplicate_conflicts", "new_subdomains", "payload_outcomes"):
        plan = _plan(getattr(jobs, name)(spark, folder))
        assert "Window " not in plan, name
        assert "Exchange SinglePartition" not in plan, name


def _ran(df):
    """The plan as it ran, after adaptive changes."""
    df.collect()
    return _plan(df).split("== Initial Plan ==")[0]


def test_reports_on_one_source_parse_no_other(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    for name in ("severity_distribution", "published_range", "cve_timeline", "reputation_report"):
        plan = _plan(getattr(jobs, name)(spark, folder))
        assert "ArrowEvalPython" not in plan and "from_xml" not in plan, name


def test_conflicts_parse_payloads_once(spark, data_dir):
    plan = _ran(jobs.duplicate_conflicts(spark, os.path.join(data_dir, "sf0.001")))
    assert len(re.findall(r"\bArrowEvalPython\b", plan)) == 1


def test_watched_domains_that_end_alike_are_split_apart(spark):
    """No part of a domain is one that most names have as well."""
    words = ["".join(w) for w in itertools.product("abcdefgh", repeat=3)]
    watched = spark.createDataFrame([(f"{w}{w[::-1]}.example.net",) for w in words], "domain string")
    parts = candidates._split(watched, 1).collect()
    assert sorted(r["first"] + r["second"] for r in parts) == sorted(r["domain"] for r in watched.collect())
    for side in ("first", "second"):
        assert max(Counter(r[side] for r in parts).values()) <= 8


def test_history_carries_short_digests(spark, data_dir, scratch_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    tables = Increments(spark, scratch_dir + "/history")
    history.extend_history(tables, router.records_from_parsed(router.parse_payloads(t.payloads, t.watchlist_lines)))
    row = tables.read("sightings").first()
    assert [len(row[c]) for c in ("content_hash", "content", "text_id")] == [32, 16, 16]
    assert all(len(r["content_hash"]) == 64 for r in history.read_history(tables).collect())


def test_python_gets_pages_in_batches_of_limited_bytes(spark, data_dir):
    jobs._tables(spark, os.path.join(data_dir, "sf0.001"))
    sizes = F.pandas_udf(lambda pages: pages.map(lambda _: len(pages)), "int")
    page = F.concat(F.repeat(F.lit("<p>listing</p>"), 5000), F.col("id").cast("string"))
    most = spark.range(0, 400, 1, 1).select(sizes(page).alias("n")).agg(F.max("n")).first()[0]
    assert 0 < most < 100


def test_star_schema_queryable_with_sql(spark, data_dir):
    from ctiflow.plans import warehouse

    folder = os.path.join(data_dir, "sf0.01")
    t = jobs._tables(spark, folder)
    store = jobs._store(t)
    warehouse.star_schema(store, jobs._registry(t)).register()
    untagged = {r[0] for r in spark.sql("SELECT observation_key FROM fact_observations WHERE tag_count = 0").collect()}
    bridge = spark.sql("SELECT observation_key, count(*) FROM fact_observation_tags GROUP BY 1").collect()
    rows = store.select("content_hash", "tags").collect()
    assert untagged == {r["content_hash"] for r in rows if not r["tags"]}
    assert dict(map(tuple, bridge)) == {r["content_hash"]: len(r["tags"]) for r in rows if r["tags"]}
