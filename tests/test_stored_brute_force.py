"""Marks, checks, totals and the combined reports against plain Python, and the
parameters that jobs take."""

import json
from collections import Counter, defaultdict

import pytest

import brute_force as bf
from ctiflow import jobs
from test_store_brute_force import folders
from test_time_brute_force import rows

each_folder = pytest.mark.parametrize("folder", folders())


def values(row):
    """The values of a row written as JSON, whatever its columns are called."""
    return json.dumps(list(json.loads(row).values()))


def test_warehouse_and_reports_equal_their_parts(spark, data_dir):
    folder = data_dir + "/sf0.001"
    counts = {r.table_name: r.row_count for r in jobs.warehouse_build(spark, folder).collect()}
    for name in ("dim_source", "dim_date", "dim_tag", "fact_observations", "fact_observation_tags"):
        assert counts[name] == getattr(jobs, name)(spark, folder).count() > 0
    for report in (jobs.trend_report, jobs.eda_report):
        parts = defaultdict(Counter)
        for r in report(spark, folder).collect():
            parts[r.report][values(r.row)] += 1
        assert len(parts) >= 5
        for name in parts.keys() & set(dir(jobs)):
            single = getattr(jobs, name)(spark, folder).toJSON().collect()
            assert parts[name] == Counter(map(values, single)), name


def test_parameters(spark, data_dir):
    folder = data_dir + "/sf0.001"
    for job in (jobs.feed_records, jobs.listing_records):
        assert rows(job(spark, folder, limit=2)) == rows(job(spark, folder).where("item_pos < 2")) != []
    links = rows(jobs.listing_entries(spark, folder).select("url"))
    some = rows(jobs.listing_entries(spark, folder, r"/files/\d*7/").select("url"))
    assert 0 < len(some) < len(links) and set(some) <= set(links)
    coverage = jobs.source_coverage(spark, folder, ["none", "nvd_cve"]).orderBy("pos").collect()
    assert [r.source for r in coverage] == ["none", "nvd_cve"]
    assert coverage[0].observations == 0 < coverage[1].observations


def test_record_jobs_shuffle_no_text(spark, data_dir):
    """Payloads that came twice are left out without moving the others."""
    plan = jobs.unified_records(spark, data_dir + "/sf0.01")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan.replace("Exchange hashpartitioning(domain", "")
