"""Stored results that later loads correct: any order, repeats and lost attempts."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from ctiflow import jobs, schemas
from ctiflow.operators import history
from ctiflow.operators.increments import Increments
from ctiflow.sources import router
from ctiflow.sources.tables import Tables
from ctiflow.sources.watchlist import watched_domains
from ctiflow.streaming import lookups

START = dt.datetime(2026, 1, 1)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture()
def tables(spark, scratch_dir):
    return Increments(spark, scratch_dir + "/tables")


def test_lost_and_repeated_attempts(spark, tables):
    def attempt(number, values, commit=True):
        load = tables.begin(number)
        load.write("t", spark.createDataFrame(values, "k string, v int"))
        if commit:
            load.commit()

    attempt(0, [("a", 1), ("b", 1)])
    attempt(1, [("a", 8)], commit=False)
    attempt(1, [("a", 2)])
    attempt(1, [("a", 2)])
    assert rows(tables.read("t").drop("load")) == [("a", 1), ("a", 2), ("b", 1)]
    assert rows(tables.latest("t", ["k"])) == [("a", 2), ("b", 1)]
    assert tables.begin().number == 2


@pytest.mark.parametrize("parts", [2, 3])
def test_history_of_batches_in_any_order(spark, data_dir, tables, parts):
    folder = data_dir + "/sf0.001"
    t = Tables(spark, folder)
    whole = rows(jobs.observation_history(spark, folder))
    # Neighbouring fetches fall into different batches, and one batch comes twice.
    part = F.pmod(F.xxhash64("payload_id"), F.lit(parts))
    for k in [*reversed(range(parts)), parts - 1]:
        parsed = router.parse_payloads(t.payloads.where(part == k), t.watchlist_lines)
        history.extend_history(tables, router.records_from_parsed(parsed))
    found = history.read_history(tables)
    assert rows(found) == whole
    # At any moment, an observation has one version at most.
    now = history.as_of(found, START)
    assert 0 < now.count() == now.select("content_hash").distinct().count()


def lookup(payload, minute, malicious, suspicious=0, domain="a.test"):
    """A made-up reputation response."""
    stats = {"malicious": malicious, "suspicious": suspicious}
    at = START + dt.timedelta(minutes=minute)
    body = json.dumps({"data": {"attributes": {"last_analysis_stats": stats}}})
    return (payload, 1, "virustotal", domain, 200, body, None, at, at)


def test_alerts_change_with_late_lookups(spark, scratch_dir, tables):
    path = scratch_dir + "/payloads"
    domains = watched_domains(spark.createDataFrame([(1, "a.test"), (2, "a.test")], schemas.WATCHLIST_LINES))

    def land(*landed):
        spark.createDataFrame(landed, schemas.PAYLOADS).coalesce(1).write.mode("append").parquet(path)
        lookups.follow_payloads(spark, path, tables, lookups.take_lookups(domains), files_per_trigger=1)
        return [(r.payload_id, r.previous_verdict, r.verdict) for r in lookups.read_alerts(tables).orderBy("alerted_at").collect()]

    assert land(lookup(2, 20, 3), lookup(9, 90, 1, domain="b.test")) == [(2, None, "malicious")]
    # An earlier lookup becomes the first; the known alert now has one before it.
    assert land(lookup(1, 10, 0, 2)) == [(1, None, "suspicious"), (2, "suspicious", "malicious")]
    # One in between withdraws the second alert; a copy changes nothing.
    assert land(lookup(3, 15, 1), lookup(1, 10, 0, 2)) == [(1, None, "suspicious"), (3, "suspicious", "malicious")]


def test_stream_is_made_up_for_after_a_stop(spark, data_dir, scratch_dir, tables):
    folder = data_dir + "/sf0.001"
    t = Tables(spark, folder)
    path = scratch_dir + "/payloads"
    t.payloads.repartition(3).write.parquet(path)
    take, calls = lookups.take_fetches(t.watchlist_lines), []

    def stopping(load, batch):
        calls.append(load.number)
        take(load, batch)
        if len(calls) == 2:
            raise RuntimeError("stopped before the load was complete")

    with pytest.raises(Exception, match="stopped before"):
        lookups.follow_payloads(spark, path, tables, stopping, files_per_trigger=1)
    lookups.follow_payloads(spark, path, tables, stopping, files_per_trigger=1)
    assert calls[1] == calls[2]
    assert rows(lookups.read_failure_rates(tables)) == rows(jobs.hourly_failure_rates(spark, folder))
    late = tables.read("late_payloads")
    assert late.count() == lookups.read_failure_rates(tables).agg(F.sum("late")).first()[0]
