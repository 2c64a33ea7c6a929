"""Loading jobs: idempotent reruns, incremental appends, streaming restarts."""

import os
import uuid

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ctiflow.operators import load
from ctiflow.operators.observations import LANDING_ORDER, first_records
from ctiflow.schemas import OBSERVATION_COLUMNS
from ctiflow.sources import router
from ctiflow.sources.tables import Tables
from ctiflow.streaming import ingest


def _rows(df):
    return sorted(tuple(r) for r in df.select("content_hash", "payload_id", "item_pos", "title").collect())


def test_rerun_appends_nothing(spark, data_dir, scratch_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    layout = load.StoreLayout(os.path.join(scratch_dir, "store"))
    first = load.collection_run(spark, t.payloads, t.watchlist_lines, t.collection_runs, t.source_catalog, layout)
    assert first.appended > 0
    second = load.collection_run(spark, t.payloads, t.watchlist_lines, t.collection_runs, t.source_catalog, layout)
    assert second.appended == 0
    store = load.read_observations(spark, layout)
    assert store.count() == first.appended
    assert store.groupBy("content_hash").count().filter("count > 1").count() == 0
    stats = load.read_run_stats(spark, layout)
    assert stats.agg(F.sum("new")).first()[0] == first.appended


def test_a_load_writes_statistics_of_its_own_runs(spark, data_dir, scratch_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    rest = (t.watchlist_lines, t.collection_runs, t.source_catalog)
    whole, split = (load.StoreLayout(os.path.join(scratch_dir, name)) for name in ("whole", "split"))
    load.collection_run(spark, t.payloads, *rest, whole)
    late = F.col("fetched_at") >= F.lit("2026-06-01 00:00:00").cast("timestamp")
    load.collection_run(spark, t.payloads.where(~late), *rest, split)
    load.collection_run(spark, t.payloads.where(late), *rest, split)
    assert load.read_run_stats(spark, split).exceptAll(load.read_run_stats(spark, whole)).isEmpty()
    assert load.read_run_stats(spark, whole).exceptAll(load.read_run_stats(spark, split)).isEmpty()
    versions = spark.read.parquet(split.run_stats)
    second = versions.where(F.col("as_of") == versions.agg(F.max("as_of")).first()[0])
    loaded = t.payloads.where(late).select("run_id", "source_name").distinct()
    assert sorted(second.select("run_id", "source").collect()) == sorted(loaded.collect())
    # A batch without payloads changes nothing.
    load.collection_run(spark, t.payloads.limit(0), *rest, split)
    assert load.read_run_stats(spark, split).count() == load.read_run_stats(spark, whole).count()


def test_batches_in_fetch_order_equal_one_batch(spark, data_dir, scratch_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.01"))
    whole = load.StoreLayout(os.path.join(scratch_dir, "whole"))
    load.collection_run(spark, t.payloads, t.watchlist_lines, t.collection_runs, t.source_catalog, whole)
    split = load.StoreLayout(os.path.join(scratch_dir, "split"))
    cut = F.lit("2026-01-01 00:00:00").cast("timestamp")
    load.collection_run(
        spark, t.payloads.filter(F.col("fetched_at") < cut), t.watchlist_lines, t.collection_runs,
        t.source_catalog, split,
    )
    appended = load.append_observations(spark, t.payloads.filter(F.col("fetched_at") >= cut), t.watchlist_lines, split)
    n_appended = appended.count()
    assert n_appended > 0
    assert _rows(load.read_observations(spark, whole)) == _rows(load.read_observations(spark, split))
    again = load.append_observations(spark, t.payloads.filter(F.col("fetched_at") >= cut), t.watchlist_lines, split)
    assert again.count() == 0
    assert appended.count() == n_appended


def test_stream_with_restart_equals_batch(spark, data_dir, scratch_dir):
    folder = os.path.join(data_dir, "sf0.01")
    t = Tables(spark, folder)
    # Land the payloads as four files in landing order, the last two after a stop.
    landing = os.path.join(scratch_dir, "landing")
    ordered = t.payloads.withColumn("_q", F.ntile(4).over(Window.orderBy("landed_at", "payload_id")))
    chunks = [ordered.filter(F.col("_q") == i).drop("_q") for i in range(1, 5)]
    layout = ingest.StreamLayout(os.path.join(scratch_dir, "stream"))
    for i, chunk in enumerate(chunks[:2]):
        chunk.coalesce(1).write.parquet(os.path.join(landing, f"part-{i}-{uuid.uuid4().hex[:6]}"))
    src = os.path.join(landing, "*")
    ingest.run_ingest(spark, src, t.watchlist_lines, t.source_catalog, layout,
                      collection_runs=t.collection_runs, max_files_per_trigger=1)
    for i, chunk in enumerate(chunks[2:], start=2):
        chunk.coalesce(1).write.parquet(os.path.join(landing, f"part-{i}-{uuid.uuid4().hex[:6]}"))
    # A re-delivered copy of the first chunk lands again as well.
    chunks[0].coalesce(1).write.parquet(os.path.join(landing, f"part-9-{uuid.uuid4().hex[:6]}"))
    ingest.run_ingest(spark, src, t.watchlist_lines, t.source_catalog, layout,
                      collection_runs=t.collection_runs, max_files_per_trigger=1)
    streamed = ingest.read_stream_store(spark, layout)
    batch = first_records(
        router.records_from_parsed(router.parse_payloads(t.payloads, t.watchlist_lines)), LANDING_ORDER
    ).select(*OBSERVATION_COLUMNS)
    assert _rows(streamed) == _rows(batch)
    stats = ingest.read_latest(spark, layout.run_stats)
    assert stats.agg(F.sum("new")).first()[0] == batch.count()
    assert stats.filter(F.col("fetched") != F.col("new") + F.col("duplicates")).count() == 0


def test_rerun_repairs_a_job_lost_after_appending(spark, data_dir, scratch_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.01"))
    whole = load.StoreLayout(os.path.join(scratch_dir, "whole"))
    load.collection_run(spark, t.payloads, t.watchlist_lines, t.collection_runs, t.source_catalog, whole)
    # A job that appended part of its records and was lost before its ledger.
    broken = load.StoreLayout(os.path.join(scratch_dir, "broken"))
    records = router.records_from_parsed(router.parse_payloads(t.payloads, t.watchlist_lines))
    load.load_observations(spark, records.filter(F.col("source_name") == "nvd_cve"), broken)
    load.collection_run(spark, t.payloads, t.watchlist_lines, t.collection_runs, t.source_catalog, broken)
    assert _rows(load.read_observations(spark, broken)) == _rows(load.read_observations(spark, whole))
    new_total = load.read_run_stats(spark, broken).agg(F.sum("new")).first()[0]
    assert new_total == load.read_observations(spark, whole).count()


def test_stream_ignores_an_uncommitted_attempt(spark, data_dir, scratch_dir):
    folder = os.path.join(data_dir, "sf0.001")
    t = Tables(spark, folder)
    layout = ingest.StreamLayout(os.path.join(scratch_dir, "stream"))
    # Leftovers of a made-up attempt at batch 0 that failed before committing.
    junk = spark.createDataFrame(
        [("0" * 64, "x", None, None, None, None, [], None, None, 1, 1, 0, "nvd_cve")],
        schemas_observations(),
    )
    junk.write.partitionBy("source_name").parquet(f"{layout.observations}/batch=0/attempt=a0")
    ingest.run_ingest(spark, folder, t.watchlist_lines, t.source_catalog, layout,
                      collection_runs=t.collection_runs, file_filter="payloads.parquet")
    streamed = ingest.read_stream_store(spark, layout)
    batch = first_records(
        router.records_from_parsed(router.parse_payloads(t.payloads, t.watchlist_lines)), LANDING_ORDER
    ).select(*OBSERVATION_COLUMNS)
    assert _rows(streamed) == _rows(batch)


def schemas_observations():
    from ctiflow.schemas import OBSERVATIONS

    return OBSERVATIONS
