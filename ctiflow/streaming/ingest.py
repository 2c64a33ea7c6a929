"""The scheduled re-run as a stream.

Payload files are read with ``readStream`` and every micro-batch is loaded
by ``foreachBatch``:

1. parse the batch once and stage it;
2. drop payloads already in the ledger (re-delivered copies, replays);
3. add the batch's new payloads to the ledger and its failures to the
   quarantine;
4. add the first record (in landing order) of every hash the store has
   not seen, or has only from a later landing: files need not arrive in
   landing order, and the stored record it replaces is listed as such;
5. add per-batch increments of the run statistics and the daily volume;
6. commit: append one marker row naming the batch and this attempt.

De-duplication state is the store itself, so it never expires and needs no
watermark: a late-landing payload is loaded normally and its items are new
only if no earlier-landed record had their hash.

Nothing is overwritten or removed.  Every attempt at micro-batch ``N``
writes into its own fresh ``batch=N/attempt=<id>`` folders, and readers use
exactly one committed attempt per batch.  History for batch ``N`` is what
committed batches before ``N`` wrote, so a replay after a failure computes
the same rows again: restarts neither lose nor double-load anything.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ctiflow import schemas
from ctiflow.functions.dates import utc_date
from ctiflow.operators.load import StoreLayout, update_registry
from ctiflow.operators.observations import LANDING_ORDER, first_records
from ctiflow.operators.stats import attempted_sources, payload_outcomes
from ctiflow.session import exists
from ctiflow.sources.router import errors_from_parsed, parse_payloads, records_from_parsed

BATCH = "batch"
ATTEMPT = "attempt"
# Stored rows keep their arrival, so that an earlier landing can replace them.
ARRIVAL = ["landed_at", "fetched_at"]
STORE_SCHEMA = T.StructType(
    schemas.OBSERVATIONS.fields
    + [T.StructField(c, T.TimestampType()) for c in ARRIVAL]
    + [T.StructField(BATCH, T.LongType()), T.StructField(ATTEMPT, T.StringType())]
)


@dataclass(frozen=True)
class StreamLayout(StoreLayout):
    """Store layout plus the streaming query's own folders."""

    @property
    def checkpoint(self) -> str:
        return self.path("_checkpoint")

    @property
    def commits(self) -> str:
        return self.path("commits")

    @property
    def seen(self) -> str:
        return self.path("seen_runs")

    @property
    def replaced(self) -> str:
        return self.path("replaced_observations")

    @property
    def staged(self) -> str:
        return self.path("staged")

    @property
    def stats_deltas(self) -> str:
        return self.path("run_stats_deltas")

    @property
    def volume_deltas(self) -> str:
        return self.path("volume_deltas")

    @property
    def volume(self) -> str:
        return self.path("volume_by_source_day")


def _folder(path: str, batch_id: int, attempt: str) -> str:
    return f"{path}/{BATCH}={batch_id}/{ATTEMPT}={attempt}"


def _write(df: DataFrame, path: str, batch_id: int, attempt: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(_folder(path, batch_id, attempt))


def committed(spark: SparkSession, layout: StreamLayout) -> DataFrame | None:
    """``(batch, attempt)``: the one committed attempt used for each batch."""
    if not exists(spark, layout.commits):
        return None
    marks = spark.read.parquet(layout.commits)
    return marks.groupBy(BATCH).agg(F.min(ATTEMPT).alias(ATTEMPT))


def _read(spark: SparkSession, path: str, chosen: DataFrame | None, schema=None) -> DataFrame | None:
    """Rows of a batch/attempt-partitioned table from the chosen attempts."""
    if chosen is None or not exists(spark, path):
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    rows = reader.option("basePath", path).parquet(path)
    return rows.join(chosen, [BATCH, ATTEMPT], "left_semi")


def _before(chosen: DataFrame | None, batch_id: int) -> DataFrame | None:
    return None if chosen is None else chosen.filter(F.col(BATCH) < batch_id)


def _stored(spark: SparkSession, layout: StreamLayout, chosen: DataFrame | None) -> DataFrame | None:
    """Observations of the chosen attempts that no earlier landing replaced."""
    rows = _read(spark, layout.observations, chosen, STORE_SCHEMA)
    replaced = _read(spark, layout.replaced, chosen)
    if rows is None or replaced is None:
        return rows
    return rows.join(replaced, ["content_hash", "payload_id", "item_pos"], "left_anti")


def read_stream_store(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    """The store a stream maintains, as stored observations."""
    rows = _stored(spark, layout, committed(spark, layout))
    if rows is None:
        return spark.createDataFrame([], schemas.OBSERVATIONS).select(*schemas.OBSERVATION_COLUMNS)
    return rows.select(*schemas.OBSERVATION_COLUMNS)


def load_micro_batch(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int,
    watchlist_lines: DataFrame,
    layout: StreamLayout,
) -> str:
    """Load one micro-batch of payload rows; safe to replay.  Returns the
    attempt id, committed once every output is written."""
    attempt = "a" + uuid.uuid4().hex
    history = _before(committed(spark, layout), batch_id)

    _write(parse_payloads(batch, watchlist_lines), layout.staged, batch_id, attempt)
    parsed = spark.read.parquet(_folder(layout.staged, batch_id, attempt))
    _write(batch.select("run_id", "source_name").distinct(), layout.seen, batch_id, attempt)

    ledger = _read(spark, layout.ledger, history)
    if ledger is not None:
        parsed = parsed.join(ledger.select("payload_id"), "payload_id", "left_anti")
    _write(payload_outcomes(parsed), layout.ledger, batch_id, attempt)
    _write(errors_from_parsed(parsed).dropDuplicates(["payload_id"]), layout.payload_errors, batch_id, attempt)

    candidates = first_records(records_from_parsed(parsed), LANDING_ORDER)
    stored = _stored(spark, layout, history)
    if stored is not None:
        known = stored.select("content_hash", F.struct(*LANDING_ORDER).alias("known"))
        candidates = candidates.join(known, "content_hash", "left").where(
            F.col("known").isNull() | (F.struct(*LANDING_ORDER) < F.col("known"))
        )
    columns = [*schemas.OBSERVATION_COLUMNS, *ARRIVAL]
    _write(candidates.select(*columns), layout.observations, batch_id, attempt, ["source_name"])
    if stored is not None:
        added = _added(spark, layout, batch_id, attempt).select("content_hash")
        old = ["content_hash", "payload_id", "item_pos", "run_id", "source_name", "collected_at"]
        _write(stored.select(*old).join(added, "content_hash"), layout.replaced, batch_id, attempt)
    _write_deltas(spark, layout, batch_id, attempt)

    mark = spark.createDataFrame([(batch_id, attempt)], f"{BATCH} long, {ATTEMPT} string")
    mark.write.mode("append").parquet(layout.commits)
    return attempt


def _added(spark: SparkSession, layout: StreamLayout, batch_id: int, attempt: str) -> DataFrame:
    path = _folder(layout.observations, batch_id, attempt)
    return spark.read.schema(schemas.OBSERVATIONS).parquet(path)


def _write_deltas(spark: SparkSession, layout: StreamLayout, batch_id: int, attempt: str) -> None:
    """Per-batch increments of the run statistics and the daily volume.

    Computed from what this attempt added to the ledger and the store only,
    so a trigger costs in proportion to its own size; the tables are sums
    over the increments.
    """
    ledger = spark.read.parquet(_folder(layout.ledger, batch_id, attempt))
    counted = ["run_id", "source_name", "collected_at"]
    changes = _added(spark, layout, batch_id, attempt).select(*counted, F.lit(1).alias("change"))
    gone = _folder(layout.replaced, batch_id, attempt)
    if exists(spark, gone):
        changes = changes.union(spark.read.parquet(gone).select(*counted, F.lit(-1)))
    failure_key = F.when(F.col("problem").isNotNull(), F.struct("fetched_at", "payload_id"))
    fetched = ledger.groupBy("run_id", F.col("source_name").alias("source")).agg(
        F.sum("records").cast("bigint").alias("fetched"),
        F.count_if(F.col("problem").isNotNull()).alias("failed_payloads"),
        F.min(failure_key).alias("error_key"),
        F.min_by("problem", failure_key).alias("error"),
    )
    new = changes.groupBy("run_id", F.col("source_name").alias("source")).agg(F.sum("change").alias("new"))
    _write(fetched.join(new, ["run_id", "source"], "full"), layout.stats_deltas, batch_id, attempt)
    volume = changes.groupBy("source_name", utc_date(F.col("collected_at")).alias("collected_date_key"))
    _write(volume.agg(F.sum("change").alias("observations")), layout.volume_deltas, batch_id, attempt)


def stream_run_stats(spark: SparkSession, layout: StreamLayout, collection_runs: DataFrame | None) -> DataFrame:
    """Run statistics as sums of the committed per-batch increments."""
    chosen = committed(spark, layout)
    seen = _read(spark, layout.seen, chosen).select("run_id", "source_name")
    attempted = attempted_sources(seen, collection_runs)
    totals = _read(spark, layout.stats_deltas, chosen).groupBy("run_id", "source").agg(
        F.sum("fetched").cast("bigint").alias("fetched"),
        F.sum("new").cast("bigint").alias("new"),
        F.sum("failed_payloads").cast("bigint").alias("failed_payloads"),
        F.min_by("error", "error_key").alias("error"),
    )
    zero = F.lit(0).cast("bigint")
    joined = attempted.join(totals, ["run_id", "source"], "left")
    fetched = F.coalesce("fetched", zero)
    new = F.coalesce("new", zero)
    return joined.select(
        "run_id",
        "source",
        fetched.alias("fetched"),
        new.alias("new"),
        (fetched - new).alias("duplicates"),
        F.coalesce("failed_payloads", zero).alias("failed_payloads"),
        "error",
    ).select(*schemas.RUN_STATS_COLUMNS)


def stream_volume(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    """Daily volume per source as sums of the committed increments."""
    deltas = _read(spark, layout.volume_deltas, committed(spark, layout))
    return deltas.groupBy("source_name", "collected_date_key").agg(
        F.sum("observations").cast("bigint").alias("observations")
    ).where("observations > 0")


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of a table written by :func:`_publish`."""
    versions = spark.read.parquet(path)
    latest = versions.agg(F.max("as_of").alias("as_of"))
    return versions.join(latest, "as_of", "left_semi").drop("as_of")


def _publish(df: DataFrame, path: str, batch_id: int, attempt: str) -> None:
    """Append a new version of a small derived table, tagged as of a batch."""
    version = F.lit(f"{batch_id:020d}-{attempt}")
    df.withColumn("as_of", version).write.mode("append").parquet(path)


def start_ingest(
    spark: SparkSession,
    landing_dir: str,
    watchlist_lines: DataFrame,
    source_catalog: DataFrame,
    layout: StreamLayout,
    collection_runs: DataFrame | None = None,
    file_filter: str | None = None,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int = 16 * 1024**3,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingestion stream over Parquet payload files in ``landing_dir``.

    A backlog is loaded in several micro-batches, each of at most
    ``max_files_per_trigger`` files or else ``max_bytes_per_trigger``.  After each micro-batch the run
    statistics and the daily volume are published as new table versions.
    """
    update_registry(spark, source_catalog, layout)
    reader = spark.readStream.schema(schemas.PAYLOADS)
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    stream = reader.parquet(landing_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        attempt = load_micro_batch(spark, batch, batch_id, watchlist_lines, layout)
        _publish(stream_run_stats(spark, layout, collection_runs), layout.run_stats, batch_id, attempt)
        _publish(stream_volume(spark, layout), layout.volume, batch_id, attempt)

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", layout.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="6 hours")
    return writer.start()


def run_ingest(spark: SparkSession, *args, timeout: float | None = None, **kwargs) -> StreamingQuery:
    """Start the stream and wait until everything available is loaded."""
    query = start_ingest(spark, *args, **kwargs)
    query.awaitTermination(timeout)
    if query.exception() is not None:
        raise query.exception()
    return query
