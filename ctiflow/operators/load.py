"""The collection job: register, normalize, quarantine, de-duplicate,
append and account.

Layout of a job folder (all Parquet):

    sources/         the source registry; unseen names are appended
    parsed-<id>/     one staged parse of the batch (lineage cut, reused)
    payload_errors/  quarantined failed payloads, one row per payload
    ledger/          one row per loaded payload with its record count
    observations/    the store, partitioned by source_name, append-only
    run_stats/       statistics of the runs that each job changed (as_of)

Every step is idempotent: payloads already in the ledger and hashes
already in the store are skipped, so re-running a batch appends nothing.
The ledger is written after the store, so a job lost half-way is repaired
by running it again.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctiflow.operators.observations import FETCH_ORDER, first_records
from ctiflow.operators.registry import register_sources
from ctiflow.operators.stats import attempted_sources, payload_outcomes, run_stats
from ctiflow.schemas import OBSERVATION_COLUMNS, OBSERVATIONS, RUN_STATS_COLUMNS
from ctiflow.session import checkpoint_root, exists
from ctiflow.sources.router import errors_from_parsed, parse_payloads, records_from_parsed


@dataclass(frozen=True)
class StoreLayout:
    """Paths of one observation store and its side tables."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def observations(self) -> str:
        return self.path("observations")

    @property
    def sources(self) -> str:
        return self.path("sources")

    @property
    def payload_errors(self) -> str:
        return self.path("payload_errors")

    @property
    def ledger(self) -> str:
        return self.path("ledger")

    @property
    def run_stats(self) -> str:
        return self.path("run_stats")


@dataclass(frozen=True)
class LoadResult:
    layout: StoreLayout
    appended: int


def read_run_stats(spark: SparkSession, layout: StoreLayout) -> DataFrame | None:
    """The latest statistics of every run and source, or None before any run."""
    if not exists(spark, layout.run_stats):
        return None
    latest = F.max_by(F.struct(*RUN_STATS_COLUMNS), "as_of").alias("latest")
    return spark.read.parquet(layout.run_stats).groupBy("run_id", "source").agg(latest).select("latest.*")


def read_observations(spark: SparkSession, layout: StoreLayout) -> DataFrame:
    """The stored observations, in the column order of the store."""
    return spark.read.schema(OBSERVATIONS).parquet(layout.observations).select(*OBSERVATION_COLUMNS)


def _read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    return spark.read.parquet(path) if exists(spark, path) else None


def update_registry(spark: SparkSession, catalog: DataFrame, layout: StoreLayout) -> DataFrame:
    """Append unseen catalog names to the registry; never update a name."""
    existing = _read_if_exists(spark, layout.sources)
    incoming = register_sources(catalog)
    if existing is not None:
        incoming = incoming.join(existing.select("name"), "name", "left_anti")
    incoming.write.mode("append").parquet(layout.sources)
    return spark.read.parquet(layout.sources)


def load_observations(
    spark: SparkSession,
    records: DataFrame,
    layout: StoreLayout,
    order: list[str] | None = None,
) -> tuple[DataFrame, int]:
    """Append the first record of every hash the store has not seen.

    The rows to append are checkpointed before the write, so they are
    computed once against the store as it was; counting them afterwards
    does not re-run the anti-join against the grown store.
    """
    order = FETCH_ORDER if order is None else order
    candidates = first_records(records, order)
    stored = read_observations(spark, layout) if exists(spark, layout.observations) else None
    if stored is not None:
        candidates = candidates.join(stored.select("content_hash"), "content_hash", "left_anti")
    checkpoint_root(spark)
    new_rows = candidates.select(*OBSERVATION_COLUMNS).checkpoint(eager=True)
    appended = new_rows.count()
    new_rows.write.mode("append").partitionBy("source_name").parquet(layout.observations)
    return new_rows, appended


def collection_run(
    spark: SparkSession,
    payloads: DataFrame,
    watchlist_lines: DataFrame,
    collection_runs: DataFrame,
    source_catalog: DataFrame,
    layout: StoreLayout,
    strict: bool = False,
    order: list[str] | None = None,
) -> LoadResult:
    """Run the collection job over a batch of landed payloads.

    With ``strict`` a failed payload discards every record of its source in
    its run, as a collector that returns all or nothing would.
    """
    update_registry(spark, source_catalog, layout)

    staged = layout.path(f"parsed-{uuid.uuid4().hex[:12]}")
    parse_payloads(payloads, watchlist_lines).write.parquet(staged)
    parsed = spark.read.parquet(staged)

    ledger = _read_if_exists(spark, layout.ledger)
    if ledger is not None:
        parsed = parsed.join(ledger.select("payload_id"), "payload_id", "left_anti")

    quarantined = _read_if_exists(spark, layout.payload_errors)
    errors = errors_from_parsed(parsed).dropDuplicates(["payload_id"])
    if quarantined is not None:
        errors = errors.join(quarantined.select("payload_id"), "payload_id", "left_anti")
    errors.write.mode("append").parquet(layout.payload_errors)
    all_errors = spark.read.parquet(layout.payload_errors)

    records = records_from_parsed(parsed)
    failed_pairs = None
    if strict:
        failed_pairs = all_errors.select("run_id", F.col("source_name").alias("source")).distinct()
        records = records.join(
            failed_pairs.withColumnRenamed("source", "source_name"), ["run_id", "source_name"], "left_anti"
        )
    _, appended = load_observations(spark, records, layout, order)

    # The ledger is written last: a payload counts as loaded only once its
    # records are in the store, so a job lost before this point is simply
    # run again and the store's anti-join skips what was already appended.
    payload_outcomes(parsed).write.mode("append").parquet(layout.ledger)

    # Only runs with payloads in this batch, and newly logged ones, can have changed.
    attempted = attempted_sources(payloads, collection_runs)
    previous = read_run_stats(spark, layout)
    if previous is not None:
        pair = ["run_id", "source"]
        unchanged = previous.select(*pair).join(attempted_sources(payloads, None), pair, "left_anti")
        attempted = attempted.join(unchanged, pair, "left_anti")
    checkpoint_root(spark)
    attempted = attempted.checkpoint()
    # Run ids increase, so this range skips the files that earlier loads wrote.
    first, last = attempted.agg(F.min("run_id"), F.max("run_id")).first()
    changed = F.col("run_id").between(F.lit(first), F.lit(last))
    stats = run_stats(
        spark.read.parquet(layout.ledger).where(changed),
        read_observations(spark, layout).where(changed),
        attempted,
        failed_pairs,
    )
    # Statistics are never replaced: readers take the latest row of each run and source.
    version = F.lit(f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}")
    stats.withColumn("as_of", version).write.mode("append").parquet(layout.run_stats)
    return LoadResult(layout, appended)


def append_observations(
    spark: SparkSession,
    payloads: DataFrame,
    watchlist_lines: DataFrame,
    layout: StoreLayout,
    order: list[str] | None = None,
) -> DataFrame:
    """Append a batch to an existing store; returns the rows appended."""
    records = records_from_parsed(parse_payloads(payloads, watchlist_lines))
    new_rows, _ = load_observations(spark, records, layout, order)
    return new_rows
