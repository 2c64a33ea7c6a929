"""Ready-to-run jobs: each takes a session and the folder holding the landed
tables (``payloads``, ``watchlist_lines``, ``collection_runs``,
``source_catalog``) and returns its result as a DataFrame.

Jobs that keep state (the collection job, incremental loads, streams,
warehouse builds) write under a fresh folder in the session's checkpoint
directory (``spark.checkpoint.dir``) and return what they wrote.

Analytics over "the store" use the same first-write-wins rule as the
collection job, computed lazily, so they can be run on their own.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctiflow.functions.dates import utc_date_key as _utc_date_key
from ctiflow.functions.keywords import KEYWORDS
from ctiflow.operators import candidates, clusters, history, lags, load, outages, profiles, quality, registry, search
from ctiflow.operators import certificates as issued
from ctiflow.operators import stats, tags, temporal, verdicts
from ctiflow.operators.increments import Increments
from ctiflow.operators.observations import dedupe_observations as _dedupe
from ctiflow.operators.observations import first_records, record_hashes, with_content_hash
from ctiflow.plans import reports, trends, warehouse
from ctiflow.schemas import OBSERVATION_COLUMNS, RECORD_COLUMNS
from ctiflow.session import checkpoint_root, configure, is_folder, new_work_dir
from ctiflow.sources import certificates, feeds, listings, reputation, router, vulnerabilities
from ctiflow.sources.tables import Tables
from ctiflow.sources.watchlist import watched_domains, watchlist_domains as _watchlist_domains
from ctiflow.streaming import briefing, ingest, lookups

DEFAULT_CUTOFF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _tables(spark: SparkSession, folder: str) -> Tables:
    configure(spark)
    return Tables(spark, folder)


def _records(t: Tables, normalizers=None, distinct: bool = True, limit: int | None = None) -> DataFrame:
    """Records of the landed payloads.

    Bodies are parsed where they lie, re-delivered copies left out.  Without
    ``distinct`` copies stay, for uses in which they collapse anyway.
    """
    payloads = t.distinct_payloads if distinct else t.payloads
    return router.records_from_parsed(router.parse_payloads(payloads, t.watchlist_lines, normalizers), limit)


def _store(t: Tables, parsed: DataFrame | None = None, source: str | None = None) -> DataFrame:
    """The observation store as first-write-wins over all landed payloads.

    Copies need no removal here: they collapse in the aggregation by hash.  A hash
    belongs to one source, so the part of a ``source`` needs only its own payloads.
    """
    if parsed is None:
        own = [n for n in router.NORMALIZERS if n.source == source]
        records = _records(t, own or None, distinct=False)
    else:
        records = router.records_from_parsed(parsed)
    return first_records(records).select(*OBSERVATION_COLUMNS)


def _checkpointed(df: DataFrame) -> DataFrame:
    """Rows that several parts of a job use, computed once."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def _parsed_once(t: Tables, normalizers=None) -> DataFrame:
    """Parse every payload (of some sources) once into a reliable checkpoint.

    For jobs that derive several views (records, the store, per-payload
    outcomes) from the same parse; the bodies are parsed one time and the
    lineage is cut in the shared checkpoint folder.
    """
    checkpoint_root(t.spark)
    return router.parse_payloads(t.payloads, t.watchlist_lines, normalizers).checkpoint(eager=True)


def _registry(t: Tables) -> DataFrame:
    return registry.register_sources(t.source_catalog)


def _star(t: Tables) -> warehouse.StarSchema:
    return warehouse.star_schema(_store(t), _registry(t))


# --- sources and normalization -------------------------------------------


def watchlist_domains(spark: SparkSession, folder: str, limit: int | None = None) -> DataFrame:
    """Ordered watchlist domains."""
    return _watchlist_domains(_tables(spark, folder).watchlist_lines, limit)


def feed_records(spark: SparkSession, folder: str, limit: int | None = None) -> DataFrame:
    """One record per RSS item."""
    t = _tables(spark, folder)
    return _records(t, [feeds.NORMALIZER], limit=limit).select(*RECORD_COLUMNS)


def keyword_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Keyword tags of every feed item."""
    return feed_records(spark, folder).select("payload_id", "item_pos", "tags")


def feed_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Publish date text and its UTC ISO form per feed item."""
    return feeds.feed_timestamps(_tables(spark, folder).distinct_payloads)


def cve_records(spark: SparkSession, folder: str) -> DataFrame:
    """One record per CVE."""
    t = _tables(spark, folder)
    return _records(t, [vulnerabilities.NORMALIZER]).select(*RECORD_COLUMNS)


def cve_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Severity per CVE record."""
    return vulnerabilities.cve_severities(_tables(spark, folder).distinct_payloads)


def english_description(spark: SparkSession, folder: str) -> DataFrame:
    """English description per CVE record."""
    return vulnerabilities.english_descriptions(_tables(spark, folder).distinct_payloads)


def listing_entries(spark: SparkSession, folder: str, link_pattern: str | None = None) -> DataFrame:
    """File entries of landed listing pages."""
    t = _tables(spark, folder)
    if link_pattern is None:
        return listings.listing_entries(t.distinct_payloads)
    return listings.listing_entries(t.distinct_payloads, link_pattern)


def listing_records(spark: SparkSession, folder: str, limit: int | None = None) -> DataFrame:
    """Untagged records from listing pages."""
    t = _tables(spark, folder)
    return _records(t, [listings.NORMALIZER], limit=limit).select(*RECORD_COLUMNS)


def reputation_verdict(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict per successful reputation lookup."""
    return reputation.reputation_verdicts(_tables(spark, folder).payloads).dropDuplicates(["payload_id"])


def reputation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summary sentence per successful reputation lookup."""
    return reputation.reputation_summaries(_tables(spark, folder).distinct_payloads)


def reputation_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records of watched domains' reputation lookups."""
    t = _tables(spark, folder)
    return _records(t, [reputation.NORMALIZER]).select(*RECORD_COLUMNS)


def ct_hostnames(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct valid hosts per certificate response."""
    return certificates.ct_hostnames(_tables(spark, folder).distinct_payloads)


def subdomain_records(spark: SparkSession, folder: str) -> DataFrame:
    """One record per host of each watched domain's certificate search."""
    t = _tables(spark, folder)
    return _records(t, [certificates.NORMALIZER]).select(*RECORD_COLUMNS)


def payload_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Failed payloads with their error text."""
    t = _tables(spark, folder)
    parsed = router.parse_payloads(t.payloads, t.watchlist_lines)
    return router.errors_from_parsed(parsed).drop("fetched_at").dropDuplicates(["payload_id"])


def unified_records(spark: SparkSession, folder: str) -> DataFrame:
    """All records of all normalized sources."""
    return _records(_tables(spark, folder)).select(*RECORD_COLUMNS)


# --- classification, identity, de-duplication ------------------------------


def record_hash(spark: SparkSession, folder: str) -> DataFrame:
    """Content hash per record."""
    return record_hashes(_records(_tables(spark, folder)))


def utc_date_key(spark: SparkSession, folder: str) -> DataFrame:
    """UTC publish date per dated record."""
    records = _records(_tables(spark, folder)).filter(F.col("published_at").isNotNull())
    return records.select(
        "payload_id", "item_pos", "published_at", _utc_date_key(F.col("published_at")).alias("published_date")
    )


def dedupe_observations(spark: SparkSession, folder: str) -> DataFrame:
    """New/duplicate mark per record, with the winning record's key."""
    return _dedupe(_checkpointed(_records(_tables(spark, folder)).drop("raw_json", "summary")))


def register_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The source registry built from the catalog."""
    return _registry(_tables(spark, folder))


def tag_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct tags of stored observations."""
    return tags.tag_dictionary(_store(_tables(spark, folder)))


def observation_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Observation-tag bridge."""
    return tags.observation_tags(_store(_tables(spark, folder)))


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Constraint checks of the whole batch of records and the catalog."""
    t = _tables(spark, folder)
    records = _checkpointed(with_content_hash(_records(t)).drop("raw_json", "summary"))
    return quality.constraint_violations(records, t.source_catalog)


def run_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per-run, per-source record counts and failures."""
    t = _tables(spark, folder)
    parsed = _checkpointed(stats.counted(router.parse_payloads(t.payloads, t.watchlist_lines)))
    return stats.run_stats(
        stats.payload_outcomes(parsed),
        stats.first_of_hashes(parsed),
        stats.attempted_sources(t.payloads, t.collection_runs),
    )


def run_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per-run totals."""
    return stats.run_totals(run_stats(spark, folder))


# --- loading jobs -----------------------------------------------------------


def _layout(spark: SparkSession, name: str) -> load.StoreLayout:
    return load.StoreLayout(new_work_dir(spark, name))


def collection_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the collection job over every landed payload; return the store."""
    t = _tables(spark, folder)
    layout = _layout(spark, "collection_run")
    load.collection_run(spark, t.payloads, t.watchlist_lines, t.collection_runs, t.source_catalog, layout)
    return load.read_observations(spark, layout)


def strict_collection_run(spark: SparkSession, folder: str) -> DataFrame:
    """The collection job where a failure discards its source's run."""
    t = _tables(spark, folder)
    layout = _layout(spark, "strict_collection_run")
    load.collection_run(
        spark, t.payloads, t.watchlist_lines, t.collection_runs, t.source_catalog, layout, strict=True
    )
    return load.read_observations(spark, layout)


def append_observations(spark: SparkSession, folder: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Load payloads fetched before ``cutoff``, then append the rest.

    Returns the rows the second load appended.
    """
    t = _tables(spark, folder)
    layout = _layout(spark, "append_observations")
    before = t.payloads.filter(F.col("fetched_at") < F.lit(cutoff))
    after = t.payloads.filter(F.col("fetched_at") >= F.lit(cutoff))
    load.collection_run(spark, before, t.watchlist_lines, t.collection_runs, t.source_catalog, layout)
    return load.append_observations(spark, after, t.watchlist_lines, layout)


def _stream(spark: SparkSession, folder: str, name: str) -> ingest.StreamLayout:
    t = _tables(spark, folder)
    layout = ingest.StreamLayout(new_work_dir(spark, name))
    # The payload table is one file or a folder of part files.
    table = f"{folder.rstrip('/')}/payloads.parquet"
    parts = is_folder(spark, table)
    ingest.run_ingest(
        spark,
        table if parts else folder,
        t.watchlist_lines,
        t.source_catalog,
        layout,
        collection_runs=t.collection_runs,
        file_filter=None if parts else "payloads.parquet",
    )
    return layout


def incremental_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream every landed payload into a new store; return the store."""
    layout = _stream(spark, folder, "incremental_ingest")
    return ingest.read_stream_store(spark, layout)


def streaming_run_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Run statistics maintained by the ingestion stream."""
    layout = _stream(spark, folder, "streaming_run_stats")
    return ingest.read_latest(spark, layout.run_stats)


def streaming_volume_by_source_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily volume per source maintained by the ingestion stream."""
    layout = _stream(spark, folder, "streaming_volume_by_source_day")
    return ingest.read_latest(spark, layout.volume)


# --- warehouse and trends ---------------------------------------------------


def observations_tagged(spark: SparkSession, folder: str) -> DataFrame:
    """One readable row per stored observation, tags joined by ', '."""
    return warehouse.observations_tagged(_store(_tables(spark, folder)))


def dim_source(spark: SparkSession, folder: str) -> DataFrame:
    """Source dimension from the registry."""
    return warehouse.dim_source(_registry(_tables(spark, folder)))


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Dates present in the store (publish and collection), not a calendar."""
    return warehouse.dim_date(_store(_tables(spark, folder)))


def dim_tag(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored tag with its category."""
    return warehouse.dim_tag(_store(_tables(spark, folder)))


def fact_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Observation-grain fact with source and date keys and tag count."""
    return warehouse.fact_observations(_store(_tables(spark, folder)))


def fact_observation_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Tag-grain fact for tag trends over time."""
    return warehouse.fact_observation_tags(_store(_tables(spark, folder)))


def warehouse_build(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize the star schema; return each table's name and row count."""
    t = _tables(spark, folder)
    target = new_work_dir(spark, "warehouse")
    built = warehouse.warehouse_build(spark, _checkpointed(_store(t)), _registry(t), target)
    counts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in built.tables().items()
    ]
    return reduce(lambda a, b: a.unionByName(b), counts)


def volume_by_source_day(spark: SparkSession, folder: str) -> DataFrame:
    """Observations per source and collection day."""
    return trends.volume_by_source_day(_star(_tables(spark, folder)))


def severity_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """CVE severity mix by publish month."""
    return trends.severity_by_month(_star(_tables(spark, folder)))


def top_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Most frequent keyword-category tags."""
    return trends.top_keywords(_star(_tables(spark, folder)))


def source_tagging_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per source and day: observations and how many carry a tag."""
    return trends.source_tagging_activity(_star(_tables(spark, folder)))


def verdict_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Reputation verdicts per collection month, one per domain."""
    return trends.verdict_by_month(_star(_tables(spark, folder)))


def keyword_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Keyword tags per publish month."""
    return trends.keyword_by_month(_star(_tables(spark, folder)))


def _as_rows(results: dict[str, DataFrame]) -> DataFrame:
    """Named result sets as one table ``(report, row)``, each row as JSON."""
    parts = [
        df.select(F.lit(name).alias("report"), F.to_json(F.struct(*df.columns)).alias("row"))
        for name, df in results.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def trend_report(spark: SparkSession, folder: str) -> DataFrame:
    """The five trend questions over one materialized star schema."""
    t = _tables(spark, folder)
    store = _checkpointed(_store(t))
    built = warehouse.warehouse_build(spark, store, _registry(t), new_work_dir(spark, "trend_report"))
    return _as_rows(trends.trend_report(built))


# --- exploratory reports ----------------------------------------------------


def observation_details(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored observation with its source's name and type."""
    t = _tables(spark, folder)
    return reports.observation_details(_store(t), _registry(t))


def tag_assignments(spark: SparkSession, folder: str, ids: list[str] | None = None) -> DataFrame:
    """Tag names per observation, optionally for given content hashes."""
    return tags.tag_assignments(_store(_tables(spark, folder)), ids)


def corpus_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Number of observations and of sources that contributed any."""
    return reports.corpus_totals(_store(_tables(spark, folder)))


def source_coverage(spark: SparkSession, folder: str, expected: list[str] | None = None) -> DataFrame:
    """Observations per expected source, zero-filled, in list order."""
    return reports.source_coverage(_store(_tables(spark, folder)), expected)


def severity_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """CVE observations per severity level, zero-filled."""
    return reports.severity_distribution(_store(_tables(spark, folder), source=vulnerabilities.SOURCE))


def published_range(spark: SparkSession, folder: str, source: str = "nvd_cve") -> DataFrame:
    """Earliest and latest parseable publish instant of one source."""
    return reports.published_range(_store(_tables(spark, folder), source=source), source)


def cve_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Stored CVEs by publish instant, undated last."""
    return reports.cve_timeline(_store(_tables(spark, folder), source=vulnerabilities.SOURCE))


def theme_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Non-severity, non-CVE tags with their observation."""
    return reports.theme_mentions(_store(_tables(spark, folder)))


def theme_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """How often each theme tag occurs."""
    return reports.theme_frequency(_store(_tables(spark, folder)))


def reputation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Reputation observations with their tags; untagged kept."""
    return reports.reputation_report(_store(_tables(spark, folder), source=reputation.SOURCE))


def run_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Observations by exact collection time, one column per source."""
    return reports.run_matrix(_store(_tables(spark, folder)))


def eda_report(spark: SparkSession, folder: str) -> DataFrame:
    """The exploratory analysis over one collection run's stored table."""
    t = _tables(spark, folder)
    layout = _layout(spark, "eda_report")
    load.collection_run(spark, t.payloads, t.watchlist_lines, t.collection_runs, t.source_catalog, layout)
    store = load.read_observations(spark, layout)
    registry_table = spark.read.parquet(layout.sources)
    return _as_rows(reports.eda_report(store, registry_table))


# --- profiles ---------------------------------------------------------------


def domain_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Lookups, verdicts, hosts and first sighting per watched domain."""
    t = _tables(spark, folder)
    keys = t.payloads.select("payload_id", "source_name", "request_key", "status", "fetched_at").dropDuplicates(
        ["payload_id"]
    )
    lookups = reputation.successful_lookups(t.payloads).select(
        "payload_id",
        "request_key",
        "fetched_at",
        reputation.reputation_verdict(F.col("attrs.last_analysis_stats")).alias("verdict"),
    ).dropDuplicates(["payload_id"])
    verdicts = lookups.withColumnRenamed("request_key", "domain")
    parsed = _parsed_once(t, [reputation.NORMALIZER, certificates.NORMALIZER])
    host_records = router.records_from_parsed(parsed).filter(F.col("source_name") == certificates.SOURCE)
    hostnames = host_records.join(
        keys.select("payload_id", F.col("request_key").alias("domain")), "payload_id", "inner"
    ).select("domain", F.col("external_id").alias("hostname"))
    domains = watched_domains(t.watchlist_lines)
    return profiles.domain_profile(domains, keys, lookups, verdicts, hostnames, _store(t, parsed))


def new_subdomains(spark: SparkSession, folder: str) -> DataFrame:
    """First sighting of every stored certificate host."""
    t = _tables(spark, folder)
    keys = (
        t.payloads.filter(F.col("source_name") == certificates.SOURCE)
        .select("payload_id", "request_key")
        .dropDuplicates(["payload_id"])
    )
    parsed = _parsed_once(t, [certificates.NORMALIZER])
    host_records = (
        router.records_from_parsed(parsed)
        .filter(F.col("source_name") == certificates.SOURCE)
        .select("run_id", "external_id")
    )
    return profiles.new_subdomains(_store(t, parsed), keys, host_records)


def duplicate_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored observations whose later duplicates carried other content."""
    return profiles.duplicate_conflicts(_records(_tables(spark, folder)))


def payload_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct payloads per source and outcome."""
    t = _tables(spark, folder)
    parsed = router.parse_payloads(t.payloads, t.watchlist_lines)
    return profiles.payload_outcome_counts(t.payloads, parsed)


def approx_distinct_subdomains(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct certificate hosts per watched domain."""
    t = _tables(spark, folder)
    return profiles.approx_distinct_subdomains(
        certificates.ct_hostnames(t.payloads), watched_domains(t.watchlist_lines)
    )


def publish_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate publish-to-collection lag quantiles per source."""
    return profiles.publish_lag_quantiles(_store(_tables(spark, folder)))


def cve_rescoring(spark: SparkSession, folder: str) -> DataFrame:
    """CVEs whose severity changed between fetches."""
    return profiles.cve_rescoring(_records(_tables(spark, folder), [vulnerabilities.NORMALIZER]))


def source_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Newest publish time against the latest successful fetch per source."""
    t = _tables(spark, folder)
    return profiles.source_freshness(_store(t), t.payloads)


def watchlist_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Watched domains that a run looked up nowhere."""
    t = _tables(spark, folder)
    return profiles.watchlist_coverage(t.payloads, t.collection_runs, watched_domains(t.watchlist_lines))


def stored_trends(spark: SparkSession, folder: str, store: DataFrame | None = None) -> DataFrame:
    """The five trend questions, answered from an observation table.

    ``store`` is a table that :func:`collection_run` returned or left behind;
    without one, a collection run makes it first.
    """
    if store is None:
        store = collection_run(spark, folder)
    star = warehouse.star_schema(store, _registry(_tables(spark, folder)))
    return trends.answers(star)


def feed_item_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Versions of feed items that were edited between fetches."""
    return profiles.feed_item_edits(_records(_tables(spark, folder), [feeds.NORMALIZER]))


# --- history, alerts and gaps -----------------------------------------------


def _increments(spark: SparkSession, name: str) -> Increments:
    return Increments(spark, new_work_dir(spark, name))


def observation_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every observation with the time in which it was current."""
    tables = _increments(spark, "observation_history")
    history.extend_history(tables, _records(_tables(spark, folder), distinct=False))
    return history.read_history(tables)


def domain_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all lookups; return those that made a watched domain's verdict worse."""
    t = _tables(spark, folder)
    tables = _increments(spark, "domain_alerts")
    lookups.follow_payloads(spark, t.path("payloads"), tables, lookups.take_lookups(watched_domains(t.watchlist_lines)))
    return lookups.read_alerts(tables)


def hourly_failure_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all payloads; return how many failed by source and hour."""
    t = _tables(spark, folder)
    tables = _increments(spark, "hourly_failure_rates")
    lookups.follow_payloads(spark, t.path("payloads"), tables, lookups.take_fetches(t.watchlist_lines))
    return lookups.read_failure_rates(tables)


def source_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Series of runs in which every fetch of a source failed."""
    t = _tables(spark, folder)
    parsed = router.parse_payloads(t.payloads, t.watchlist_lines)
    fetches = parsed.select("payload_id", "run_id", "source_name", "fetched_at", "problem")
    return outages.source_outages(fetches.dropDuplicates(["payload_id"]))


def cve_paging_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Results of each run's CVE queries that were never fetched."""
    return outages.cve_paging_gaps(_tables(spark, folder).payloads)


def daily_briefing(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all payloads; return what is worth an analyst's attention, by day."""
    t = _tables(spark, folder)
    tables = _increments(spark, "daily_briefing")
    lookups.follow_payloads(spark, t.path("payloads"), tables, briefing.take_briefing(t.watchlist_lines))
    return briefing.read_briefing(tables)


def observation_search(spark: SparkSession, folder: str, queries: list[str] | None = None) -> DataFrame:
    """Index stored stories and CVEs; return the best ten for each query.

    Without ``queries``, the threat keywords are searched for.
    """
    tables = _increments(spark, "observation_search")
    records = _records(_tables(spark, folder), [feeds.NORMALIZER, vulnerabilities.NORMALIZER], distinct=False)
    search.extend_index(tables, first_records(records))
    return search.search(tables, KEYWORDS if queries is None else queries)


def _watched(t: Tables) -> DataFrame:
    return watched_domains(t.watchlist_lines)


def watchlist_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Hosts outside the watchlist that certificates of watched domains name."""
    t = _tables(spark, folder)
    return candidates.watchlist_candidates(t.payloads, _watched(t))


def lookalike_domains(spark: SparkSession, folder: str, max_distance: int = 3) -> DataFrame:
    """Names in certificates that are a few characters away from a watched domain."""
    t = _tables(spark, folder)
    found = _checkpointed(candidates.watchlist_candidates(t.payloads, _watched(t)).select("hostname", "first_seen_at"))
    return candidates.lookalike_domains(found, _watched(t), max_distance)


def verdict_at_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict in force when each host of a watched domain was first seen."""
    t = _tables(spark, folder)
    hosts = first_records(_records(t, [certificates.NORMALIZER], distinct=False)).select(
        "payload_id", F.col("external_id").alias("hostname"), F.col("fetched_at").alias("discovered_at")
    )
    searches = (
        t.payloads.where(F.col("source_name") == certificates.SOURCE)
        .select("payload_id", F.col("request_key").alias("domain"))
        .distinct()
    )
    found = verdicts.lookups(t.payloads, _watched(t)).withColumn("verdict_at", F.col("fetched_at"))
    return temporal.asof_join(
        hosts.join(searches, "payload_id").select("hostname", "domain", "discovered_at"),
        found,
        "domain",
        "discovered_at",
        verdicts.LOOKUP_ORDER,
        ["verdict", "verdict_at"],
    )


def indicator_export(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Periods in which watched domains were malicious, also written as STIX bundles.

    The bundles are text files below ``target``, one JSON document a line.
    """
    t = _tables(spark, folder)
    periods = _checkpointed(verdicts.indicators(verdicts.lookups(t.payloads, _watched(t))))
    verdicts.stix_bundles(periods).write.text(target or new_work_dir(spark, "indicators"))
    return periods


def malicious_certificates(spark: SparkSession, folder: str) -> DataFrame:
    """Certificates that were valid while their watched domain was malicious."""
    t = _tables(spark, folder)
    periods = _checkpointed(verdicts.indicators(verdicts.lookups(t.payloads, _watched(t))))
    found = certificates.certificates(t.payloads).join(_watched(t), "domain", "left_semi")
    return issued.malicious_certificates(_checkpointed(found.drop("name_value").distinct()), periods)


def certificate_expiry(spark: SparkSession, folder: str) -> DataFrame:
    """When the last certificate of each watched host runs out."""
    t = _tables(spark, folder)
    hosts = _records(t, [certificates.NORMALIZER], distinct=False).select(F.col("external_id").alias("hostname"))
    return issued.certificate_expiry(hosts.distinct(), certificates.certificates(t.payloads))


def certificate_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Hosts that shared certificates link, directly or through others."""
    return clusters.certificate_clusters(certificates.certificates(_tables(spark, folder).payloads))


def publish_lag_trend(spark: SparkSession, folder: str, run_ids: list[int] | None = None) -> DataFrame:
    """Publication delays by source and month, from stored summaries of each run."""
    load = _increments(spark, "publish_lags").begin()
    load.write("lags", lags.lag_summaries(_store(_tables(spark, folder))))
    load.commit()
    return lags.lag_trend(load.tables.read("lags"), run_ids)
