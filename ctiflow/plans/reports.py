"""Exploratory reports over the stored observations.

Each report is a lazy DataFrame; callers collect only the results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ctiflow.functions.dates import iso_instant
from ctiflow.functions.tags import SEVERITIES
from ctiflow.operators.tags import observation_tags
from ctiflow.sources.common import NORMALIZED_SOURCES

DEFAULT_EXPECTED = ["sans_isc", "nvd_cve", "virustotal", "packetstorm"]
NON_THEME_TAGS = ["cve"] + SEVERITIES


def _literal_rows(observations: DataFrame, values: list[str], name: str) -> DataFrame:
    """``(pos, name)`` rows for a short parameter list, in list order."""
    spark = observations.sparkSession
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"pos int, {name} string")


def observation_details(observations: DataFrame, registry: DataFrame) -> DataFrame:
    """Every observation with its source's name and registered type."""
    reg = registry.select(F.col("name").alias("source_name"), F.col("type").alias("source_type"))
    joined = observations.join(reg, "source_name", "inner")
    return joined.select(
        F.col("content_hash").alias("id"),
        F.col("source_name").alias("source"),
        "source_type",
        "title",
        "url",
        "published_at",
        "collected_at",
    )


def corpus_totals(observations: DataFrame) -> DataFrame:
    """One row: number of observations and of sources that have any."""
    return observations.agg(
        F.count(F.lit(1)).alias("observations"),
        F.count_distinct("source_name").alias("sources"),
    )


def source_coverage(observations: DataFrame, expected: list[str] | None = None) -> DataFrame:
    """Observations per listed source, zero-filled, in list order."""
    expected = DEFAULT_EXPECTED if expected is None else expected
    wanted = _literal_rows(observations, expected, "source")
    counts = observations.groupBy(F.col("source_name").alias("source")).agg(F.count(F.lit(1)).alias("n"))
    return (
        wanted.join(counts, "source", "left")
        .select("pos", "source", F.coalesce(F.col("n"), F.lit(0).cast("bigint")).alias("observations"))
        .orderBy("pos")
    )


def severity_distribution(observations: DataFrame) -> DataFrame:
    """CVE observations per severity, four rows from low to critical."""
    levels = _literal_rows(observations, SEVERITIES, "severity")
    tagged = observations.filter(F.col("source_name") == "nvd_cve").select(
        F.explode(F.array_distinct(F.col("tags"))).alias("severity")
    )
    counts = tagged.filter(F.col("severity").isin(*SEVERITIES)).groupBy("severity").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        levels.join(counts, "severity", "left")
        .orderBy("pos")
        .select("severity", F.coalesce(F.col("n"), F.lit(0).cast("bigint")).alias("count"))
    )


def published_range(observations: DataFrame, source: str = "nvd_cve") -> DataFrame:
    """Earliest and latest parseable publish instant of one source."""
    instants = observations.filter(F.col("source_name") == source).select(
        iso_instant(F.col("published_at")).alias("t")
    )
    return instants.agg(F.min("t").alias("earliest"), F.max("t").alias("latest"))


def cve_timeline(observations: DataFrame) -> DataFrame:
    """Stored CVEs by publish instant, undated last, then by title."""
    cves = observations.filter(F.col("source_name") == "nvd_cve").select(
        "title", iso_instant(F.col("published_at")).alias("published_at")
    )
    return cves.orderBy(F.asc_nulls_last("published_at"), "title")


def theme_mentions(observations: DataFrame) -> DataFrame:
    """Every non-severity, non-CVE tag with its observation."""
    rows = observations.select(
        F.col("content_hash").alias("observation_id"),
        F.col("source_name").alias("source"),
        "title",
        F.explode(F.array_distinct(F.col("tags"))).alias("tag"),
    )
    return rows.filter(~F.col("tag").isin(*NON_THEME_TAGS))


def theme_frequency(observations: DataFrame) -> DataFrame:
    """Occurrences of each theme tag, most frequent first."""
    return (
        theme_mentions(observations)
        .groupBy("tag")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), "tag")
    )


def reputation_report(observations: DataFrame) -> DataFrame:
    """Reputation observations with each distinct tag; untagged kept (NULL)."""
    return observations.filter(F.col("source_name") == "virustotal").select(
        F.col("content_hash").alias("observation_id"),
        "title",
        "url",
        F.explode_outer(F.array_distinct(F.col("tags"))).alias("tag"),
    )


def run_matrix(observations: DataFrame, sources: list[str] | None = None) -> DataFrame:
    """Observations by exact collection time, one zero-filled column per source."""
    sources = NORMALIZED_SOURCES if sources is None else sources
    counts = (
        observations.filter(F.col("source_name").isin(*sources))
        .groupBy("collected_at")
        .pivot("source_name", sources)
        .count()
    )
    return counts.select(
        "collected_at", *[F.coalesce(F.col(s), F.lit(0).cast("bigint")).alias(s) for s in sources]
    )


def eda_report(observations: DataFrame, registry: DataFrame) -> dict[str, DataFrame]:
    """The exploratory analysis as named result sets."""
    return {
        "observation_details": observation_details(observations, registry),
        "corpus_totals": corpus_totals(observations),
        "source_coverage": source_coverage(observations),
        "severity_distribution": severity_distribution(observations),
        "published_range": published_range(observations),
        "cve_timeline": cve_timeline(observations),
        "theme_mentions": theme_mentions(observations),
        "theme_frequency": theme_frequency(observations),
        "reputation_report": reputation_report(observations),
        "run_matrix": run_matrix(observations),
        "tag_assignments": observation_tags(observations),
    }
