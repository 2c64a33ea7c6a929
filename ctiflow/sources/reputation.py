"""Domain-reputation normalizer (source ``virustotal``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ctiflow.functions.reputation import reputation_summary, reputation_verdict
from ctiflow.sources import common

SOURCE = "virustotal"
TITLE_PREFIX = "VirusTotal domain reputation: "
GUI_URL = "https://www.virustotal.com/gui/domain/"

COUNTS = ("malicious", "suspicious", "harmless", "undetected")

# Numbers are read as text, so one of another type costs only itself.
RESPONSE_SCHEMA = (
    "data struct<attributes: struct<reputation: string, last_analysis_stats: struct<"
    + ", ".join(f"{name}: string" for name in COUNTS)
    + ">, categories: map<string, string>>>"
)


def parse(body: Column, request_key: Column) -> Column:
    """The response; NULL when it is no JSON object."""
    return F.from_json(common.json_root(body, "{"), RESPONSE_SCHEMA)


def problem(doc: Column) -> Column:
    return F.when(doc.isNull(), F.lit("malformed reputation response: not a JSON object"))


def attributes(doc: Column) -> Column:
    """Reputation, counts and categories; what is no whole number is NULL."""
    read = doc.getField("data").getField("attributes")
    stats = read.getField("last_analysis_stats")
    return F.struct(
        read.getField("reputation").try_cast("bigint").alias("reputation"),
        F.struct(*[stats.getField(n).try_cast("bigint").alias(n) for n in COUNTS]).alias(
            "last_analysis_stats"
        ),
        read.getField("categories").alias("categories"),
    )


def items(doc: Column, request_key: Column) -> Column:
    """One record per successful lookup; a 404 (no document) gives none."""
    attrs = attributes(doc)
    record = common.item(
        F.lit(0),
        F.concat(F.lit(TITLE_PREFIX), request_key),
        F.concat(F.lit(GUI_URL), request_key),
        reputation_summary(attrs),
        F.lit(None),
        request_key,
        F.array(reputation_verdict(attrs.getField("last_analysis_stats"))),
        F.lit(None),
    )
    return F.when(doc.isNotNull(), F.array(record)).otherwise(common.empty_items())


NORMALIZER = common.Normalizer(SOURCE, parse, problem, items, watched=True)


def successful_lookups(payloads: DataFrame) -> DataFrame:
    """Lookups with status 200 and a JSON object body, watched or not.

    Adds ``attrs``, the parsed ``data.attributes``.
    """
    responses = payloads.filter(
        (F.col("source_name") == SOURCE) & (F.col("status") == 200) & F.col("error").isNull()
    ).withColumn("_doc", parse(F.col("body"), F.col("request_key")))
    return responses.filter(problem(F.col("_doc")).isNull()).withColumn(
        "attrs", attributes(F.col("_doc"))
    ).drop("_doc", "body")


def reputation_verdicts(payloads: DataFrame) -> DataFrame:
    """``(payload_id, domain, malicious, suspicious, verdict)`` per lookup."""
    stats = F.col("attrs.last_analysis_stats")
    return successful_lookups(payloads).select(
        "payload_id",
        F.col("request_key").alias("domain"),
        F.coalesce(stats.getField("malicious"), F.lit(0).cast("bigint")).alias("malicious"),
        F.coalesce(stats.getField("suspicious"), F.lit(0).cast("bigint")).alias("suspicious"),
        reputation_verdict(stats).alias("verdict"),
    )


def reputation_summaries(payloads: DataFrame) -> DataFrame:
    """``(payload_id, domain, summary)`` per lookup."""
    return successful_lookups(payloads).select(
        "payload_id",
        F.col("request_key").alias("domain"),
        reputation_summary(F.col("attrs")).alias("summary"),
    )

# DuckDB SQL stating what reputation_verdict returns, over a view of the payloads; used as a test oracle.
REPUTATION_VERDICT_SQL = """
WITH lookups AS (
    SELECT payload_id, request_key AS domain,
           coalesce(try_cast(json_extract(body, '$.data.attributes.last_analysis_stats.malicious') AS BIGINT), 0)
               AS malicious,
           coalesce(try_cast(json_extract(body, '$.data.attributes.last_analysis_stats.suspicious') AS BIGINT), 0)
               AS suspicious
    FROM (SELECT DISTINCT * FROM payloads)
    WHERE source_name = 'virustotal' AND status = 200 AND error IS NULL
      AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'
)
SELECT payload_id, domain, malicious, suspicious,
       CASE WHEN malicious > 0 THEN 'malicious' WHEN suspicious > 0 THEN 'suspicious' ELSE 'harmless' END AS verdict
FROM lookups
"""

# DuckDB SQL stating what reputation_summary returns, over a view of the
# payloads; used as a test oracle.
REPUTATION_SUMMARY_SQL = """WITH lookups AS (
    SELECT payload_id, request_key AS domain, json_extract(body, '$.data.attributes') AS a
    FROM (SELECT DISTINCT * FROM payloads)
    WHERE source_name = 'virustotal' AND status = 200 AND error IS NULL
      AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'
),
parts AS (
    SELECT payload_id, domain,
           coalesce(try_cast(a->>'$.reputation' AS BIGINT), 0) AS score,
           coalesce(try_cast(a->>'$.last_analysis_stats.malicious' AS BIGINT), 0) AS malicious,
           coalesce(try_cast(a->>'$.last_analysis_stats.suspicious' AS BIGINT), 0) AS suspicious,
           coalesce(try_cast(a->>'$.last_analysis_stats.harmless' AS BIGINT), 0) AS harmless,
           map_values(CAST(a->'$.categories' AS MAP(VARCHAR, VARCHAR))) AS categories
    FROM lookups
)
SELECT payload_id, domain,
       printf('VT reputation score: %d. Detections -- malicious: %d, suspicious: %d, harmless: %d.',
              score, malicious, suspicious, harmless)
       || CASE WHEN coalesce(len(categories), 0) > 0
               THEN ' Categories: ' || array_to_string(categories, ', ') || '.' ELSE '' END AS summary
FROM parts
"""
