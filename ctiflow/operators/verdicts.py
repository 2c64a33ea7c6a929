"""What a watched domain's reputation lookups say over time."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ctiflow.operators.islands import islands
from ctiflow.sources.reputation import reputation_verdict, successful_lookups

# From good to bad.
VERDICTS = ["harmless", "suspicious", "malicious"]
LOOKUP_ORDER = ["fetched_at", "payload_id"]

# The namespace of indicator ids: the same domain and start always give the same id.
INDICATORS = uuid.UUID("6f0f4f0a-4c1e-5a52-9d0e-2f6c1b7f3a10")


def lookups(payloads: DataFrame, domains: DataFrame) -> DataFrame:
    """Successful lookups of watched domains, each payload once.

    ``domains`` are distinct.  Returns ``payload_id``, ``domain``, ``fetched_at``,
    ``verdict`` and the counts ``malicious`` and ``suspicious``.
    """
    stats = F.col("attrs.last_analysis_stats")
    zero = F.lit(0).cast("bigint")
    found = successful_lookups(payloads).select(
        "payload_id",
        F.col("request_key").alias("domain"),
        "fetched_at",
        reputation_verdict(stats).alias("verdict"),
        F.coalesce(stats["malicious"], zero).alias("malicious"),
        F.coalesce(stats["suspicious"], zero).alias("suspicious"),
    )
    return found.join(domains, "domain", "left_semi").dropDuplicates(["payload_id"])


def _rank(verdict: str):
    return F.array_position(F.array(*[F.lit(v) for v in VERDICTS]), F.col(verdict))


def alerts(looked_up: DataFrame) -> DataFrame:
    """Lookups whose verdict is worse than that of the lookup before.

    A domain's first lookup counts unless it is harmless.
    """
    series = islands(looked_up, ["domain"], LOOKUP_ORDER, "verdict", head=["malicious", "suspicious"])
    worse = F.col("previous").isNull() & (F.col("value") != VERDICTS[0]) | (_rank("value") > _rank("previous"))
    return series.where(worse).select(
        "first.payload_id",
        "domain",
        F.col("first.fetched_at").alias("alerted_at"),
        F.col("previous").alias("previous_verdict"),
        F.col("value").alias("verdict"),
        "first.malicious",
        "first.suspicious",
    )


def indicators(looked_up: DataFrame) -> DataFrame:
    """The periods in which all of a domain's lookups said malicious.

    A period ends with the next lookup that says otherwise; it is left out if that
    came at the same moment.  ``pattern`` is the domain as a STIX pattern.
    """
    series = islands(looked_up, ["domain"], LOOKUP_ORDER, "verdict").where("value = 'malicious'")
    escaped = F.regexp_replace("domain", r"([\\'])", r"\\$1")
    periods = series.select(
        "domain",
        F.col("first.fetched_at").alias("valid_from"),
        F.col("next.fetched_at").alias("valid_until"),
        F.col("n").alias("lookups"),
        F.concat(F.lit("[domain-name:value = '"), escaped, F.lit("']")).alias("pattern"),
    )
    return periods.where("valid_until IS NULL OR valid_until > valid_from")


def stix_id(kind: str, *parts) -> "F.Column":
    """A STIX id that is the same whenever the parts are: a version 5 UUID."""
    name = F.concat_ws("|", F.lit(kind), *parts)
    digest = F.sha1(F.concat(F.unhex(F.lit(INDICATORS.hex)), F.encode(name, "utf-8")))
    variant = F.substring(F.hex(F.conv(F.substring(digest, 17, 1), 16, 10).cast("int").bitwiseAND(3).bitwiseOR(8)), -1, 1)
    groups = [
        F.substring(digest, 1, 8),
        F.substring(digest, 9, 4),
        F.concat(F.lit("5"), F.substring(digest, 14, 3)),
        F.concat(F.lower(variant), F.substring(digest, 18, 3)),
        F.substring(digest, 21, 12),
    ]
    return F.concat(F.lit(kind + "--"), F.concat_ws("-", *groups))


def stix_bundles(periods: DataFrame, per_bundle: int = 1000) -> DataFrame:
    """Indicators as STIX 2.1 bundles of about ``per_bundle``, one JSON text a row.

    An indicator keeps its id in every export, also once its end is known.
    """
    stamp = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
    begun = F.date_format("valid_from", stamp)
    indicator = F.struct(
        F.lit("indicator").alias("type"),
        F.lit("2.1").alias("spec_version"),
        stix_id("indicator", F.unix_micros("valid_from").cast("string"), F.col("domain")).alias("id"),
        begun.alias("created"),
        F.date_format(F.coalesce("valid_until", "valid_from"), stamp).alias("modified"),
        F.array(F.lit("malicious-activity")).alias("indicator_types"),
        "pattern",
        F.lit("stix").alias("pattern_type"),
        begun.alias("valid_from"),
        F.date_format("valid_until", stamp).alias("valid_until"),
    )
    # Bundles are filled by hash, so that no task needs to see all indicators.
    bundles = F.greatest(F.lit(1), F.ceil(F.lit(periods.count()) / per_bundle))
    filled = periods.select(
        indicator.alias("indicator"), F.pmod(F.xxhash64("domain", "valid_from"), bundles).alias("bundle")
    )
    listed = filled.groupBy("bundle").agg(F.sort_array(F.collect_list("indicator")).alias("objects"))
    bundle = F.struct(
        F.lit("bundle").alias("type"), stix_id("bundle", F.sha2(F.to_json("objects"), 256)).alias("id"), "objects"
    )
    return listed.select(F.to_json(bundle).alias("value"))
