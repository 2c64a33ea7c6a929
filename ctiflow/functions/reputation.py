"""Rules over a parsed domain-reputation response."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _count(stats: Column, name: str) -> Column:
    return F.coalesce(stats.getField(name), F.lit(0).cast("bigint"))


def reputation_verdict(stats: Column) -> Column:
    """'malicious', 'suspicious' or 'harmless' from last_analysis_stats.

    Missing or NULL counts read as 0, so no statistics means 'harmless'.
    """
    return (
        F.when(_count(stats, "malicious") > 0, F.lit("malicious"))
        .when(_count(stats, "suspicious") > 0, F.lit("suspicious"))
        .otherwise(F.lit("harmless"))
    )


def reputation_summary(attributes: Column) -> Column:
    """One-line summary of score, detections and categories.

    Categories are the map's values in document order, repeats kept; the
    sentence is added only when there is at least one.
    """
    stats = attributes.getField("last_analysis_stats")
    score = F.coalesce(attributes.getField("reputation"), F.lit(0).cast("bigint"))
    head = F.format_string(
        "VT reputation score: %d. Detections -- malicious: %d, suspicious: %d, harmless: %d.",
        score,
        _count(stats, "malicious"),
        _count(stats, "suspicious"),
        _count(stats, "harmless"),
    )
    categories = F.map_values(attributes.getField("categories"))
    tail = F.when(
        F.coalesce(F.size(categories), F.lit(0)) > 0,
        F.concat(F.lit(" Categories: "), F.array_join(categories, ", "), F.lit(".")),
    ).otherwise(F.lit(""))
    return F.concat(head, tail)
