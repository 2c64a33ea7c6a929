"""Rules over a parsed CVE object."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _non_empty(text: Column) -> Column:
    return F.when(text != "", text)


def cve_severity(metrics: Column) -> Column:
    """The single lower-case severity of a CVE, or NULL.

    The version is chosen first: the first non-empty list among CVSS 3.1,
    3.0 and 2 (CVSS 4 is ignored).  Its first element's
    ``cvssData.baseSeverity`` is used, else the element's own
    ``baseSeverity``.  If both are missing or empty the result is NULL;
    older versions are not consulted.
    """
    lists = [metrics.getField(name) for name in ("cvssMetricV31", "cvssMetricV30", "cvssMetricV2")]
    chosen = F.when(F.size(lists[0]) > 0, lists[0])
    for candidate in lists[1:]:
        chosen = chosen.when(F.size(candidate) > 0, candidate)
    first = F.get(chosen, 0)
    severity = F.coalesce(
        _non_empty(first.getField("cvssData").getField("baseSeverity")),
        _non_empty(first.getField("baseSeverity")),
    )
    return F.lower(severity)


def english_description(descriptions: Column) -> Column:
    """Value of the first description whose lang is exactly 'en', else ''."""
    english = F.filter(descriptions, lambda d: d.getField("lang") == "en")
    return F.coalesce(F.get(english, 0).getField("value"), F.lit(""))
