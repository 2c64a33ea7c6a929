"""Keyword tagging of feed items."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The threat keywords feed items are tagged with, in tagging order.
KEYWORDS = [
    "phishing", "ransomware", "malware", "botnet", "exploit", "cve",
    "apt", "credential", "scan", "vulnerability", "backdoor", "c2",
    "ddos", "supply chain", "zero-day", "0day",
]


def keyword_tags(text: Column, keywords: list[str] | None = None) -> Column:
    """Keywords occurring as substrings of the lower-cased text, in list order.

    There are no word boundaries, so "laptop" yields ``apt``.  A NULL text
    gives an empty array, never NULL.
    """
    words = F.array(*[F.lit(w) for w in (KEYWORDS if keywords is None else keywords)])
    lowered = F.lower(F.coalesce(text, F.lit("")))
    # The text is bound once as a lambda variable so it is lowered once, not
    # once per keyword.
    bound = F.transform(F.array(lowered), lambda t: F.filter(words, lambda k: F.contains(t, k)))
    return F.get(bound, 0)
