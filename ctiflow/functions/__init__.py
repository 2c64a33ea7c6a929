"""Column expressions: every rule that classifies or formats one value.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation and never leave the JVM.
"""

from ctiflow.functions.dates import feed_timestamp, iso_instant, utc_date_key
from ctiflow.functions.identity import content_hash
from ctiflow.functions.keywords import KEYWORDS, keyword_tags
from ctiflow.functions.text import strip_unicode
from ctiflow.functions.vulnerabilities import cve_severity, english_description
from ctiflow.functions.reputation import reputation_summary, reputation_verdict
from ctiflow.functions.hosts import clean_ct_names, is_valid_hostname

__all__ = [
    "KEYWORDS",
    "clean_ct_names",
    "content_hash",
    "cve_severity",
    "english_description",
    "feed_timestamp",
    "is_valid_hostname",
    "iso_instant",
    "keyword_tags",
    "reputation_summary",
    "reputation_verdict",
    "strip_unicode",
    "utc_date_key",
]
