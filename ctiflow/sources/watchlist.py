"""The domain watchlist both domain collectors read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ctiflow.functions.text import strip_unicode


def watchlist_domains(lines: DataFrame, limit: int | None = None) -> DataFrame:
    """Ordered domain rows ``(line_no, domain)`` from raw watchlist lines.

    Lines are stripped of all Unicode whitespace; blank lines and lines
    starting with '#' are dropped.  The domain is otherwise unchanged: case,
    trailing dots and inline comments are kept and repeats give several
    rows.  With ``limit`` only the first n rows by line number are kept.
    """
    domains = (
        lines.select("line_no", strip_unicode(F.col("line")).alias("domain"))
        .filter((F.col("domain") != "") & ~F.col("domain").startswith("#"))
    )
    if limit is not None:
        domains = domains.orderBy("line_no").limit(limit)
    return domains


def watched_domains(lines: DataFrame) -> DataFrame:
    """The distinct watched domains, for semi-joins against request keys."""
    return watchlist_domains(lines).select("domain").distinct()

# DuckDB SQL stating what watchlist_domains returns, over a view of the raw lines; used as a test oracle.
# The class is Python's whitespace: separators (Z) plus the control
# characters TAB..CR, FS..US and NEL.
WATCHLIST_DOMAINS_SQL = r"""
SELECT line_no, domain
FROM (
    SELECT line_no,
           regexp_replace(line,
               '^[\pZ\t\n\x0b\x0c\r\x{1c}-\x{1f}\x{85}]+|[\pZ\t\n\x0b\x0c\r\x{1c}-\x{1f}\x{85}]+$',
               '', 'g') AS domain
    FROM watchlist_lines
)
WHERE domain <> '' AND NOT starts_with(domain, '#')
"""
