"""The source registry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def register_sources(catalog: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Registry rows ``(name, type, url, added_at)``.

    Declarations apply in declared_at order: each name takes its earliest
    declaration (ties broken by smallest type, then url) and later ones
    change nothing.  Names already in ``existing`` keep their row.
    """
    first = catalog.groupBy("source_name").agg(
        F.min(F.struct("declared_at", "source_type", "source_url")).alias("d")
    )
    incoming = first.select(
        F.col("source_name").alias("name"),
        F.col("d.source_type").alias("type"),
        F.col("d.source_url").alias("url"),
        F.col("d.declared_at").alias("added_at"),
    )
    if existing is None:
        return incoming
    unseen = incoming.join(existing.select("name"), "name", "left_anti")
    return existing.select("name", "type", "url", "added_at").unionByName(unseen)

# DuckDB SQL stating what register_sources returns, over a view of the catalog; used as a test oracle.
REGISTER_SOURCES_SQL = """
SELECT name, type, url, added_at
FROM (
    SELECT source_name AS name, source_type AS type, source_url AS url, declared_at AS added_at,
           row_number() OVER (PARTITION BY source_name ORDER BY declared_at, source_type, source_url) AS rn
    FROM source_catalog
)
WHERE rn = 1
"""
