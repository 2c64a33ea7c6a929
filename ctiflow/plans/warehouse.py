"""Star schema over the stored observations and the source registry.

Dimensions: source, date (only dates present), tag.  Facts: one row per
observation and one per (observation, tag).  The tag bridge is derived
from the observation's tags array with ``explode``, so the tag-grain fact
needs no join back to the observations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctiflow.functions.dates import utc_date, utc_date_key
from ctiflow.functions.tags import tag_category
from ctiflow.operators.tags import tag_dictionary


def observations_tagged(observations: DataFrame) -> DataFrame:
    """One readable row per observation; tags sorted and joined by ', '."""
    tags = F.array_sort(F.array_distinct(F.col("tags")))
    return observations.select(
        F.col("content_hash").alias("id"),
        F.col("source_name").alias("source"),
        "title",
        "url",
        "published_at",
        "collected_at",
        F.when(F.size(tags) > 0, F.array_join(tags, ", ")).alias("tags"),
    )


def dim_source(registry: DataFrame) -> DataFrame:
    """Source dimension from the registry, keyed by name."""
    return registry.select(
        F.col("name").alias("source_key"),
        F.col("name").alias("source_name"),
        F.col("type").alias("source_type"),
        F.col("url").alias("source_url"),
        "added_at",
    )


# DuckDB SQL stating what dim_source returns, over a view of the catalog; used as a test oracle.
DIM_SOURCE_SQL = """
SELECT name AS source_key, name AS source_name, type AS source_type, url AS source_url, added_at
FROM (
    SELECT source_name AS name, source_type AS type, source_url AS url, declared_at AS added_at,
           row_number() OVER (PARTITION BY source_name ORDER BY declared_at, source_type, source_url) AS rn
    FROM source_catalog
)
WHERE rn = 1
"""


def _date_row(d):
    return F.struct(
        d.alias("date_key"),
        d.alias("full_date"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        (F.dayofweek(d) - 1).alias("day_of_week"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
    )


def dim_date(observations: DataFrame) -> DataFrame:
    """Distinct publish and collection dates present in the data.

    A published_at that is not a date contributes one all-NULL row, as the
    text is present but names no day.
    """
    published = observations.filter(F.col("published_at").isNotNull()).select(
        utc_date_key(F.col("published_at")).alias("d")
    )
    collected = observations.filter(F.col("collected_at").isNotNull()).select(
        utc_date(F.col("collected_at")).alias("d")
    )
    dates = published.unionByName(collected).distinct()
    return dates.select(_date_row(F.col("d")).alias("r")).select("r.*")


def dim_tag(observations: DataFrame) -> DataFrame:
    """Every stored tag with its category, decided by the name alone."""
    return tag_dictionary(observations).select(
        F.col("tag_name").alias("tag_key"), "tag_name", tag_category(F.col("tag_name")).alias("tag_category")
    )


def fact_observations(observations: DataFrame) -> DataFrame:
    """Observation-grain fact with source and date keys and tag count."""
    return observations.select(
        F.col("content_hash").alias("observation_key"),
        F.col("source_name").alias("source_key"),
        utc_date_key(F.col("published_at")).alias("published_date_key"),
        utc_date(F.col("collected_at")).alias("collected_date_key"),
        "title",
        "url",
        "external_id",
        F.size(F.array_distinct(F.col("tags"))).cast("int").alias("tag_count"),
    )


def fact_observation_tags(observations: DataFrame) -> DataFrame:
    """Tag-grain fact; untagged observations are absent."""
    return observations.select(
        F.col("content_hash").alias("observation_key"),
        F.col("source_name").alias("source_key"),
        F.explode(F.array_distinct(F.col("tags"))).alias("tag_key"),
        utc_date_key(F.col("published_at")).alias("published_date_key"),
        utc_date(F.col("collected_at")).alias("collected_date_key"),
    ).select("observation_key", "source_key", "tag_key", "published_date_key", "collected_date_key")


@dataclass(frozen=True)
class StarSchema:
    """The star schema as DataFrames (lazy views or materialized tables)."""

    dim_source: DataFrame
    dim_date: DataFrame
    dim_tag: DataFrame
    fact_observations: DataFrame
    fact_observation_tags: DataFrame
    observations_tagged: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_source": self.dim_source,
            "dim_date": self.dim_date,
            "dim_tag": self.dim_tag,
            "fact_observations": self.fact_observations,
            "fact_observation_tags": self.fact_observation_tags,
            "v_observations_tagged": self.observations_tagged,
        }

    def register(self) -> "StarSchema":
        """Register every table as a temp view for ``spark.sql``."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(name)
        return self


def star_schema(observations: DataFrame, registry: DataFrame) -> StarSchema:
    """Lazy star schema over the given store and registry."""
    return StarSchema(
        dim_source(registry),
        dim_date(observations),
        dim_tag(observations),
        fact_observations(observations),
        fact_observation_tags(observations),
        observations_tagged(observations),
    )


def warehouse_build(spark: SparkSession, observations: DataFrame, registry: DataFrame, folder: str) -> StarSchema:
    """Materialize the star schema as Parquet tables under a new ``folder``.

    Existing tables are never replaced: writing into a folder that already
    holds them fails.

    The facts are derived in one pass each from the store; the small
    dimensions are written beside them.  Returns the schema read back from
    the written tables.
    """
    built = star_schema(observations, registry)
    for name, df in built.tables().items():
        df.write.mode("errorifexists").parquet(f"{folder.rstrip('/')}/{name}")
    read = {name: spark.read.parquet(f"{folder.rstrip('/')}/{name}") for name in built.tables()}
    return StarSchema(
        read["dim_source"],
        read["dim_date"],
        read["dim_tag"],
        read["fact_observations"],
        read["fact_observation_tags"],
        read["v_observations_tagged"],
    )
