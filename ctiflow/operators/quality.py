"""Data-quality checks standing in for the store's schema constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RULES = [
    "title_not_null",
    "collected_at_not_null",
    "content_hash_unique",
    "source_registered",
    "source_name_unique",
]


def constraint_violations(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """``(rule, violations)``: five rows, one per rule, zero when clean.

    ``records`` must carry ``content_hash``.  Each count is one aggregate;
    the registration check is an anti-join against the catalog's names.
    The three one-row results are stacked with a union.
    """
    names = catalog.select(F.col("source_name").alias("_name")).distinct()
    batch = records.agg(
        F.count_if(F.col("title").isNull()).alias("title_not_null"),
        F.count_if(F.col("collected_at").isNull()).alias("collected_at_not_null"),
        (F.count(F.lit(1)) - F.count_distinct("content_hash")).alias("content_hash_unique"),
    )
    unregistered = records.join(names, records["source_name"] == names["_name"], "left_anti").agg(
        F.count(F.lit(1)).alias("source_registered")
    )
    catalog_dupes = catalog.agg(
        (F.count(F.lit(1)) - F.count_distinct("source_name")).alias("source_name_unique")
    )

    def rows(df: DataFrame, rules: list[str]) -> DataFrame:
        pairs = [F.struct(F.lit(r).alias("rule"), F.col(r).cast("bigint").alias("violations")) for r in rules]
        return df.select(F.inline(F.array(*pairs)))

    return (
        rows(batch, RULES[:3])
        .unionByName(rows(unregistered, ["source_registered"]))
        .unionByName(rows(catalog_dupes, ["source_name_unique"]))
    )
