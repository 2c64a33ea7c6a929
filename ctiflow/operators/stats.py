"""Per-run accounting: fetched, new and duplicate records and failures.

Everything here aggregates small per-payload or per-observation
projections; no record-level join is needed.  ``new`` for a run and source
is the number of stored observations whose first record came from it, which
is exactly the number of records marked new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ctiflow.functions.identity import content_hash
from ctiflow.schemas import RUN_STATS_COLUMNS


def counted(parsed: DataFrame) -> DataFrame:
    """Parsed payloads with no more of their items than counting needs: the hashes."""
    return parsed.withColumn(
        "items",
        F.transform(
            "items", lambda i: content_hash(F.col("source_name"), i["external_id"], i["title"], i["url"])
        ),
    )


def first_of_hashes(counted_payloads: DataFrame) -> DataFrame:
    """``(content_hash, run_id, source_name)``: where each observation came from."""
    items = counted_payloads.where("watched").select(
        F.struct("fetched_at", "payload_id", "run_id", "source_name").alias("first"),
        F.explode("items").alias("content_hash"),
    )
    return items.groupBy("content_hash").agg(F.min("first").alias("first")).select("content_hash", "first.*")


def payload_outcomes(parsed: DataFrame) -> DataFrame:
    """One row per distinct routed payload with its record count.

    ``(payload_id, run_id, source_name, request_key, status, fetched_at,
    problem, records)``; records is 0 for failed or unwatched payloads.
    Copies are removed on this narrow projection only.
    """
    counted = parsed.select(
        "payload_id",
        "run_id",
        "source_name",
        "request_key",
        "status",
        "fetched_at",
        "problem",
        F.when(F.col("problem").isNull() & F.col("watched"), F.size("items")).otherwise(F.lit(0)).alias("records"),
    )
    return counted.dropDuplicates(["payload_id"])


def attempted_sources(payloads: DataFrame, collection_runs: DataFrame | None) -> DataFrame:
    """Distinct ``(run_id, source)``: listed in the run log or seen in a payload."""
    seen = payloads.select("run_id", F.col("source_name").alias("source"))
    if collection_runs is not None:
        listed = collection_runs.select("run_id", F.explode("sources").alias("source"))
        seen = seen.unionByName(listed)
    return seen.distinct()


def run_stats(
    outcomes: DataFrame,
    observations: DataFrame,
    attempted: DataFrame,
    failed_pairs: DataFrame | None = None,
) -> DataFrame:
    """Fetched, new and duplicate counts and failures per run and source.

    ``outcomes`` comes from :func:`payload_outcomes`, ``observations`` is
    the store (its run_id and source_name are those of each first record)
    and ``attempted`` the pairs to report.  ``failed_pairs`` ``(run_id,
    source)`` zeroes fetched for runs whose source was discarded whole.
    """
    fetched = outcomes.groupBy("run_id", F.col("source_name").alias("source")).agg(
        F.sum("records").cast("bigint").alias("fetched"),
        F.count_if(F.col("problem").isNotNull()).alias("failed_payloads"),
        F.min_by(
            F.col("problem"),
            F.when(F.col("problem").isNotNull(), F.struct("fetched_at", "payload_id")),
        ).alias("error"),
    )
    new = observations.groupBy("run_id", F.col("source_name").alias("source")).agg(
        F.count(F.lit(1)).alias("new")
    )
    stats = attempted.join(fetched, ["run_id", "source"], "left").join(new, ["run_id", "source"], "left")
    fetched_col = F.coalesce(F.col("fetched"), F.lit(0).cast("bigint"))
    if failed_pairs is not None:
        flagged = failed_pairs.select("run_id", "source", F.lit(True).alias("_discarded"))
        stats = stats.join(flagged, ["run_id", "source"], "left")
        fetched_col = F.when(F.col("_discarded"), F.lit(0).cast("bigint")).otherwise(fetched_col)
    new_col = F.coalesce(F.col("new"), F.lit(0).cast("bigint"))
    return stats.select(
        "run_id",
        "source",
        fetched_col.alias("fetched"),
        new_col.alias("new"),
        (fetched_col - new_col).alias("duplicates"),
        F.coalesce(F.col("failed_payloads"), F.lit(0).cast("bigint")).alias("failed_payloads"),
        F.col("error"),
    ).select(*RUN_STATS_COLUMNS)


def run_totals(stats: DataFrame) -> DataFrame:
    """``(run_id, total_new, failed_sources, sources)`` per run."""
    return stats.groupBy("run_id").agg(
        F.sum("new").cast("bigint").alias("total_new"),
        F.count_if(F.col("failed_payloads") > 0).alias("failed_sources"),
        F.count(F.lit(1)).alias("sources"),
    )
