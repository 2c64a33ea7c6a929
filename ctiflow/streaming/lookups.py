"""Results kept current while payloads stream in: alerts and failure rates.

Each trigger stores what is new in narrow tables and corrects only the results that
it touches.  State never expires, so payloads may land at any time after their fetch
and in any order, and copies may arrive far apart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctiflow import schemas
from ctiflow.operators.increments import Increments, Load
from ctiflow.operators.verdicts import alerts, lookups
from ctiflow.session import is_folder
from ctiflow.sources.router import parse_payloads

LATE = "INTERVAL 1 HOUR"


def follow_payloads(
    spark: SparkSession,
    path: str,
    tables: Increments,
    take: Callable[[Load, DataFrame], None],
    files_per_trigger: int = 1000,
) -> None:
    """Stream the payloads that landed since the last call through ``take``.

    ``path`` is a Parquet file or a folder of them.  ``take`` stores a trigger's
    results in a load, which counts once, however often it is repeated.
    """
    reader = spark.readStream.schema(schemas.PAYLOADS).option("maxFilesPerTrigger", files_per_trigger)
    if not is_folder(spark, path):
        path, name = path.rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)

    def run(batch: DataFrame, number: int) -> None:
        load = tables.begin(number)
        take(load, batch)
        load.commit()

    writer = reader.parquet(path).writeStream.foreachBatch(run).trigger(availableNow=True)
    writer.option("checkpointLocation", f"{tables.root}/_progress").start().awaitTermination()


def unseen(load: Load, rows: DataFrame, table: str) -> DataFrame:
    """Rows of payloads that no earlier trigger stored in ``table``."""
    earlier = load.before(table)
    return rows if earlier is None else rows.join(earlier.select("payload_id"), "payload_id", "left_anti")


def take_lookups(domains: DataFrame) -> Callable[[Load, DataFrame], None]:
    """Keeps the alerts of watched domains.

    A trigger works out anew the alerts of the domains that it has lookups of, so a
    late lookup can add alerts and withdraw them.
    """

    def take(load: Load, batch: DataFrame) -> None:
        new = load.write("lookups", unseen(load, lookups(batch, domains), "lookups"))
        earlier = load.before("lookups")
        touched = new.select("domain").distinct()
        if earlier is not None:
            new = new.unionByName(earlier.drop("load").join(touched, "domain", "left_semi"))
        # A domain without alerts gets a row too, which withdraws earlier ones.
        load.write("alerts", touched.join(alerts(new), "domain", "left"))

    return take


def read_alerts(tables: Increments) -> DataFrame:
    """The alerts that hold after all lookups so far."""
    return tables.latest("alerts", ["domain"]).where("payload_id IS NOT NULL").select(
        "payload_id", "domain", "alerted_at", "previous_verdict", "verdict", "malicious", "suspicious"
    )


def take_fetches(watchlist_lines: DataFrame) -> Callable[[Load, DataFrame], None]:
    """Counts fetches and failures by source and hour, and lists late payloads."""

    def take(load: Load, batch: DataFrame) -> None:
        parsed = parse_payloads(batch, watchlist_lines)
        fetches = parsed.select(
            "payload_id",
            "source_name",
            "fetched_at",
            "landed_at",
            F.col("problem").isNotNull().alias("failed"),
            (F.col("landed_at") > F.col("fetched_at") + F.expr(LATE)).alias("late"),
        ).dropDuplicates(["payload_id"])
        new = load.write("fetches", unseen(load, fetches, "fetches"))
        load.write("late_payloads", new.where("late").drop("late"))
        load.write(
            "hours",
            new.groupBy("source_name", F.date_trunc("hour", "fetched_at").alias("hour")).agg(
                F.count(F.lit(1)).alias("payloads"),
                F.count_if("failed").alias("failed"),
                F.count_if("late").alias("late"),
            ),
        )

    return take


def read_failure_rates(tables: Increments) -> DataFrame:
    """Fetches, failures and late payloads by source and hour of the fetch."""
    counts = [F.sum(c).cast("bigint").alias(c) for c in ("payloads", "failed", "late")]
    return (
        tables.read("hours")
        .groupBy("source_name", "hour")
        .agg(*counts)
        .select(
            "source_name", "hour", "payloads", "failed", (F.col("failed") / F.col("payloads")).alias("failure_rate"), "late"
        )
    )
