"""Fetches that failed for a while, and results that were never fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ctiflow.operators.islands import islands
from ctiflow.sources import common, vulnerabilities


def source_outages(fetches: DataFrame) -> DataFrame:
    """Series of runs in which all fetches of a source failed.

    ``fetches`` has each payload once with ``problem``, null for usable ones.  Runs
    count in the order of their source's first fetch; runs without one are passed over.
    ``ended_at`` is null while the source hasn't come back.
    """
    runs = fetches.groupBy("source_name", "run_id").agg(
        F.min("fetched_at").alias("began"),
        F.count(F.lit(1)).alias("payloads"),
        (F.count("problem") == F.count(F.lit(1))).alias("down"),
        F.min_by("problem", F.struct("fetched_at", "payload_id")).alias("error"),
    )
    series = islands(runs, ["source_name"], ["began", "run_id"], "down", head=["error"], sums=["payloads"])
    return series.where("value").select(
        "source_name",
        F.col("first.run_id").alias("first_run_id"),
        F.col("first.began").alias("started_at"),
        F.col("next.began").alias("ended_at"),
        F.col("n").alias("runs"),
        F.col("payloads").alias("failed_payloads"),
        "first.error",
    )


def query_of(request: str) -> Column:
    """A request without its ``startIndex``, which pages of one query differ in."""
    address = F.regexp_extract(request, r"(?s)\A([^?]*)", 1)
    parts = F.split(F.regexp_extract(request, r"(?s)\A[^?]*\?(.*)\z", 1), "&", -1)
    kept = F.array_join(F.filter(parts, lambda part: ~part.startswith("startIndex=")), "&")
    return F.when(kept == "", address).otherwise(F.concat(address, F.lit("?"), kept))


def covered(pages: DataFrame, key: list[str]) -> DataFrame:
    """How many positions below ``total`` the ranges of a key cover together.

    ``pages`` has ``start``, ``n`` and ``total``, the same in all rows of a key.  No row
    is made for a position: ranges in order of their start add what lies beyond those
    before them.
    """
    ranges = pages.groupBy(*key, "total", "start").agg(F.max(F.col("start") + F.col("n")).alias("end"))
    before = Window.partitionBy(*key).orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0)))
    added = ranges.select(*key, (F.least("end", "total") - reached).alias("added"))
    return added.groupBy(*key).agg(F.sum(F.greatest("added", F.lit(0))).alias("fetched"))


def cve_paging_gaps(payloads: DataFrame) -> DataFrame:
    """Per run and CVE query, how many of its results no page had.

    A page is a usable JSON object with whole numbers ``startIndex`` and
    ``totalResults``; it covers one position for each element of ``vulnerabilities``.
    """
    key = ["run_id", "query"]
    doc = F.from_json(
        common.json_root(F.when(F.col("status") == 200, F.col("body")), "{"),
        "startIndex long, totalResults long, vulnerabilities string",
    )
    elements = F.from_json(common.json_root(F.col("doc.vulnerabilities"), "["), "array<string>")
    fetched = (
        payloads.where(F.col("source_name") == vulnerabilities.SOURCE)
        .select("payload_id", "run_id", query_of("request_key").alias("query"), doc.alias("doc"))
        .select(
            "payload_id",
            *key,
            F.col("doc.startIndex").alias("start"),
            F.col("doc.totalResults").alias("total"),
            F.coalesce(F.size(elements), F.lit(0)).alias("n"),
        )
        .dropDuplicates(["payload_id"])
        .withColumn("page", (F.col("start") >= 0) & (F.col("total") >= 0))
    )
    queries = fetched.groupBy(*key).agg(
        F.count(F.lit(1)).alias("payloads"), F.max(F.when(F.col("page"), F.col("total"))).alias("total_results")
    )
    pages = fetched.where("page AND n > 0").drop("total").join(queries, key)
    found = covered(pages.withColumnRenamed("total_results", "total"), key)
    count = F.coalesce("fetched", F.lit(0).cast("bigint"))
    return queries.join(found, key, "left").select(
        *key, "total_results", count.alias("fetched"), (F.col("total_results") - count).alias("missing"), "payloads"
    )
