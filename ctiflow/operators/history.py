"""Every version of every observation, with the time in which it was current.

The store keeps what was seen first.  The history keeps re-scored CVEs, edited
stories and changed verdicts as well.  It consists of three tables: ``sightings``, a
narrow row for each record; ``texts``, each distinct text once; and ``versions``,
validity intervals over the sightings.  A load works out anew only the observations
that it has records of, so late payloads correct the intervals that they fall into.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ctiflow.operators.increments import Increments
from ctiflow.operators.islands import islands
from ctiflow.operators.observations import FETCH_ORDER, with_content_hash

COLUMNS = ["source_name", "title", "url", "summary", "published_at", "external_id", "tags"]
# Their summaries change with the layout of the page and tell nothing.
UNSTABLE_SUMMARIES = ["packetstorm"]


def _digest(*columns: Column | str) -> Column:
    """128 bits of SHA-256 as bytes: each record carries digests through every step."""
    return F.substring(F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256)), 1, 16)


def described(records: DataFrame) -> DataFrame:
    """Records with ``content_hash`` as bytes, ``content``, which is equal for records that
    say the same, and ``text_id``, which names their exact columns."""
    stable = F.when(~F.col("source_name").isin(UNSTABLE_SUMMARIES), F.col("summary"))
    return (
        with_content_hash(records)
        .withColumn("content_hash", F.unhex("content_hash"))
        .withColumn("summary", stable)
        .withColumn("tags", F.array_distinct("tags"))
        .withColumn(
            "content", _digest("title", "url", "summary", "published_at", F.array_sort("tags").alias("tags"))
        )
        .withColumn("text_id", _digest(*COLUMNS))
    )


def extend_history(tables: Increments, records: DataFrame) -> None:
    """Add records (with ``fetched_at``) to the stored history.

    Payloads that it has already change nothing, in whatever order they come.
    """
    load = tables.begin()
    arrived = load.write("arrived", described(records).select("content_hash", *FETCH_ORDER, "content", "text_id", *COLUMNS))
    sightings = arrived.select("content_hash", *FETCH_ORDER, "content", "text_id").dropDuplicates(
        ["payload_id", "item_pos"]
    )
    texts = arrived.select("text_id", *COLUMNS)
    earlier, known = load.before("sightings"), load.before("texts")
    if earlier is not None:
        sightings = sightings.join(earlier.select("payload_id").distinct(), "payload_id", "left_anti")
        texts = texts.join(known.select("text_id"), "text_id", "left_anti")
    new = load.write("sightings", sightings.select("content_hash", *FETCH_ORDER, "content", "text_id"))
    load.write("texts", texts.dropDuplicates(["text_id"]))
    if earlier is not None:
        touched = new.select("content_hash").distinct()
        new = new.unionByName(earlier.drop("load").join(touched, "content_hash", "left_semi"))
    versions = islands(new, ["content_hash"], FETCH_ORDER, "content", head=["text_id"])
    load.write(
        "versions",
        versions.select(
            "content_hash",
            F.col("number").alias("version"),
            "first.text_id",
            F.col("first.fetched_at").alias("valid_from"),
            F.col("next.fetched_at").alias("valid_to"),
            F.col("n").alias("sightings"),
        ),
    )
    load.commit()


def read_history(tables: Increments) -> DataFrame:
    """One row per version: its first record's columns and when it was current.

    ``valid_to`` is null for the latest version.
    """
    versions = tables.latest("versions", ["content_hash"])
    texts = tables.read("texts").drop("load")
    return versions.join(texts, "text_id").select(
        F.lower(F.hex("content_hash")).alias("content_hash"), "version", *COLUMNS, "valid_from", "valid_to", "sightings"
    )


def as_of(history: DataFrame, moment) -> DataFrame:
    """The observations as they were known at a moment."""
    at = F.lit(moment)
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
