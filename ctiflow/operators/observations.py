"""Record identity and first-write-wins de-duplication.

The observation store keeps, for every content hash, the record that
arrived first.  "First" is an explicit sort key (by default fetch order:
fetched_at, payload_id, item_pos), never whatever row a shuffle happens to
deliver first.

The store is computed with one hash-partitioned aggregation: ``min`` over a
struct whose leading fields are the arrival key.  The aggregation combines
map-side before the shuffle, so a hash that recurs in millions of fetches
(the same feed item polled every six hours) leaves each map task as a single
row instead of sending every repeat to one reducer.  Re-delivered payload
copies collapse the same way, so the store needs no separate copy removal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ctiflow.functions.identity import content_hash
from ctiflow.schemas import OBSERVATION_COLUMNS

FETCH_ORDER = ["fetched_at", "payload_id", "item_pos"]
LANDING_ORDER = ["landed_at", "fetched_at", "payload_id", "item_pos"]

LONG_TEXTS = ("title", "url", "summary", "raw_json")


def with_content_hash(records: DataFrame) -> DataFrame:
    """Add ``content_hash``, the record's identity within its source."""
    return records.withColumn(
        "content_hash",
        content_hash(F.col("source_name"), F.col("external_id"), F.col("title"), F.col("url")),
    )


def record_hashes(records: DataFrame) -> DataFrame:
    """``(payload_id, item_pos, source_name, content_hash)`` per record."""
    return with_content_hash(records).select("payload_id", "item_pos", "source_name", "content_hash")


def first_records(records: DataFrame, order: list[str] | None = None) -> DataFrame:
    """One observation per content hash: its first record in ``order``.

    Tags keep their first occurrence order with repeats removed.  Returns
    the columns of :data:`~ctiflow.schemas.OBSERVATION_COLUMNS` plus the
    ordering columns.
    """
    order = FETCH_ORDER if order is None else order
    hashed = with_content_hash(records).withColumn("tags", F.array_distinct(F.col("tags")))
    carried = [c for c in OBSERVATION_COLUMNS if c != "content_hash" and c not in order]
    extra = [c for c in ("fetched_at", "landed_at") if c not in order and c in hashed.columns]
    # Long texts are aggregates of their own, which the optimizer drops where a
    # report doesn't use them.
    texts = [c for c in carried if c in LONG_TEXTS]
    narrow = [c for c in carried if c not in LONG_TEXTS]
    arrival = F.struct(*order)
    first = hashed.groupBy("content_hash").agg(
        F.min(F.struct(*order, *narrow, *extra)).alias("first"),
        *[F.min_by(c, arrival).alias(c) for c in texts],
    )
    return first.select("content_hash", "first.*", *texts).select(
        *OBSERVATION_COLUMNS, *[c for c in order + extra if c not in OBSERVATION_COLUMNS]
    )


def first_keys(records: DataFrame, order: list[str] | None = None) -> DataFrame:
    """``(content_hash, first_payload_id, first_item_pos)`` per hash."""
    order = FETCH_ORDER if order is None else order
    hashed = with_content_hash(records)
    first = hashed.groupBy("content_hash").agg(F.min(F.struct(*order)).alias("k"))
    return first.select(
        "content_hash",
        F.col("k.payload_id").alias("first_payload_id"),
        F.col("k.item_pos").alias("first_item_pos"),
    )


def dedupe_observations(
    records: DataFrame, stored: DataFrame | None = None, order: list[str] | None = None
) -> DataFrame:
    """Mark every record new or duplicate.

    A record is new exactly when it is the first of its hash in arrival
    order and the hash is not already in ``stored`` (an observation table).
    Duplicates point to the key of the record that won.  The join on the
    hash is a shuffle join; adaptive execution splits hot hashes.
    """
    keys = first_keys(records, order)
    if stored is not None:
        history = stored.select(
            "content_hash",
            F.col("payload_id").alias("stored_payload_id"),
            F.col("item_pos").alias("stored_item_pos"),
        )
        keys = keys.join(history, "content_hash", "left").select(
            "content_hash",
            F.coalesce("stored_payload_id", "first_payload_id").alias("first_payload_id"),
            F.coalesce("stored_item_pos", "first_item_pos").alias("first_item_pos"),
        )
    hashed = with_content_hash(records).select("payload_id", "item_pos", "source_name", "content_hash")
    marked = hashed.join(keys, "content_hash", "inner")
    return marked.select(
        "payload_id",
        "item_pos",
        "source_name",
        "content_hash",
        ((F.col("payload_id") == F.col("first_payload_id")) & (F.col("item_pos") == F.col("first_item_pos"))).alias(
            "was_new"
        ),
        "first_payload_id",
        "first_item_pos",
    )
