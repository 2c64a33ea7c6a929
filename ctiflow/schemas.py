"""Declared schemas of the landed tables and of the normalized record."""

from __future__ import annotations

from pyspark.sql import types as T

# One row per landed HTTP response.  Copies share a payload_id.
PAYLOADS = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("source_name", T.StringType()),
        T.StructField("request_key", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

WATCHLIST_LINES = T.StructType(
    [T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType())]
)

COLLECTION_RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
        T.StructField("trigger", T.StringType()),
        T.StructField("sources", T.ArrayType(T.StringType())),
    ]
)

SOURCE_CATALOG = T.StructType(
    [
        T.StructField("source_name", T.StringType()),
        T.StructField("source_type", T.StringType()),
        T.StructField("source_url", T.StringType()),
        T.StructField("declared_at", T.TimestampType()),
    ]
)

# Columns of a normalized record, in order.  (payload_id, item_pos) is the key
# and, with fetched_at, the arrival order.
RECORD_COLUMNS = [
    "payload_id",
    "item_pos",
    "run_id",
    "source_name",
    "title",
    "url",
    "summary",
    "published_at",
    "external_id",
    "tags",
    "collected_at",
]

# Columns of the stored observation table, in order.
OBSERVATION_COLUMNS = [
    "content_hash",
    "source_name",
    "title",
    "url",
    "summary",
    "published_at",
    "external_id",
    "tags",
    "raw_json",
    "collected_at",
    "run_id",
    "payload_id",
    "item_pos",
]

RUN_STATS_COLUMNS = [
    "run_id",
    "source",
    "fetched",
    "new",
    "duplicates",
    "failed_payloads",
    "error",
]

OBSERVATIONS = T.StructType(
    [
        T.StructField("content_hash", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("summary", T.StringType()),
        T.StructField("published_at", T.StringType()),
        T.StructField("external_id", T.StringType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("raw_json", T.StringType()),
        T.StructField("collected_at", T.TimestampType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("payload_id", T.LongType()),
        T.StructField("item_pos", T.IntegerType()),
        T.StructField("source_name", T.StringType()),
    ]
)
