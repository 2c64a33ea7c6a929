"""Shared shape of a parsed payload and the generic failure rules.

Every normalizer turns payload rows into one *parsed* row per payload:

    payload metadata (payload_id, run_id, source_name, request_key, status,
    error, fetched_at, landed_at), ``problem`` (NULL when the payload is
    usable, else why it failed) and ``items``, an array of record structs
    ``(item_pos, title, url, summary, published_at, external_id, tags,
    raw_json)``.

Parsing is a narrow transformation: no shuffle, one pass over each body.
Records and failures are both projections of the parsed frame.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

META_COLUMNS = [
    "payload_id",
    "run_id",
    "source_name",
    "request_key",
    "status",
    "error",
    "fetched_at",
    "landed_at",
]

ITEM_TYPE = T.StructType(
    [
        T.StructField("item_pos", T.IntegerType()),
        T.StructField("title", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("summary", T.StringType()),
        T.StructField("published_at", T.StringType()),
        T.StructField("external_id", T.StringType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("raw_json", T.StringType()),
    ]
)

PARSED_COLUMNS = META_COLUMNS + ["problem", "items"]

# The five sources that have a normalizer.
NORMALIZED_SOURCES = ["sans_isc", "nvd_cve", "packetstorm", "virustotal", "crtsh_subdomains"]


def transport_problem(source_name: Column, status: Column, error: Column) -> Column:
    """Why a payload failed before its body is looked at, or NULL.

    A client error, a missing status and any status other than 200 fail the
    payload, except a reputation 404, which means "unknown domain".
    """
    return (
        F.when(error.isNotNull(), error)
        .when(status.isNull(), F.lit("connection failed: no response"))
        .when((source_name == "virustotal") & (status == 404), F.lit(None).cast("string"))
        .when(status != 200, F.concat(F.lit("HTTP status "), status.cast("string")))
    )


def item(
    item_pos: Column,
    title: Column,
    url: Column,
    summary: Column,
    published_at: Column,
    external_id: Column,
    tags: Column,
    raw_json: Column,
) -> Column:
    """A record struct of ITEM_TYPE."""
    return F.struct(
        item_pos.cast("int").alias("item_pos"),
        title.cast("string").alias("title"),
        url.cast("string").alias("url"),
        summary.cast("string").alias("summary"),
        published_at.cast("string").alias("published_at"),
        external_id.cast("string").alias("external_id"),
        tags.cast("array<string>").alias("tags"),
        raw_json.cast("string").alias("raw_json"),
    )


def empty_items() -> Column:
    return F.array().cast(T.ArrayType(ITEM_TYPE))


@dataclass(frozen=True)
class Normalizer:
    """How one source's payload bodies become records.

    ``parse(body, request_key)`` turns a status-200 body into a parsed
    document column; ``problem(doc)`` says why that document is unusable
    (NULL when it is fine) and ``items(doc, request_key)`` builds the
    array of ITEM_TYPE records.  ``watched`` sources only yield records
    for request keys on the domain watchlist.
    """

    source: str
    parse: Callable[[Column, Column], Column]
    problem: Callable[[Column], Column]
    items: Callable[[Column, Column], Column]
    watched: bool = False


def limit_items(parsed: DataFrame, limit: int | None) -> DataFrame:
    """Keep items with item_pos < limit (all when limit is None)."""
    if limit is None:
        return parsed
    return parsed.withColumn("items", F.filter("items", lambda i: i.getField("item_pos") < F.lit(limit)))


def json_root(body: Column, opening: str) -> Column:
    """The body if it is one JSON value that starts with ``opening``, else NULL.

    Only the syntax counts, not the types of fields.  Read as the element of an
    array, the body can't have anything after its end.  The body's own first
    character tells an object from a string that looks like one.
    """
    begins = F.startswith(F.ltrim(body, F.lit(" \t\n\r")), F.lit(opening))
    elements = F.from_json(
        F.concat(F.lit("["), F.when(begins, body), F.lit("]")),
        "array<string>",
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )
    return F.when(F.size(elements) == 1, body)


def collected_at(fetched_at: Column) -> Column:
    """Collection time: the fetch time truncated to whole seconds."""
    return F.date_trunc("second", fetched_at)
