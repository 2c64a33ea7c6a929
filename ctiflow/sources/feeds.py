"""RSS feed normalizer (source ``sans_isc``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ctiflow.functions.dates import feed_timestamp
from ctiflow.functions.keywords import keyword_tags
from ctiflow.functions.text import strip_unicode
from ctiflow.sources import common

SOURCE = "sans_isc"

_ITEM = T.StructType(
    [T.StructField(n, T.StringType()) for n in ("title", "link", "guid", "description", "pubDate")]
)

# rss/channel/item, read with a fixed schema.  A document that is not
# well-formed XML lands in _corrupt_record.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("channel", T.StructType([T.StructField("item", T.ArrayType(_ITEM))])),
        T.StructField("_corrupt_record", T.StringType()),
    ]
)


# What may stand before and after the root element of a feed.
_AROUND = r"(?:[\s\x{FEFF}]++|<\?.*?\?>|<!--.*?-->|<!DOCTYPE[^>]*>)*+"
FEED_ROOT = rf"(?s)\A{_AROUND}<rss[\s>]"
FEED_END = rf"(?s)</rss\s*>(?:\s++|<!--.*?-->|<\?.*?\?>)*+\z"


def parse(body: Column, request_key: Column) -> Column:
    """The feed; NULL unless ``rss`` is the root element and nothing follows it."""
    whole = F.when(body.rlike(FEED_ROOT) & body.rlike(FEED_END), body)
    return F.from_xml(whole, FEED_SCHEMA, {"mode": "PERMISSIVE", "ignoreSurroundingSpaces": "false"})


def problem(doc: Column) -> Column:
    """Malformed XML fails the payload; a valid feed without items does not."""
    malformed = doc.isNull() | doc.getField("_corrupt_record").isNotNull() | doc.getField("channel").isNull()
    return F.when(malformed, F.lit("malformed RSS feed"))


def _feed_item(entry: Column, pos: Column) -> Column:
    title = F.coalesce(strip_unicode(entry.getField("title")), F.lit(""))
    url = entry.getField("link")
    summary = F.coalesce(strip_unicode(entry.getField("description")), F.lit(""))
    guid = strip_unicode(entry.getField("guid"))
    external_id = F.when(guid != "", guid).otherwise(url)
    return common.item(
        pos,
        title,
        url,
        summary,
        feed_timestamp(entry.getField("pubDate")),
        external_id,
        keyword_tags(F.concat(title, F.lit(" "), summary)),
        F.to_json(entry),
    )


def entries(doc: Column) -> Column:
    return F.coalesce(doc.getField("channel").getField("item"), F.array().cast(T.ArrayType(_ITEM)))


def items(doc: Column, request_key: Column) -> Column:
    """One record per rss/channel/item, item_pos its 0-based position."""
    return F.transform(entries(doc), lambda e, i: _feed_item(e, i))


NORMALIZER = common.Normalizer(SOURCE, parse, problem, items)


def feed_entries(payloads: DataFrame) -> DataFrame:
    """``(payload_id, item_pos, entry)`` for every item of a usable feed."""
    feeds = payloads.filter(
        (F.col("source_name") == SOURCE) & (F.col("status") == 200) & F.col("error").isNull()
    ).select("payload_id", parse(F.col("body"), F.col("request_key")).alias("doc"))
    return feeds.filter(problem(F.col("doc")).isNull()).select(
        "payload_id", F.posexplode(entries(F.col("doc"))).alias("item_pos", "entry")
    ).withColumn("item_pos", F.col("item_pos").cast("int"))


def feed_timestamps(payloads: DataFrame) -> DataFrame:
    """``(payload_id, item_pos, pub_date, published_at)`` per feed item."""
    return feed_entries(payloads).select(
        "payload_id",
        "item_pos",
        F.col("entry.pubDate").alias("pub_date"),
        feed_timestamp(F.col("entry.pubDate")).alias("published_at"),
    )
