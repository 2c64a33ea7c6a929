"""The analysts' daily briefing, kept current while payloads stream in.

The briefing is stored as changes: a trigger adds items and takes back those that late
payloads prove wrong, each under its day.  What holds is their sum, so payloads may
land in any order and more than once.  A day is read without the others.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ctiflow.functions.identity import content_hash
from ctiflow.operators.increments import Increments, Load
from ctiflow.operators.observations import FETCH_ORDER
from ctiflow.operators.outages import source_outages
from ctiflow.session import checkpoint_root
from ctiflow.sources import certificates, common, feeds, listings, vulnerabilities
from ctiflow.sources.router import parse_payloads
from ctiflow.sources.watchlist import watched_domains
from ctiflow.streaming.lookups import take_lookups, unseen

SERIOUS = ["high", "critical"]
COLUMNS = ["day", "section", "item", "headline", "detail", "at"]


def _items(rows: DataFrame, section, owner, item, headline, detail: Column, at: Column | str) -> DataFrame:
    """Briefing items.  ``owner`` is what they are worked out anew for."""
    return rows.select(
        F.to_date(at).alias("day"),
        section.alias("section"),
        F.col(owner).alias("owner"),
        item.cast("string").alias("item"),
        F.col(headline).alias("headline"),
        detail.cast("string").alias("detail"),
        F.col(at).alias("at"),
    )


def _parsed(batch: DataFrame, watchlist_lines: DataFrame) -> DataFrame:
    """Parsed payloads, with no more of their items than a briefing shows."""
    shown = F.transform(
        "items",
        lambda i: F.struct(
            i["item_pos"].alias("item_pos"),
            content_hash(F.col("source_name"), i["external_id"], i["title"], i["url"]).alias("content_hash"),
            i["title"].alias("title"),
            F.array_distinct(i["tags"]).alias("tags"),
        ),
    )
    return parse_payloads(batch, watchlist_lines).select(
        "payload_id", "run_id", "source_name", "fetched_at", "problem", "watched", shown.alias("items")
    )


def _first_seen(load: Load, parsed: DataFrame) -> DataFrame:
    """Observations that are new, or were fetched earlier than known so far."""
    items = parsed.where("watched").select("payload_id", "source_name", "fetched_at", F.inline("items"))
    first = F.min(F.struct(*FETCH_ORDER, "source_name", "title", "tags")).alias("first")
    arrived = items.groupBy("content_hash").agg(first).select("content_hash", "first.*")
    earlier = load.before("first_seen")
    if earlier is not None:
        known = earlier.groupBy("content_hash").agg(F.min(F.struct(*FETCH_ORDER)).alias("known"))
        newer = F.col("known").isNull() | (F.struct(*FETCH_ORDER) < F.col("known"))
        arrived = arrived.join(known, "content_hash", "left").where(newer).drop("known")
    return load.write("first_seen", arrived)


def _observation_items(observations: DataFrame) -> DataFrame:
    source, tags = F.col("source_name"), F.col("tags")
    shown = (
        source.isin(listings.SOURCE, certificates.SOURCE)
        | (source == feeds.SOURCE) & (F.size(tags) > 0)
        | (source == vulnerabilities.SOURCE) & F.arrays_overlap(tags, F.array(*map(F.lit, SERIOUS)))
    )
    rows = observations.where(shown).withColumn("at", common.collected_at(F.col("fetched_at")))
    return _items(rows, source, "content_hash", F.col("content_hash"), "title", F.array_join(tags, ", "), "at")


def take_briefing(watchlist_lines: DataFrame) -> Callable[[Load, DataFrame], None]:
    """Keeps the briefing: new observations, alerts and outages."""
    take_alerts = take_lookups(watched_domains(watchlist_lines))

    def take(load: Load, batch: DataFrame) -> None:
        checkpoint_root(load.tables.spark)
        parsed = _parsed(batch, watchlist_lines).checkpoint()

        observations = _first_seen(load, parsed)

        take_alerts(load, batch)
        alerts = load.written("alerts")

        fetches = parsed.select("payload_id", "run_id", "source_name", "fetched_at", "problem")
        fetches = load.write("fetches", unseen(load, fetches.dropDuplicates(["payload_id"]), "fetches"))
        earlier = load.before("fetches")
        outages = source_outages(fetches if earlier is None else fetches.unionByName(earlier.drop("load")))

        alert, outage = F.lit("alert"), F.lit("outage")
        started = F.concat_ws("|", "source_name", "first_run_id")
        now = [
            _observation_items(observations),
            _items(alerts.where("payload_id IS NOT NULL"), alert, "domain", F.col("payload_id"), "domain", F.col("verdict"), "alerted_at"),
            _items(outages, outage, "source_name", started, "source_name", F.col("runs"), "started_at"),
        ]
        changes = reduce(DataFrame.unionByName, now).withColumn("change", F.lit(1))
        briefing = load.before("briefing")
        if briefing is not None:
            owners = [
                observations.select(F.col("source_name").alias("section"), F.col("content_hash").alias("owner")),
                alerts.select(alert.alias("section"), F.col("domain").alias("owner")).distinct(),
            ]
            touched = reduce(DataFrame.unionByName, owners)
            old = briefing.drop("load").withColumn("change", -F.col("change"))
            changes = changes.unionByName(old.where(F.col("section") == outage)).unionByName(
                old.where(F.col("section") != outage).join(touched, ["section", "owner"], "left_semi")
            )
        load.write("briefing", _summed(changes, "owner").hint("rebalance", "day").sortWithinPartitions("day"))

    return take


def _summed(changes: DataFrame, *more: str) -> DataFrame:
    total = F.sum("change").cast("int").alias("change")
    return changes.groupBy(*COLUMNS, *more).agg(total).where(F.col("change") != 0)


def read_briefing(tables: Increments, day: dt.date | None = None) -> DataFrame:
    """The briefing of one day, or of all days, after all payloads so far."""
    changes = tables.read("briefing")
    if day is not None:
        changes = changes.where(F.col("day") == F.lit(day))
    return _summed(changes).select(*COLUMNS)
