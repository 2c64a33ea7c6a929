"""Routes landed payloads to their source's normalizer.

All normalizers of a group are applied in *one* pass over the payload
table: each parse is guarded by ``source_name``, so a body is parsed only by
its own source and the large ``body`` column is scanned once per group
rather than once per source.  Sources whose records depend on the domain
watchlist form a second group, joined to the distinct watched domains;
the planner broadcasts that side when its measured size allows, and
adaptive execution splits the hot domains otherwise.

Adding a source means adding a :class:`~ctiflow.sources.common.Normalizer`
to the list; rows of the other sources do not change.
"""

from __future__ import annotations

from functools import reduce

from pyspark import SparkContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ctiflow.sources import certificates, common, feeds, listings, reputation, vulnerabilities
from ctiflow.sources.watchlist import watched_domains

NORMALIZERS = [
    feeds.NORMALIZER,
    vulnerabilities.NORMALIZER,
    listings.NORMALIZER,
    reputation.NORMALIZER,
    certificates.NORMALIZER,
]


def _case(normalizers, build):
    expr = None
    for n in normalizers:
        cond = F.col("source_name") == n.source
        value = build(n)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


_COLUMNS: dict = {}


def _group_columns(normalizers):
    """The projections of :func:`parse_group`, built once per process.

    The expressions have thousands of nodes; assembling them through the
    Python API costs seconds, so they are kept and reused by every query.
    """
    key = (tuple(normalizers), id(SparkContext._active_spark_context))
    if key in _COLUMNS:
        return _COLUMNS[key]
    transport = common.transport_problem(F.col("source_name"), F.col("status"), F.col("error"))
    parse_ok = transport.isNull() & (F.col("status") == 200) & F.col("body").isNotNull()
    docs = []
    for i, n in enumerate(normalizers):
        gate = parse_ok & (F.col("source_name") == n.source)
        # The body is gated before it reaches the parser: Spark evaluates a
        # Python UDF for every row, outside any CASE around it, so only the
        # source's own bodies may be passed in.
        body = F.when(gate, F.col("body"))
        docs.append(F.when(gate, n.parse(body, F.col("request_key"))).alias(f"_doc{i}"))
    body_problem = _case(normalizers, lambda n: n.problem(F.col(f"_doc{normalizers.index(n)}")))
    problem = F.coalesce(
        transport,
        F.when(F.col("_ok200") & F.col("_no_body"), F.lit("empty response body")),
        F.when(F.col("_ok200"), body_problem),
    )
    items = _case(normalizers, lambda n: n.items(F.col(f"_doc{normalizers.index(n)}"), F.col("request_key")))
    items = F.when(problem.isNull(), F.coalesce(items, common.empty_items())).otherwise(common.empty_items())
    _COLUMNS[key] = (docs, problem.alias("problem"), items.alias("items"))
    return _COLUMNS[key]


def parse_group(payloads: DataFrame, normalizers) -> DataFrame:
    """Parsed frame (common.PARSED_COLUMNS) for the given normalizers."""
    normalizers = list(normalizers)
    names = [n.source for n in normalizers]
    docs, problem, items = _group_columns(normalizers)
    routed = payloads.filter(F.col("source_name").isin(*names))
    staged = routed.select(
        *common.META_COLUMNS,
        (F.col("status") == 200).alias("_ok200"),
        F.col("body").isNull().alias("_no_body"),
        *docs,
    )
    return staged.select(*common.META_COLUMNS, problem, items)


def parse_payloads(
    payloads: DataFrame,
    watchlist_lines: DataFrame | None = None,
    normalizers=None,
) -> DataFrame:
    """Parsed frame of every routed payload, with a ``watched`` flag.

    ``watched`` is true for sources that do not depend on the watchlist and,
    for those that do, when the request key is a watched domain (exact
    text).  Records are only taken from watched, unfailed payloads.
    """
    normalizers = NORMALIZERS if normalizers is None else list(normalizers)
    plain = [n for n in normalizers if not n.watched]
    gated = [n for n in normalizers if n.watched]
    frames = []
    if plain:
        frames.append(parse_group(payloads, plain).withColumn("watched", F.lit(True)))
    if gated:
        parsed = parse_group(payloads, gated)
        if watchlist_lines is None:
            frames.append(parsed.withColumn("watched", F.lit(False)))
        else:
            domains = watched_domains(watchlist_lines).withColumn("watched", F.lit(True))
            joined = parsed.join(domains, parsed["request_key"] == domains["domain"], "left")
            frames.append(
                joined.drop("domain").withColumn("watched", F.coalesce(F.col("watched"), F.lit(False)))
            )
    return reduce(lambda a, b: a.unionByName(b), frames)


def records_from_parsed(parsed: DataFrame, limit: int | None = None) -> DataFrame:
    """Records of usable, watched payloads.

    Columns: schemas.RECORD_COLUMNS plus fetched_at, landed_at, raw_json.
    """
    # Failed payloads already carry no items.  Filtering on ``problem`` here
    # would be pushed below the parse and evaluate every parser twice.
    usable = common.limit_items(parsed.filter(F.col("watched")), limit)
    # inline_outer, then drop the placeholder row of an empty array: a plain
    # inline makes the optimizer push an inferred size(items) > 0 filter
    # below the projection, which would build every item twice.
    exploded = usable.select(
        "payload_id", "run_id", "source_name", "fetched_at", "landed_at", F.inline_outer("items")
    ).filter(F.col("item_pos").isNotNull())
    return exploded.select(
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
        common.collected_at(F.col("fetched_at")).alias("collected_at"),
        "fetched_at",
        "landed_at",
        "raw_json",
    )


def errors_from_parsed(parsed: DataFrame) -> DataFrame:
    """One row per failed payload: ``(payload_id, run_id, source_name,
    request_key, error)`` plus fetched_at for ordering."""
    return parsed.filter(F.col("problem").isNotNull()).select(
        "payload_id",
        "run_id",
        "source_name",
        "request_key",
        F.col("problem").alias("error"),
        "fetched_at",
    )
