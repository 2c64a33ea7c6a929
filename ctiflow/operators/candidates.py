"""Hosts outside the watchlist that certificates of watched domains name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ctiflow.functions.hosts import ct_names, is_valid_hostname, parent_domains
from ctiflow.sources import certificates, common


def compared(domains: DataFrame) -> DataFrame:
    """Watched domains as hosts are compared with them: lower case, no dots at the end."""
    return domains.select(F.rtrim(F.lower("domain"), F.lit(".")).alias("domain")).where("domain != ''").distinct()


def _labels(domains: DataFrame) -> int:
    """The number of labels of the longest domain."""
    return domains.agg(F.max(F.size(F.split("domain", r"\.", -1)))).first()[0] or 1


def watchlist_candidates(payloads: DataFrame, domains: DataFrame) -> DataFrame:
    """Each valid host that is neither a watched domain nor below one.

    ``domains`` are the distinct watched domains.  ``found_via`` lists those whose
    searches named the host, ``responses`` counts these searches and ``first_seen_at``
    is the earliest.
    """
    certs = F.from_json(common.json_root(F.col("body"), "["), "array<string>")
    values = F.transform(certs, lambda c: F.from_json(c, certificates.CERTIFICATE_SCHEMA)["name_value"])
    hosts = F.array_distinct(F.filter(ct_names(values), is_valid_hostname))
    named = (
        payloads.where((F.col("source_name") == certificates.SOURCE) & (F.col("status") == 200) & F.col("error").isNull())
        .join(domains, F.col("request_key") == F.col("domain"), "left_semi")
        .select("payload_id", "request_key", "fetched_at", F.explode(hosts).alias("hostname"))
    )
    # Hosts come back in many responses, so they are counted before they are judged.
    found = (
        named.groupBy("hostname", "payload_id")
        .agg(F.first("request_key").alias("request_key"), F.first("fetched_at").alias("fetched_at"))
        .groupBy("hostname")
        .agg(
            F.sort_array(F.collect_set("request_key")).alias("found_via"),
            F.min("fetched_at").alias("first_seen_at"),
            F.count(F.lit(1)).alias("responses"),
        )
    )
    watched = compared(domains)
    inside = (
        found.select("hostname", F.explode(parent_domains(F.col("hostname"), _labels(watched))).alias("domain"))
        .join(watched, "domain", "left_semi")
        .select("hostname")
    )
    return found.join(inside, "hostname", "left_anti")


def with_deletions(text: Column, most: int) -> Column:
    """A text and all that is left of it when up to ``most`` characters are deleted."""
    texts = F.array(text)
    for _ in range(most):
        texts = F.array_distinct(
            F.concat(
                texts,
                F.flatten(
                    F.transform(
                        texts,
                        lambda t: F.transform(
                            F.sequence(F.lit(1), F.greatest(F.length(t), F.lit(1))),
                            lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.length(t))),
                        ),
                    )
                ),
            )
        )
    return texts


# Where a domain may be split; what is longer tells domains apart anyway.
LAST_CUT = 63
# Names are few bytes but much work, so their size doesn't tell how many tasks they need.
NAMES_OF_TASK = 1000
# Up to so many watched domains, their parts are sent to the names.
SENT_DOMAINS = 200_000


def _split(watched: DataFrame, edits: int) -> DataFrame:
    """Domains in two parts, ``first`` and ``second``, that few other domains share.

    Many domains end alike, and some begin alike.  A part like that would be compared
    with most names, so each domain is split where both parts tell it from others, even
    without the ``edits`` characters next to the cut.
    """
    size = F.length("domain")
    cuts = watched.select(
        "domain", F.explode(F.sequence(F.lit(1), F.greatest(F.least(size - 1, F.lit(LAST_CUT)), F.lit(1)))).alias("cut")
    ).select(
        "domain",
        "cut",
        F.substring("domain", F.lit(1), F.col("cut") - edits).alias("begin"),
        F.substring("domain", F.col("cut") + 1 + edits, size).alias("end"),
    )
    begins = cuts.groupBy("begin").agg(F.count(F.lit(1)).alias("begin_alike"))
    ends = cuts.groupBy("end").agg(F.count(F.lit(1)).alias("end_alike"))
    best = F.struct(F.col("begin_alike") + F.col("end_alike"), F.abs(size - 2 * F.col("cut")), "cut")
    return (
        cuts.join(begins, "begin")
        .join(ends, "end")
        .groupBy("domain")
        .agg(F.min(best).getField("cut").alias("cut"))
        .select(
            "domain",
            F.substring("domain", F.lit(1), F.col("cut")).alias("first"),
            F.substring("domain", F.col("cut") + 1, size).alias("second"),
        )
    )


def lookalike_domains(candidates: DataFrame, domains: DataFrame, max_distance: int = 3) -> DataFrame:
    """Names that few insertions, deletions or replacements turn into a watched domain.

    ``candidates`` are hosts with ``first_seen_at``; names are these and the domains
    above them, but for those above watched domains.  Of at most k edits, one of two parts
    of the domain has at most k // 2, and texts that far apart share a text after as many
    deletions.  So names and domains meet by what deletions leave of their parts, and
    only those are compared in full.
    """
    watched = compared(domains)
    edits = max_distance // 2
    split = _split(watched, edits)
    sizes = split.agg(*[F.max(F.length(c)) for c in ("domain", "first", "second")], F.count(F.lit(1))).first()
    longest, head, tail, count = (size or 0 for size in sizes)

    own = F.explode(parent_domains(F.col("hostname"), longest + max_distance))
    names = (
        candidates.select("hostname", "first_seen_at", own.alias("lookalike"))
        .where((F.length("lookalike") <= longest + max_distance) & F.col("lookalike").contains("."))
        .groupBy("lookalike")
        .agg(F.count(F.lit(1)).alias("hosts"), F.min("first_seen_at").alias("first_seen_at"))
    )
    above = watched.select(F.explode(parent_domains(F.col("domain"), longest)).alias("lookalike"), "domain").where(
        "lookalike != domain"
    )
    names = names.join(above, "lookalike", "left_anti")

    def keys(side: str, parts: Column) -> Column:
        left = F.flatten(F.transform(parts, lambda p: with_deletions(p, edits)))
        return F.array_distinct(F.transform(left, lambda t: F.xxhash64(F.lit(side), t)))

    name, size = F.col("lookalike"), F.length("lookalike")
    heads = F.transform(F.sequence(F.lit(0), F.least(size, F.lit(head + edits))), lambda n: F.substring(name, F.lit(1), n))
    tails = F.transform(
        F.sequence(F.lit(0), F.least(size, F.lit(tail + edits))), lambda n: F.substring(name, size - n + 1, n)
    )
    of_names = names.repartition(names.count() // NAMES_OF_TASK + 1, "lookalike").select(
        "lookalike", F.explode(F.concat(keys("<", heads), keys(">", tails))).alias("part")
    )
    of_domains = split.select(
        "domain", F.explode(F.concat(keys("<", F.array("first")), keys(">", F.array("second")))).alias("part")
    )
    distance = F.levenshtein("lookalike", "domain", max_distance)
    near = (
        of_names.join(of_domains.hint("broadcast" if count <= SENT_DOMAINS else "merge"), "part")
        .where(F.abs(F.length("lookalike") - F.length("domain")) <= max_distance)
        .select("lookalike", "domain", distance.alias("distance"))
        .where("distance > 0")
        .distinct()
    )
    return near.join(names, "lookalike").select("lookalike", "domain", "distance", "hosts", "first_seen_at")
