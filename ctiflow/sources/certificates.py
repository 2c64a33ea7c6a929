"""Certificate-transparency normalizer (source ``crtsh_subdomains``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ctiflow.functions.hosts import clean_ct_names
from ctiflow.sources import common

SOURCE = "crtsh_subdomains"
TITLE_PREFIX = "Subdomain via certificate transparency: "
SEARCH_URL = "https://crt.sh/?q="

# Responses are arrays of certificates; only the names are read.
CERTIFICATE_SCHEMA = "name_value string"


def parse(body: Column, request_key: Column) -> Column:
    """The distinct valid hosts under the queried domain, ascending.

    NULL when the body is not a JSON array.
    """
    certs = F.from_json(common.json_root(body, "["), "array<string>")
    names = F.transform(certs, lambda c: F.from_json(c, CERTIFICATE_SCHEMA).getField("name_value"))
    hosts = F.array_sort(clean_ct_names(names, request_key))
    return F.when(certs.isNotNull(), F.struct(hosts.alias("hosts")))


def problem(doc: Column) -> Column:
    return F.when(doc.isNull(), F.lit("malformed certificate response: not a JSON array"))


def items(doc: Column, request_key: Column) -> Column:
    """One record per host, item_pos its rank in ascending byte order."""
    summary = F.concat(
        F.lit("Observed in a public CA certificate for "), request_key, F.lit(", found via crt.sh.")
    )
    return F.transform(
        F.coalesce(doc.getField("hosts"), F.array().cast("array<string>")),
        lambda host, pos: common.item(
            pos,
            F.concat(F.lit(TITLE_PREFIX), host),
            F.concat(F.lit(SEARCH_URL), host),
            summary,
            F.lit(None),
            host,
            F.array(F.lit("subdomain")),
            F.lit(None),
        ),
    )


NORMALIZER = common.Normalizer(SOURCE, parse, problem, items, watched=True)


def ct_hostnames(payloads: DataFrame) -> DataFrame:
    """``(payload_id, domain, hostname)``: distinct valid hosts per response."""
    responses = payloads.filter(
        (F.col("source_name") == SOURCE) & (F.col("status") == 200) & F.col("error").isNull()
    ).select("payload_id", "request_key", parse(F.col("body"), F.col("request_key")).alias("doc"))
    return responses.filter(F.col("doc").isNotNull()).select(
        "payload_id",
        F.col("request_key").alias("domain"),
        F.explode("doc.hosts").alias("hostname"),
    )


def _utc(text: Column) -> Column:
    """A certificate's time, 'yyyy-MM-ddTHH:mm:ss' in UTC; null if it is no such time."""
    written = F.when(text.rlike(r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\z"), text)
    return F.try_to_timestamp(F.concat(written, F.lit("Z")), F.lit("yyyy-MM-dd'T'HH:mm:ssX"))


def certificates(payloads: DataFrame) -> DataFrame:
    """The certificates of all usable responses, as often as they come back.

    ``(payload_id, domain, certificate_id, not_before, not_after, name_value)``; what is
    no whole number or time is null.
    """
    elements = F.from_json(common.json_root(F.col("body"), "["), "array<string>")
    read = F.from_json("element", "id long, not_before string, not_after string, name_value string")
    return (
        payloads.filter((F.col("source_name") == SOURCE) & (F.col("status") == 200) & F.col("error").isNull())
        .select("payload_id", F.col("request_key").alias("domain"), F.explode(elements).alias("element"))
        .select("payload_id", "domain", read.alias("read"))
        .select(
            "payload_id",
            "domain",
            F.col("read.id").alias("certificate_id"),
            _utc(F.col("read.not_before")).alias("not_before"),
            _utc(F.col("read.not_after")).alias("not_after"),
            "read.name_value",
        )
    )


# DuckDB SQL stating what ct_hostnames returns, over a view of the payloads;
# used as a test oracle.  The strip class is Python's whitespace.
CT_HOSTNAMES_SQL = r"""WITH responses AS (
    SELECT payload_id, request_key AS domain, json_extract_string(body, '$[*].name_value') AS names
    FROM (SELECT DISTINCT * FROM payloads)
    WHERE source_name = 'crtsh_subdomains' AND status = 200 AND error IS NULL
      AND json_valid(body) AND json_type(body::JSON) = 'ARRAY'
),
name_lists AS (
    SELECT payload_id, domain, unnest(names) AS name_value FROM responses
),
parts AS (
    SELECT payload_id, domain, unnest(string_split(name_value, chr(10))) AS part FROM name_lists
),
cleaned AS (
    SELECT payload_id, domain,
           regexp_replace(lower(regexp_replace(part,
               '^[\pZ\t\n\x0b\x0c\r\x{1c}-\x{1f}\x{85}]+|[\pZ\t\n\x0b\x0c\r\x{1c}-\x{1f}\x{85}]+$', '', 'g')),
               '^[*.]+', '') AS hostname
    FROM parts
)
SELECT DISTINCT payload_id, domain, hostname
FROM cleaned
WHERE (hostname = domain OR ends_with(hostname, '.' || domain))
  AND len(string_split(hostname, '.')) >= 2
  AND list_bool_and(list_transform(string_split(hostname, '.'),
        lambda l: regexp_full_match(l, '[a-z0-9-]+') AND NOT starts_with(l, '-') AND NOT ends_with(l, '-')))
"""
