"""CVE API normalizer (source ``nvd_cve``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ctiflow.functions.vulnerabilities import cve_severity, english_description
from ctiflow.sources import common

SOURCE = "nvd_cve"
DETAIL_URL = "https://nvd.nist.gov/vuln/detail/"

# Each level is read as text and parsed on its own, so an element of another
# type than expected costs only itself.
PAGE_SCHEMA = "vulnerabilities string"

_METRIC = T.ArrayType(
    T.StructType(
        [
            T.StructField("cvssData", T.StructType([T.StructField("baseSeverity", T.StringType())])),
            T.StructField("baseSeverity", T.StringType()),
        ]
    )
)

CVE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("published", T.StringType()),
        T.StructField(
            "descriptions",
            T.ArrayType(
                T.StructType([T.StructField("lang", T.StringType()), T.StructField("value", T.StringType())])
            ),
        ),
        T.StructField(
            "metrics",
            T.StructType(
                [
                    T.StructField("cvssMetricV31", _METRIC),
                    T.StructField("cvssMetricV30", _METRIC),
                    T.StructField("cvssMetricV2", _METRIC),
                ]
            ),
        ),
    ]
)


def parse(body: Column, request_key: Column) -> Column:
    """The page's vulnerabilities as text; NULL when it is no JSON object."""
    return F.from_json(common.json_root(body, "{"), PAGE_SCHEMA)


def problem(doc: Column) -> Column:
    """A body that is not a JSON object fails; no vulnerabilities is empty."""
    return F.when(doc.isNull(), F.lit("malformed CVE page: not a JSON object"))


def entries(doc: Column) -> Column:
    """(pos, raw cve text, parsed cve) for elements with a non-empty id."""
    elements = F.from_json(common.json_root(doc.getField("vulnerabilities"), "["), "array<string>")
    cves = F.transform(
        F.coalesce(elements, F.array().cast("array<string>")),
        lambda v, i: F.struct(i.alias("pos"), F.from_json(v, "cve string").getField("cve").alias("raw")),
    )
    parsed = F.transform(
        cves,
        lambda v: F.struct(
            v.getField("pos").alias("pos"),
            v.getField("raw").alias("raw"),
            F.from_json(v.getField("raw"), CVE_SCHEMA).alias("cve"),
        ),
    )
    return F.filter(parsed, lambda e: F.coalesce(e.getField("cve").getField("id"), F.lit("")) != "")


def _cve_item(entry: Column) -> Column:
    cve = entry.getField("cve")
    cve_id = cve.getField("id")
    severity = cve_severity(cve.getField("metrics"))
    tags = F.when(severity.isNull(), F.array(F.lit("cve"))).otherwise(F.array(F.lit("cve"), severity))
    return common.item(
        entry.getField("pos"),
        cve_id,
        F.concat(F.lit(DETAIL_URL), cve_id),
        english_description(cve.getField("descriptions")),
        cve.getField("published"),
        cve_id,
        tags,
        entry.getField("raw"),
    )


def items(doc: Column, request_key: Column) -> Column:
    """One record per vulnerability with an id; positions count skipped ones."""
    return F.transform(entries(doc), _cve_item)


NORMALIZER = common.Normalizer(SOURCE, parse, problem, items)


def cve_entries(payloads: DataFrame) -> DataFrame:
    """``(payload_id, item_pos, cve)`` for every CVE of a usable page."""
    pages = payloads.filter(
        (F.col("source_name") == SOURCE) & (F.col("status") == 200) & F.col("error").isNull()
    ).select("payload_id", parse(F.col("body"), F.col("request_key")).alias("doc"))
    return (
        pages.filter(problem(F.col("doc")).isNull())
        .select("payload_id", F.inline(entries(F.col("doc"))))
        .select("payload_id", F.col("pos").cast("int").alias("item_pos"), "cve")
    )


def cve_severities(payloads: DataFrame) -> DataFrame:
    """``(payload_id, item_pos, cve_id, severity)`` per CVE record."""
    return cve_entries(payloads).select(
        "payload_id",
        "item_pos",
        F.col("cve.id").alias("cve_id"),
        cve_severity(F.col("cve.metrics")).alias("severity"),
    )


def english_descriptions(payloads: DataFrame) -> DataFrame:
    """``(payload_id, item_pos, cve_id, summary)`` per CVE record."""
    return cve_entries(payloads).select(
        "payload_id",
        "item_pos",
        F.col("cve.id").alias("cve_id"),
        english_description(F.col("cve.descriptions")).alias("summary"),
    )


# DuckDB SQL over a view of the payloads: every CVE element of a usable page
# with its position, the chosen CVSS element and the English descriptions.
_CVE_ELEMENTS_SQL = """
WITH pages AS (
    SELECT payload_id, json_extract(body, '$.vulnerabilities[*]') AS vs
    FROM (SELECT DISTINCT * FROM payloads)
    WHERE source_name = 'nvd_cve' AND status = 200 AND error IS NULL
      AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'
),
items AS (
    SELECT payload_id, unnest(vs) AS v, unnest(range(0, len(vs))) AS item_pos FROM pages
),
cves AS (
    SELECT payload_id, CAST(item_pos AS INTEGER) AS item_pos, v->>'$.cve.id' AS cve_id,
           CASE WHEN json_array_length(v, '$.cve.metrics.cvssMetricV31') > 0 THEN v->'$.cve.metrics.cvssMetricV31[0]'
                WHEN json_array_length(v, '$.cve.metrics.cvssMetricV30') > 0 THEN v->'$.cve.metrics.cvssMetricV30[0]'
                WHEN json_array_length(v, '$.cve.metrics.cvssMetricV2') > 0 THEN v->'$.cve.metrics.cvssMetricV2[0]'
           END AS m,
           list_filter(json_extract(v, '$.cve.descriptions[*]'), lambda d: d->>'$.lang' = 'en') AS en
    FROM items
    WHERE coalesce(v->>'$.cve.id', '') <> ''
)
"""

# DuckDB SQL stating what cve_severity returns; used as a test oracle.
CVE_SEVERITY_SQL = _CVE_ELEMENTS_SQL + """
SELECT payload_id, item_pos, cve_id,
       lower(coalesce(nullif(m->>'$.cvssData.baseSeverity', ''), nullif(m->>'$.baseSeverity', ''))) AS severity
FROM cves
"""

# DuckDB SQL stating what english_description returns; used as a test oracle.
ENGLISH_DESCRIPTION_SQL = _CVE_ELEMENTS_SQL + """
SELECT payload_id, item_pos, cve_id, coalesce(en[1]->>'$.value', '') AS summary
FROM cves
"""
