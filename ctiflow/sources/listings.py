"""HTML file-listing normalizer (source ``packetstorm``)."""

from __future__ import annotations

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ctiflow.functions import markup
from ctiflow.sources import common, html_listing
from ctiflow.sources.html_listing import DEFAULT_LINK_PATTERN, extract_entries

# Ship the extractor's code with the UDF so executors need not have this
# package installed.
cloudpickle.register_pickle_by_value(html_listing)
cloudpickle.register_pickle_by_value(markup)

SOURCE = "packetstorm"

ENTRY_TYPE = T.StructType(
    [
        T.StructField("item_pos", T.IntegerType()),
        T.StructField("title", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("summary", T.StringType()),
    ]
)


def entry_extractor(link_pattern: str = DEFAULT_LINK_PATTERN):
    """A vectorized UDF ``(body, base_url) → array<ENTRY_TYPE>``.

    Pages arrive in Arrow batches; a NULL body gives NULL.  This is the only
    Python that runs on executors: Spark has no HTML parser.
    """

    @F.pandas_udf(T.ArrayType(ENTRY_TYPE))
    def extract(bodies: pd.Series, bases: pd.Series) -> pd.Series:
        out = []
        for body, base in zip(bodies, bases):
            if body is None:
                out.append(None)
                continue
            found = extract_entries(body, base, link_pattern)
            out.append(
                [{"item_pos": i, "title": t, "url": u, "summary": s} for i, (t, u, s) in enumerate(found)]
            )
        return pd.Series(out, dtype=object)

    return extract


_DEFAULT_EXTRACTOR = None


def _default_extractor():
    global _DEFAULT_EXTRACTOR
    if _DEFAULT_EXTRACTOR is None:
        _DEFAULT_EXTRACTOR = entry_extractor()
    return _DEFAULT_EXTRACTOR


def parse(body: Column, request_key: Column) -> Column:
    return F.struct(_default_extractor()(body, request_key).alias("entries"))


def problem(doc: Column) -> Column:
    """A page with no matching entry is a failure, not an empty result."""
    has_entries = F.coalesce(F.size(doc.getField("entries")) > 0, F.lit(False))
    return F.when(~has_entries, F.lit("listing page without file entries"))


def items(doc: Column, request_key: Column) -> Column:
    """Untagged records; external_id is the url, published_at NULL."""
    return F.transform(
        F.coalesce(doc.getField("entries"), F.array().cast(T.ArrayType(ENTRY_TYPE))),
        lambda e: common.item(
            e.getField("item_pos"),
            e.getField("title"),
            e.getField("url"),
            e.getField("summary"),
            F.lit(None),
            e.getField("url"),
            F.array().cast("array<string>"),
            F.lit(None),
        ),
    )


NORMALIZER = common.Normalizer(SOURCE, parse, problem, items)


def listing_entries(payloads: DataFrame, link_pattern: str = DEFAULT_LINK_PATTERN) -> DataFrame:
    """``(payload_id, item_pos, title, url, summary)`` per extracted entry."""
    extract = entry_extractor(link_pattern)
    pages = payloads.filter((F.col("source_name") == SOURCE) & (F.col("status") == 200))
    return pages.select("payload_id", F.explode(extract(F.col("body"), F.col("request_key"))).alias("e")).select(
        "payload_id", "e.*"
    )
