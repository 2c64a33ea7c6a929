"""Trend questions over the star schema.

Category filters use the tag name directly (``tag_category``) and months
are formatted from the date key, which is what joining ``dim_tag`` and
``dim_date`` yields; the joins would only add work.  The source dimension is
joined, as a registry lookup: the planner broadcasts it when its measured
size allows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ctiflow.functions.tags import tag_category
from ctiflow.plans.warehouse import StarSchema


def _month(date_col) -> F.Column:
    return F.date_format(date_col, "yyyy-MM")


def _with_source_name(facts: DataFrame, dim_source: DataFrame) -> DataFrame:
    return facts.join(dim_source.select("source_key", "source_name"), "source_key", "inner")


def volume_by_source_day(star: StarSchema) -> DataFrame:
    """Observations per source and collection day."""
    facts = _with_source_name(star.fact_observations, star.dim_source)
    return (
        facts.groupBy("source_name", "collected_date_key")
        .agg(F.count(F.lit(1)).alias("observations"))
        .orderBy("collected_date_key", "source_name")
    )


def severity_by_month(star: StarSchema) -> DataFrame:
    """Severity tags per publish month; undated rows drop out."""
    rows = star.fact_observation_tags.filter(
        (tag_category(F.col("tag_key")) == "severity") & F.col("published_date_key").isNotNull()
    )
    return (
        rows.groupBy(_month(F.col("published_date_key")).alias("year_month"), F.col("tag_key").alias("severity"))
        .agg(F.count(F.lit(1)).alias("cve_count"))
        .orderBy("year_month", "severity")
    )


def top_keywords(star: StarSchema) -> DataFrame:
    """Observations per keyword-category tag, most frequent first."""
    rows = star.fact_observation_tags.filter(tag_category(F.col("tag_key")) == "keyword")
    return (
        rows.groupBy(F.col("tag_key").alias("tag_name"))
        .agg(F.count(F.lit(1)).alias("mentions"))
        .orderBy(F.desc("mentions"), "tag_name")
    )


def source_tagging_activity(star: StarSchema) -> DataFrame:
    """Per source and collection day: all observations and tagged ones."""
    facts = _with_source_name(star.fact_observations, star.dim_source)
    return (
        facts.groupBy("source_name", "collected_date_key")
        .agg(
            F.count(F.lit(1)).alias("total_observations"),
            F.count_if(F.col("tag_count") > 0).alias("tagged_observations"),
        )
        .orderBy("collected_date_key", "source_name")
    )


def verdict_by_month(star: StarSchema) -> DataFrame:
    """Reputation verdicts per collection month.

    A domain has one stored observation, so it counts once: under the
    verdict and month of its first stored lookup.
    """
    rows = star.fact_observation_tags.filter(
        (F.col("source_key") == "virustotal") & (tag_category(F.col("tag_key")) == "verdict")
    )
    return (
        rows.groupBy(_month(F.col("collected_date_key")).alias("year_month"), F.col("tag_key").alias("verdict"))
        .agg(F.count(F.lit(1)).alias("domains"))
        .orderBy("year_month", "verdict")
    )


def keyword_by_month(star: StarSchema) -> DataFrame:
    """Keyword tags per publish month, most frequent first within a month."""
    rows = star.fact_observation_tags.filter(
        (tag_category(F.col("tag_key")) == "keyword") & F.col("published_date_key").isNotNull()
    )
    return (
        rows.groupBy(_month(F.col("published_date_key")).alias("year_month"), F.col("tag_key").alias("tag_name"))
        .agg(F.count(F.lit(1)).alias("mentions"))
        .orderBy("year_month", F.desc("mentions"), "tag_name")
    )


def trend_report(star: StarSchema) -> dict[str, DataFrame]:
    """The five trend questions, each as its own result set."""
    return {
        "volume_by_source_day": volume_by_source_day(star),
        "severity_by_month": severity_by_month(star),
        "top_keywords": top_keywords(star),
        "source_tagging_activity": source_tagging_activity(star),
        "verdict_by_month": verdict_by_month(star),
    }


def answers(star: StarSchema) -> DataFrame:
    """The five trend questions in one table.

    ``(question, period, label, total, tagged)``: a day or month, or 'all'; what
    is counted; the count; and for the tagging activity those with a tag.
    """
    day = F.col("collected_date_key").cast("string")
    month, everything = F.col("year_month"), F.lit("all")
    columns = {
        "volume_by_source_day": (day, "source_name", "observations", None),
        "severity_by_month": (month, "severity", "cve_count", None),
        "top_keywords": (everything, "tag_name", "mentions", None),
        "source_tagging_activity": (day, "source_name", "total_observations", "tagged_observations"),
        "verdict_by_month": (month, "verdict", "domains", None),
    }
    parts = [
        result.select(
            F.lit(question).alias("question"),
            columns[question][0].alias("period"),
            F.col(columns[question][1]).alias("label"),
            F.col(columns[question][2]).cast("bigint").alias("total"),
            (F.col(columns[question][3]) if columns[question][3] else F.lit(None)).cast("bigint").alias("tagged"),
        )
        for question, result in trend_report(star).items()
    ]
    return reduce(DataFrame.unionByName, parts)
