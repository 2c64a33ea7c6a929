"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before left, and what it decides
takes effect: documents go, passages and secrets are cut out.  ``run`` writes
the result of every stage, so a failed run loses one stage at most and later
ones read files instead of repeating work.

Rows without a ``doc_id`` are known by their text and count as later than all
others.  Repeated rows count as copies, of which one stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctiflow.llm import near_dedup, quality, queries, secrets, substring_dedup
from ctiflow.llm.common import written
from ctiflow.session import new_work_dir


def _with_text(docs: DataFrame) -> DataFrame:
    """docs with ``n_chars`` brought up to date with the text."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def _free(docs: DataFrame, name: str) -> str:
    """A column name that ``docs`` doesn't have yet."""
    while name in docs.columns:
        name += "_"
    return name


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """docs with a key, and its name: the id, or for rows without one a hash of the
    text above the usual ids."""
    key = _free(docs, "row_key")
    by_text = F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(1 << 62)
    return docs.withColumn(key, F.coalesce(F.col("doc_id").cast("long"), by_text)), key


def _without_repeated_rows(keyed: DataFrame, key: str) -> DataFrame:
    """One row for each key and text.  Only rows whose key repeats are shuffled."""
    repeated = written(
        keyed.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(key), "repeated"
    )
    if repeated.isEmpty():
        return keyed
    single = keyed.join(repeated, key, "left_anti")
    return single.unionByName(keyed.join(repeated, key, "left_semi").dropDuplicates([key, "text"]))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without documents that fail the quality rules or come from rejected hosts."""
    return quality.keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near copies, that with the smallest id."""
    keyed, key = _keyed(docs)
    classes = near_dedup.near_copies(keyed, key=key)
    extra = written(classes.where("doc != root").select(F.col("doc").alias(key)), "extra")
    kept = _without_repeated_rows(keyed, key).join(extra, key, "left_anti")
    return kept.select(*docs.columns)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones have."""
    keyed, key = _keyed(docs)
    return _with_text(substring_dedup.remove_repeats(keyed, key=key).select(*docs.columns))


def live_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with live secrets masked; widely copied examples stay."""
    keyed, key = _keyed(docs)
    spans = _free(docs, "live_spans")
    live = F.filter("spans", lambda s: s["live"]).alias(spans)
    found = secrets.scan(keyed, carry=(key,)).select(key, live).where(F.size(spans) > 0)
    joined = keyed.join(written(found, "secrets").dropDuplicates([key]), key, "left")
    masked = F.when(F.col(spans).isNull(), F.col("text")).otherwise(
        secrets.redact(F.col("text"), F.col(spans))
    )
    return _with_text(joined.withColumn("text", masked).select(*docs.columns))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the documents in pieces, packed into sequences."""
    return queries.pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("live secrets", live_secrets),
    ("packed sequences", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
