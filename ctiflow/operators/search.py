"""Searches in stored observations, best matches first.

The index consists of three tables: ``titles``, a row for each observation;
``postings``, a row for each word of an observation, with how often it occurs there;
and ``sizes``, a row for each load.  Postings are sorted by word, so a search reads
little more than those of its own words, and titles only of what it lists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ctiflow.operators.increments import Increments
from ctiflow.session import checkpoint_root

# BM25: how soon repeats of a word stop to count, and how much long texts are held back.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def words(text: Column) -> Column:
    """The runs of letters and decimal digits, lower-cased one by one."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"([\p{L}\p{Nd}]+)"), F.lit(1)), F.lower)


def extend_index(tables: Increments, observations: DataFrame) -> None:
    """Add stored observations, each ``content_hash`` once, to the index.

    Those that it has already change nothing.
    """
    load = tables.begin()
    new = observations.select("content_hash", "title", words(F.concat_ws(" ", "title", "summary")).alias("words"))
    earlier = load.before("titles")
    if earlier is not None:
        new = new.join(earlier.select("content_hash"), "content_hash", "left_anti")
    checkpoint_root(tables.spark)
    new = new.withColumn("length", F.size("words")).checkpoint()
    load.write("titles", new.select("content_hash", "title"))
    load.write("sizes", new.agg(F.count(F.lit(1)).alias("observations"), F.sum("length").alias("words")))
    found = new.select("content_hash", "length", F.explode("words").alias("word"))
    postings = found.groupBy("word", "content_hash", "length").agg(F.count(F.lit(1)).alias("frequency"))
    # Rebalancing splits words that nearly all observations have.
    load.write("postings", postings.hint("rebalance", "word").sortWithinPartitions("word"))
    load.commit()


def search(tables: Increments, queries: list[str], best: int = 10) -> DataFrame:
    """The ``best`` observations for each query by BM25 score, from rank 1.

    Observations without any of a query's words aren't listed.  Equal scores, to six
    decimals, are ordered by ``content_hash``.
    """
    asked = tables.spark.createDataFrame([(q,) for q in dict.fromkeys(queries)], "query string")
    asked = asked.select("query", F.explode(F.array_distinct(words(F.col("query")))).alias("word"))
    # As many as the caller's texts have; as literals they reach the scan.
    terms = sorted({row.word for row in asked.select("word").collect()})
    postings = tables.read("postings").where(F.col("word").isin(terms))
    size = tables.read("sizes").agg(
        F.sum("observations").alias("observations"), (F.sum("words") / F.sum("observations")).alias("mean_length")
    ).first()

    spread = F.col("observations")
    rarity = F.log(1 + (F.lit(size.observations) - spread + 0.5) / (spread + 0.5))
    weights = postings.groupBy("word").agg(F.count(F.lit(1)).alias("observations")).select("word", rarity.alias("rarity"))
    held_back = 1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.lit(size.mean_length)
    gain = F.col("rarity") * (SATURATION + 1) * F.col("frequency") / (F.col("frequency") + SATURATION * held_back)
    scores = (
        postings.join(F.broadcast(asked.join(weights, "word")), "word")
        .groupBy("query", "content_hash")
        .agg(F.sum(gain).alias("score"))
    )
    order = Window.partitionBy("query").orderBy(F.round("score", 6).desc(), "content_hash")
    # Spark keeps the best of every partition before it brings a query's rows together.
    listed = scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    titles = tables.read("titles").select("content_hash", "title")
    return listed.join(titles, "content_hash").select("query", "rank", "content_hash", "title", "score")
