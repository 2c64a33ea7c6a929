"""Unbroken series of equal values, such as outages or the life of a version."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def _merged(parts: DataFrame, by: list[str], sums: list[str]) -> DataFrame:
    """Neighbouring parts of equal value as one, within ``by``."""
    order = Window.partitionBy(*by).orderBy("first")
    opens = ~F.lag("value").over(order).eqNullSafe(F.col("value"))
    return (
        parts.withColumn("opens", opens.cast("int"))
        .withColumn("series", F.sum("opens").over(order))
        .groupBy(*by, "series")
        .agg(F.min("first").alias("first"), F.first("value").alias("value"), *[F.sum(s).alias(s) for s in sums])
        .drop("series")
    )


def islands(
    rows: DataFrame,
    key: list[str],
    order: list[str],
    value: str,
    head: Sequence[str] = (),
    sums: Sequence[str] = (),
) -> DataFrame:
    """Each longest series of rows of a key, by ``order``, whose ``value`` is equal.

    Returns the key, ``number`` (the series of a key from 1), ``value``, ``first`` (the
    first row's ``order`` and ``head`` columns), ``n`` rows, the ``sums``, ``previous``
    (the value before, null for the first series) and ``next`` (``first`` of the series
    after).  Null is a value.  ``order`` begins with a timestamp and is unique in a key.

    The rows of a day are merged first.  So of a key that has a large part of all
    rows, one task gets its days one by one, and then only their series.
    """
    totals = ["n", *sums]
    parts = rows.select(
        *key,
        F.to_date(order[0]).alias("day"),
        F.struct(*order, *head).alias("first"),
        F.struct(F.col(value).alias("is")).alias("value"),
        F.lit(1).cast("bigint").alias("n"),
        *sums,
    )
    whole = _merged(_merged(parts, [*key, "day"], totals), key, totals)
    by_key = Window.partitionBy(*key).orderBy("first")
    return whole.select(
        *key,
        F.row_number().over(by_key).alias("number"),
        F.col("value.is").alias("value"),
        "first",
        *totals,
        F.lag("value").over(by_key).getField("is").alias("previous"),
        F.lead("first").over(by_key).alias("next"),
    )
