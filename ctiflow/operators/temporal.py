"""Joins on time: the last row before a moment, and intervals that overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def asof_join(left: DataFrame, right: DataFrame, key: str, at: str, order: list[str], values: list[str]) -> DataFrame:
    """left with ``values`` of the last row of ``right`` at or before its ``at``.

    Rows of ``right`` go by ``order``, which begins with their time.  A row without an
    earlier one gets nulls.  A month of a key is searched in one task, so a key with a
    large part of all rows takes many; each month starts with the last row before it.
    """
    month = F.date_trunc("month", order[0])
    found = right.select(key, month.alias("month"), F.struct(*order, *values).alias("last"))
    asked = left.withColumn("month", F.date_trunc("month", at))
    latest = (
        found.groupBy(key, "month")
        .agg(F.max("last").alias("last"))
        .unionByName(asked.select(key, "month").distinct(), allowMissingColumns=True)
        .groupBy(key, "month")
        .agg(F.max("last").alias("last"))
    )
    before = Window.partitionBy(key).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    carried = latest.select(key, "month", F.max("last").over(before).alias("carried"))

    rows = asked.select(key, "month", F.col(at).alias("moment"), F.struct(*left.columns).alias("row")).unionByName(
        found.withColumn("moment", F.col("last").getField(order[0])), allowMissingColumns=True
    )
    # Rows of the same moment count as before it.
    so_far = Window.partitionBy(key, "month").orderBy("moment").rangeBetween(Window.unboundedPreceding, 0)
    placed = rows.withColumn("last", F.max("last").over(so_far)).where("row IS NOT NULL")
    joined = placed.join(carried, [key, "month"], "left")
    return joined.select("row.*", F.coalesce("last", "carried").alias("last")).select(
        *left.columns, *[F.col("last").getField(v).alias(v) for v in values]
    )


def overlaps(left: DataFrame, right: DataFrame, key: str, begin: tuple[str, str], end: tuple[str, str]) -> DataFrame:
    """Pairs of rows of a key whose intervals overlap; a null end is open.

    ``begin`` and ``end`` name the columns of ``left`` and ``right``; other columns have
    different names.  Intervals that only touch don't overlap.  Rows meet by the months
    that they share, and a pair counts in the month in which its overlap begins.
    """
    # Beyond the intervals of ``right``, nothing can meet.
    first, last = right.agg(
        F.min(begin[1]), F.when(F.count(F.lit(1)) == F.count(end[1]), F.max(end[1]))
    ).first()
    edge = left.agg(F.max(F.coalesce(end[0], begin[0]))).first()[0]
    if first is None or edge is None:
        return left.join(right, key).where("false")
    last = F.lit(edge if last is None else min(last, edge)).cast("timestamp")
    first = F.lit(first).cast("timestamp")

    def months(df: DataFrame, side: int) -> DataFrame:
        low = F.date_trunc("month", F.greatest(first, begin[side]))
        high = F.date_trunc("month", F.least(last, F.greatest(begin[side], F.coalesce(end[side], last))))
        listed = F.when(low <= high, F.sequence(low, high, F.expr("INTERVAL 1 MONTH")))
        return df.withColumn("month", F.explode(listed))

    pairs = months(left, 0).join(months(right, 1), [key, "month"])
    meet = (F.col(begin[0]) < F.col(end[1])) | F.col(end[1]).isNull()
    meet &= (F.col(end[0]) > F.col(begin[1])) | F.col(end[0]).isNull()
    opens = F.date_trunc("month", F.greatest(begin[0], begin[1])) == F.col("month")
    return pairs.where(meet & opens).drop("month")
