"""The delay between publication and collection, from small summaries of each run.

A summary is a mergeable quantile sketch of one run, source and month.  Any choice of
runs is answered by merging theirs, without the observations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ctiflow.functions.dates import iso_instant

# Size of a sketch: ranks are off by less than half a percent.
SKETCH = 1000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def lag_summaries(observations: DataFrame) -> DataFrame:
    """``(run_id, source_name, month, n, lags)`` of stored observations that are dated."""
    micros = F.unix_micros("collected_at") - F.unix_micros(iso_instant(F.col("published_at")))
    dated = observations.select(
        "run_id",
        "source_name",
        F.date_format("collected_at", "yyyy-MM").alias("month"),
        F.floor(micros / 1_000_000).alias("lag"),
    ).where("lag IS NOT NULL")
    return dated.groupBy("run_id", "source_name", "month").agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_bigint("lag", SKETCH).alias("lags")
    )


def lag_trend(summaries: DataFrame, run_ids: list[int] | None = None) -> DataFrame:
    """Number and quantiles of lags in seconds by source and month, of some runs or all."""
    if run_ids is not None:
        summaries = summaries.where(F.col("run_id").isin(run_ids))
    merged = summaries.groupBy("source_name", "month").agg(
        F.sum("n").cast("bigint").alias("n"), F.kll_merge_agg_bigint("lags", SKETCH).alias("lags")
    )
    return merged.select(
        "source_name",
        "month",
        "n",
        *[F.kll_sketch_get_quantile_bigint("lags", F.lit(q)).alias(name) for name, q in QUANTILES.items()],
    )
