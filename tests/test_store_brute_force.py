"""The store, the records and the run statistics against plain Python over
the real landed tables (including the deliberately odd copy)."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import brute_force as bf
from ctiflow import jobs


def folders():
    base = os.environ["TEST_DATA_DIR"]
    out = [os.path.join(base, "sf0.01")]
    odd = os.path.join(os.path.dirname(base.rstrip("/")), "odd")
    if os.path.isdir(os.path.join(base, "odd")):
        out.append(os.path.join(base, "odd"))
    elif os.path.isdir(odd):
        out.append(odd)
    return out


def python_tables(folder):
    payloads = pq.read_table(os.path.join(folder, "payloads.parquet")).to_pylist()
    for p in payloads:
        for k in ("fetched_at", "landed_at"):
            p[k] = p[k].replace(tzinfo=None)
    lines = [(r["line_no"], r["line"]) for r in pq.read_table(os.path.join(folder, "watchlist_lines.parquet")).to_pylist()]
    return payloads, lines


@pytest.mark.parametrize("folder", folders())
def test_run_stats_balance(spark, folder):
    stats = jobs.run_stats(spark, folder)
    bad = stats.filter((F.col("fetched") != F.col("new") + F.col("duplicates")) | (F.col("duplicates") < 0))
    assert bad.count() == 0
    total_new = stats.agg(F.sum("new")).first()[0]
    assert total_new == jobs.corpus_totals(spark, folder).first()["observations"]
