"""Streaming removal of exact copies against a plain grouping."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ctiflow.llm.exact_dedup import deduplicate, sha256
from plain import ODD

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
TEXTS = [*ODD, "One", "oNE", "É", "é", "a long text " * 5000, "A LONG text " * 5000, *["copy"] * 50]


def expected(texts):
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[(text or "").translate(LOWER)].append(i)
    return {i: (max(ids), len(ids), i == max(ids)) for ids in groups.values() for i in ids}


def found(rows):
    return {r.id: (r.keep_id, r.copies, r.kept) for r in rows.collect()}


def first_digit(text):
    """A digest that different texts share."""
    return F.substring(F.sha2(text, 256), 1, 1)


@pytest.mark.parametrize("digest", [sha256, first_digit])
def test_equals_plain_grouping(spark, documents, scratch_dir, digest):
    documents(TEXTS).repartition(5).write.parquet(scratch_dir + "/documents.parquet")
    rows = deduplicate(spark, scratch_dir + "/documents.parquet", digest=digest)
    assert found(rows) == expected(TEXTS)


def test_later_files_join_the_state(spark, documents, scratch_dir):
    """Two runs of several triggers each know what earlier ones saw."""
    path, store = scratch_dir + "/documents.parquet", scratch_dir + "/store"
    docs = documents(TEXTS)
    docs.where("doc_id % 2 = 0").repartition(3).write.parquet(path)
    first = deduplicate(spark, path, store, files_per_trigger=1).count()
    docs.where("doc_id % 2 = 1").repartition(3).write.mode("append").parquet(path)
    assert first == (len(TEXTS) + 1) // 2
    assert found(deduplicate(spark, path, store, files_per_trigger=1)) == expected(TEXTS)
    # Nothing new: nothing changes.
    assert found(deduplicate(spark, path, store)) == expected(TEXTS)


def test_rows_without_id_and_repeated_rows(spark, scratch_dir):
    rows = [(None, "a"), (None, "A"), (3, "a"), (4, "b"), (4, "b"), (None, "c"), (None, "c")]
    path = scratch_dir + "/one.parquet"
    spark.createDataFrame(rows, "doc_id long, text string").coalesce(1).write.parquet(path)
    got = deduplicate(spark, path).collect()
    assert sorted(((r.keep_id or 0, r.copies, r.kept) for r in got)) == [
        (0, 2, False), (0, 2, True), (3, 3, False), (3, 3, False), (3, 3, True), (4, 2, False), (4, 2, True),
    ]


def test_empty_table(spark, documents, scratch_dir):
    path = scratch_dir + "/none.parquet"
    documents(["x"]).where("false").write.parquet(path)
    assert deduplicate(spark, path).count() == 0
