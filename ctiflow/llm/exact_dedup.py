"""Exact duplicates among documents that keep arriving.

Documents are read as a stream.  Its state, on disk and without expiry, has an entry
for every text seen so far: a digest, the id that stays, where that document's
content lies, and the number of copies.  Texts are not kept.  A run reads what is new
since the last one and then gives every document its entry.

Where a digest was hit twice, the whole texts are compared, so that different ones
never count as copies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ctiflow.session import is_folder, new_work_dir

from .common import text_or_empty, written

# Digests of repeated texts up to which each task gets them all (32 bytes each).
FEW = 1_000_000

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # A trigger then uploads what it changed instead of whole files, and the stores of
    # an executor share one limit of memory.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "200",
    # Each partition of the state is a store; small ones don't reserve disk ahead.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


@contextmanager
def settings(spark: SparkSession, wanted: dict[str, str]) -> Iterator[None]:
    before = {key: spark.conf.get(key, None) for key in wanted}
    try:
        for key, value in wanted.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def content(text: str) -> Column:
    """What two equal texts have in common: all but the case of A to Z."""
    return F.translate(text_or_empty(text), ascii_uppercase, ascii_lowercase)


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def located(docs: DataFrame, key: str) -> Column:
    """A row's id and where it lies: the greatest of equal texts stays."""
    return F.struct(
        F.col(key).alias("id"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    )


def follow(
    spark: SparkSession,
    path: str,
    store: str,
    text: str = "text",
    key: str = "doc_id",
    digest: Callable[[Column], Column] = sha256,
    files_per_trigger: int | None = None,
) -> None:
    """Take all documents that arrived since the last call into the state.

    ``path`` is a Parquet file or a folder of them; ``store`` is the state's own
    folder, which executors share.  A call that is interrupted is made up for by the
    next one.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if not is_folder(spark, path):
        path, name = path.rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
    arriving = reader.parquet(path)
    entries = (
        arriving.select(digest(content(text)).alias("digest"), located(arriving, key).alias("kept"))
        .groupBy("digest")
        .agg(F.max("kept").alias("kept"), F.count(F.lit(1)).alias("copies"))
    )

    def add(changed: DataFrame, batch: int) -> None:
        changed.write.mode("append").parquet(f"{store}/entries")

    with settings(spark, STATE_SETTINGS):
        query = (
            entries.writeStream.outputMode("update")
            .option("checkpointLocation", f"{store}/progress")
            .foreachBatch(add)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()


def entries_of(spark: SparkSession, store: str) -> DataFrame:
    """The latest entry of every digest: ``kept`` and ``copies``.

    Both only grow, so a change that was written twice does no harm.
    """
    changes = spark.read.parquet(f"{store}/entries")
    return changes.groupBy("digest").agg(F.max("kept").alias("kept"), F.max("copies").alias("copies"))


def shared_digests(docs: DataFrame, entries: DataFrame) -> DataFrame:
    """The digests that different texts share, from comparing all that were hit.

    ``docs`` has ``digest`` and ``content``.  Copies within a task leave it as one row.
    """
    hit = written(entries.where("copies > 1").select("digest"), "hit-digests")
    if hit.count() <= FEW:
        docs = docs.join(F.broadcast(hit), "digest", "left_semi")
    different = docs.groupBy("digest", "content").agg(F.count(F.lit(1)).alias("n"))
    return written(
        different.groupBy("digest").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("digest"),
        "shared-digests",
    )


def deduplicate(
    spark: SparkSession,
    path: str,
    store: str | None = None,
    text: str = "text",
    key: str = "doc_id",
    digest: Callable[[Column], Column] = sha256,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Every document of ``path`` with the one that stays of its copies.

    Texts are equal if they differ at most in the case of A to Z; null counts as
    empty.  Of equal texts the row with the greatest id stays; of rows that share it,
    and among those without an id, the last by file and place.  Columns other than
    ``text`` and ``key`` don't matter.  ``store`` keeps the state for later calls; by
    default it is new.

    Returns ``id``, ``keep_id``, ``copies`` (rows with this text), ``kept`` (true for
    one row of each text), ``digest`` and ``keep_file`` and ``keep_row``, where the
    content that stays lies.
    """
    store = store or new_work_dir(spark, "exact-copies")
    follow(spark, path, store, text, key, digest, files_per_trigger)
    entries = written(entries_of(spark, store), "latest-entries")
    docs = spark.read.parquet(path)
    docs = docs.select(
        located(docs, key).alias("here"), digest(content(text)).alias("digest"), content(text).alias("content")
    )
    shared = shared_digests(docs.select("digest", "content"), entries)
    found = docs.select("here", "digest").join(entries, "digest")
    if not shared.isEmpty():
        apart = docs.join(shared, "digest")
        by_text = apart.groupBy("digest", "content").agg(
            F.max("here").alias("kept"), F.count(F.lit(1)).alias("copies")
        )
        found = found.join(shared, "digest", "left_anti").unionByName(
            apart.join(by_text, ["digest", "content"]).drop("content")
        )
    return found.select(
        F.col("here.id").alias("id"),
        F.col("kept.id").alias("keep_id"),
        "copies",
        (F.col("here") == F.col("kept")).alias("kept"),
        "digest",
        F.col("kept.file").alias("keep_file"),
        F.col("kept.row").alias("keep_row"),
    )
