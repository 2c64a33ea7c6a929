"""Readers for the landed tables, each with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctiflow import schemas
from ctiflow.session import new_work_dir


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Landed HTTP responses."""
    return _read(spark, path, schemas.PAYLOADS)


def read_watchlist_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of the domain watchlist file."""
    return _read(spark, path, schemas.WATCHLIST_LINES)


def read_collection_runs(spark: SparkSession, path: str) -> DataFrame:
    """The scheduler's run log."""
    return _read(spark, path, schemas.COLLECTION_RUNS)


def read_source_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Collector declarations."""
    return _read(spark, path, schemas.SOURCE_CATALOG)


def without_copies(payloads: DataFrame) -> DataFrame:
    """Each payload of a table that was just read once, however often it was delivered.

    Only ids are shuffled.  Where a payload was delivered twice, the row that lies last
    stays; the list of these is stored, so that the planner knows its size and sends it
    to the payloads while it is small.
    """
    spark = payloads.sparkSession
    here = F.struct("_metadata.file_path", "_metadata.row_index")
    path = new_work_dir(spark, "delivered-again")
    payloads.groupBy("payload_id").agg(F.count(F.lit(1)).alias("n"), F.max(here).alias("stays")).where(
        "n > 1"
    ).select("payload_id", "stays").write.parquet(path)
    again = spark.read.parquet(path)
    placed = payloads.select("*", here.alias("here")).join(again, "payload_id", "left")
    return placed.where("stays IS NULL OR here = stays").select(*payloads.columns)


class Tables:
    """The landed tables of one folder, read lazily with declared schemas.

    ``folder`` holds ``payloads.parquet``, ``watchlist_lines.parquet``,
    ``collection_runs.parquet`` and ``source_catalog.parquet``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    @property
    def payloads(self) -> DataFrame:
        return read_payloads(self.spark, self.path("payloads"))

    @property
    def distinct_payloads(self) -> DataFrame:
        return without_copies(self.payloads)

    @property
    def watchlist_lines(self) -> DataFrame:
        return read_watchlist_lines(self.spark, self.path("watchlist_lines"))

    @property
    def collection_runs(self) -> DataFrame:
        return read_collection_runs(self.spark, self.path("collection_runs"))

    @property
    def source_catalog(self) -> DataFrame:
        return read_source_catalog(self.spark, self.path("source_catalog"))
