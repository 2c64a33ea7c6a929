"""Stored tables that grow by loads, each visible only when it is complete.

    root/<table>/load=<n>/attempt=<id>/   what an attempt at load n wrote
    root/commits/                         one row per attempt that finished

An attempt that was lost leaves files that no reader takes, and a load that is
repeated counts once.  Nothing is replaced or removed: where a later load corrects
what earlier ones said about a key, readers take its latest rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctiflow.session import exists

MARKS = ["load", "attempt"]


class Increments:
    """The tables below one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def committed(self, before: int | None = None) -> DataFrame | None:
        """``(load, attempt)``: the attempt that counts for each load."""
        if not exists(self.spark, f"{self.root}/commits"):
            return None
        marks = self.spark.read.parquet(f"{self.root}/commits")
        if before is not None:
            marks = marks.where(F.col("load") < before)
        return marks.groupBy("load").agg(F.min("attempt").alias("attempt"))

    def read(self, table: str, before: int | None = None) -> DataFrame | None:
        """The rows of all loads (before one), with ``load``; None without any."""
        path, marks = f"{self.root}/{table}", self.committed(before)
        if marks is None or not exists(self.spark, path):
            return None
        rows = self.spark.read.option("basePath", path).parquet(path)
        return rows.join(marks, MARKS, "left_semi").drop("attempt")

    def latest(self, table: str, key: list[str]) -> DataFrame:
        """Of every key, the rows that the last load to name it wrote."""
        rows = self.read(table)
        last = rows.groupBy(*key).agg(F.max("load").alias("load"))
        return rows.join(last, [*key, "load"], "left_semi").drop("load")

    def begin(self, number: int | None = None) -> "Load":
        """A new attempt at a load; without a number, at the next one."""
        if number is None:
            marks = self.committed()
            last = None if marks is None else marks.agg(F.max("load")).first()[0]
            number = 0 if last is None else last + 1
        return Load(self, number)


class Load:
    """One attempt at a load.  ``before`` reads what earlier loads left."""

    def __init__(self, tables: Increments, number: int):
        self.tables, self.number, self.attempt = tables, number, "a" + uuid.uuid4().hex

    def before(self, table: str) -> DataFrame | None:
        return self.tables.read(table, self.number)

    def _path(self, table: str) -> str:
        return f"{self.tables.root}/{table}/load={self.number}/attempt={self.attempt}"

    def write(self, table: str, rows: DataFrame) -> DataFrame:
        """Store rows and return them as stored."""
        rows.write.option("compression", "zstd").parquet(self._path(table))
        return self.written(table)

    def written(self, table: str) -> DataFrame:
        """The rows that this attempt stored."""
        return self.tables.spark.read.parquet(self._path(table))

    def commit(self) -> None:
        spark = self.tables.spark
        mark = spark.createDataFrame([(self.number, self.attempt)], "load int, attempt string")
        mark.write.mode("append").parquet(f"{self.tables.root}/commits")
