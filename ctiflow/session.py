"""Session settings the library relies on, and where jobs keep their state."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every entry point applies.  Dates and times are computed in UTC;
# adaptive execution re-plans joins and aggregations with runtime sizes and
# splits skewed join partitions (a hot feed URL or a much-watched domain).
# Pages go to Python in batches of limited bytes, however long the pages are.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the library's results depend on."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the session (``spark.checkpoint.dir``).  Only when it is unset,
    as in a local session, is a folder under the SQL warehouse directory
    chosen and registered as the checkpoint directory; a cluster, whose
    executors can't read the driver's folders, must set it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = sc.getConf().get("spark.checkpoint.dir", None)
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
    if not current and not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not current:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        current = warehouse.rstrip("/") + "/_ctiflow_checkpoints"
        sc.setCheckpointDir(current)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return current


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def _found(spark: SparkSession, path: str):
    """A path's Hadoop file system and the path as that system takes it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through Hadoop's file system API."""
    fs, hpath = _found(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder, through Hadoop's file system API."""
    fs, hpath = _found(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


