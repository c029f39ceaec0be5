"""Where jobs keep intermediate and published data.

Jobs that run several Spark actions over one intermediate result write it
once and read it back. That cuts the lineage, so a lost executor costs a
re-read of that table instead of a recomputation from the raw input, and
each later action starts from the written rows.

The folder is the cluster's shared checkpoint folder, ``spark.checkpoint.dir``,
read from the session. Only a session on one machine may go without it; the
catalog's warehouse folder is used then.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
SCAN_BYTES = "spark.sql.files.maxPartitionBytes"

#: Folders and databases that this process wrote for its own use.
_intermediates: list[str] = []
_published: list[str] = []


def work_root(spark: SparkSession) -> str:
    """The shared folder for this library's intermediate data."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir") + "/_tillflow_work"
    return root.rstrip("/")


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under :func:`work_root`."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Actions run inside delete their shuffle files when they end. By default
    these stay on the executors' disks until the driver's memory is next cleaned,
    so those of all steps of a job can add up."""
    with _setting(spark, SHUFFLE_CLEANUP, "true"):
        yield


@contextmanager
def small_scans(spark: SparkSession) -> Iterator[None]:
    """Actions run inside read files in pieces of at most 32 MB. For steps that
    sort what a task reads: 128 MB of Parquet, the default, are gigabytes of rows."""
    with _setting(spark, SCAN_BYTES, str(32 << 20)):
        yield


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh shared folder and return it read back."""
    spark = df.sparkSession
    path = fresh_path(spark, label)
    _intermediates.append(path)
    with shuffles_freed(spark):
        df.write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def remove_intermediates(spark: SparkSession, published: bool = False) -> None:
    """Delete what :func:`materialize` wrote in this process and, with
    ``published``, the databases of :func:`publish`. For the end of a run, when
    its results are written elsewhere: DataFrames that still read from these
    tables cannot be computed afterwards."""
    while _intermediates:
        path = spark._jvm.org.apache.hadoop.fs.Path(_intermediates.pop())
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    while published and _published:
        spark.sql(f"DROP DATABASE IF EXISTS `{_published.pop()}` CASCADE")


def fresh_database(spark: SparkSession, label: str) -> str:
    """Create a new database named after ``label`` with its folder under
    :func:`work_root`, and return its name."""
    name = f"tillflow_{label}_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE `{name}` LOCATION '{work_root(spark)}/databases/{name}.db'")
    return name


def publish(df: DataFrame, table: str, label: str | None = None) -> DataFrame:
    """Write ``df`` as managed table ``table`` in a fresh database and return
    the table read back."""
    spark = df.sparkSession
    database = fresh_database(spark, label or table)
    _published.append(database)
    name = f"{database}.{table}"
    df.write.format("parquet").saveAsTable(name)
    return spark.table(name)
