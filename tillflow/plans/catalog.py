"""Catalog operations: databases, typed empty tables, managed-table writes.

Tables are managed Parquet tables in the session's catalog. Writes use
Spark's commit protocol, so a task lost with its executor leaves no partial
files behind; the write of one table is all or nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

WRITE_MODES = ("errorifexists", "overwrite", "append")


def ensure_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create database ``name`` if absent (at ``location`` when given)."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{where}")


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def leftover_location(spark: SparkSession, name: str) -> str | None:
    """The default folder of table ``database.table`` when it holds files but
    the catalog has no such table, as a write that was killed leaves it."""
    database, table = name.split(".")
    if table_exists(spark, name):
        return None
    folder = f"{spark.catalog.getDatabase(database).locationUri}/{table}"
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return folder if files.exists(path) and len(files.listStatus(path)) else None


def _files_without_owner(spark: SparkSession, name: str) -> str | None:
    """The folder of ``name`` when dropping the table would leave its files:
    a killed write left them, or the table was declared on such files before."""
    if table_exists(spark, name) and spark.catalog.getTable(name).tableType == "EXTERNAL":
        return spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first().data_type
    return leftover_location(spark, name)


def ensure_table(spark: SparkSession, name: str, schema: T.StructType) -> None:
    """Create the empty Parquet table ``name`` with ``schema`` if absent."""
    if not table_exists(spark, name):
        spark.createDataFrame([], schema).write.format("parquet").saveAsTable(name)


def write_table(df: DataFrame, name: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> None:
    """Write ``df`` as the managed Parquet table ``name``.

    ``errorifexists`` (the default) fails when the table exists, ``overwrite``
    replaces it and ``append`` adds rows. ``overwrite`` also replaces what a
    killed write left in the table's folder."""
    if mode not in WRITE_MODES:
        raise ValueError(f"unknown write mode {mode!r}; use one of {WRITE_MODES}")
    spark = df.sparkSession
    if mode == "overwrite" and not partition_by and (folder := _files_without_owner(spark, name)):
        # Spark refuses to create a managed table over files, so the table is declared on them and then overwritten.
        if not table_exists(spark, name) or spark.table(name).schema != df.schema:
            spark.sql(f"DROP TABLE IF EXISTS {name}")
            spark.catalog.createTable(name, path=folder, source="parquet", schema=df.schema)
        df.write.insertInto(name, overwrite=True)
        return
    writer = df.write.format("parquet").mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Every column of catalog table ``name``."""
    return spark.table(name)


def land_raw(df: DataFrame, name: str, mode: str = "errorifexists") -> None:
    """Write an imported table with lower-case column names."""
    write_table(df.toDF(*[c.lower() for c in df.columns]), name, mode)


def row_count_frame(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    """A (table_name, row_count) frame from a short list of counts."""
    schema = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())])
    return spark.createDataFrame(counts, schema)
