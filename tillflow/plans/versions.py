"""Tables that readers see change all at once.

Each table keeps its rows in parts, and one log says which parts count. Readers
use views that look the parts up in the log. Parts are written first and take as
long as they take; a single small file then enters them in the log. So a job that
stops anywhere leaves readers with what they had, its unlisted parts are never
read, and running it again needs no clean-up.

Two kinds of views follow from that: a warehouse shows the parts of its newest
version, a table that grows shows all listed parts. Older versions stay on disk
until their partitions are dropped (``ALTER TABLE ... DROP PARTITION``).
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow import schema as S
from tillflow.operators import cleaning, star
from tillflow.plans import catalog
from tillflow.plans.warehouse import CLEAN, DIM_CUSTOMER, DIM_DATE, DIM_PRODUCT, FACT, RAW
from tillflow.plans.workspace import small_scans
from tillflow.sources import csv_records
from tillflow.sources.staging_load import STAGING_TABLE

VERSIONS = "warehouse_versions"
LOADED_FILES = "loaded_files"

log = logging.getLogger(__name__)


def _parts(database: str, table: str) -> str:
    return f"`{database}`.`{table}_parts`"


def write_part(rows: DataFrame, database: str, table: str, part: str) -> DataFrame:
    """Write ``rows`` as one part of a table and return them read back. Readers
    do not see the part until a log lists it."""
    spark, name = rows.sparkSession, _parts(database, table)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}, part string) USING parquet PARTITIONED BY (part)")
    rows.withColumn("part", F.lit(part)).write.insertInto(name)
    return spark.table(name).where(F.col("part") == part).drop("part")


def _append_to_log(entries: DataFrame, database: str, table: str) -> None:
    """Add entries to a log in one file, so all of them count or none."""
    entries.coalesce(1).write.insertInto(f"`{database}`.`{table}`")


def build_version(staging: DataFrame, database: str, progress: Callable[[str], None] = log.info) -> None:
    """Build all six warehouse tables from staging rows and switch readers of
    ``database`` over to them at once. ``progress`` is told each table written."""
    spark, version = staging.sparkSession, uuid.uuid4().hex
    catalog.ensure_database(spark, database)
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.{VERSIONS} (version string, nth long) USING parquet")

    def write(table: str, rows: DataFrame) -> DataFrame:
        written = write_part(rows, database, table, version)
        progress(table)
        return written

    raw = write(RAW, cleaning.flatten_store_newlines(staging.select(*S.STAGING_COLUMNS)))
    with small_scans(spark):
        clean = write(CLEAN, cleaning.clean_transactions(raw))
    derived = {FACT: star.fact_retail, DIM_CUSTOMER: star.dim_customer, DIM_PRODUCT: star.dim_product, DIM_DATE: star.dim_date}
    for table, project in derived.items():
        write(table, project(clean))
    for table in (RAW, CLEAN, *derived):
        _show(spark, database, table, f"part = (SELECT max_by(version, nth) FROM `{database}`.{VERSIONS})")
    last = spark.table(f"`{database}`.{VERSIONS}").agg(F.coalesce(F.max("nth"), F.lit(0))).first()[0]
    _append_to_log(spark.createDataFrame([(version, last + 1)], "version string, nth long"), database, VERSIONS)


def _show(spark: SparkSession, database: str, table: str, listed: str) -> None:
    """Create the view under which readers find the listed parts, if absent."""
    columns = ", ".join(f"`{c}`" for c in spark.table(_parts(database, table)).columns if c != "part")
    spark.sql(f"CREATE VIEW IF NOT EXISTS `{database}`.`{table}` AS SELECT {columns} FROM {_parts(database, table)} WHERE {listed}")


def load_new_files(drops: DataFrame, database: str, existing: DataFrame | None = None) -> DataFrame:
    """Append the records of files that were not loaded before to the staging
    table of ``database`` and return the table.

    ``existing`` rows fill the staging table when it is new. A file is known by
    its name, and it is entered in the log of loaded files together with its
    records or not at all. So loading a folder twice adds nothing, also when
    the first load stopped half-way."""
    spark = drops.sparkSession
    catalog.ensure_database(spark, database)
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.{LOADED_FILES} (part string, file_name string) USING parquet")
    loaded = spark.table(f"`{database}`.{LOADED_FILES}")
    if existing is not None and loaded.isEmpty():
        part = uuid.uuid4().hex
        write_part(cleaning.flatten_store_newlines(existing.select(*S.STAGING_COLUMNS)), database, STAGING_TABLE, part)
        _append_to_log(spark.createDataFrame([(part, None)], "part string, file_name string"), database, LOADED_FILES)
    new = drops.join(spark.table(f"`{database}`.{LOADED_FILES}").select("file_name"), "file_name", "left_anti")
    if not new.select("file_name").isEmpty():
        part = uuid.uuid4().hex
        write_part(csv_records.staging_rows(new), database, STAGING_TABLE, part)
        _append_to_log(new.select(F.lit(part).alias("part"), "file_name"), database, LOADED_FILES)
    elif existing is None and loaded.isEmpty():
        write_part(spark.createDataFrame([], S.STAGING_SCHEMA), database, STAGING_TABLE, "none")
    _show(spark, database, STAGING_TABLE, f"part IN (SELECT part FROM `{database}`.{LOADED_FILES})")
    return spark.table(f"`{database}`.`{STAGING_TABLE}`")


def warehouse_from_files(drops: DataFrame, database: str, existing: DataFrame | None = None) -> DataFrame:
    """Load new CSV files into the staging table, rebuild the warehouse from all
    staging rows, log both row counts and return the clean table."""
    spark = drops.sparkSession
    staging = load_new_files(drops, database, existing)
    build_version(staging, database)
    for table in (STAGING_TABLE, RAW):
        log.info("%s.%s holds %d rows", database, table, spark.table(f"`{database}`.`{table}`").count())
    return spark.table(f"`{database}`.`{CLEAN}`")
