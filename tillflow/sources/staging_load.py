"""Loading landed CSV files into the staging table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from tillflow import schema as S
from tillflow.plans import catalog
from tillflow.sources import csv_records

log = logging.getLogger(__name__)

STAGING_TABLE = "transactions"


def load_csv_staging(drops: DataFrame, database: str, preview_rows: int = 5) -> DataFrame:
    """Create the staging database and table if absent, append the typed
    records of every landed file (line feeds in store locations made spaces),
    log the table's row count and a short preview, and return the table."""
    spark = drops.sparkSession
    catalog.ensure_database(spark, database)
    name = f"{database}.{STAGING_TABLE}"
    catalog.ensure_table(spark, name, S.STAGING_SCHEMA)
    catalog.write_table(csv_records.staging_rows(drops), name, mode="append")
    table = spark.table(name)
    log.info("%s holds %d rows", name, table.count())
    for row in table.limit(preview_rows).collect():
        log.info("%s", row)
    return table
