"""Reading the input tables that jobs start from.

Each table is a Parquet dataset named ``<name>.parquet`` in a data folder.
Reads select columns by name, so Parquet scans prune to what a job uses and
filters reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow import schema as S


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging table (``txn_staging``), its ten columns in table order."""
    return read_table(spark, data_dir, "txn_staging").select(*S.STAGING_COLUMNS)


def read_landed_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw warehouse table as a whole-table import landed it (``warehouse_txn``)."""
    return read_table(spark, data_dir, "warehouse_txn").select(*S.STAGING_COLUMNS)


def read_csv_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed CSV files, one row per file: file_id, file_name, landed_at, body.

    One row group holds hundreds of files, so they are dealt out over tasks
    before anything parses them."""
    return read_table(spark, data_dir, "csv_drops").repartition("file_name")


def undo_import_spelling(landed: DataFrame) -> DataFrame:
    """Restore the staging types of a raw table as a whole-table import
    landed it: the whole text value ``null`` means null in every text column
    (values merely containing it stay), and money held as binary doubles
    rounds half up to cents (``discountapplied`` to decimal(5,2)); a value too
    large for its type gives null."""
    from pyspark.sql import functions as F

    from tillflow.functions.numbers import double_to_decimal
    from tillflow.functions.text import null_word_to_null

    exprs = []
    for field in S.STAGING_SCHEMA.fields:
        c = F.col(field.name)
        if field.name in S.TEXT_COLUMNS:
            c = null_word_to_null(c)
        elif field.name in (S.PRICE, S.TOTAL):
            c = double_to_decimal(c, 10, 2)
        elif field.name == S.DISCOUNT:
            c = double_to_decimal(c, 5, 2)
        exprs.append(c.cast(field.dataType).alias(field.name))
    return landed.select(*exprs)
