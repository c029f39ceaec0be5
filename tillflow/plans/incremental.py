"""Incremental maintenance from landed files.

``merge_new_transactions`` merges landed files by landing day into a keyed
clean table, inserting only transactions whose key is new, and records
processed days so a rerun is a no-op. ``add_records`` keeps a fact
table partitioned by date current by rewriting only the dates that new
records touch.

Both tables are partitioned by date. The key of a transaction includes its
minute, so its date is part of the key: the anti-join against existing keys
and the rebuild of touched dates read only the partitions of the dates in
play (Spark prunes the others, statically or dynamically).
"""

from __future__ import annotations

import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow import schema as S
from tillflow.functions.timeparse import parse_minute
from tillflow.operators import cleaning, star
from tillflow.plans.exports import write_partitioned
from tillflow.plans.workspace import materialize
from tillflow.sources import csv_records

TRANSACTION_TIME = "transaction_time"
#: The landing day (UTC) of a file.
BATCH_DATE = "batch_date"
MERGED_COLUMNS = S.CLEAN_COLUMNS + [TRANSACTION_TIME]


def landing_day(landed_at: Column) -> Column:
    """UTC calendar date of a landing instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(landed_at) / F.lit(86400)).cast("int"))


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None where there is none or it has no rows yet.
    A table that cannot be read is an error, not an absent one."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def merge_new_transactions(drops: DataFrame, table_path: str, log_path: str) -> DataFrame:
    """Merge landed files into the keyed clean table at ``table_path``, by
    landing day (UTC) in date order.

    A sale is taken from the first day that reported it, the smallest of that
    day by the survivor order, and inserted only if the table holds no row with
    its customer, product and minute. All days that the log at ``log_path`` does
    not list are merged in one pass, so the work grows with the records and not
    with the days. They are logged after their rows, so a rerun skips them; days
    interrupted between the two writes insert nothing the second time, because
    their rows are then already present. Returns the table read back."""
    spark = drops.sparkSession
    dated = drops.withColumn(BATCH_DATE, landing_day(F.col("landed_at")))
    log = read_or_none(spark, log_path)
    if log is not None:
        dated = dated.join(F.broadcast(log), BATCH_DATE, "left_anti")
    # One entry per landing day: bounded by the calendar, not by the data.
    days = dated.select(BATCH_DATE).distinct().collect()
    if days:
        _insert_new(first_reported(csv_records.staging_rows(dated, keep=(BATCH_DATE,))), table_path)
        marker = spark.createDataFrame(days, T.StructType([T.StructField(BATCH_DATE, T.DateType())]))
        marker.coalesce(1).write.mode("append").parquet(log_path)
    merged = read_or_none(spark, table_path)
    if merged is None:
        return spark.createDataFrame([], keyed_schema())
    return merged.select(*MERGED_COLUMNS)


def first_reported(records: DataFrame) -> DataFrame:
    """The clean row of each customer, product and minute from the first
    ``batch_date`` that has a complete record of it."""
    complete = (
        records.transform(cleaning.keep_positive)
        .transform(cleaning.parse_transaction_time)
        .filter(cleaning.complete_condition(S.STAGING_COLUMNS))
    )
    rows = cleaning.deduplicate(complete, order=[BATCH_DATE, *S.SURVIVOR_ORDER])
    return cleaning.add_calendar_parts(rows.withColumnRenamed(S.TIME, TRANSACTION_TIME), TRANSACTION_TIME).select(*MERGED_COLUMNS)


def _insert_new(rows: DataFrame, table_path: str) -> None:
    """Append the rows whose key the table does not hold."""
    existing = read_or_none(rows.sparkSession, table_path)
    if existing is not None:
        rows = materialize(rows, "merge-batch")
        keys = [S.CUSTOMER, S.PRODUCT, TRANSACTION_TIME, S.DATE]
        # A key's date is part of the key: only the batch's own dates (calendar days, so few) are read.
        dates = [r[0] for r in rows.select(S.DATE).distinct().collect()]
        rows = rows.join(existing.filter(F.col(S.DATE).isin(dates)).select(*keys), keys, "left_anti")
    write_partitioned(rows, table_path, [S.DATE], mode="append")


def keyed_schema() -> T.StructType:
    clean_types = {
        S.YEAR: T.IntegerType(),
        S.MONTH: T.IntegerType(),
        S.DAY: T.IntegerType(),
        S.DATE: T.DateType(),
        TRANSACTION_TIME: T.TimestampNTZType(),
    }
    staging = {f.name: f.dataType for f in S.STAGING_SCHEMA.fields}
    return T.StructType([T.StructField(c, clean_types.get(c) or staging[c]) for c in MERGED_COLUMNS])


def fact_of_records(staging: DataFrame) -> DataFrame:
    """The fact rows (clean rows, fact projection) of typed staging rows."""
    return star.fact_retail(cleaning.clean_transactions(staging))


def add_records(staging: DataFrame, records_path: str, fact_path: str) -> list[datetime.date]:
    """Keep new typed records by the date of their sale, and bring the fact
    table partitioned by date up to date. Returns the dates rebuilt.

    Only the partitions of the new records' dates are read and rewritten, in
    both tables; the files of earlier records are never parsed again. Records
    whose time does not parse have no date and no fact. Adding records again,
    as after a stop, changes no fact, since copies leave one row."""
    spark, date = staging.sparkSession, F.to_date(parse_minute(F.col(S.TIME)))
    dated = materialize(staging.withColumn(S.DATE, date).filter(F.col(S.DATE).isNotNull()), "dated-records")
    touched = [r[0] for r in dated.select(S.DATE).distinct().collect()]  # calendar days, so few
    write_partitioned(dated, records_path, [S.DATE], mode="append")
    records = spark.read.schema(dated.schema).parquet(records_path).filter(F.col(S.DATE).isin(touched))
    write_partitioned(fact_of_records(records), fact_path, [S.DATE])
    return touched


def read_fact_by_date(spark: SparkSession, fact_path: str) -> DataFrame:
    """The fact table; without rows while no record was clean."""
    types = {f.name: f.dataType for f in keyed_schema().fields}
    schema = T.StructType([T.StructField(c, types[c]) for c in S.FACT_COLUMNS])
    return spark.read.schema(schema).parquet(fact_path).select(*S.FACT_COLUMNS)
