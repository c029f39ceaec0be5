"""A merged clean table from which whole files can be taken back.

The table shows one sale per customer, product and minute: of the first landing
day that reported it, the smallest by the survivor order. Beside it, ``records``
keeps every complete record with its file and landing day, partitioned by date
of sale. Withdrawing a file is then a new choice among the other files' records
on the dates it touched, so sales that it had kept out come back, and no landed
file is parsed again.

Every step can be repeated. A job that stops half-way is finished by running it
again: records stored twice leave one sale, and a file is only noted as merged
once its sales are in the table.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow import schema as S
from tillflow.operators import cleaning
from tillflow.plans.exports import write_partitioned
from tillflow.plans.incremental import MERGED_COLUMNS, TRANSACTION_TIME, keyed_schema, landing_day, read_or_none
from tillflow.plans.workspace import materialize
from tillflow.sources import csv_records

FILE, LANDED_ON = "file_name", "landed_on"


class WithdrawableSales:
    """The merged clean table below the folder ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.table, self.records = f"{root}/table", f"{root}/records"
        self.merged, self.withdrawn = f"{root}/merged_files", f"{root}/withdrawn_files"

    def sales(self) -> DataFrame:
        """The clean rows with ``transaction_time``; none before the first merge."""
        table = read_or_none(self.spark, self.table)
        return self.spark.createDataFrame([], keyed_schema()) if table is None else table.select(*MERGED_COLUMNS)

    def merge(self, drops: DataFrame) -> None:
        """Add landed files that were not merged before. A file is known by its
        name; a withdrawn one stays out, whatever it holds now."""
        new = drops.join(self._names(self.merged), FILE, "left_anti")
        rows = csv_records.staging_rows(new.withColumn(LANDED_ON, landing_day(F.col("landed_at"))), keep=(FILE, LANDED_ON))
        complete = cleaning.parse_transaction_time(cleaning.keep_positive(rows)).where(cleaning.complete_condition(S.STAGING_COLUMNS))
        dated = cleaning.add_calendar_parts(complete.withColumnRenamed(S.TIME, TRANSACTION_TIME), TRANSACTION_TIME)
        records = materialize(dated.select(FILE, LANDED_ON, *MERGED_COLUMNS), "landed-records")
        write_partitioned(records, self.records, [S.DATE], mode="append")
        self._rebuild(records)
        new.select(FILE).distinct().write.mode("append").parquet(self.merged)

    def withdraw(self, files: DataFrame) -> None:
        """Take the files named in column ``file_name`` back out of the table.

        Names that never were merged are ignored, and a second withdrawal leaves
        the table as it is. The same content under another name stays."""
        named = files.select(FILE).join(self._names(self.merged), FILE, "left_semi").distinct()
        new = named.join(self._names(self.withdrawn), FILE, "left_anti")
        materialize(new, "withdrawn").write.mode("append").parquet(self.withdrawn)
        records = read_or_none(self.spark, self.records)
        if records is not None:
            self._rebuild(records.join(named, FILE, "left_semi"))

    def _names(self, path: str) -> DataFrame:
        names = read_or_none(self.spark, path)
        return self.spark.createDataFrame([], T.StructType([T.StructField(FILE, T.StringType())])) if names is None else names

    def _rebuild(self, touching: DataFrame) -> None:
        """Choose the sales anew on all dates that ``touching`` has records of."""
        dates = _dates(touching)
        if not dates:
            return
        records = self.spark.read.parquet(self.records).where(F.col(S.DATE).isin(dates))
        left = records.join(self._names(self.withdrawn), FILE, "left_anti")
        order = [F.col(c) for c in (LANDED_ON, *S.SURVIVOR_ORDER)]
        nth = F.row_number().over(Window.partitionBy(S.CUSTOMER, S.PRODUCT, TRANSACTION_TIME).orderBy(*order))
        chosen = materialize(left.withColumn("nth", nth).where("nth = 1").select(*MERGED_COLUMNS), "chosen-sales")
        write_partitioned(chosen, self.table, [S.DATE])
        # An overwrite by partition leaves alone the dates that it has no rows for.
        for date in set(dates) - set(_dates(chosen)):
            chosen.drop(S.DATE).limit(0).write.mode("overwrite").parquet(f"{self.table}/{S.DATE}={date}")


def _dates(rows: DataFrame) -> list[datetime.date]:
    """The dates of sale in ``rows``: calendar days, so few."""
    return [r[0] for r in rows.select(S.DATE).distinct().collect()]
