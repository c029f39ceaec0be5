"""Partitioned exports and incremental maintenance of published tables.

Partitioned folders let readers prune to the months or dates they need, and
let writers replace only the partitions that changed: writes use dynamic
partition overwrite (a write option, so no session setting is touched),
which replaces exactly the partitions present in the written rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow import schema as S
from tillflow.operators.cleaning import STAGED_ROWS_SQL


def write_partitioned(df: DataFrame, path: str, columns: list[str], mode: str = "overwrite") -> None:
    """Write ``df`` to ``path`` partitioned by ``columns``; in ``overwrite``
    mode only the partitions present in ``df`` are replaced.

    Rows are gathered by partition, so small partitions get one file each;
    adaptive execution splits a large one over as many tasks as its size needs."""
    (
        df.hint("rebalance", *columns)
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*columns)
        .parquet(path)
    )


def fact_with_month(fact: DataFrame) -> DataFrame:
    """Fact rows with the year and month of their date as partition columns."""
    return fact.withColumns(
        {S.YEAR: F.year(S.DATE).cast("int"), S.MONTH: F.month(S.DATE).cast("int")}
    )


def export_fact_by_month(fact: DataFrame, path: str) -> DataFrame:
    """Write fact rows to one folder per (year, month) under ``path`` and
    return them read back, with the partition columns."""
    write_partitioned(fact_with_month(fact), path, [S.YEAR, S.MONTH])
    schema = fact_with_month(fact).schema  # so that a table without rows reads as empty
    return fact.sparkSession.read.schema(schema).parquet(path).select(*S.FACT_COLUMNS, F.col(S.YEAR).cast("int"), F.col(S.MONTH).cast("int"))


# The exported rows in SQL (DuckDB dialect) over ``txn_staging``, used in tests.

FACT_BY_MONTH_SQL = STAGED_ROWS_SQL + """
SELECT customerid, productid, quantity, price, discountapplied, totalamount, TransactionDateonly,
       TransactionYear, TransactionMonth
FROM clean
"""
