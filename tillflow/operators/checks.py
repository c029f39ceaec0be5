"""Checks a person runs after a load: row counts and a repeatable preview."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One (table_name, row_count) row per named table; repeated rows count each time."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows ordered ascending by every column, nulls first.

    Plans as ``TakeOrderedAndProject``: each task keeps its own ``n`` first
    rows and one task merges them, with no full sort."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in df.columns]).limit(n)


# The checks in SQL (DuckDB dialect) over ``txn_staging``, used in tests.
STAGING_ROWS_SQL = "SELECT * FROM txn_staging"
ROW_COUNTS_SQL = """
SELECT 'transactions' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM txn_staging
UNION ALL SELECT 'transactions_raw', CAST(count(*) AS BIGINT) FROM txn_staging
"""
PREVIEW_ROWS_SQL = """
SELECT * FROM txn_staging
ORDER BY customerid NULLS FIRST, productid NULLS FIRST, quantity NULLS FIRST, price NULLS FIRST,
         transactiondate NULLS FIRST, paymentmethod NULLS FIRST, storelocation NULLS FIRST,
         productcategory NULLS FIRST, discountapplied NULLS FIRST, totalamount NULLS FIRST
LIMIT 5
"""
