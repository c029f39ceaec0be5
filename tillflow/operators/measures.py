"""The headline sales measures and reports grouped by one attribute or period.

Measures over clean rows: ``transactions`` counts rows (identical rows count
each), ``customers`` counts distinct customer ids, ``units`` sums quantity and
``revenue`` is the exact decimal sum of the total amount. Group values compare
exactly, so spelling variants are separate groups.

Distinct counts are planned by Spark as a two-level aggregation whose first
level runs map-side, so a customer holding a large share of all rows (such as
a house account) reaches the shuffle once per task, not once per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow import schema as S
from tillflow.operators.cleaning import STAGED_ROWS_SQL


def measures() -> list[Column]:
    """transactions, customers, units and revenue as aggregate expressions."""
    return [
        F.count(F.lit(1)).alias("transactions"),
        F.count_distinct(F.col(S.CUSTOMER)).alias("customers"),
        F.sum(F.col(S.QUANTITY)).cast("bigint").alias("units"),
        F.sum(F.col(S.TOTAL)).alias("revenue"),
    ]


def sales_totals(clean: DataFrame) -> DataFrame:
    """Exactly one row of the measures; on no rows the counts are 0 and revenue null."""
    return clean.agg(*measures()).withColumn("units", F.coalesce(F.col("units"), F.lit(0).cast("bigint")))


def sales_by(clean: DataFrame, *columns: str) -> DataFrame:
    """The measures per distinct value of ``columns``."""
    return clean.groupBy(*columns).agg(*measures())


def sales_by_period(clean: DataFrame, grain: str) -> DataFrame:
    """The measures per ``year``, ``month`` (year and month) or ``day`` (date)."""
    columns = {"year": [S.YEAR], "month": [S.YEAR, S.MONTH], "day": [S.DATE]}[grain]
    return sales_by(clean, *columns)


# Region code and postal code closing a store address, as in "Town, QV 84769".
REGION_PATTERN = r",\s*([A-Z]{2}) ([0-9]{5})\s*$"


def store_region(store: Column) -> Column:
    """The two-letter region code at the end of a store address, or null
    when the address does not end with a region and a five-digit postal code."""
    code = F.regexp_extract(store, REGION_PATTERN, 1)
    return F.when(code != "", code)


def sales_by_region(clean: DataFrame) -> DataFrame:
    """The measures per region code of the store address; addresses without
    one form the null region, so every clean row is counted once."""
    return clean.groupBy(store_region(F.col(S.STORE)).alias("region")).agg(*measures())


def sales_rollup_calendar(clean: DataFrame) -> DataFrame:
    """Measures per (year, month, day) plus month, year and grand subtotals.

    Null marks 'all'; clean rows have no null calendar values, so the marks
    are unambiguous. Subtotal customers are distinct within the subtotal."""
    return clean.rollup(S.YEAR, S.MONTH, S.DAY).agg(*measures())


def sales_cube_category_payment(clean: DataFrame) -> DataFrame:
    """Measures per (category, payment method), per each alone, and in total."""
    return clean.cube(S.CATEGORY, S.PAYMENT).agg(*measures())


# The reports in SQL (DuckDB dialect) over ``txn_staging``, used in tests.
MEASURES_SQL = """
    CAST(count(*) AS BIGINT) AS transactions,
    CAST(count(DISTINCT customerid) AS BIGINT) AS customers,
    CAST(sum(quantity) AS BIGINT) AS units,
    CAST(sum(totalamount) AS DECIMAL(20,2)) AS revenue
"""
SALES_TOTALS_SQL = STAGED_ROWS_SQL + """
SELECT CAST(count(*) AS BIGINT) AS transactions, CAST(count(DISTINCT customerid) AS BIGINT) AS customers,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units, CAST(sum(totalamount) AS DECIMAL(20,2)) AS revenue
FROM clean
"""
SALES_BY_YEAR_SQL = STAGED_ROWS_SQL + f"SELECT TransactionYear, {MEASURES_SQL} FROM clean GROUP BY 1"
SALES_BY_MONTH_SQL = STAGED_ROWS_SQL + f"SELECT TransactionYear, TransactionMonth, {MEASURES_SQL} FROM clean GROUP BY 1, 2"
SALES_BY_DAY_SQL = STAGED_ROWS_SQL + f"SELECT TransactionDateonly, {MEASURES_SQL} FROM clean GROUP BY 1"
SALES_BY_PRODUCT_SQL = STAGED_ROWS_SQL + f"SELECT productid, {MEASURES_SQL} FROM clean GROUP BY 1"
SALES_BY_CATEGORY_SQL = STAGED_ROWS_SQL + f"SELECT productcategory, {MEASURES_SQL} FROM clean GROUP BY 1"
SALES_BY_CUSTOMER_SQL = STAGED_ROWS_SQL + f"SELECT customerid, {MEASURES_SQL} FROM clean GROUP BY 1"
SALES_BY_PAYMENT_METHOD_SQL = STAGED_ROWS_SQL + f"SELECT paymentmethod, {MEASURES_SQL} FROM clean GROUP BY 1"
SALES_BY_STORE_SQL = STAGED_ROWS_SQL + f"SELECT storelocation, {MEASURES_SQL} FROM clean GROUP BY 1"
SALES_BY_REGION_SQL = STAGED_ROWS_SQL + f"""
SELECT nullif(regexp_extract(storelocation, ',\\s*([A-Z]{{2}}) ([0-9]{{5}})\\s*$', 1), '') AS region, {MEASURES_SQL}
FROM clean GROUP BY 1
"""
SALES_ROLLUP_CALENDAR_SQL = STAGED_ROWS_SQL + f"""
SELECT TransactionYear, TransactionMonth, TransactionDay, {MEASURES_SQL}
FROM clean GROUP BY ROLLUP (TransactionYear, TransactionMonth, TransactionDay)
"""
SALES_CUBE_CATEGORY_PAYMENT_SQL = STAGED_ROWS_SQL + f"""
SELECT productcategory, paymentmethod, {MEASURES_SQL}
FROM clean GROUP BY CUBE (productcategory, paymentmethod)
"""
