"""Data-quality reports over staging and clean rows."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow import schema as S
from tillflow.operators.cleaning import STAGED_ROWS_SQL
from tillflow.functions.text import normalize_spelling


def duplicate_key_groups(complete: DataFrame) -> DataFrame:
    """Keys (customer, product, parsed minute) held by two or more complete rows,
    with the row count and the number of distinct whole rows among them."""
    others = [c for c in S.STAGING_COLUMNS if c not in S.DEDUP_KEY]
    return (
        complete.groupBy(*S.DEDUP_KEY)
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(*[F.col(c) for c in others]).alias("distinct_rows"))
        .filter(F.col("rows") >= 2)
    )


def total_amount_mismatches(clean: DataFrame) -> DataFrame:
    """Clean rows whose total differs from price x quantity x (100 - discount)
    / 100, computed exactly and rounded half up to cents."""
    exact = F.col(S.PRICE) * F.col(S.QUANTITY) * (F.lit(100) - F.col(S.DISCOUNT)) * F.lit(Decimal("0.01"))
    expected = F.round(exact, 2).cast(S.SUM_MONEY)
    return (
        clean.withColumn("expected_total", expected)
        .filter(F.col(S.TOTAL) != F.col("expected_total"))
        .select(
            S.CUSTOMER,
            S.PRODUCT,
            S.DATE,
            S.QUANTITY,
            S.PRICE,
            S.DISCOUNT,
            S.TOTAL,
            "expected_total",
            (F.col(S.TOTAL) - F.col("expected_total")).cast("decimal(21,2)").alias("difference"),
        )
    )


def text_variant_report(clean: DataFrame, columns: tuple[str, ...] = (S.CATEGORY, S.PAYMENT)) -> DataFrame:
    """Spellings that differ only in case or white space from another spelling
    in the same column, with their transactions."""
    reports = []
    for column in columns:
        variants = clean.groupBy(F.col(column).alias("variant")).agg(F.count(F.lit(1)).alias("transactions"))
        variants = variants.withColumn("normalized", normalize_spelling(F.col("variant")))
        spellings = F.count(F.lit(1)).over(Window.partitionBy("normalized"))
        reports.append(
            variants.withColumn("__spellings", spellings)
            .filter(F.col("__spellings") >= 2)
            .select(F.lit(column).alias("column_name"), "normalized", "variant", "transactions")
        )
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


# The reports in SQL (DuckDB dialect) over ``txn_staging``, used in tests.
DUPLICATE_KEY_GROUPS_SQL = STAGED_ROWS_SQL + """
SELECT customerid, productid, transactiondate, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT (quantity, price, paymentmethod, storelocation, productcategory, discountapplied,
                            totalamount)) AS BIGINT) AS distinct_rows
FROM complete GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""
TOTAL_AMOUNT_MISMATCHES_SQL = STAGED_ROWS_SQL + """
, checked AS (
    SELECT *, CAST(round(price * quantity * (100 - discountapplied) * 0.01, 2) AS DECIMAL(20,2)) AS expected_total
    FROM clean
)
SELECT customerid, productid, TransactionDateonly, quantity, price, discountapplied, totalamount, expected_total,
       CAST(totalamount - expected_total AS DECIMAL(21,2)) AS difference
FROM checked WHERE totalamount <> expected_total
"""
TEXT_VARIANT_REPORT_SQL = STAGED_ROWS_SQL + r"""
, variants AS (
    SELECT 'productcategory' AS column_name, productcategory AS variant, CAST(count(*) AS BIGINT) AS transactions
    FROM clean GROUP BY 2
    UNION ALL
    SELECT 'paymentmethod', paymentmethod, CAST(count(*) AS BIGINT) FROM clean GROUP BY 2
), normalized AS (
    SELECT *, lower(trim(regexp_replace(variant, '\s+', ' ', 'g'))) AS normalized FROM variants
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY column_name, normalized) AS spellings FROM normalized
)
SELECT column_name, normalized, variant, transactions FROM counted WHERE spellings >= 2
"""
