"""Sales that cleaning drops, won back where the row itself says what is missing.

A time counts as readable when it has a two-digit year (``3/14/23 9:05``) or an
ISO date (``2023-03-14 09:05``). A missing total follows from price, quantity
and discount, a missing discount from price, quantity and total. A repaired row
never takes the place of a clean sale of the same customer, product and minute.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow import schema as S
from tillflow.functions.timeparse import parse_minute
from tillflow.operators import cleaning

SALE_TIME = "transaction_time"


def usual_time_form(text: Column) -> Column:
    """Time texts with a two-digit year or an ISO date as ``M/d/yyyy H:mm``;
    every other text as it is."""
    short_year = F.regexp_replace(text, "^( *[0-9]{1,2}/[0-9]{1,2})/(?=[0-9]{2} )", "$1/20")
    return F.regexp_replace(short_year, "^ *([0-9]{4})-([0-9]{2})-([0-9]{2}) ", "$2/$3/$1 ")


def missing_total() -> Column:
    """Price x quantity less the discount, half a cent rounded away from zero; null if too large."""
    factor = F.lit(100).cast("decimal(3,0)") - F.col(S.DISCOUNT)
    exact = F.col(S.PRICE) * F.col(S.QUANTITY).cast("decimal(10,0)") * factor * F.expr("0.01BD")
    return F.round(exact, 2).try_cast(S.MONEY)


def missing_discount() -> Column:
    """The percentage by which the total is below price x quantity, rounded
    likewise; null if too large. Whole numbers keep the division exact."""
    full = (F.col(S.PRICE) * 100).cast("decimal(12,0)") * F.col(S.QUANTITY).cast("decimal(10,0)")
    less = (full - (F.col(S.TOTAL) * 100).cast("decimal(12,0)")) * F.lit(20_000)
    hundredths = F.call_function("div", F.abs(less) + full, full * 2) * F.signum(less).cast("long")
    return (hundredths.cast("decimal(20,0)") * F.expr("0.01BD")).try_cast(S.PERCENT)


def recover_rejected_sales(staging: DataFrame) -> DataFrame:
    """Rows that cleaning drops for their time or a missing value, repaired and
    cleaned, with ``transaction_time``, ``time_repaired`` and ``amount_repaired``.

    Clean sales and repaired rows meet in one window over customer, product and
    minute, clean ones first, so the clean rows are neither written nor joined:
    one scan, one shuffle, and at most one row a key and task in it."""
    total, discount = F.col(S.TOTAL), F.col(S.DISCOUNT)
    rows = (
        staging.select(*S.STAGING_COLUMNS)
        .transform(cleaning.flatten_store_newlines)
        .transform(cleaning.keep_positive)
        .withColumn("usual", usual_time_form(F.col(S.TIME)))
        .withColumns(
            {
                SALE_TIME: parse_minute(F.col("usual")),
                "time_repaired": F.col("usual") != F.col(S.TIME),
                "amount_repaired": total.isNull() | discount.isNull(),
                S.TOTAL: F.coalesce(total, missing_total()),
                S.DISCOUNT: F.coalesce(discount, missing_discount()),
            }
        )
        .drop("usual", S.TIME)
        .transform(cleaning.drop_incomplete)
    )
    repaired = F.col("time_repaired") | F.col("amount_repaired")
    # A clean sale only keeps its key taken, so its other columns are neither sorted nor shuffled.
    rows = rows.withColumns({c: F.when(repaired, F.col(c)) for c in S.SURVIVOR_ORDER})
    order = [repaired, *S.SURVIVOR_ORDER, "time_repaired", "amount_repaired"]
    first = F.row_number().over(Window.partitionBy(S.CUSTOMER, S.PRODUCT, SALE_TIME).orderBy(*order))
    survivors = rows.withColumn("nth", first).where("nth = 1").where(repaired)
    dated = cleaning.add_calendar_parts(survivors, SALE_TIME)
    return dated.select(*S.CLEAN_COLUMNS, SALE_TIME, "time_repaired", "amount_repaired")


# The same in SQL (DuckDB dialect) over ``txn_staging``: rejected rows are
# repaired one by one and then compared with the clean ones.
RECOVER_REJECTED_SALES_SQL = cleaning.STAGED_ROWS_SQL + r""",
rejected AS (
    SELECT *, regexp_extract(time_text, '^ *([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{1,2})(?:[^0-9]|$)',
                  ['mo', 'd', 'y', 'h', 'mi']) AS short,
           regexp_extract(time_text, '^ *([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{1,2}):([0-9]{1,2})(?:[^0-9]|$)',
                  ['y', 'mo', 'd', 'h', 'mi']) AS iso,
           CAST(price * 100 AS HUGEINT) * quantity AS full_cents
    FROM parsed
    WHERE transactiondate IS NULL OR customerid IS NULL OR productid IS NULL OR paymentmethod IS NULL
       OR storelocation IS NULL OR productcategory IS NULL OR discountapplied IS NULL OR totalamount IS NULL
),
read_again AS (
    SELECT *, transactiondate IS NULL AS time_repaired,
           (totalamount IS NULL) <> (discountapplied IS NULL) AS amount_repaired,
           full_cents * CAST(10000 - discountapplied * 100 AS HUGEINT) AS total_parts,
           (full_cents - CAST(totalamount * 100 AS HUGEINT)) * 10000 AS discount_parts,
           CASE WHEN transactiondate IS NOT NULL THEN transactiondate
                WHEN short.y <> '' AND TRY_CAST(short.h AS INTEGER) <= 23 AND TRY_CAST(short.mi AS INTEGER) <= 59
                THEN TRY_CAST(printf('20%s-%02d-%02d %02d:%02d:00', short.y, TRY_CAST(short.mo AS INTEGER),
                     TRY_CAST(short.d AS INTEGER), TRY_CAST(short.h AS INTEGER), TRY_CAST(short.mi AS INTEGER)) AS TIMESTAMP)
                WHEN iso.y <> '' AND iso.y <> '0000' AND TRY_CAST(iso.h AS INTEGER) <= 23 AND TRY_CAST(iso.mi AS INTEGER) <= 59
                THEN TRY_CAST(printf('%s-%s-%s %02d:%02d:00', iso.y, iso.mo, iso.d, TRY_CAST(iso.h AS INTEGER),
                     TRY_CAST(iso.mi AS INTEGER)) AS TIMESTAMP) END AS transaction_time
    FROM rejected
),
rounded AS (
    SELECT *, sign(total_parts) * ((2 * abs(total_parts) + 10000) // 20000) AS total_cents,
           sign(discount_parts) * ((2 * abs(discount_parts) + full_cents) // (2 * full_cents)) AS discount_cents
    FROM read_again
),
repaired AS (
    SELECT customerid, productid, quantity, price, paymentmethod, storelocation, productcategory,
           coalesce(discountapplied, CASE WHEN abs(discount_cents) < 100000
               THEN CAST(CAST(discount_cents AS DECIMAL(9,0)) * 0.01 AS DECIMAL(5,2)) END) AS discountapplied,
           coalesce(totalamount, CASE WHEN abs(total_cents) < 10000000000
               THEN CAST(CAST(total_cents AS DECIMAL(12,0)) * 0.01 AS DECIMAL(10,2)) END) AS totalamount,
           transaction_time, time_repaired, amount_repaired
    FROM rounded
),
whole AS (
    SELECT *, row_number() OVER (PARTITION BY customerid, productid, transaction_time
        ORDER BY quantity, price, paymentmethod, storelocation, productcategory, discountapplied, totalamount,
                 time_repaired, amount_repaired) AS nth
    FROM repaired
    WHERE transaction_time IS NOT NULL AND customerid IS NOT NULL AND productid IS NOT NULL AND paymentmethod IS NOT NULL
      AND storelocation IS NOT NULL AND productcategory IS NOT NULL AND discountapplied IS NOT NULL AND totalamount IS NOT NULL
)
SELECT customerid, productid, quantity, price, paymentmethod, storelocation, productcategory, discountapplied, totalamount,
       CAST(year(transaction_time) AS INTEGER) AS TransactionYear, CAST(month(transaction_time) AS INTEGER) AS TransactionMonth,
       CAST(day(transaction_time) AS INTEGER) AS TransactionDay, CAST(transaction_time AS DATE) AS TransactionDateonly,
       transaction_time, time_repaired, amount_repaired
FROM whole
WHERE nth = 1 AND NOT EXISTS (
    SELECT 1 FROM deduplicated c
    WHERE c.customerid = whole.customerid AND c.productid = whole.productid AND c.transactiondate = whole.transaction_time)
"""
