"""Returned items and the sales behind them.

Cleaning keeps sales only. Here returns (rows with a negative quantity) pass
the same rules, and each finds the latest earlier sale of the same customer and
product: a backward as-of join in one pass over sales and returns together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow import schema as S
from tillflow.operators import cleaning
from tillflow.operators.cleaning import STAGED_ROWS_SQL

ITEM = [S.CUSTOMER, S.PRODUCT]


def match_returns_to_sales(staging: DataFrame) -> DataFrame:
    """One row per return with the latest sale of the same customer and
    product at an earlier minute; the sale's columns are null where none is.

    The pass runs per customer, product and day, so a customer with a large
    share of all rows is spread over as many tasks as there are days. What a
    day begins with, the last sale of the days before, comes from one row per
    customer, product and day."""
    day = F.to_date(S.TIME).alias("day")
    returned = (F.col(S.QUANTITY) < 0).alias("returned")
    rows = (
        staging.select(*S.STAGING_COLUMNS)
        .transform(cleaning.flatten_store_newlines)
        .filter((F.col(S.QUANTITY) != 0) & (F.col(S.PRICE) > 0))
        .transform(cleaning.parse_transaction_time)
        .transform(cleaning.drop_incomplete)
        .select("*", day, returned)
        .transform(cleaning.deduplicate, [*S.DEDUP_KEY, "returned"])
    )
    sale = F.struct(*(F.col(c) for c in (S.TIME, S.STORE, S.QUANTITY, S.TOTAL)))
    rows = rows.withColumn("sale", F.when(~F.col("returned"), sale))
    # In one minute returns come first, so they do not see its sale.
    so_far = Window.partitionBy(*ITEM, "day").orderBy(S.TIME, F.desc("returned"))
    returns = rows.withColumn("same_day", F.last("sale", ignorenulls=True).over(so_far)).filter("returned")
    earlier = Window.partitionBy(*ITEM).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(*ITEM, "day").agg(F.max_by("sale", F.when(~F.col("returned"), F.col(S.TIME))).alias("sale"))
    days = days.select(*ITEM, "day", F.last("sale", ignorenulls=True).over(earlier).alias("days_before"))
    found = F.coalesce("same_day", "days_before")
    return returns.join(days, [*ITEM, "day"]).select(
        *ITEM,
        F.col(S.TIME).alias("return_time"),
        S.CATEGORY,
        F.col(S.STORE).alias("return_store"),
        F.col(S.QUANTITY).alias("return_quantity"),
        F.col(S.TOTAL).alias("return_total"),
        found[S.TIME].alias("sale_time"),
        found[S.STORE].alias("sale_store"),
        found[S.QUANTITY].alias("sale_quantity"),
        found[S.TOTAL].alias("sale_total"),
        F.extract(F.lit("DAY"), F.col(S.TIME) - found[S.TIME]).cast("int").alias("days_to_return"),
    )


# The same in SQL (DuckDB dialect) over ``txn_staging``, used in tests.
MATCH_RETURNS_TO_SALES_SQL = f"""
WITH sales AS ({STAGED_ROWS_SQL} SELECT * FROM deduplicated),
returns AS ({STAGED_ROWS_SQL.replace("quantity > 0", "quantity < 0")} SELECT * FROM deduplicated)
SELECT r.customerid, r.productid, r.transactiondate AS return_time, r.productcategory,
       r.storelocation AS return_store, r.quantity AS return_quantity, r.totalamount AS return_total,
       s.transactiondate AS sale_time, s.storelocation AS sale_store, s.quantity AS sale_quantity,
       s.totalamount AS sale_total,
       CAST(floor(date_diff('minute', s.transactiondate, r.transactiondate) / 1440) AS INTEGER) AS days_to_return
FROM returns r ASOF LEFT JOIN sales s
  ON r.customerid = s.customerid AND r.productid = s.productid AND r.transactiondate > s.transactiondate
"""
