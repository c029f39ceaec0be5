"""Mix reports: shares, discount use and price bands over clean rows."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow import schema as S
from tillflow.operators.cleaning import STAGED_ROWS_SQL


def discount_by_category(clean: DataFrame) -> DataFrame:
    """Per category: transactions, share with a discount, mean discount in
    percent points, and revenue. Discounts above 100 are taken as they are."""
    return clean.groupBy(S.CATEGORY).agg(
        F.count(F.lit(1)).alias("transactions"),
        (F.count_if(F.col(S.DISCOUNT) > 0) / F.count(F.lit(1))).cast("double").alias("discounted_share"),
        # Exact decimal sum, one division: the same double whatever the
        # order in which partitions are combined.
        (F.sum(S.DISCOUNT).cast("double") / F.count(F.lit(1))).alias("avg_discount"),
        F.sum(S.TOTAL).alias("revenue"),
    )


# Lower bounds of the unit-price bands; each band runs to the next bound
# (excluded), the last one without an upper bound.
PRICE_BAND_BOUNDS = ["0", "10", "25", "50", "100", "250", "500"]


def price_bands(spark: SparkSession) -> DataFrame:
    """The fixed band table: band_lower, band_upper (null for the last band)."""
    lows = [Decimal(b) for b in PRICE_BAND_BOUNDS]
    highs = lows[1:] + [None]
    schema = T.StructType([T.StructField("band_lower", S.MONEY), T.StructField("band_upper", S.MONEY)])
    return spark.createDataFrame(list(zip(lows, highs)), schema)


def price_band_histogram(clean: DataFrame) -> DataFrame:
    """Transactions, units and revenue per unit-price band; every band appears,
    empty ones with zeros."""
    price = F.col(S.PRICE)
    band = F.lit(None).cast(S.MONEY)
    for low in PRICE_BAND_BOUNDS:
        band = F.when(price >= F.lit(Decimal(low)).cast(S.MONEY), F.lit(Decimal(low)).cast(S.MONEY)).otherwise(band)
    counted = clean.groupBy(band.alias("band_lower")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum(S.QUANTITY).cast("bigint").alias("units"),
        F.sum(S.TOTAL).alias("revenue"),
    )
    bands = price_bands(clean.sparkSession)
    # The band table has a fixed seven rows, so broadcasting it is bounded.
    return F.broadcast(bands).join(counted, "band_lower", "left").select(
        "band_lower",
        "band_upper",
        F.coalesce("transactions", F.lit(0).cast("bigint")).alias("transactions"),
        F.coalesce("units", F.lit(0).cast("bigint")).alias("units"),
        F.coalesce("revenue", F.lit(Decimal("0.00")).cast(S.SUM_MONEY)).alias("revenue"),
    )


def payment_mix_by_store(clean: DataFrame) -> DataFrame:
    """Per (store, payment method): transactions and share of the store's rows."""
    pairs = clean.groupBy(S.STORE, S.PAYMENT).agg(F.count(F.lit(1)).alias("transactions"))
    store_total = F.sum("transactions").over(Window.partitionBy(S.STORE))
    return pairs.withColumn("share", (F.col("transactions") / store_total).cast("double"))


def category_share_by_month(clean: DataFrame) -> DataFrame:
    """Per (month, category): revenue and its share of the month's revenue
    (null when the month's revenue is zero)."""
    cells = clean.groupBy(S.YEAR, S.MONTH, S.CATEGORY).agg(F.sum(S.TOTAL).alias("revenue"))
    month_total = F.sum("revenue").over(Window.partitionBy(S.YEAR, S.MONTH)).cast("double")
    share = F.when(month_total != 0, F.col("revenue").cast("double") / month_total)
    return cells.withColumn("share", share)


# The reports in SQL (DuckDB dialect) over ``txn_staging``, used in tests.
DISCOUNT_BY_CATEGORY_SQL = STAGED_ROWS_SQL + """
SELECT productcategory, CAST(count(*) AS BIGINT) AS transactions,
       CAST(count(*) FILTER (WHERE discountapplied > 0) AS DOUBLE) / count(*) AS discounted_share,
       CAST(sum(discountapplied) AS DOUBLE) / count(*) AS avg_discount,
       CAST(sum(totalamount) AS DECIMAL(20,2)) AS revenue
FROM clean GROUP BY productcategory
"""
PRICE_BAND_HISTOGRAM_SQL = STAGED_ROWS_SQL + """
, bands(band_lower, band_upper) AS (
    VALUES (0, 10), (10, 25), (25, 50), (50, 100), (100, 250), (250, 500), (500, NULL)
)
SELECT CAST(b.band_lower AS DECIMAL(10,2)) AS band_lower, CAST(b.band_upper AS DECIMAL(10,2)) AS band_upper,
       CAST(count(c.price) AS BIGINT) AS transactions, CAST(coalesce(sum(c.quantity), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(c.totalamount), 0) AS DECIMAL(20,2)) AS revenue
FROM bands b LEFT JOIN clean c
  ON c.price >= b.band_lower AND (b.band_upper IS NULL OR c.price < b.band_upper)
GROUP BY 1, 2
"""
PAYMENT_MIX_BY_STORE_SQL = STAGED_ROWS_SQL + """
, pairs AS (
    SELECT storelocation, paymentmethod, CAST(count(*) AS BIGINT) AS transactions FROM clean GROUP BY 1, 2
)
SELECT *, CAST(transactions AS DOUBLE) / sum(transactions) OVER (PARTITION BY storelocation) AS share FROM pairs
"""
CATEGORY_SHARE_BY_MONTH_SQL = STAGED_ROWS_SQL + """
, cells AS (
    SELECT TransactionYear, TransactionMonth, productcategory, CAST(sum(totalamount) AS DECIMAL(20,2)) AS revenue
    FROM clean GROUP BY 1, 2, 3
), totals AS (
    SELECT *, CAST(sum(revenue) OVER (PARTITION BY TransactionYear, TransactionMonth) AS DOUBLE) AS month_total
    FROM cells
)
SELECT TransactionYear, TransactionMonth, productcategory, revenue,
       CASE WHEN month_total <> 0 THEN CAST(revenue AS DOUBLE) / month_total END AS share
FROM totals
"""


def discount_effect_on_units(clean: DataFrame) -> DataFrame:
    """Per category, how many more units a sale has for each further percentage
    point of discount, comparing only sales of the same product and month.

    This is the slope of a least-squares fit with one intercept per product
    and month. The intercepts drop out when each group is measured from its
    own means, so one aggregation per group and one over the groups give
    slope and standard error; no rows are gathered. The slope is null where
    the discount never varies within a group, and the standard error also
    where there are no more rows than fitted values."""
    units, discount = F.col(S.QUANTITY).cast("double"), F.col(S.DISCOUNT).cast("double")
    groups = clean.groupBy(S.CATEGORY, S.PRODUCT, S.YEAR, S.MONTH).agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_sxx(units, discount).alias("xx"),
        F.regr_sxy(units, discount).alias("xy"),
        F.regr_syy(units, discount).alias("yy"),
    )
    sums = groups.groupBy(S.CATEGORY).agg(
        F.sum("n").alias("transactions"), F.count(F.lit(1)).alias("groups"), *(F.sum(c).alias(c) for c in ("xx", "xy", "yy"))
    )
    varies, spare = F.col("xx") > 0, F.col("transactions") - F.col("groups") - 1
    slope = F.try_divide("xy", "xx")
    residuals = F.greatest(F.col("yy") - slope * F.col("xy"), F.lit(0.0))
    return sums.select(
        S.CATEGORY,
        "transactions",
        "groups",
        F.when(varies, F.round(slope, 6)).alias("units_per_point"),
        F.when(varies & (spare > 0), F.round(F.sqrt(F.try_divide(F.try_divide(residuals, spare), F.col("xx"))), 6)).alias("standard_error"),
    )


DISCOUNT_EFFECT_ON_UNITS_SQL = STAGED_ROWS_SQL + """,
centred AS (
    SELECT productcategory, CAST(discountapplied AS DOUBLE) - avg(discountapplied) OVER g AS x,
           quantity - avg(quantity) OVER g AS y, productid, TransactionYear, TransactionMonth,
           max(discountapplied) OVER g > min(discountapplied) OVER g AS varies
    FROM clean WINDOW g AS (PARTITION BY productcategory, productid, TransactionYear, TransactionMonth)
),
sums AS (
    SELECT productcategory, count(*) AS n, count(DISTINCT (productid, TransactionYear, TransactionMonth)) AS groups,
           sum(x * x) AS xx, sum(x * y) AS xy, sum(y * y) AS yy, bool_or(varies) AS varies
    FROM centred GROUP BY 1
)
SELECT productcategory, CAST(n AS BIGINT) AS transactions, CAST(groups AS BIGINT) AS groups,
       CASE WHEN varies THEN round(xy / xx, 6) END AS units_per_point,
       CASE WHEN varies AND n > groups + 1
            THEN round(sqrt(greatest(yy - xy * xy / xx, 0) / (n - groups - 1) / xx), 6) END AS standard_error
FROM sums
"""
