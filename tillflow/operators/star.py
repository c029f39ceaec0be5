"""Star schema over the clean rows: one fact table and three dimensions.

``dim_customer`` and ``dim_product`` have one row per clean transaction, not
per customer or product, the shape existing dashboards read. A customer may
appear with several stores and payment methods, and a product id with
several categories, so these two tables cannot be joined to the fact on
their ids without multiplying rows. ``keyed_star`` builds dimensions that
can, and ``customer_primary_attributes`` one row per customer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow import schema as S
from tillflow.operators.cleaning import STAGED_ROWS_SQL
from tillflow.operators.standardize import STANDARDIZE_TRANSACTIONS_SQL


def fact_retail(clean: DataFrame) -> DataFrame:
    """One row per clean transaction: ids, quantity, money and date."""
    return clean.select(*S.FACT_COLUMNS)


def dim_customer(clean: DataFrame) -> DataFrame:
    """Customer, payment method and store of every clean transaction (duplicates kept)."""
    return clean.select(*S.DIM_CUSTOMER_COLUMNS)


def dim_product(clean: DataFrame) -> DataFrame:
    """Product id and category of every clean transaction (duplicates kept)."""
    return clean.select(*S.DIM_PRODUCT_COLUMNS)


def dim_date(clean: DataFrame) -> DataFrame:
    """Each distinct date with a clean sale, with its year, month and day.

    A hash aggregate with a map-side partial step: the shuffle carries at
    most one row per date per task."""
    return clean.select(*S.DIM_DATE_COLUMNS).distinct()


def attribute_key(columns: list[str]) -> Column:
    """A key equal for rows whose ``columns`` are exactly equal, different
    otherwise: SHA-256 of the JSON of the values (JSON text is injective on
    strings, and SHA-256 collisions are not a practical concern)."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns])), 256)


CUSTOMER_KEY = "customer_key"
PRODUCT_KEY = "product_key"


def keyed_fact(clean: DataFrame) -> DataFrame:
    """Fact rows with ``customer_key`` and ``product_key`` added.

    Keys are computed row by row, so no shuffle is needed to assign them."""
    return clean.select(
        *S.FACT_COLUMNS,
        attribute_key(S.DIM_CUSTOMER_COLUMNS).alias(CUSTOMER_KEY),
        attribute_key(S.DIM_PRODUCT_COLUMNS).alias(PRODUCT_KEY),
    )


def keyed_customer_dim(clean: DataFrame) -> DataFrame:
    """One row per customer key with its customer, payment method and store."""
    return (
        clean.select(*S.DIM_CUSTOMER_COLUMNS)
        .distinct()
        .select(attribute_key(S.DIM_CUSTOMER_COLUMNS).alias(CUSTOMER_KEY), *S.DIM_CUSTOMER_COLUMNS)
    )


def keyed_product_dim(clean: DataFrame) -> DataFrame:
    """One row per product key with its product id and category."""
    return (
        clean.select(*S.DIM_PRODUCT_COLUMNS)
        .distinct()
        .select(attribute_key(S.DIM_PRODUCT_COLUMNS).alias(PRODUCT_KEY), *S.DIM_PRODUCT_COLUMNS)
    )


def join_keyed_star(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Join a keyed fact back to its dimensions: the clean rows' attributes.

    Both joins are many-to-one on unique keys, so each fact row appears once."""
    f = fact.drop(S.PAYMENT, S.STORE, S.CATEGORY)
    return f.join(customers.drop(S.CUSTOMER), CUSTOMER_KEY).join(products.drop(S.PRODUCT), PRODUCT_KEY)


# The same tables in SQL (DuckDB dialect) over ``txn_staging``, used in tests.

FACT_RETAIL_SQL = STAGED_ROWS_SQL + """
SELECT customerid, productid, quantity, price, discountapplied, totalamount, TransactionDateonly FROM clean
"""
DIM_CUSTOMER_SQL = STAGED_ROWS_SQL + "SELECT customerid, paymentmethod, storelocation FROM clean"
DIM_PRODUCT_SQL = STAGED_ROWS_SQL + "SELECT productid, productcategory FROM clean"
DIM_DATE_SQL = STAGED_ROWS_SQL + """
SELECT DISTINCT TransactionDateonly, TransactionYear, TransactionMonth, TransactionDay FROM clean
"""


def customer_history(sales: DataFrame) -> DataFrame:
    """The customer dimension over time: payment method and store with the
    dates they held, so that every sale joins to exactly one row by customer
    and date.

    ``sales`` are clean rows with ``transaction_time``. A day's state is that
    of its last sale (of several in one minute the smallest by payment method
    and store); a row begins where the state changes. Days are combined before
    the shuffle, so a customer with very many sales counts as so many days."""
    minute = F.hour("transaction_time") * 60 + F.minute("transaction_time")
    last = F.min(F.struct((-minute).alias("minute"), S.PAYMENT, S.STORE)).alias("last")
    days = sales.groupBy(S.CUSTOMER, S.DATE).agg(last).select(S.CUSTOMER, S.DATE, F.struct(f"last.{S.PAYMENT}", f"last.{S.STORE}").alias("state"))
    in_order = Window.partitionBy(S.CUSTOMER).orderBy(S.DATE)
    begins = days.withColumn("before", F.lag("state").over(in_order)).filter(~F.col("state").eqNullSafe(F.col("before")))
    return begins.select(
        S.CUSTOMER,
        F.col(S.DATE).alias("valid_from"),
        F.date_sub(F.lead(S.DATE).over(in_order), 1).alias("valid_to"),
        f"state.{S.PAYMENT}",
        f"state.{S.STORE}",
    )


CUSTOMER_HISTORY_SQL = f"""
WITH sales AS ({STANDARDIZE_TRANSACTIONS_SQL}),
ordered AS (
    SELECT customerid, TransactionDateonly AS day, paymentmethod, storelocation, row_number() OVER (
        PARTITION BY customerid, TransactionDateonly ORDER BY transaction_time DESC, paymentmethod, storelocation) AS nth
    FROM sales
),
days AS (
    SELECT *, lag(paymentmethod) OVER w AS payment_before, lag(storelocation) OVER w AS store_before
    FROM ordered WHERE nth = 1 WINDOW w AS (PARTITION BY customerid ORDER BY day)
)
SELECT customerid, day AS valid_from, CAST(lead(day) OVER (PARTITION BY customerid ORDER BY day) - 1 AS DATE) AS valid_to,
       paymentmethod, storelocation
FROM days WHERE payment_before IS DISTINCT FROM paymentmethod OR store_before IS DISTINCT FROM storelocation
"""
