"""One spelling per value: a map learned from the data turns spelling variants
into their most frequent form.

Values are variants when they agree once lower-cased, with ``&`` written as
``and`` and with commas and white space alike. Only the forms that change are
kept in the map, so it stays far smaller than the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow import schema as S
from tillflow.operators import cleaning
from tillflow.operators.cleaning import STAGED_ROWS_SQL
from tillflow.plans.workspace import materialize

#: The text columns that are standardized, each by itself.
SPELLED_COLUMNS = [S.CUSTOMER, S.PRODUCT, S.PAYMENT, S.STORE, S.CATEGORY]
#: The most map entries that are sent to every task; larger maps are joined by shuffle.
BROADCAST_ENTRIES = 200_000
#: Over how many tasks a shuffle join spreads the rows of one value.
SPREAD = 64


def tidy(text: Column) -> Column:
    """Runs of spaces, tabs, line feeds and carriage returns as one space, none at the ends."""
    return F.trim(F.regexp_replace(text, "[ \t\n\r]+", " "))


def variant_key(text: Column) -> Column:
    """What all spelling variants of a value have in common."""
    return tidy(F.regexp_replace(F.replace(F.lower(text), F.lit("&"), F.lit("and")), ",", " "))


def learn_spellings(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The tidied forms that are not their variants' most frequent one:
    ``column``, ``form`` and the ``standard`` form that replaces it.

    Ties go to the smallest form by code point. Rows are counted per form
    before any shuffle, so a value held by most rows costs no more than a
    rare one."""
    forms = [F.struct(F.lit(c).alias("column"), tidy(F.col(c)).alias("form")) for c in columns]
    counts = rows.select(F.inline(F.array(*forms))).filter("form IS NOT NULL").groupBy("column", "form").count()
    frequent_first = Window.partitionBy("column", variant_key(F.col("form"))).orderBy(F.desc("count"), "form")
    return counts.select("column", "form", F.first("form").over(frequent_first).alias("standard")).filter("form <> standard")


def apply_spellings(rows: DataFrame, spellings: DataFrame, columns: list[str]) -> DataFrame:
    """``rows`` with every value of ``columns`` tidied and in its standard form."""
    sizes = {r["column"]: r["count"] for r in spellings.groupBy("column").count().collect()}  # a row per column
    names = rows.columns
    for column in columns:
        rows = rows.withColumn(column, tidy(F.col(column)))
        if not sizes.get(column):
            continue
        own = spellings.filter(F.col("column") == column).select(F.col("form").alias(column), "standard")
        if sizes[column] <= BROADCAST_ENTRIES:
            rows = rows.join(F.broadcast(own), column, "left")
        else:
            # Rows of one value go to many tasks, each with its own copy of the entry.
            spread = F.pmod(F.xxhash64(*names), F.lit(SPREAD)).alias("spread")
            copies = own.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SPREAD - 1).cast("long"))).alias("spread"))
            rows = rows.select("*", spread).join(copies, [column, "spread"], "left")
        rows = rows.withColumn(column, F.coalesce("standard", column)).select(*names)
    return rows


def standardize_transactions(staging: DataFrame) -> DataFrame:
    """Clean transactions with one spelling per customer, product, payment
    method, store and category, and the minute of each sale.

    Spellings are learned from all staging rows. Cleaning comes afterwards, so
    sales that differed in spelling only are duplicates and leave one row."""
    spellings = materialize(learn_spellings(staging, SPELLED_COLUMNS), "spellings")
    complete = cleaning.complete_rows(staging)  # drops the same rows before and after respelling
    if spellings.count() > BROADCAST_ENTRIES:
        complete = complete.distinct()  # a row with very many copies would stay together in a shuffle join
    deduplicated = apply_spellings(complete, spellings, SPELLED_COLUMNS).transform(cleaning.deduplicate)
    return cleaning.add_calendar_parts(deduplicated).select(*S.CLEAN_COLUMNS, F.col(S.TIME).alias("transaction_time"))


# The same in SQL (DuckDB dialect) over ``txn_staging``, used in tests.
_TIDY = r"trim(regexp_replace({}, '[ \t\n\r]+', ' ', 'g'), ' ')"
_KEY = _TIDY.format("replace(replace(lower({}), '&', 'and'), ',', ' ')")


def _standard_sql(column: str) -> str:
    forms = f"SELECT {_TIDY.format(column)} AS form, count(*) AS n FROM txn_staging GROUP BY 1"
    return f"SELECT form, first_value(form) OVER (PARTITION BY {_KEY.format('form')} ORDER BY n DESC, form) AS standard FROM ({forms})"


STANDARDIZE_TRANSACTIONS_SQL = STAGED_ROWS_SQL.replace(
    "FROM txn_staging",
    "FROM (SELECT * REPLACE ("
    + ", ".join(f"{c}_map.standard AS {c}" for c in SPELLED_COLUMNS)
    + ") FROM (SELECT txn_staging.* FROM txn_staging) t "
    + " ".join(f"LEFT JOIN ({_standard_sql(c)}) {c}_map ON {c}_map.form = {_TIDY.format('t.' + c)}" for c in SPELLED_COLUMNS)
    + ")",
    1,
) + """
SELECT customerid, productid, quantity, price, paymentmethod, storelocation, productcategory, discountapplied, totalamount,
       CAST(year(transactiondate) AS INTEGER) AS TransactionYear, CAST(month(transactiondate) AS INTEGER) AS TransactionMonth,
       CAST(day(transactiondate) AS INTEGER) AS TransactionDay, CAST(transactiondate AS DATE) AS TransactionDateonly,
       transactiondate AS transaction_time
FROM deduplicated
"""
