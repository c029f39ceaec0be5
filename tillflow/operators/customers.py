"""Customer-level reports over clean rows.

Every report first reduces rows to one per customer (or per customer and
date) with map-side-combined aggregations, so a house account holding a large
share of all rows shrinks to a handful of rows before any shuffle; windows run
only over those reduced rows, partitioned by customer, where one customer has
at most one row per calendar date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow import schema as S
from tillflow.operators.cleaning import STAGED_ROWS_SQL
from tillflow.operators.rankings import score_column, tile_thresholds
from tillflow.plans.workspace import materialize


def customer_purchase_span(clean: DataFrame) -> DataFrame:
    """First and last purchase date, active days and transactions per customer."""
    return clean.groupBy(S.CUSTOMER).agg(
        F.min(S.DATE).alias("first_date"),
        F.max(S.DATE).alias("last_date"),
        F.count_distinct(S.DATE).alias("active_days"),
        F.count(F.lit(1)).alias("transactions"),
    )


def purchase_days(clean: DataFrame) -> DataFrame:
    """Distinct (customer, date) pairs."""
    return clean.select(S.CUSTOMER, S.DATE).distinct()


def repeat_purchase_gaps(clean: DataFrame) -> DataFrame:
    """For customers with two or more purchase days: active days, mean and
    longest gap in days between consecutive purchase days."""
    days = purchase_days(clean)
    gap = F.datediff(F.col(S.DATE), F.lag(S.DATE).over(Window.partitionBy(S.CUSTOMER).orderBy(S.DATE)))
    gaps = days.withColumn("gap", gap)
    per_customer = gaps.groupBy(S.CUSTOMER).agg(
        F.count(F.lit(1)).alias("active_days"),
        F.min(S.DATE).alias("first"),
        F.max(S.DATE).alias("last"),
        F.max("gap").alias("max_gap_days"),
    )
    return per_customer.filter(F.col("active_days") >= 2).select(
        S.CUSTOMER,
        "active_days",
        (F.datediff("last", "first") / (F.col("active_days") - 1)).cast("double").alias("mean_gap_days"),
        F.col("max_gap_days").cast("int"),
    )


def customer_rfm_scores(clean: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value per customer, each scored 1 to 5
    by rank from worst to best.

    The reference date is the day after the latest clean date. Customers are
    ranked with :func:`tile_scores`, exact and without a single-task window."""
    per_customer = clean.groupBy(S.CUSTOMER).agg(
        F.max(S.DATE).alias("last_date"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum(S.TOTAL).alias("monetary"),
    )
    per_customer = materialize(per_customer, "rfm-customers")
    latest = per_customer.agg(F.max("last_date")).first()[0]
    if latest is None:
        reference = F.lit(None).cast("date")
    else:
        reference = F.date_add(F.lit(latest), 1)
    scored = per_customer.withColumn("recency_days", F.datediff(reference, F.col("last_date")).cast("int"))
    scored = scored.withColumn("__recency_order", -F.col("recency_days"))
    measures = {"r_score": "__recency_order", "f_score": "frequency", "m_score": "monetary"}
    thresholds = tile_thresholds(scored, list(measures.values()))
    return scored.select(
        S.CUSTOMER,
        "recency_days",
        "frequency",
        "monetary",
        *[score_column(value, thresholds[value]).alias(score) for score, value in measures.items()],
    )


def cohort_retention_monthly(clean: DataFrame) -> DataFrame:
    """Retention of customer cohorts by month of first purchase.

    ``months_since`` counts calendar months after the cohort month; rows
    appear for months in which at least one cohort customer bought."""
    month_start = F.trunc(F.col(S.DATE), "month")
    active = clean.select(S.CUSTOMER, month_start.alias("month")).distinct()
    cohorts = active.groupBy(S.CUSTOMER).agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    months_since = (
        (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    ).cast("int")
    activity = (
        active.join(cohorts, S.CUSTOMER)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    return activity.join(sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).cast("double").alias("retention"),
    )


def customer_store_count(clean: DataFrame) -> DataFrame:
    """Distinct stores and payment methods, and transactions, per customer."""
    return clean.groupBy(S.CUSTOMER).agg(
        F.count_distinct(S.STORE).alias("stores"),
        F.count_distinct(S.PAYMENT).alias("payment_methods"),
        F.count(F.lit(1)).alias("transactions"),
    )


def customer_attribute_conflicts(clean: DataFrame) -> DataFrame:
    """Each (customer, payment method, store) of customers seen with two or
    more such pairs, with its transactions and the customer's pair count."""
    pairs = clean.groupBy(S.CUSTOMER, S.PAYMENT, S.STORE).agg(F.count(F.lit(1)).alias("transactions"))
    # Counted map-side and joined back: a join splits a customer with very many pairs over tasks.
    counts = pairs.groupBy(S.CUSTOMER).agg(F.count(F.lit(1)).alias("combinations")).filter("combinations >= 2")
    return pairs.join(counts, S.CUSTOMER)


def _most_used(clean: DataFrame, column: str, label: str) -> DataFrame:
    """Per customer, the value of ``column`` on most clean rows (ties by
    code point) and that row count."""
    uses = clean.groupBy(S.CUSTOMER, column).agg(F.count(F.lit(1)).alias("__uses"))
    first = Window.partitionBy(S.CUSTOMER).orderBy(F.col("__uses").desc(), F.col(column).asc())
    return (
        uses.withColumn("__rank", F.row_number().over(first))
        .filter(F.col("__rank") == 1)
        .select(S.CUSTOMER, F.col(column).alias(label), F.col("__uses").alias(f"{label}_transactions"))
    )


def customer_primary_attributes(clean: DataFrame) -> DataFrame:
    """One row per customer with the payment method and the store it used on
    most clean transactions (ties by code point), their transaction counts,
    and the customer's total: a customer dimension keyed by customer id that
    joins to the fact without multiplying rows.

    Each side is reduced to one row per customer before the join, so a
    customer with many rows joins as one row."""
    totals = clean.groupBy(S.CUSTOMER).agg(F.count(F.lit(1)).alias("transactions"))
    payment = _most_used(clean, S.PAYMENT, "primary_payment")
    store = _most_used(clean, S.STORE, "primary_store")
    return totals.join(payment, S.CUSTOMER).join(store, S.CUSTOMER).select(
        S.CUSTOMER,
        "primary_payment",
        "primary_payment_transactions",
        "primary_store",
        "primary_store_transactions",
        "transactions",
    )


def product_category_conflicts(clean: DataFrame) -> DataFrame:
    """Each (product, category) of product ids seen with two or more categories,
    with its transactions and the product's category count."""
    pairs = clean.groupBy(S.PRODUCT, S.CATEGORY).agg(F.count(F.lit(1)).alias("transactions"))
    categories = F.count(F.lit(1)).over(Window.partitionBy(S.PRODUCT))
    return pairs.withColumn("categories", categories).filter(F.col("categories") >= 2)


# The reports in SQL (DuckDB dialect) over ``txn_staging``, used in tests.
CUSTOMER_PURCHASE_SPAN_SQL = STAGED_ROWS_SQL + """
SELECT customerid, min(TransactionDateonly) AS first_date, max(TransactionDateonly) AS last_date,
       CAST(count(DISTINCT TransactionDateonly) AS BIGINT) AS active_days, CAST(count(*) AS BIGINT) AS transactions
FROM clean GROUP BY customerid
"""
REPEAT_PURCHASE_GAPS_SQL = STAGED_ROWS_SQL + """
, days AS (SELECT DISTINCT customerid, TransactionDateonly AS d FROM clean),
gaps AS (
    SELECT customerid, d, d - lag(d) OVER (PARTITION BY customerid ORDER BY d) AS gap FROM days
)
SELECT customerid, CAST(count(*) AS BIGINT) AS active_days, CAST(avg(gap) AS DOUBLE) AS mean_gap_days,
       CAST(max(gap) AS INTEGER) AS max_gap_days
FROM gaps GROUP BY customerid HAVING count(*) >= 2
"""
CUSTOMER_RFM_SCORES_SQL = STAGED_ROWS_SQL + """
, per_customer AS (
    SELECT customerid, max(TransactionDateonly) AS last_date, CAST(count(*) AS BIGINT) AS frequency,
           CAST(sum(totalamount) AS DECIMAL(20,2)) AS monetary
    FROM clean GROUP BY customerid
), measured AS (
    SELECT *, CAST((SELECT max(last_date) FROM per_customer) + 1 - last_date AS INTEGER) AS recency_days,
           count(*) OVER () AS n
    FROM per_customer
)
SELECT customerid, recency_days, frequency, monetary,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / n) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency) - 1) / n) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary) - 1) / n) AS INTEGER) AS m_score
FROM measured
"""
COHORT_RETENTION_MONTHLY_SQL = STAGED_ROWS_SQL + """
, active AS (SELECT DISTINCT customerid, date_trunc('month', TransactionDateonly) AS month FROM clean),
cohorts AS (SELECT customerid, min(month) AS cohort_month FROM active GROUP BY customerid),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month),
activity AS (
    SELECT c.cohort_month,
           CAST((year(a.month) - year(c.cohort_month)) * 12 + month(a.month) - month(c.cohort_month) AS INTEGER)
               AS months_since,
           count(*) AS active_customers
    FROM active a JOIN cohorts c USING (customerid) GROUP BY 1, 2
)
SELECT CAST(a.cohort_month AS DATE) AS cohort_month, a.months_since, CAST(s.cohort_size AS BIGINT) AS cohort_size,
       CAST(a.active_customers AS BIGINT) AS active_customers,
       CAST(a.active_customers AS DOUBLE) / s.cohort_size AS retention
FROM activity a JOIN sizes s USING (cohort_month)
"""
CUSTOMER_STORE_COUNT_SQL = STAGED_ROWS_SQL + """
SELECT customerid, CAST(count(DISTINCT storelocation) AS BIGINT) AS stores,
       CAST(count(DISTINCT paymentmethod) AS BIGINT) AS payment_methods, CAST(count(*) AS BIGINT) AS transactions
FROM clean GROUP BY customerid
"""
CUSTOMER_ATTRIBUTE_CONFLICTS_SQL = STAGED_ROWS_SQL + """
, pairs AS (
    SELECT customerid, paymentmethod, storelocation, CAST(count(*) AS BIGINT) AS transactions
    FROM clean GROUP BY 1, 2, 3
), counted AS (
    SELECT *, CAST(count(*) OVER (PARTITION BY customerid) AS BIGINT) AS combinations FROM pairs
)
SELECT * FROM counted WHERE combinations >= 2
"""
CUSTOMER_PRIMARY_ATTRIBUTES_SQL = STAGED_ROWS_SQL + """
, payments AS (
    SELECT customerid, paymentmethod, count(*) AS uses,
           row_number() OVER (PARTITION BY customerid ORDER BY count(*) DESC, paymentmethod) AS rn
    FROM clean GROUP BY 1, 2
), stores AS (
    SELECT customerid, storelocation, count(*) AS uses,
           row_number() OVER (PARTITION BY customerid ORDER BY count(*) DESC, storelocation) AS rn
    FROM clean GROUP BY 1, 2
), totals AS (
    SELECT customerid, count(*) AS transactions FROM clean GROUP BY 1
)
SELECT t.customerid, p.paymentmethod AS primary_payment, CAST(p.uses AS BIGINT) AS primary_payment_transactions,
       s.storelocation AS primary_store, CAST(s.uses AS BIGINT) AS primary_store_transactions,
       CAST(t.transactions AS BIGINT) AS transactions
FROM totals t JOIN payments p ON p.customerid = t.customerid AND p.rn = 1
JOIN stores s ON s.customerid = t.customerid AND s.rn = 1
"""
PRODUCT_CATEGORY_CONFLICTS_SQL = STAGED_ROWS_SQL + """
, pairs AS (
    SELECT productid, productcategory, CAST(count(*) AS BIGINT) AS transactions FROM clean GROUP BY 1, 2
), counted AS (
    SELECT *, CAST(count(*) OVER (PARTITION BY productid) AS BIGINT) AS categories FROM pairs
)
SELECT * FROM counted WHERE categories >= 2
"""
