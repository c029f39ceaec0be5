"""Calendar reports over clean rows: growth, running totals, moving averages,
gaps and the weekday-hour profile.

All work on daily or monthly aggregates, which hold at most one row per
calendar day or month whatever the data volume. Windows over them are either
partitioned (by year) or replaced by joins and explodes, so no window ever
spans all rows of a table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow import schema as S
from tillflow.operators.cleaning import STAGED_ROWS_SQL
from tillflow.operators.standardize import STANDARDIZE_TRANSACTIONS_SQL


def daily_revenue(clean: DataFrame) -> DataFrame:
    """Exact revenue per date with clean sales."""
    return clean.groupBy(S.DATE).agg(F.sum(S.TOTAL).alias("revenue"))


def monthly_revenue_growth(clean: DataFrame) -> DataFrame:
    """Revenue per month, the preceding calendar month's revenue (null when that
    month had no sales) and the relative change.

    The window over months holds one row per calendar month with sales,
    a count bounded by the calendar span, not by the data volume."""
    monthly = clean.groupBy(S.YEAR, S.MONTH).agg(F.sum(S.TOTAL).alias("revenue"))
    index = (F.col(S.YEAR) * 12 + F.col(S.MONTH) - 1).alias("__month_index")
    by_month = Window.orderBy("__month_index")
    previous = F.when(
        F.lag("__month_index").over(by_month) == F.col("__month_index") - 1, F.lag("revenue").over(by_month)
    )
    ordered = monthly.select(S.YEAR, S.MONTH, "revenue", index).withColumn("prev_revenue", previous)
    growth = F.try_divide(
        (F.col("revenue") - F.col("prev_revenue")).cast("double"), F.col("prev_revenue").cast("double")
    )
    return ordered.select(S.YEAR, S.MONTH, "revenue", "prev_revenue", growth.alias("growth"))


def running_revenue_by_day(clean: DataFrame) -> DataFrame:
    """Daily revenue and its running total from the start of the year."""
    daily = daily_revenue(clean).withColumn("__year", F.year(S.DATE))
    ytd = Window.partitionBy("__year").orderBy(S.DATE).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(S.DATE, "revenue", F.sum("revenue").over(ytd).cast(S.SUM_MONEY).alias("ytd_revenue"))


def moving_avg_revenue_7d(clean: DataFrame, days: int = 7) -> DataFrame:
    """Per date with sales: revenue of the ``days`` calendar days ending on it,
    divided by ``days`` (days without sales count as zero).

    Each day's revenue is sent to the ``days`` dates whose window holds it
    (flagging the copy for its own date) and summed there: an explode and an
    aggregation instead of an unpartitioned range window, in one pass over
    the daily totals."""
    daily = daily_revenue(clean)
    spread = daily.select(
        F.posexplode(F.sequence(F.col(S.DATE), F.date_add(F.col(S.DATE), days - 1))).alias("__offset", S.DATE),
        "revenue",
    )
    window_sums = spread.groupBy(S.DATE).agg(
        F.sum("revenue").alias("__sum"), F.min("__offset").alias("__own")
    )
    return window_sums.filter(F.col("__own") == 0).select(
        S.DATE, (F.col("__sum").cast("double") / days).alias("avg_7d")
    )


def sales_calendar_gaps(clean: DataFrame) -> DataFrame:
    """Dates between the first and last clean sale that have no clean sale,
    with weekday 1 = Monday to 7 = Sunday.

    Each sale date is paired with the next one; the dates strictly between
    them are the gaps. The window over sale dates holds one row per calendar
    day with sales, bounded by the calendar span."""
    days = clean.select(S.DATE).distinct()
    following = F.lead(S.DATE).over(Window.orderBy(S.DATE))
    pairs = days.withColumn("__next", following).filter(F.datediff("__next", S.DATE) > 1)
    gaps = pairs.select(F.explode(F.sequence(F.date_add(S.DATE, 1), F.date_sub("__next", 1))).alias("gap_date"))
    return gaps.select("gap_date", (F.weekday("gap_date") + 1).alias("weekday"))


def sales_by_weekday_hour(deduplicated: DataFrame) -> DataFrame:
    """Transactions and revenue per weekday (1 = Monday) and hour of the parsed
    minute, over deduplicated rows whose time column is still the minute."""
    ts = F.col(S.TIME)
    return deduplicated.groupBy((F.weekday(ts) + 1).alias("weekday"), F.hour(ts).alias("hour")).agg(
        F.count(F.lit(1)).alias("transactions"), F.sum(S.TOTAL).alias("revenue")
    )


# The reports in SQL (DuckDB dialect) over ``txn_staging``, used in tests.
MONTHLY_REVENUE_GROWTH_SQL = STAGED_ROWS_SQL + """
, monthly AS (
    SELECT TransactionYear, TransactionMonth, CAST(sum(totalamount) AS DECIMAL(20,2)) AS revenue,
           TransactionYear * 12 + TransactionMonth - 1 AS idx
    FROM clean GROUP BY 1, 2
)
SELECT c.TransactionYear, c.TransactionMonth, c.revenue, p.revenue AS prev_revenue,
       CAST(c.revenue - p.revenue AS DOUBLE) / CAST(p.revenue AS DOUBLE) AS growth
FROM monthly c LEFT JOIN monthly p ON p.idx + 1 = c.idx
"""
RUNNING_REVENUE_BY_DAY_SQL = STAGED_ROWS_SQL + """
, daily AS (
    SELECT TransactionDateonly, CAST(sum(totalamount) AS DECIMAL(20,2)) AS revenue FROM clean GROUP BY 1
)
SELECT TransactionDateonly, revenue,
       CAST(sum(revenue) OVER (PARTITION BY year(TransactionDateonly) ORDER BY TransactionDateonly
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(20,2)) AS ytd_revenue
FROM daily
"""
MOVING_AVG_REVENUE_7D_SQL = STAGED_ROWS_SQL + """
, daily AS (
    SELECT TransactionDateonly, sum(totalamount) AS revenue FROM clean GROUP BY 1
)
SELECT d.TransactionDateonly, CAST(sum(w.revenue) AS DOUBLE) / 7 AS avg_7d
FROM daily d JOIN daily w
  ON w.TransactionDateonly BETWEEN d.TransactionDateonly - INTERVAL 6 DAY AND d.TransactionDateonly
GROUP BY d.TransactionDateonly
"""
SALES_CALENDAR_GAPS_SQL = STAGED_ROWS_SQL + """
, days AS (SELECT DISTINCT TransactionDateonly AS d FROM clean),
calendar AS (
    SELECT CAST(unnest(generate_series(CAST((SELECT min(d) FROM days) AS TIMESTAMP),
                                       CAST((SELECT max(d) FROM days) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE)
           AS gap_date
)
SELECT gap_date, CAST(isodow(gap_date) AS INTEGER) AS weekday
FROM calendar WHERE gap_date NOT IN (SELECT d FROM days)
"""
SALES_BY_WEEKDAY_HOUR_SQL = STAGED_ROWS_SQL + """
SELECT CAST(isodow(transactiondate) AS INTEGER) AS weekday, CAST(hour(transactiondate) AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS transactions, CAST(sum(totalamount) AS DECIMAL(20,2)) AS revenue
FROM deduplicated GROUP BY 1, 2
"""


def explain_revenue_change(sales: DataFrame) -> DataFrame:
    """Each month's revenue against that of a year earlier, and what the
    difference comes from.

    Over the categories sold in both months: more or fewer units at the same
    mix (volume), units moving between dearer and cheaper categories (mix),
    other list prices and other discounts. ``range_effect`` is the revenue of
    categories sold in one of the months only. The five add up to the change.
    Months without sales a year earlier have no row."""
    month = (F.col(S.YEAR) * 12 + F.col(S.MONTH)).alias("month")
    cells = sales.groupBy(month, S.CATEGORY).agg(
        F.sum(S.QUANTITY).alias("q"), F.sum(F.col(S.PRICE) * F.col(S.QUANTITY)).alias("g"), F.sum(S.TOTAL).alias("r")
    )
    now = cells.select("month", S.CATEGORY, *(F.col(c).alias(f"{c}1") for c in "qgr"))
    before = cells.select((F.col("month") + 12).alias("month"), S.CATEGORY, *(F.col(c).alias(f"{c}0") for c in "qgr"))
    pairs = now.join(before, ["month", S.CATEGORY], "full")
    q1, g1, r1, q0, g0, r0 = (F.col(c).cast("double") for c in ("q1", "g1", "r1", "q0", "g0", "r0"))
    both = r0.isNotNull() & r1.isNotNull()

    def over_both(value: Column) -> Column:
        return F.coalesce(F.sum(F.when(both, value)), F.lit(0.0))

    scaled = F.coalesce(F.try_divide(over_both(r0) * over_both(q1), over_both(q0)), F.lit(0.0))
    effects = {
        "volume_effect": scaled - over_both(r0),
        "mix_effect": over_both(q1 * r0 / q0) - scaled,
        "price_effect": over_both((g1 - q1 * g0 / q0) * r0 / g0),
        "discount_effect": over_both(r1 - g1 * r0 / g0),
        "range_effect": F.coalesce(F.sum(F.when(~both, F.coalesce(r1, -r0))), F.lit(0.0)),
    }
    revenue = (F.sum(r).cast(S.SUM_MONEY).alias(name) for r, name in (("r1", "revenue"), ("r0", "prior_revenue")))
    months = pairs.groupBy("month").agg(*revenue, *(F.round(e, 6).alias(name) for name, e in effects.items()))
    year = F.floor((F.col("month") - 1) / 12).cast("int")
    return months.filter("revenue IS NOT NULL AND prior_revenue IS NOT NULL").select(
        year.alias(S.YEAR), (F.col("month") - year * 12).cast("int").alias(S.MONTH), "revenue", "prior_revenue", *effects
    )


EXPLAIN_REVENUE_CHANGE_SQL = f"""
WITH sales AS ({STANDARDIZE_TRANSACTIONS_SQL}),
cells AS (
    SELECT year(transaction_time) * 12 + month(transaction_time) AS m, productcategory AS c, CAST(sum(quantity) AS DOUBLE) AS q,
           CAST(sum(price * quantity) AS DOUBLE) AS g, CAST(sum(totalamount) AS DOUBLE) AS r
    FROM sales GROUP BY 1, 2
),
months AS (SELECT m FROM cells INTERSECT SELECT m + 12 FROM cells),
common AS (
    SELECT a.m, a.q AS q1, a.g AS g1, a.r AS r1, b.q AS q0, b.g AS g0, b.r AS r0
    FROM cells a JOIN cells b ON a.m = b.m + 12 AND a.c = b.c
),
effects AS (
    SELECT m, sum(r0) * sum(q1) / sum(q0) - sum(r0) AS volume, sum(q1 * r0 / q0) - sum(r0) * sum(q1) / sum(q0) AS mix,
           sum((g1 - q1 * g0 / q0) * r0 / g0) AS price, sum(r1 - g1 * r0 / g0) AS discount, sum(r1 - r0) AS kept
    FROM common GROUP BY 1
),
totals AS (
    SELECT m, (SELECT sum(r) FROM cells WHERE cells.m = months.m) AS r1, (SELECT sum(r) FROM cells WHERE cells.m = months.m - 12) AS r0
    FROM months
)
SELECT CAST((m - 1) // 12 AS INTEGER) AS TransactionYear, CAST((m - 1) % 12 + 1 AS INTEGER) AS TransactionMonth,
       CAST(r1 AS DECIMAL(20,2)) AS revenue, CAST(r0 AS DECIMAL(20,2)) AS prior_revenue,
       round(coalesce(volume, 0), 6), round(coalesce(mix, 0), 6), round(coalesce(price, 0), 6),
       round(coalesce(discount, 0), 6), round(r1 - r0 - coalesce(kept, 0), 6) AS range_effect
FROM totals LEFT JOIN effects USING (m)
"""
