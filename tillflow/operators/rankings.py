"""Top-k reports and rank-based scores.

Top-k lists rank aggregated rows, never raw rows: the aggregate is small
(one row per customer, or per month and category), and a global top-k plans
as ``TakeOrderedAndProject`` (each task keeps its own k best, one task merges
them) rather than as a full sort. Per-group top-k uses a window with a
row-number limit, which Spark runs with a partial ``WindowGroupLimit`` before
the shuffle.

``tile_scores`` gives exact tie-aware rank scores without ever putting all
rows into one task: see its docstring.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow import schema as S
from tillflow.operators.cleaning import STAGED_ROWS_SQL


def _revenue() -> Column:
    return F.sum(F.col(S.TOTAL)).alias("revenue")


def top_customers_by_revenue(clean: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` customers with the highest revenue; ties by customer id."""
    per_customer = clean.groupBy(S.CUSTOMER).agg(_revenue(), F.count(F.lit(1)).alias("transactions"))
    order = [F.col("revenue").desc(), F.col(S.CUSTOMER).asc()]
    top = per_customer.orderBy(*order).limit(k)
    # At most k rows remain, so numbering them in one window is bounded.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), S.CUSTOMER, "revenue", "transactions"
    )


def top_per_group(
    clean: DataFrame, group: list[str], item: str, k: int
) -> DataFrame:
    """Per ``group``, the ``k`` values of ``item`` with the highest revenue,
    ties by ``item`` ascending, with ``rank`` 1..k."""
    revenue = clean.groupBy(*group, item).agg(_revenue())
    window = Window.partitionBy(*group).orderBy(F.col("revenue").desc(), F.col(item).asc())
    ranked = revenue.withColumn("rank", F.row_number().over(window)).filter(F.col("rank") <= k)
    return ranked.select(*group, "rank", item, "revenue")


def top_categories_per_month(clean: DataFrame, k: int = 3) -> DataFrame:
    """Per month, the ``k`` categories with the highest revenue."""
    return top_per_group(clean, [S.YEAR, S.MONTH], S.CATEGORY, k)


def top_stores_per_year(clean: DataFrame, k: int = 10) -> DataFrame:
    """Per year, the ``k`` store locations with the highest revenue."""
    return top_per_group(clean, [S.YEAR], S.STORE, k)


def tile_thresholds(
    df: DataFrame, values: list[str], tiles: int = 5, buckets: int = 256
) -> dict[str, list[tuple[int, object]]]:
    """For each column of ``values``, the smallest value reaching each score
    of :func:`tile_scores`: a list of (score, from value) for scores above 1.

    All columns are handled in one pass over ``df``: their values are stacked
    as (measure, value) rows, so every step below runs once for all of them.
    Values are compared as decimal(38,6), exact for integers, counts and
    money; finer fractions would be rounded.

    1. count rows per measure and distinct value (a map-side-combined
       aggregation);
    2. cut each measure's distinct values into ranges at approximate
       quantiles (at most ``buckets`` cut points per measure);
    3. per range, sum the counts (at most ``buckets`` rows per measure), and
       turn them into offsets with a window over those few rows;
    4. per distinct value, the number of smaller rows is its range offset plus
       a running sum inside its range (a window per range, each holding about
       1/``buckets`` of the measure's distinct values);
    5. the smallest value reaching each score is kept (at most ``tiles`` rows
       per measure reach the driver)."""
    exact = "decimal(38,6)"
    stacked = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("__measure"), F.col(c).cast(exact).alias("__v")) for c in values])
        ).alias("__s")
    ).select("__s.*")
    counts = stacked.groupBy("__measure", "__v").agg(F.count(F.lit(1)).alias("__n"))
    probabilities = [i / buckets for i in range(1, buckets)]
    cuts = counts.groupBy("__measure").agg(
        F.percentile_approx(F.col("__v").cast("double"), probabilities, 4 * buckets).alias("__cuts")
    )
    # At most ``buckets`` cut points per measure: a bounded broadcast.
    bucket = F.aggregate(
        F.col("__cuts"), F.lit(0), lambda acc, c: acc + F.when(F.col("__v").cast("double") >= c, 1).otherwise(0)
    )
    bucketed = counts.join(F.broadcast(cuts), "__measure").withColumn("__bucket", bucket).drop("__cuts")
    totals = bucketed.groupBy("__measure", "__bucket").agg(F.sum("__n").alias("__bucket_n"))
    per_measure = Window.partitionBy("__measure")
    offsets = totals.select(
        "__measure",
        "__bucket",
        (F.sum("__bucket_n").over(per_measure.orderBy("__bucket")) - F.col("__bucket_n")).alias("__offset"),
        F.sum("__bucket_n").over(per_measure).alias("__total"),
    )
    inside = (
        Window.partitionBy("__measure", "__bucket")
        .orderBy("__v")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    below = (
        bucketed.join(F.broadcast(offsets), ["__measure", "__bucket"])
        .withColumn("__below", F.col("__offset") + F.sum("__n").over(inside) - F.col("__n"))
        .withColumn("__score", 1 + F.floor(F.lit(tiles) * F.col("__below") / F.col("__total")).cast("int"))
    )
    firsts = below.filter(F.col("__score") > 1).groupBy("__measure", "__score").agg(F.min("__v").alias("__from"))
    found: dict[str, list[tuple[int, object]]] = {c: [] for c in values}
    for row in firsts.collect():
        found[row["__measure"]].append((row["__score"], row["__from"]))
    return {c: sorted(t) for c, t in found.items()}


def score_column(value: str, thresholds: list[tuple[int, object]]) -> Column:
    """1 plus the number of score thresholds that ``value`` reaches."""
    score = F.lit(1)
    for tile, start in thresholds:
        score = F.when(F.col(value).cast("decimal(38,6)") >= F.lit(start), F.lit(tile)).otherwise(score)
    return score.cast("int")


def tile_scores(df: DataFrame, value: str, output: str, tiles: int = 5, buckets: int = 256) -> DataFrame:
    """Add ``output`` = 1 + floor(tiles * (r - 1) / n), where r is the rank of
    ``value`` ascending (tied rows share the lowest rank of their tie) and n
    the number of rows of ``df``.

    Exact and distributed: the score only changes at ``tiles - 1`` threshold
    values, found by :func:`tile_thresholds`; every row is then scored by
    comparing it with those literals, without a join on the value (which
    could be skewed) and without a window over all rows."""
    thresholds = tile_thresholds(df, [value], tiles, buckets)[value]
    return df.withColumn(output, score_column(value, thresholds))


# The reports in SQL (DuckDB dialect) over ``txn_staging``, used in tests.
TOP_CUSTOMERS_BY_REVENUE_SQL = STAGED_ROWS_SQL + """
, per_customer AS (
    SELECT customerid, CAST(sum(totalamount) AS DECIMAL(20,2)) AS revenue, CAST(count(*) AS BIGINT) AS transactions
    FROM clean GROUP BY customerid
)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, customerid) AS INTEGER) AS rank, customerid, revenue, transactions
FROM per_customer ORDER BY revenue DESC, customerid LIMIT 100
"""
TOP_CATEGORIES_PER_MONTH_SQL = STAGED_ROWS_SQL + """
, cells AS (
    SELECT TransactionYear, TransactionMonth, productcategory, CAST(sum(totalamount) AS DECIMAL(20,2)) AS revenue
    FROM clean GROUP BY 1, 2, 3
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY TransactionYear, TransactionMonth
                                      ORDER BY revenue DESC, productcategory) AS INTEGER) AS rank
    FROM cells
)
SELECT TransactionYear, TransactionMonth, rank, productcategory, revenue FROM ranked WHERE rank <= 3
"""
TOP_STORES_PER_YEAR_SQL = STAGED_ROWS_SQL + """
, cells AS (
    SELECT TransactionYear, storelocation, CAST(sum(totalamount) AS DECIMAL(20,2)) AS revenue
    FROM clean GROUP BY 1, 2
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY TransactionYear ORDER BY revenue DESC, storelocation) AS INTEGER) AS rank
    FROM cells
)
SELECT TransactionYear, rank, storelocation, revenue FROM ranked WHERE rank <= 10
"""
