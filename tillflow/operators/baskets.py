"""Basket analysis: a basket is what one customer bought on one date.

Baskets are first reduced to their set of distinct product ids, and then
identical sets are counted together, so the work that follows grows with the
number of different basket contents, not with the number of rows. The product
sets are small (a basket holds at most the number of distinct product ids).
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow import schema as S
from tillflow.operators.cleaning import STAGED_ROWS_SQL
from tillflow.plans.workspace import materialize


def basket_sets(clean: DataFrame) -> DataFrame:
    """One row per basket: its sorted set of distinct product ids."""
    return clean.groupBy(S.CUSTOMER, S.DATE).agg(F.array_sort(F.collect_set(S.PRODUCT)).alias("items"))


def basket_product_pairs(clean: DataFrame) -> DataFrame:
    """Per unordered pair of different products (product_a < product_b), the
    number of baskets holding both."""
    contents = basket_sets(clean).groupBy("items").agg(F.count(F.lit(1)).alias("__baskets"))
    indexed = contents.select("__baskets", "items", F.sequence(F.lit(0), F.size("items") - 1).alias("__i"))
    pairs = indexed.select(
        "__baskets",
        F.explode(
            F.flatten(
                F.transform(
                    "__i",
                    lambda i: F.transform(
                        F.slice("items", i + 2, F.size("items")),
                        lambda b: F.struct(F.element_at("items", i + 1).alias("product_a"), b.alias("product_b")),
                    ),
                )
            )
        ).alias("pair"),
    )
    return pairs.groupBy("pair.product_a", "pair.product_b").agg(F.sum("__baskets").cast("bigint").alias("baskets"))


def basket_size_distribution(clean: DataFrame) -> DataFrame:
    """Per basket line count: number of baskets, their units and revenue."""
    baskets = clean.groupBy(S.CUSTOMER, S.DATE).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(S.QUANTITY).alias("__units"),
        F.sum(S.TOTAL).alias("__revenue"),
    )
    return baskets.groupBy("lines").agg(
        F.count(F.lit(1)).alias("baskets"),
        F.sum("__units").cast("bigint").alias("units"),
        F.sum("__revenue").cast(S.SUM_MONEY).alias("revenue"),
    )


def product_association_rules(
    clean: DataFrame, min_support: float = 0.001, min_confidence: float = 0.2
) -> DataFrame:
    """Association rules X -> y over baskets with support(X + y) >= min_support
    and confidence >= min_confidence, of any antecedent size.

    Mined with Spark ML's parallel FP-growth. Its thresholds are applied with
    a small margin and then re-checked exactly on integer counts, so rules at
    the boundary are neither lost nor added by floating-point rounding."""
    from pyspark.ml.fpm import FPGrowth

    # Counted, then mined in several passes: the baskets are written once.
    baskets = materialize(basket_sets(clean).select("items"), "baskets")
    total = baskets.count()
    if total == 0:
        schema = "antecedent array<string>, consequent string, support double, confidence double, lift double"
        return clean.sparkSession.createDataFrame([], schema)
    model = FPGrowth(
        itemsCol="items", minSupport=min_support * (1 - 1e-9), minConfidence=min_confidence * (1 - 1e-9)
    ).fit(baskets)
    rules = model.associationRules
    # Counts behind the rates, and the thresholds as exact fractions, so the
    # comparisons are made on integers.
    both = F.round(F.col("support") * F.lit(total)).cast("bigint")
    antecedent = F.round(both / F.col("confidence")).cast("bigint")
    support_at_least = Fraction(str(min_support))
    confidence_at_least = Fraction(str(min_confidence))
    supported = both * support_at_least.denominator >= F.lit(support_at_least.numerator * total)
    confident = both * confidence_at_least.denominator >= antecedent * confidence_at_least.numerator
    return rules.filter(supported & confident).select(
        F.array_sort("antecedent").alias("antecedent"),
        F.element_at("consequent", 1).alias("consequent"),
        F.col("support").cast("double"),
        F.col("confidence").cast("double"),
        F.col("lift").cast("double"),
    )


# The reports in SQL (DuckDB dialect) over ``txn_staging``, used in tests.
BASKET_PRODUCT_PAIRS_SQL = STAGED_ROWS_SQL + """
, items AS (SELECT DISTINCT customerid, TransactionDateonly, productid FROM clean)
SELECT a.productid AS product_a, b.productid AS product_b, CAST(count(*) AS BIGINT) AS baskets
FROM items a JOIN items b
  ON a.customerid = b.customerid AND a.TransactionDateonly = b.TransactionDateonly AND a.productid < b.productid
GROUP BY 1, 2
"""
BASKET_SIZE_DISTRIBUTION_SQL = STAGED_ROWS_SQL + """
, baskets AS (
    SELECT customerid, TransactionDateonly, count(*) AS lines, sum(quantity) AS units, sum(totalamount) AS revenue
    FROM clean GROUP BY 1, 2
)
SELECT CAST(lines AS BIGINT) AS lines, CAST(count(*) AS BIGINT) AS baskets, CAST(sum(units) AS BIGINT) AS units,
       CAST(sum(revenue) AS DECIMAL(20,2)) AS revenue
FROM baskets GROUP BY lines
"""
