"""Approximate and sampled reports: cheap at any scale, with stated error.

Sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna summaries for
quantiles) are merged map-side, so each task sends one small sketch per
group to the shuffle regardless of how many rows the group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow import schema as S
from tillflow.plans.workspace import materialize


def approx_distinct_customers_by_month(clean: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per month (HyperLogLog++, relative
    standard deviation ``relative_sd``)."""
    return clean.groupBy(S.YEAR, S.MONTH).agg(
        F.approx_count_distinct(S.CUSTOMER, rsd=relative_sd).cast("bigint").alias("approx_customers")
    )


def approx_amount_quantiles_by_category(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of totals per category; each value's
    rank is within n / ``accuracy`` of the exact rank."""
    q = F.percentile_approx(S.TOTAL, [0.5, 0.9, 0.99], accuracy)
    return clean.groupBy(S.CATEGORY).agg(q.alias("__q")).select(
        S.CATEGORY,
        F.col("__q")[0].cast(S.MONEY).alias("p50"),
        F.col("__q")[1].cast(S.MONEY).alias("p90"),
        F.col("__q")[2].cast(S.MONEY).alias("p99"),
    )


def heavy_hitter_customers(clean: DataFrame, share: float = 0.01) -> DataFrame:
    """Customers holding at least ``share`` of all clean rows, with their
    counts.

    The counts are exact: a per-customer count is a map-side-combined
    aggregation, so it costs about what a sketch would. It is written once and
    read twice (for the total and for the filter), so cleaning runs once."""
    counts = materialize(
        clean.groupBy(S.CUSTOMER).agg(F.count(F.lit(1)).alias("est_transactions")), "customer-counts"
    )
    total = counts.agg(F.sum("est_transactions")).first()[0] or 0
    return counts.filter(F.col("est_transactions") >= F.lit(share * total))


def stratified_sample_by_category(clean: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible sample of clean rows with the same ``fraction`` in every
    product category, and at least one row of every category.

    Each row is kept when a seeded hash of its content falls below the
    fraction (a Bernoulli draw that needs no shuffle and does not depend on
    partitioning, so a category holding most rows is sampled by all tasks at
    once). A category the draw missed contributes its row with the smallest
    hash, found by a map-side-combined aggregation, so small categories
    still appear in previews. Identical rows share a hash and are kept or
    dropped together. ``sample_weight`` (1 / fraction) scales sample sums of
    the drawn rows back to totals; the added rows have weight 0."""
    buckets = 1_000_000
    cut = int(round(fraction * buckets))
    hashed = clean.withColumn(
        "__h", F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in clean.columns]), F.lit(buckets))
    )
    drawn = hashed.filter(F.col("__h") < F.lit(cut)).withColumn("sample_weight", F.lit(1.0 / fraction))
    first = hashed.groupBy(S.CATEGORY).agg(F.min_by(F.struct(*clean.columns, "__h"), F.col("__h")).alias("__r"))
    missed = first.filter(F.col("__r.__h") >= F.lit(cut)).select("__r.*").withColumn("sample_weight", F.lit(0.0))
    return drawn.unionByName(missed).drop("__h")
