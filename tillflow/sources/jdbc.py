"""Parallel reads of a database table over JDBC.

A whole-table copy through one connection does not scale; Spark reads a
table in parallel when it is split into ranges of a numeric, date or
timestamp column, or into explicit predicates, one task per range.

:func:`range_predicates` builds predicates that cover every row exactly once:
the ranges are half-open and contiguous, the first and last are unbounded,
and one extra predicate takes the rows whose column is null. Any number of
ranges and any bounds give the same rows; bounds only change how evenly the
work is spread.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def range_predicates(column: str, lower: int, upper: int, ranges: int) -> list[str]:
    """Predicates splitting ``column`` into ``ranges`` contiguous ranges over
    [lower, upper) plus open ends, and one for null."""
    if ranges < 1:
        raise ValueError("ranges must be at least 1")
    if ranges == 1 or upper <= lower:
        return [f"{column} IS NOT NULL", f"{column} IS NULL"]
    step = (upper - lower) / ranges
    cuts = sorted({int(lower + round(i * step)) for i in range(1, ranges)})
    predicates = [f"{column} < {cuts[0]}"]
    predicates += [f"{column} >= {a} AND {column} < {b}" for a, b in zip(cuts, cuts[1:])]
    predicates.append(f"{column} >= {cuts[-1]}")
    predicates.append(f"{column} IS NULL")
    return predicates


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    ranges: int = 1,
    predicates: list[str] | None = None,
) -> DataFrame:
    """Read ``table`` over JDBC, split into ``ranges`` ranges of ``column``
    (Spark's own splitting: its first range also holds nulls) or into
    explicit ``predicates``; column names are lower-cased."""
    if predicates is not None:
        df = spark.read.jdbc(url, table, predicates=predicates, properties=properties)
    elif column is not None:
        df = spark.read.jdbc(
            url, table, column=column, lowerBound=lower, upperBound=upper, numPartitions=ranges, properties=properties
        )
    else:
        df = spark.read.jdbc(url, table, properties=properties)
    return df.toDF(*[c.lower() for c in df.columns])


def import_table(
    spark: SparkSession, url: str, table: str, properties: dict[str, str], column: str, rows_per_range: int = 1_000_000
) -> DataFrame:
    """Read the whole ``table`` in as many parallel ranges of the numeric
    ``column`` as its rows need.

    The database itself finds the cut points, so that ranges hold about
    ``rows_per_range`` rows each however unevenly values are spread. Choose an
    indexed column with many values: rows of one value share a range."""
    rows = spark.read.jdbc(url, f"(SELECT count(*) AS n FROM {table}) AS counted", properties=properties).first()[0]
    ranges = math.ceil(rows / rows_per_range)
    if ranges < 2:
        return read_jdbc(spark, url, table, properties)
    parts = f"SELECT {column} AS cut, ntile({ranges}) OVER (ORDER BY {column}) AS part FROM {table} WHERE {column} IS NOT NULL"
    query = f"(SELECT min(cut) AS cut FROM ({parts}) AS parts GROUP BY part) AS cuts"
    found = sorted({r[0] for r in spark.read.jdbc(url, query, properties=properties).collect()})  # one row per range
    predicates = [f"{column} IS NULL"]
    for low, high in zip([None, *found[1:]], [*found[1:], None], strict=True) if found else []:
        bounds = [f"{column} >= {low}"] * (low is not None) + [f"{column} < {high}"] * (high is not None)
        predicates.append(" AND ".join(bounds) or f"{column} IS NOT NULL")
    return read_jdbc(spark, url, table, properties, predicates=predicates)


def read_by_predicates(scan: Callable[[], DataFrame], predicates: list[str]) -> DataFrame:
    """Union of one filtered read per predicate over any table source (for
    file tables, each predicate is pushed down to its own scan). With
    :func:`range_predicates` this returns every row exactly once."""
    parts = [scan().filter(p) for p in predicates]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
