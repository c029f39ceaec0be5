"""Invariants of the clean rows and star schema, the shape of the cleaning
plan, and catalog write modes."""

import collections
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillflow import schema as S
from tillflow.operators import cleaning, measures, star
from tillflow.plans import catalog, workspace
from tillflow.sources.tables import read_staging


def bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def staging(spark, sf001):
    return read_staging(spark, sf001)


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_plan_has_one_shuffle_and_no_python(staging):
    plan = physical_plan(cleaning.clean_transactions(staging))
    assert plan.count("Exchange") == 1
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_star_counts_agree(staging):
    clean = cleaning.clean_transactions(staging)
    n = clean.count()
    assert star.fact_retail(clean).count() == n
    assert star.dim_customer(clean).count() == n
    assert star.dim_product(clean).count() == n
    dates = star.dim_date(clean)
    assert dates.count() == dates.select(S.DATE).distinct().count()
    fact_dates = star.fact_retail(clean).select(S.DATE).distinct()
    assert fact_dates.join(dates, S.DATE, "left_anti").count() == 0


def test_repartitioning_input_changes_nothing(staging):
    a = bag(cleaning.clean_transactions(staging))
    b = bag(cleaning.clean_transactions(staging.repartition(7, S.PRICE)))
    c = bag(cleaning.clean_transactions(staging.orderBy(F.desc(S.TOTAL)).coalesce(2)))
    assert a == b == c


def test_grouped_revenue_adds_up(staging):
    clean = cleaning.clean_transactions(staging)
    total = measures.sales_totals(clean).first()["revenue"]
    for column in [S.CATEGORY, S.PAYMENT, S.STORE, S.CUSTOMER, S.PRODUCT, S.DATE]:
        grouped = measures.sales_by(clean, column).agg(F.sum("revenue")).first()[0]
        assert grouped == total, column


def test_totals_on_no_rows(spark, staging):
    empty = cleaning.clean_transactions(staging.limit(0))
    row = measures.sales_totals(empty).first()
    assert (row.transactions, row.customers, row.units, row.revenue) == (0, 0, 0, None)


def test_write_modes_round_trip(spark):
    database = workspace.fresh_database(spark, "test_catalog")
    name = f"{database}.rows"
    catalog.ensure_table(spark, name, S.STAGING_SCHEMA)
    catalog.ensure_table(spark, name, S.STAGING_SCHEMA)
    assert spark.table(name).count() == 0
    # Made-up rows for the test, with nulls and empty text.
    rows = [
        ("c1", "A", 2, Decimal("1.50"), "1/2/2023 3:04", "Cash", "1 Main St\r Town", "Books", Decimal("0.00"), Decimal("3.00")),
        (None, "", None, None, None, None, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, S.STAGING_SCHEMA)
    catalog.write_table(df, name, mode="append")
    catalog.write_table(df, name, mode="append")
    assert bag(spark.table(name)) == collections.Counter({tuple(r): 2 for r in rows})
    assert spark.table(name).schema == S.STAGING_SCHEMA
    with pytest.raises(Exception):
        catalog.write_table(df, name)
    catalog.write_table(df, f"{database}.copy")
    catalog.write_table(df.limit(1), f"{database}.copy", mode="overwrite")
    assert spark.table(f"{database}.copy").count() == 1
    with pytest.raises(ValueError):
        catalog.write_table(df, name, mode="upsert")


def test_replicate_spreads_a_hot_row(spark):
    from pyspark.sql import functions as F

    # Made-up counted rows: one row with 95 copies, one with 3.
    counted = spark.createDataFrame([("hot", 95), ("cold", 3)], "v string, n long")
    out = cleaning.replicate(counted, "n", chunk=10)
    assert collections.Counter(r.v for r in out.collect()) == {"hot": 95, "cold": 3}
    # Adaptive execution would merge these tiny partitions; without it the
    # hash spread of the hot row's chunks is visible.
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        tasks = out.filter(F.col("v") == "hot").select(F.spark_partition_id()).distinct().count()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert tasks > 1


def test_quarantine_with_a_row_repeated_many_times(spark):
    # Made-up staging rows: one complete row repeated 5,000 times, and a
    # second spelling of its minute, which loses to it.
    row = ("c1", "A", 1, Decimal("5.00"), "8/5/2023 9:00", "Cash", "S", "Books", Decimal("0.00"), Decimal("5.00"))
    other = ("c1", "A", 2, Decimal("5.00"), "08/05/2023 09:00", "Cash", "S", "Books", Decimal("0.00"), Decimal("10.00"))
    staging = spark.createDataFrame([row] * 5000 + [other], S.STAGING_SCHEMA)
    rejected = collections.Counter((r.quantity, r.reason) for r in cleaning.rejected_rows(staging).collect())
    assert rejected == {(1, "duplicate"): 4999, (2, "duplicate"): 1}
    assert cleaning.clean_transactions(staging).count() == 1
