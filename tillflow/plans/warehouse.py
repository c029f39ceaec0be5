"""The warehouse build: land the raw table, clean once, publish the star.

Steps, in one Spark application:

1. create the database if absent;
2. check all six targets before the first write: in the default mode any
   existing target fails the build before anything is written; ``overwrite``
   replaces all six; ``append`` is refused, since appending twice would
   break deduplication;
3. write ``transactions_raw`` (the staging rows, line feeds in store
   locations made spaces);
4. clean the raw table once and write ``transactions_done``;
5. read the clean table back and derive ``fact_retail``, ``dim_customer``,
   ``dim_product`` and ``dim_date`` from it, so all four agree with it row
   for row and the cleaning (and its shuffle) is not repeated;
6. return each table's row count (read from the Parquet footers).

Reading the written clean table back, rather than caching it, keeps the
result on shared storage: a lost executor costs a re-read, not a re-clean.

A build stopped part-way leaves some targets; rerunning with ``overwrite``
replaces every one of them, so the warehouse ends as one uninterrupted run
leaves it, while a rerun in the default mode fails before writing and leaves
them unchanged.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators import cleaning, star
from tillflow.plans import catalog
from tillflow.plans.workspace import materialize, small_scans

RAW = "transactions_raw"
CLEAN = "transactions_done"
FACT = "fact_retail"
DIM_CUSTOMER = "dim_customer"
DIM_PRODUCT = "dim_product"
DIM_DATE = "dim_date"
TARGETS = [RAW, CLEAN, FACT, DIM_CUSTOMER, DIM_PRODUCT, DIM_DATE]

log = logging.getLogger(__name__)


class TargetsExistError(RuntimeError):
    """Raised before any write when targets exist and the mode does not replace them."""


def check_targets(spark: SparkSession, database: str, mode: str) -> None:
    """Fail unless every target may be written in ``mode``."""
    if mode == "append":
        raise ValueError("build_warehouse does not append: a second append would duplicate rows")
    if mode not in ("errorifexists", "overwrite"):
        raise ValueError(f"unknown mode {mode!r}")
    if mode == "errorifexists":
        names = {t: f"{database}.{t}" for t in TARGETS}
        existing = [t for t, n in names.items() if catalog.table_exists(spark, n) or catalog.leftover_location(spark, n)]
        if existing:
            raise TargetsExistError(f"tables already exist in {database}: {', '.join(existing)}")


def import_raw(staging: DataFrame, database: str, mode: str = "errorifexists") -> DataFrame:
    """Copy staging rows into ``database.transactions_raw`` (line feeds in
    store locations made spaces), log its row count and a five-row preview,
    and return the written table."""
    spark = staging.sparkSession
    name = f"{database}.{RAW}"
    if mode == "errorifexists" and catalog.table_exists(spark, name):
        raise TargetsExistError(f"table already exists: {name}")
    catalog.land_raw(cleaning.flatten_store_newlines(staging), name, mode)
    table = spark.table(name)
    log.info("%s holds %d rows", name, table.count())
    for row in table.limit(5).collect():  # the first rows at hand; a sorted preview would read the whole table
        log.info("%s", row)
    return table


def build_warehouse(
    staging: DataFrame, database: str, mode: str = "errorifexists", location: str | None = None
) -> DataFrame:
    """Build the six warehouse tables from staging rows; return their row counts."""
    spark = staging.sparkSession
    catalog.ensure_database(spark, database, location)
    check_targets(spark, database, mode)
    write_mode = "overwrite" if mode == "overwrite" else "errorifexists"

    catalog.land_raw(cleaning.flatten_store_newlines(staging), f"{database}.{RAW}", write_mode)
    raw = spark.table(f"{database}.{RAW}")
    with small_scans(spark):
        catalog.write_table(cleaning.clean_transactions(raw), f"{database}.{CLEAN}", write_mode)
    clean = spark.table(f"{database}.{CLEAN}")
    derived = {
        FACT: star.fact_retail(clean),
        DIM_CUSTOMER: star.dim_customer(clean),
        DIM_PRODUCT: star.dim_product(clean),
        DIM_DATE: star.dim_date(clean),
    }
    for name, df in derived.items():
        catalog.write_table(df, f"{database}.{name}", write_mode)
    return table_counts(spark, database)


def publish_database(staging: DataFrame, database: str = "retail", mode: str = "errorifexists") -> DataFrame:
    """Build the six warehouse tables in ``database``, where dashboards find
    them by name, and describe what was published: every table's columns in
    order with their types, the table's rows and how many of them are filled.

    Other tables of the database stay as they are."""
    spark = staging.sparkSession
    build_warehouse(staging, database, mode)
    columns = []
    for name in TARGETS:
        table = spark.table(f"{database}.{name}")
        rows, *filled = table.agg(F.count(F.lit(1)), *(F.count(c) for c in table.columns)).first()
        columns += [(name, i, c, kind, rows, n) for i, ((c, kind), n) in enumerate(zip(table.dtypes, filled, strict=True), 1)]
    schema = "table_name string, position int, column_name string, data_type string, row_count bigint, filled bigint"
    return spark.createDataFrame(columns, schema)


def table_counts(spark: SparkSession, database: str) -> DataFrame:
    """Row count of each warehouse table. Counting a Parquet table reads only
    its footers. (Observing the counts during the writes would save even
    that, but an observed write leaves state on the session that later
    Spark ML jobs in the same session cannot serialize.)"""
    counts = [(t, spark.table(f"{database}.{t}").count()) for t in TARGETS]
    return catalog.row_count_frame(spark, counts)


def publish_keyed_star(clean: DataFrame, database: str, mode: str = "errorifexists") -> DataFrame:
    """Write the keyed customer and product dimensions (one row per key) and
    the keyed fact table; return the keyed fact read back."""
    spark = clean.sparkSession
    catalog.ensure_database(spark, database)
    # Three tables come from the same clean rows: they are written once and
    # read three times, so cleaning runs once.
    clean = materialize(clean, "keyed-star-rows")
    catalog.write_table(star.keyed_customer_dim(clean), f"{database}.dim_customer_keyed", mode)
    catalog.write_table(star.keyed_product_dim(clean), f"{database}.dim_product_keyed", mode)
    catalog.write_table(star.keyed_fact(clean), f"{database}.fact_retail_keyed", mode)
    return spark.table(f"{database}.fact_retail_keyed")


# The table counts of a build in SQL (DuckDB dialect) over ``txn_staging``, used in tests.
BUILD_WAREHOUSE_COUNTS_SQL = cleaning.STAGED_ROWS_SQL + """
SELECT 'transactions_raw' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM txn_staging
UNION ALL SELECT 'transactions_done', count(*) FROM clean
UNION ALL SELECT 'fact_retail', count(*) FROM clean
UNION ALL SELECT 'dim_customer', count(*) FROM clean
UNION ALL SELECT 'dim_product', count(*) FROM clean
UNION ALL SELECT 'dim_date', count(DISTINCT TransactionDateonly) FROM clean
"""
