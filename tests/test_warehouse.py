"""Warehouse build modes, restart after a stop, keyed star and exports."""

import collections
import datetime
import os
import time

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillflow.functions.timeparse import parse_minute

from tillflow import schema as S
from tillflow.operators import cleaning, star
from tillflow.plans import exports, incremental, warehouse, workspace
from tillflow.sources import csv_records
from tillflow.sources.tables import read_staging


def bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def staging(spark, sf0001):
    return read_staging(spark, sf0001)


def counts(df):
    return {r.table_name: r.row_count for r in df.collect()}


def test_build_modes(spark, staging):
    database = workspace.fresh_database(spark, "test_modes")
    first = counts(warehouse.build_warehouse(staging, database))
    clean_n = cleaning.clean_transactions(staging).count()
    assert first["transactions_raw"] == staging.count()
    assert all(first[t] == clean_n for t in ["transactions_done", "fact_retail", "dim_customer", "dim_product"])
    with pytest.raises(warehouse.TargetsExistError):
        warehouse.build_warehouse(staging, database)
    with pytest.raises(ValueError):
        warehouse.build_warehouse(staging, database, mode="append")
    assert counts(warehouse.build_warehouse(staging, database, mode="overwrite")) == first


def test_resume_after_partial_build(spark, staging):
    whole = workspace.fresh_database(spark, "test_whole")
    expected = counts(warehouse.build_warehouse(staging, whole))
    stopped = workspace.fresh_database(spark, "test_stopped")
    # A stopped run: a partial raw table and a clean table holding wrong rows.
    staging.limit(10).write.saveAsTable(f"{stopped}.transactions_raw")
    staging.limit(3).select(*S.STAGING_COLUMNS).write.saveAsTable(f"{stopped}.transactions_done")
    with pytest.raises(warehouse.TargetsExistError):
        warehouse.build_warehouse(staging, stopped)
    assert spark.table(f"{stopped}.transactions_raw").count() == 10
    assert not spark.catalog.tableExists(f"{stopped}.fact_retail")
    assert counts(warehouse.build_warehouse(staging, stopped, mode="overwrite")) == expected
    for t in warehouse.TARGETS:
        assert bag(spark.table(f"{stopped}.{t}")) == bag(spark.table(f"{whole}.{t}")), t


def test_keyed_star_joins_back(spark, staging):
    clean = cleaning.clean_transactions(staging)
    database = workspace.fresh_database(spark, "test_keyed")
    fact = warehouse.publish_keyed_star(clean, database)
    customers = spark.table(f"{database}.dim_customer_keyed")
    products = spark.table(f"{database}.dim_product_keyed")
    assert customers.count() == customers.select(star.CUSTOMER_KEY).distinct().count()
    assert products.count() == products.select(star.PRODUCT_KEY).distinct().count()
    joined = star.join_keyed_star(fact, customers, products).select(
        *S.FACT_COLUMNS, S.PAYMENT, S.STORE, S.CATEGORY
    )
    assert bag(joined) == bag(clean.select(*S.FACT_COLUMNS, S.PAYMENT, S.STORE, S.CATEGORY))


def test_partitioned_export(spark, staging):
    fact = star.fact_retail(cleaning.clean_transactions(staging))
    path = workspace.fresh_path(spark, "test-export")
    back = exports.export_fact_by_month(fact, path)
    assert bag(back.select(*S.FACT_COLUMNS)) == bag(fact)
    years = [d for d in os.listdir(path) if d.startswith(S.YEAR)]
    months = {(y, m) for y in years for m in os.listdir(os.path.join(path, y)) if m.startswith(S.MONTH)}
    assert len(months) == back.select(S.YEAR, S.MONTH).distinct().count()
    # Overwriting one month replaces only that month's folder.
    one = back.filter((F.col(S.YEAR) == 2023) & (F.col(S.MONTH) == 5)).limit(1)
    exports.write_partitioned(one.select(*S.FACT_COLUMNS, S.YEAR, S.MONTH), path, [S.YEAR, S.MONTH])
    again = spark.read.parquet(path)
    assert again.filter((F.col(S.YEAR) == 2023) & (F.col(S.MONTH) == 5)).count() == 1
    assert again.filter(~((F.col(S.YEAR) == 2023) & (F.col(S.MONTH) == 5))).count() == back.filter(
        ~((F.col(S.YEAR) == 2023) & (F.col(S.MONTH) == 5))
    ).count()


def test_incremental_merge_matches_first_batch_rule(spark, sf001):
    drops = spark.read.parquet(f"{sf001}/csv_drops.parquet")
    root = workspace.fresh_path(spark, "test-merge")
    merged = incremental.merge_new_transactions(drops, f"{root}/t", f"{root}/log")
    first = bag(merged)
    again = incremental.merge_new_transactions(drops, f"{root}/t", f"{root}/log")
    assert bag(again) == first
    keys = [S.CUSTOMER, S.PRODUCT, incremental.TRANSACTION_TIME]
    assert merged.count() == merged.select(*keys).distinct().count()
    # Brute force: a key's row comes from the earliest landing day holding it.
    rows = csv_records.staging_rows(drops, keep=("landed_at",)).withColumn(
        "day", incremental.landing_day(F.col("landed_at"))
    )
    complete = (
        rows.filter(cleaning.positive_condition())
        .withColumn(S.TIME, parse_minute(F.col(S.TIME)))
        .dropna(subset=S.STAGING_COLUMNS)
    )
    w = Window.partitionBy(S.CUSTOMER, S.PRODUCT, S.TIME).orderBy("day", *S.SURVIVOR_ORDER)
    want = complete.withColumn("rn", F.row_number().over(w)).filter("rn = 1").select(*S.STAGING_COLUMNS)
    want = cleaning.add_calendar_parts(want.withColumn(incremental.TRANSACTION_TIME, F.col(S.TIME)))
    want = want.select(*incremental.MERGED_COLUMNS)
    assert first == bag(want)


def test_rebuild_touched_dates_equals_full_build(spark, sf001):
    drops = spark.read.parquet(f"{sf001}/csv_drops.parquet")
    times = sorted(r[0] for r in drops.select("landed_at").collect())
    for cutoff in times[1:3]:
        path = workspace.fresh_path(spark, "test-late")
        early = drops.filter(F.col("landed_at") < F.lit(cutoff))
        late = drops.filter(F.col("landed_at") >= F.lit(cutoff))
        records = workspace.fresh_path(spark, "test-records")
        incremental.add_records(csv_records.staging_rows(early), records, path)
        before = {
            d: os.path.getmtime(os.path.join(path, d)) for d in os.listdir(path) if d.startswith(S.DATE)
        }
        for _ in range(2):  # adding the same records again changes nothing
            touched = incremental.add_records(csv_records.staging_rows(late), records, path)
        got = incremental.read_fact_by_date(spark, path)
        want = incremental.fact_of_records(csv_records.staging_rows(drops))
        assert bag(got) == bag(want)
        touched_dirs = {f"{S.DATE}={d.isoformat()}" for d in touched}
        for d, mtime in before.items():
            if d not in touched_dirs:
                assert os.path.getmtime(os.path.join(path, d)) == mtime


def test_no_clean_record_gives_an_empty_fact_table(spark, staging):
    fact = workspace.fresh_path(spark, "test-no-fact")
    unclean = staging.filter("quantity < 0").union(staging.limit(5).withColumn(S.TIME, F.lit("unknown")))
    incremental.add_records(unclean, workspace.fresh_path(spark, "test-no-records"), fact)
    assert incremental.read_fact_by_date(spark, fact).count() == 0


def test_staging_load_appends(spark, sf001):
    from tillflow.sources.staging_load import STAGING_TABLE, load_csv_staging

    drops = spark.read.parquet(f"{sf001}/csv_drops.parquet")
    database = workspace.fresh_database(spark, "test_staging")
    once = load_csv_staging(drops, database).count()
    assert once == csv_records.staging_rows(drops).count()
    table = load_csv_staging(drops, database)
    assert table.count() == 2 * once
    assert table.schema == S.STAGING_SCHEMA
    assert spark.table(f"{database}.{STAGING_TABLE}").filter(F.col(S.STORE).contains("\n")).count() == 0


def test_raw_import_modes(spark, staging):
    database = workspace.fresh_database(spark, "test_raw")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    first = warehouse.import_raw(staging, database)
    assert first.columns == S.STAGING_COLUMNS and first.count() == staging.count()
    with pytest.raises(warehouse.TargetsExistError):
        warehouse.import_raw(staging, database)
    assert warehouse.import_raw(staging.limit(5), database, mode="overwrite").count() == 5


def test_header_only_input_builds_empty_tables(spark):
    # A made-up landed file holding only its header.
    drops = spark.createDataFrame(
        [(1, "empty.csv", datetime.datetime(2024, 1, 1), S.CSV_HEADER + "\n")],
        "file_id bigint, file_name string, landed_at timestamp, body string",
    )
    staging = csv_records.staging_rows(drops)
    database = workspace.fresh_database(spark, "test_empty")
    assert all(n == 0 for n in counts(warehouse.build_warehouse(staging, database)).values())
    expected = {
        "transactions_raw": S.STAGING_COLUMNS,
        "transactions_done": S.CLEAN_COLUMNS,
        "fact_retail": S.FACT_COLUMNS,
        "dim_customer": S.DIM_CUSTOMER_COLUMNS,
        "dim_product": S.DIM_PRODUCT_COLUMNS,
        "dim_date": S.DIM_DATE_COLUMNS,
    }
    for table, columns in expected.items():
        assert spark.table(f"{database}.{table}").columns == columns
    assert dict(spark.table(f"{database}.transactions_done").dtypes)[S.DATE] == "date"


def test_build_replaces_what_a_killed_write_left(spark, sf0001):
    """A killed write leaves files in a table's folder without a catalog entry."""
    staging = read_staging(spark, sf0001)
    database = workspace.fresh_database(spark, "killed")
    folder = f"{spark.catalog.getDatabase(database).locationUri}/{warehouse.CLEAN}"
    staging.limit(5).write.parquet(folder)
    with pytest.raises(warehouse.TargetsExistError):
        warehouse.build_warehouse(staging, database)
    assert not spark.catalog.tableExists(f"{database}.{warehouse.RAW}")
    counts = bag(warehouse.build_warehouse(staging, database, mode="overwrite"))
    whole = warehouse.build_warehouse(staging, workspace.fresh_database(spark, "whole"))
    assert counts == bag(whole)
    assert spark.table(f"{database}.{warehouse.CLEAN}").columns == S.CLEAN_COLUMNS


def test_large_partition_is_written_by_many_tasks(spark):
    path, size = workspace.fresh_path(spark, "test-large"), "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    rows = spark.range(0, 400_000, numPartitions=32).withColumns({"noise": F.rand(1), "year": F.lit(2024)})
    spark.conf.set(size, "64k")
    try:
        exports.write_partitioned(rows, path, ["year"])
    finally:
        spark.conf.unset(size)
    written = spark.read.parquet(path)
    assert written.count() == 400_000 and len(written.inputFiles()) > 8


def test_merge_runs_as_many_jobs_for_many_days_as_for_few(spark):
    """Made-up files, one a day; a day that lands later joins them, and a sale stays with its first day."""
    header = ",".join(S.STAGING_COLUMNS) + "\n"

    def landed(days):
        rows = [
            (f"{d}.csv", datetime.datetime(2024, 1, d, 12, tzinfo=datetime.timezone.utc), f"{header}7,A,{d},1.00,1/1/2024 9:00,Cash,Main St,Books,0,{d}.00\n")
            for d in days
        ]
        return spark.createDataFrame(rows, "file_name string, landed_at timestamp, body string")

    def jobs_of_merge(files, root):
        group = f"merge-{root}"
        spark.sparkContext.setJobGroup(group, "merge")
        merged = incremental.merge_new_transactions(files, f"{root}/t", f"{root}/log")
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return [r.quantity for r in merged.collect()], len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    roots = [workspace.fresh_path(spark, "test-merge") for _ in range(2)]
    few, many = jobs_of_merge(landed(range(5, 7)), roots[0]), jobs_of_merge(landed(range(5, 30)), roots[1])
    assert few == many and few[0] == [5]
    assert jobs_of_merge(landed(range(4, 30)), roots[1])[0] == [5]


def test_a_written_intermediate_leaves_no_shuffle_files(spark):
    def shuffle_files() -> set[str]:
        disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        return {name for name in disk.getAllFiles().mkString("\n").split("\n") if "shuffle_" in name}

    before = shuffle_files()
    written = workspace.materialize(spark.range(1000).repartition("id"), "numbers")
    deadline = time.monotonic() + 20
    while (left := shuffle_files() - before) and time.monotonic() < deadline:
        time.sleep(0.2)
    assert not left
    assert written.count() == 1000
