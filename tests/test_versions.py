"""Warehouses that switch at once, files that load once, and rebuilds after killed writes."""

import collections

import pytest

from tillflow.operators import cleaning
from tillflow.plans import catalog, versions, warehouse, workspace
from tillflow.sources import csv_records
from tillflow.sources.tables import read_csv_drops, read_staging


def bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def staging(spark, sf0001):
    return read_staging(spark, sf0001)


class Killed(Exception):
    pass


@pytest.mark.parametrize("last_written", warehouse.TARGETS)
def test_a_stopped_build_leaves_the_earlier_version(spark, staging, last_written):
    def kill(table):
        if table == last_written:
            raise Killed

    database = workspace.fresh_database(spark, "test_switch")
    versions.build_version(staging.limit(300), database)
    before = {t: bag(spark.table(f"{database}.{t}")) for t in warehouse.TARGETS}
    with pytest.raises(Killed):
        versions.build_version(staging, database, progress=kill)
    assert {t: bag(spark.table(f"{database}.{t}")) for t in warehouse.TARGETS} == before
    versions.build_version(staging, database)
    assert bag(spark.table(f"{database}.transactions_done")) == bag(cleaning.clean_transactions(staging))
    assert spark.table(f"{database}.transactions_raw").count() == staging.count()


def test_files_load_once_even_after_a_stop(spark, staging, sf0001, monkeypatch):
    drops = read_csv_drops(spark, sf0001)
    database = workspace.fresh_database(spark, "test_folder")
    some = drops.where("file_id % 2 = 0")
    versions.load_new_files(some, database, staging)
    with monkeypatch.context() as stop:  # the records are written, but not entered in the log
        stop.setattr(versions, "_append_to_log", lambda *_: (_ for _ in ()).throw(Killed))
        with pytest.raises(Killed):
            versions.load_new_files(drops, database, staging)
    want = bag(cleaning.flatten_store_newlines(staging)) + bag(csv_records.staging_rows(drops))
    for _ in range(2):
        assert bag(versions.load_new_files(drops, database, staging)) == want
    both = staging.unionByName(csv_records.staging_rows(drops))
    assert bag(versions.warehouse_from_files(drops, database)) == bag(cleaning.clean_transactions(both))


def test_loading_nothing_gives_an_empty_warehouse(spark, sf0001):
    none = read_csv_drops(spark, sf0001).limit(0)
    assert versions.warehouse_from_files(none, workspace.fresh_database(spark, "test_none")).count() == 0


@pytest.mark.parametrize("table", warehouse.TARGETS)
def test_rebuilds_after_a_killed_write(spark, staging, table):
    database = workspace.fresh_database(spark, "test_killed")
    folder = f"{spark.catalog.getDatabase(database).locationUri}/{table}"
    staging.limit(5).write.parquet(folder)  # files without a table, as a killed write leaves them
    rows = staging.limit(200)
    for source in (staging, rows, rows):
        counts = warehouse.build_warehouse(source, database, mode="overwrite")
    assert {r.table_name: r.row_count for r in counts.collect()}["transactions_raw"] == rows.count()
    assert bag(spark.table(f"{database}.transactions_done")) == bag(cleaning.clean_transactions(rows))
    catalog.write_table(rows.select("customerid"), f"{database}.{table}", "overwrite")  # other columns than before
    assert spark.table(f"{database}.{table}").columns == ["customerid"]


def test_published_columns(spark, staging):
    database = workspace.fresh_database(spark, "test_publish")
    spark.range(3).write.saveAsTable(f"{database}.other")
    found = warehouse.publish_database(staging, database)
    with pytest.raises(warehouse.TargetsExistError):
        warehouse.publish_database(staging, database)
    assert bag(warehouse.publish_database(staging, database, "overwrite")) == bag(found)
    rows = {(r.table_name, r.column_name): r for r in found.collect()}
    price = rows["transactions_raw", "price"]
    assert (price.position, price.data_type, price.row_count) == (4, "decimal(10,2)", staging.count())
    assert price.filled == staging.where("price IS NOT NULL").count()
    assert spark.table(f"{database}.other").count() == 3


def test_cleaning_reads_the_raw_table_in_small_pieces(spark, staging, monkeypatch):
    """Each task sorts what it reads, so a large file must not be one task's."""
    limits, write_part = {}, versions.write_part

    def noted(rows, database, table, part):
        limits[table] = spark.conf.get("spark.sql.files.maxPartitionBytes")
        return write_part(rows, database, table, part)

    monkeypatch.setattr(versions, "write_part", noted)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    versions.build_version(staging, workspace.fresh_database(spark, "pieces"))
    assert limits[warehouse.CLEAN] == str(32 << 20)
    assert limits[warehouse.FACT] == before == spark.conf.get("spark.sql.files.maxPartitionBytes")
