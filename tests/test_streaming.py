"""The landed-file stream against the same rules computed in one batch, and
restarts that must not lose or repeat anything."""

import collections
import datetime
import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillflow import schema as S
from tillflow.functions.timeparse import parse_minute
from tillflow.operators import cleaning
from tillflow.operators.ingest import epoch_seconds_utc
from tillflow.sources import csv_records
from tillflow.streaming.landed_files import LandedFileStream, hour_window_start, landed_files_stream


def bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


def land(rows, landing):
    """Write table rows out as landed files with their landing times."""
    for row in rows:
        target = os.path.join(landing, row.file_name)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8", newline="") as handle:
            handle.write(row.body)
        os.utime(target, (row.landed_at.timestamp(), row.landed_at.timestamp()))


def expected_clean(drops):
    """All records at once: rules 1-4, late records dropped, first arrival kept."""
    rows = csv_records.staging_rows(drops, keep=("file_name", "landed_at", "record_no"))
    rows = (
        rows.filter(cleaning.positive_condition())
        .withColumn(S.TIME, parse_minute(F.col(S.TIME)))
        .filter(cleaning.complete_condition(S.STAGING_COLUMNS))
        .filter(epoch_seconds_utc(F.col(S.TIME)) >= F.unix_seconds("landed_at") - 7 * 86400)
    )
    w = Window.partitionBy(S.CUSTOMER, S.PRODUCT, S.TIME).orderBy("landed_at", "file_name", "record_no")
    return cleaning.add_calendar_parts(rows.withColumn("rn", F.row_number().over(w)).filter("rn = 1"))


@pytest.fixture(scope="module")
def drops_rows(spark, sf001):
    # Landing times truncated to milliseconds, the precision of file times.
    drops = spark.read.parquet(f"{sf001}/csv_drops.parquet")
    drops = drops.withColumn("landed_at", F.timestamp_millis(F.unix_millis("landed_at")))
    return drops, sorted(drops.collect(), key=lambda r: (r.landed_at, r.file_name))


def test_stream_matches_batch_and_survives_restart(spark, drops_rows):
    drops, rows = drops_rows
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = f"{root}/landing"
    stream = LandedFileStream(f"{root}/tables")
    # First run sees two files, then stops; the restart sees the rest.
    land(rows[:2], landing)
    stream.start(landed_files_stream(spark, landing, 1), f"{root}/checkpoint").awaitTermination()
    land(rows[2:], landing)
    stream.start(landed_files_stream(spark, landing, 1), f"{root}/checkpoint").awaitTermination()

    raw_want = csv_records.staging_rows(drops, keep=("file_name",)).select(*S.STAGING_COLUMNS, "file_name")
    assert bag(stream.raw(spark)) == bag(raw_want)
    clean_want = expected_clean(drops)
    assert bag(stream.clean(spark)) == bag(clean_want.select(*S.CLEAN_COLUMNS))
    daily_want = clean_want.groupBy(S.DATE).agg(
        F.count(F.lit(1)).alias("transactions"), F.sum(S.TOTAL).alias("revenue")
    )
    assert bag(stream.daily(spark)) == bag(daily_want)
    hourly_want = clean_want.groupBy(S.STORE, hour_window_start(F.col(S.TIME)).alias("window_start")).agg(
        F.count(F.lit(1)).alias("transactions"), F.sum(S.TOTAL).alias("revenue")
    )
    assert bag(stream.hourly(spark)) == bag(hourly_want)
    emitted = stream.hourly(spark, include_open=False)
    assert emitted is not None and emitted.count() > 0
    assert emitted.count() == emitted.select(S.STORE, "window_start").distinct().count()
    # A window emitted as final carries its end-of-stream figures.
    final = bag(hourly_want)
    assert all(final[row] >= n for row, n in bag(emitted).items())


def test_replayed_batch_changes_nothing(spark, drops_rows):
    drops, rows = drops_rows
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stream = LandedFileStream(root)
    ordered = drops.orderBy("landed_at", "file_name")
    names = [r.file_name for r in rows]
    for i, name in enumerate(names[:3]):
        stream.process_batch(ordered.filter(F.col("file_name") == name), i)
    before = (bag(stream.raw(spark)), bag(stream.clean(spark)), bag(stream.daily(spark)))
    # A stop after batch 2 wrote its output: Spark runs batch 2 again.
    stream.process_batch(ordered.filter(F.col("file_name") == names[2]), 2)
    assert (bag(stream.raw(spark)), bag(stream.clean(spark)), bag(stream.daily(spark))) == before


RECORD = "{0},A,{2},10.00,{1},Cash,Main St,Books,0.00,{2}0.00\n"
HEADER = "CustomerID,ProductID,Quantity,Price,TransactionDate,PaymentMethod,StoreLocation,ProductCategory,DiscountApplied(%),TotalAmount\n"


def made_up_file(spark, name, landed_at, *records):
    """A landed file of made-up records (customer, time, quantity)."""
    body = HEADER + "".join(RECORD.format(*r) for r in records)
    schema = "file_name string, landed_at timestamp, body string"
    return spark.createDataFrame([(name, datetime.datetime.fromisoformat(landed_at), body)], schema)


def quantities(stream, spark):
    return sorted((r.customerid, r.quantity) for r in stream.clean(spark).collect())


def test_header_only_first_file_does_not_stop_the_stream(spark):
    stream = LandedFileStream(tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/tables")
    stream.process_batch(made_up_file(spark, "a.csv", "2024-01-02T00:00:00+00:00"), 0)
    assert quantities(stream, spark) == [] and stream.daily(spark).count() == stream.hourly(spark).count() == 0
    stream.process_batch(made_up_file(spark, "b.csv", "2024-01-02T00:00:00+00:00", ("7", "1/1/2024 9:00", 3)), 1)
    assert quantities(stream, spark) == [("7", 3)]


def test_equal_landing_times_resolve_by_name_across_batches(spark):
    stream = LandedFileStream(tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/tables")
    for batch, (name, quantity) in enumerate([("b.csv", 2), ("a.csv", 1), ("c.csv", 3)]):
        record = ("7", "1/1/2024 9:00", quantity)
        stream.process_batch(made_up_file(spark, name, "2024-01-02T00:00:00+00:00", record), batch)
    assert quantities(stream, spark) == [("7", 1)]
    assert [(r.transactions, r.revenue) for r in stream.daily(spark).collect()] == [(1, 10)]


def test_late_limit_is_exact(spark):
    stream = LandedFileStream(tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/tables")
    on_time = made_up_file(spark, "a.csv", "2024-01-08T09:00:00+00:00", ("7", "1/1/2024 9:00", 1))
    late = made_up_file(spark, "b.csv", "2024-01-08T09:00:00.500000+00:00", ("8", "1/1/2024 9:00", 1))
    stream.process_batch(on_time.unionByName(late), 0)
    assert quantities(stream, spark) == [("7", 1)]


def test_old_files_are_loaded(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stream = LandedFileStream(f"{root}/tables")
    os.makedirs(f"{root}/landing")
    for name, day in (("new.csv", 20), ("old.csv", 2)):  # the second lands with an older time after the first run
        stamp = datetime.datetime(2024, 1, day, tzinfo=datetime.timezone.utc).timestamp()
        with open(f"{root}/landing/{name}", "w", encoding="utf-8") as handle:
            handle.write(HEADER + RECORD.format(name, f"1/{day - 1}/2024 9:00", 1))
        os.utime(f"{root}/landing/{name}", (stamp, stamp))
        stream.start(landed_files_stream(spark, f"{root}/landing"), f"{root}/checkpoint").awaitTermination()
    assert quantities(stream, spark) == [("new.csv", 1), ("old.csv", 1)]


def test_a_file_name_is_ingested_once(spark, sf0001):
    """Within a batch, and when it lands again in a later one; a replayed batch takes its files again."""
    drops = spark.read.parquet(f"{sf0001}/csv_drops.parquet").select("file_name", "landed_at", "body")
    stream = LandedFileStream(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    later = drops.withColumn("landed_at", F.col("landed_at") + F.expr("INTERVAL 1 DAY"))
    for files, batch in ((drops.union(later), 0), (drops.union(later), 0), (later, 1)):
        stream.process_batch(files, batch)
    assert stream.raw(spark).count() == csv_records.staging_rows(drops).count()


def test_a_batch_over_many_dates_writes_few_files(spark):
    """Made-up sales on 28 dates of one month; a later batch adds to one of the dates."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stream = LandedFileStream(root, late_days=60)
    sales = [(str(day), f"1/{day}/2024 9:00", 1) for day in range(1, 29)]
    stream.process_batch(made_up_file(spark, "a.csv", "2024-02-02T00:00:00+00:00", *sales), 0)
    for table in ("clean", "daily"):
        assert sum(name.endswith(".parquet") for _, _, names in os.walk(f"{root}/{table}") for name in names) == 1
    stream.process_batch(made_up_file(spark, "b.csv", "2024-02-03T00:00:00+00:00", ("99", "1/5/2024 9:00", 2)), 1)
    assert {r.TransactionDateonly.day: r.transactions for r in stream.daily(spark).collect()} == {d: 1 + (d == 5) for d in range(1, 29)}
