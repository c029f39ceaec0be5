"""Ingest audits against brute force over the landed files, the batch
landing-folder reader, and JDBC range predicates."""

import collections
import csv
import datetime
import functools
import hashlib
import io
import math
import os
import re
import tempfile

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame

from tillflow.functions.timeparse import parse_minute
from tillflow.operators import ingest
from tillflow.sources import csv_records
from tillflow.sources.jdbc import range_predicates, read_by_predicates
from tillflow.sources.tables import read_staging

TIME = re.compile(r"^ *([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2})(?:[^0-9]|$)")


def parse(text):
    if text is None or text in ("\\N", "NULL"):
        return None
    m = TIME.match(text)
    if not m:
        return None
    mo, d, y, h, mi = (int(g) for g in m.groups())
    try:
        return datetime.datetime(y, mo, d, h, mi)
    except ValueError:
        return None


def records(body):
    if body.startswith("﻿"):
        body = body[1:]
    return [r if r else [""] for r in list(csv.reader(io.StringIO(body, newline="")))[1:]]


def test_late_arrivals_brute_force(spark, sf001, odd):
    for folder in (sf001, odd):
        drops = spark.read.parquet(f"{folder}/csv_drops.parquet")
        want = collections.Counter()
        for row in drops.collect():
            landed_utc = datetime.datetime.fromtimestamp(row.landed_at.timestamp(), datetime.timezone.utc).replace(tzinfo=None)
            for fields in records(row.body):
                sale = parse((fields + [None] * 10)[4])
                if sale is not None:
                    want[math.floor((landed_utc - sale).total_seconds() / 86400)] += 1
        got = {r.lateness_days: r.records for r in ingest.late_arrivals_report(drops).collect()}
        assert got == dict(want)


def test_duplicate_deliveries_brute_force(spark, sf001, odd):
    for folder in (sf001, odd):
        drops = spark.read.parquet(f"{folder}/csv_drops.parquet")
        rows = sorted(drops.collect(), key=lambda r: (r.landed_at, r.file_name))
        first, want = {}, {}
        for row in rows:
            if not records(row.body):
                continue
            if row.body in first:
                want[row.file_name] = first[row.body]
            else:
                first[row.body] = row.file_name
        got = {r.file_name: r.original_file_name for r in ingest.duplicate_file_deliveries(drops).collect()}
        assert got == want


def test_audit_bad_time_brute_force(spark, sf001):
    drops = spark.read.parquet(f"{sf001}/csv_drops.parquet")
    got = {r.file_name: (r.records, r.bad_time) for r in ingest.ingest_audit_by_file(drops).collect()}
    for row in drops.collect():
        recs = records(row.body)
        bad = sum(parse((f + [None] * 10)[4]) is None for f in recs)
        assert got[row.file_name] == (len(recs), bad)


def test_read_landed_files(spark, sf001):
    drops = spark.read.parquet(f"{sf001}/csv_drops.parquet")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for row in drops.collect():
        target = os.path.join(folder, row.file_name)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8", newline="") as handle:
            handle.write(row.body)
    landed = csv_records.read_landed_files(spark, folder)
    got = {r.file_name: hashlib.sha256(r.body.encode()).hexdigest() for r in landed.collect()}
    want = {r.file_name: hashlib.sha256(r.body.encode()).hexdigest() for r in drops.collect() if r.body}
    assert {k: v for k, v in got.items() if k in want} == want
    assert csv_records.read_csv_records(landed).count() == csv_records.read_csv_records(drops).count()


@settings(max_examples=40, deadline=None, derandomize=True)
@given(
    lower=st.integers(-50, 50),
    width=st.integers(0, 100),
    ranges=st.integers(1, 12),
    values=st.lists(st.one_of(st.none(), st.integers(-200, 200)), max_size=60),
)
def test_range_predicates_cover_each_value_once(lower, width, ranges, values):
    predicates = range_predicates("q", lower, lower + width, ranges)
    env_ok = []
    for v in values:
        hits = 0
        for p in predicates:
            expr = p.replace(" AND ", " and ").replace("q IS NOT NULL", "v is not None").replace("q IS NULL", "v is None")
            expr = re.sub(r"q ([<>]=?) (-?\d+)", r"(v is not None and v \1 \2)", expr)
            hits += bool(eval(expr, {"v": v}))
        env_ok.append(hits == 1)
    assert all(env_ok)


def test_ranged_read_returns_every_row_once(spark, sf001):
    staging = read_staging(spark, sf001)
    for ranges in (1, 3, 8):
        split = read_by_predicates(lambda: read_staging(spark, sf001), range_predicates("quantity", 1, 11, ranges))
        assert collections.Counter(map(tuple, split.collect())) == collections.Counter(map(tuple, staging.collect()))


def test_store_daily_reconciliation_adds_up(spark, sf001, odd):
    from tillflow.operators import cleaning

    for folder in (sf001, odd):
        drops = spark.read.parquet(f"{folder}/csv_drops.parquet")
        report = ingest.store_daily_reconciliation(drops)
        rows = report.collect()
        typed = csv_records.staging_rows(drops)
        clean = cleaning.clean_transactions(typed)
        assert sum(r.landed_records for r in rows) == typed.count()
        assert sum(r.clean_transactions for r in rows) == clean.count()
        assert all(r.dropped >= 0 for r in rows)
        assert sum(r.clean_revenue or 0 for r in rows) == clean.agg({"totalamount": "sum"}).first()[0]
        assert len(rows) == report.select("storelocation", "TransactionDateonly").distinct().count()


def test_import_table_reads_every_row_once_in_even_ranges(spark, monkeypatch):
    from pyspark.sql.readwriter import DataFrameReader

    from tillflow.sources.jdbc import import_table

    # Made-up sales: most have the same small amount, some have none.
    amounts = [1] * 50 + list(range(2, 150)) + [10_000, None, None]
    spark.createDataFrame([(i, a) for i, a in enumerate(amounts)], "Id int, Amount int").createOrReplaceTempView("till")
    sizes = []

    def fake_jdbc(self, url, table, predicates=None, properties=None):
        # Stands in for a database: Spark answers the same SQL.
        parts = [spark.sql(f"SELECT * FROM {table} WHERE {p}") for p in predicates or ["true"]]
        sizes[:] = [part.count() for part in parts]
        return functools.reduce(DataFrame.unionByName, parts)

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    for rows_per_range in (20, 60, 1000):
        rows = import_table(spark, "jdbc:test", "till", {}, "amount", rows_per_range).collect()
        assert sorted(r.id for r in rows) == list(range(len(amounts)))
        assert max(sizes) <= max(rows_per_range, 50) + 20
    assert len(sizes) == 1


def test_read_jdbc_passes_the_split_and_lower_cases_names(spark, monkeypatch):
    from pyspark.sql.readwriter import DataFrameReader

    from tillflow.sources.jdbc import read_jdbc

    calls = []

    def fake_jdbc(self, url, table, column=None, lowerBound=None, upperBound=None, numPartitions=None,
                  predicates=None, properties=None):
        # Stands in for a database: records the call, returns a made-up row.
        calls.append(dict(url=url, table=table, column=column, lower=lowerBound, upper=upperBound,
                          parts=numPartitions, predicates=predicates))
        return spark.createDataFrame([("c1", 2)], "CustomerID string, Quantity int")

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    props = {"user": "reader"}
    ranged = read_jdbc(spark, "jdbc:test", "transactions", props, column="quantity", lower=1, upper=11, ranges=4)
    by_predicates = read_jdbc(spark, "jdbc:test", "transactions", props, predicates=range_predicates("quantity", 1, 11, 3))
    assert ranged.columns == ["customerid", "quantity"] == by_predicates.columns
    assert calls[0]["column"] == "quantity" and calls[0]["parts"] == 4
    assert calls[1]["predicates"][-1] == "quantity IS NULL" and len(calls[1]["predicates"]) == 4


def test_landed_files_of_one_row_group_are_dealt_out_over_tasks(spark):
    """Made-up files in one Parquet file. Without adaptive execution, which joins tasks of so few bytes again."""
    import tempfile

    from tillflow.sources.tables import read_csv_drops

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.range(40).selectExpr("concat(id, '.csv') AS file_name", "'a,b' AS body").coalesce(1).write.parquet(f"{folder}/csv_drops.parquet")
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        files = read_csv_drops(spark, folder)
        assert files.rdd.getNumPartitions() > 1 and files.count() == 40
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)


def test_a_filter_on_sale_seconds_parses_the_time_once(spark):
    sales = spark.createDataFrame([("1/2/1970 0:01",), ("12/31/1969 23:59",)], "t string")
    late = sales.filter(ingest.epoch_seconds_utc(parse_minute("t")) >= 86460)
    assert late._jdf.queryExecution().optimizedPlan().toString().count("regexp") == 1
    assert [r.t for r in late.collect()] == ["1/2/1970 0:01"]
