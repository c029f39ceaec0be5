"""Landed CSV parsing against Python's csv module, plus typing edge cases."""

import collections
import csv
import datetime
import io
from decimal import Decimal

import pytest

from tillflow import schema as S
from tillflow.operators import cleaning, ingest
from tillflow.sources import csv_records

HEADER = S.CSV_HEADER

# Made-up file contents for the test: odd quoting, line ends and field counts.
BODIES = {
    "bom_crlf.csv": "﻿" + HEADER + "\r\n"
    + 'c1,A,2,80.075,12/26/2023 12:32,Cash,"1 Main St\r\nTown, ""ZZ""",Books,10.005,144.13\r\n'
    + "c2,B,1,5,8/5/2023 0:00,Card,S,Toys,0,5\r\n",
    "empty.csv": "",
    "header_only.csv": HEADER + "\n",
    "header_no_newline.csv": HEADER,
    "unclosed.csv": HEADER + "\nc3,A,1,5,8/5/2023 9:00,Cash,\"open quote\nstill open, here",
    "counts.csv": HEADER + "\nc4,A,1,5,8/5/2023 9:00,Cash,S,Books,0\nc5,A,1,5,8/5/2023 9:00,Cash,S,Books,0,5,extra\n",
    "empty_first.csv": HEADER + "\n,G,2,5,8/5/2023 9:00,Cash,S,Books,0,10\n",
    "no_final_newline.csv": HEADER + "\nc6,A,1,5,8/5/2023 9:00,Cash,S,Books,0,5",
    "quotes.csv": HEADER + '\nc7,A,1,5,8/5/2023 9:00,Cash,"a ""b"" c",Books,0,5\nc8,A,1,5,8/5/2023 9:00,Cash,ab"c,Books,0,5\n',
    "lone_cr.csv": HEADER + '\nc9,A,1,5,8/5/2023 9:00,Cash,"x\ry",Books,0,5\n',
}


def python_records(body: str) -> list[list[str]]:
    if body.startswith("﻿"):
        body = body[1:]
    rows = list(csv.reader(io.StringIO(body, newline="")))
    return [r if r else [""] for r in rows[1:]]


@pytest.fixture(scope="module")
def drops(spark):
    landed = datetime.datetime(2024, 1, 2, 3, 4, 5)
    rows = [(i + 1, name, landed, body) for i, (name, body) in enumerate(BODIES.items())]
    return spark.createDataFrame(rows, "file_id bigint, file_name string, landed_at timestamp, body string")


def test_records_match_python_csv(drops):
    got = {(r.file_name, r.record_no): tuple(r)[2:] for r in csv_records.read_csv_records(drops).collect()}
    want = {}
    for name, body in BODIES.items():
        for i, fields in enumerate(python_records(body), 1):
            want[(name, i)] = tuple((fields + [None] * 10)[:10])
    assert got == want


def test_records_match_python_csv_on_tables(spark, sf001, odd):
    for folder in (sf001, odd):
        drops = spark.read.parquet(f"{folder}/csv_drops.parquet")
        got = {(r.file_name, r.record_no): tuple(r)[2:] for r in csv_records.read_csv_records(drops).collect()}
        want = {}
        for row in drops.collect():
            for i, fields in enumerate(python_records(row.body), 1):
                want[(row.file_name, i)] = tuple((fields + [None] * 10)[:10])
        assert got == want


def test_malformed_records(drops):
    got = {(r.file_name, r.record_no): (r.field_count, r.problem) for r in csv_records.malformed_records(drops).collect()}
    assert got == {
        ("unclosed.csv", 1): (7, "unclosed_quote"),
        ("counts.csv", 1): (9, "too_few_fields"),
        ("counts.csv", 2): (11, "too_many_fields"),
    }


def test_audit_by_file(drops):
    audit = {r.file_name: r for r in ingest.ingest_audit_by_file(drops).collect()}
    assert len(audit) == len(BODIES)
    assert audit["bom_crlf.csv"].header_ok and audit["bom_crlf.csv"].records == 2
    assert not audit["empty.csv"].header_ok and audit["empty.csv"].records == 0
    assert audit["header_only.csv"].records == 0 and audit["header_no_newline.csv"].header_ok
    assert audit["counts.csv"].malformed == 2
    assert audit["unclosed.csv"].bad_time == 0


def test_typed_values(drops):
    rows = {r.customerid: r for r in csv_records.staging_rows(drops).collect()}
    c1 = rows["c1"]
    assert c1.price == Decimal("80.08") and c1.discountapplied == Decimal("10.01")
    assert c1.storelocation == '1 Main St\r Town, "ZZ"'
    assert rows["c7"].storelocation == 'a "b" c'
    assert rows["c8"].storelocation == 'ab"c'
    assert rows["c4"].totalamount is None
    assert rows[""].productid == "G"


# Made-up records for the test, each pinning down one cleaning rule.
EDGE_CASES = '''CustomerID,ProductID,Quantity,Price,TransactionDate,PaymentMethod,StoreLocation,ProductCategory,DiscountApplied(%),TotalAmount
c01,A,2,80.075,12/26/2023 12:32,Cash,"1 Main St
Town, ""ZZ""",Books,10.005,144.13
c02,B,3,5,8/5/2023 0:00,Card,S,Toys,0,15
c02,B,1,5,08/05/2023 00:00,Cash,S,Toys,0,5
c02,B,2,5,8/5/2023 0:00:59,Card,S,Toys,0,10
c02,B,1,5,8/5/2023 0:01,Cash,S,Toys,0,5
c03,A,0,5,8/5/2023 9:00,Cash,S,Books,0,0
c04,A,1,-5,8/5/2023 9:00,Cash,S,Books,0,-5
c05,A,1,0.004,8/5/2023 9:00,Cash,S,Books,0,0
c06,A,abc,5,8/5/2023 9:00,Cash,S,Books,0,5
c07,A,1,5,2/30/2023 9:00,Cash,S,Books,0,5
c08,A,1,5,2023-08-05 09:00,Cash,S,Books,0,5
c09,A,1,5,8/5/2023 9:00,\\N,S,Books,0,5
c10,A,1,5,8/5/2023 9:00,Cash,S,Books,,5
c11,A,1,5,2/29/2024 23:59,,S,Garden,150,-2.5
'''


def test_edge_cases_through_cleaning(spark):
    drops = spark.createDataFrame(
        [(1, "edge.csv", datetime.datetime(2024, 3, 1), EDGE_CASES)], "file_id bigint, file_name string, landed_at timestamp, body string"
    )
    staging = csv_records.staging_rows(drops)
    assert staging.count() == 14
    assert cleaning.keep_positive(staging).count() == 10
    assert cleaning.complete_rows(staging).count() == 6
    clean = cleaning.clean_transactions(staging)
    rows = clean.collect()
    assert len(rows) == 4
    assert sum(r.totalamount for r in rows) == Decimal("151.63")
    assert clean.select(S.DATE).distinct().count() == 3
    c02 = sorted((r.quantity, r.paymentmethod) for r in rows if r.customerid == "c02")
    assert c02 == [(1, "Cash"), (1, "Cash")]
    c01 = [r for r in rows if r.customerid == "c01"][0]
    assert c01.storelocation == '1 Main St Town, "ZZ"'
    c11 = [r for r in rows if r.customerid == "c11"][0]
    assert c11.paymentmethod == "" and c11.discountapplied == Decimal("150.00")


def test_round_trip_through_csv_text(spark, odd):
    from tillflow.sources.tables import read_staging

    staging = read_staging(spark, odd)
    rows = staging.collect()
    out = io.StringIO()
    writer = csv.writer(out, lineterminator="\r\n")
    writer.writerow(HEADER.split(","))
    for row in rows:
        writer.writerow(["\\N" if v is None else str(v) for v in row])
    drops = spark.createDataFrame(
        [(1, "round_trip.csv", datetime.datetime(2024, 1, 1), out.getvalue())],
        "file_id bigint, file_name string, landed_at timestamp, body string",
    )
    got = collections.Counter(tuple(r) for r in csv_records.staging_rows(drops).collect())
    want = collections.Counter(tuple(r) for r in cleaning.flatten_store_newlines(staging).collect())
    assert got == want


def test_pathological_records_do_not_exhaust_the_stack(spark):
    # Made-up junk records: a field of 20,000 doubled quotes, a record of
    # 20,000 fields, and a field of 20,000 lone carriage returns.
    quoted = '"' + 'a""' * 20000 + '"'
    body = (
        HEADER + "\n"
        + "c1,A,1,5,8/5/2023 9:00,Cash," + quoted + ",Books,0,5\n"
        + "c2" + "," * 20000 + "\n"
        + "c3," + "x\r" * 20000 + "\n"
    )
    drops = spark.createDataFrame(
        [(1, "junk.csv", datetime.datetime(2024, 1, 1), body)],
        "file_id bigint, file_name string, landed_at timestamp, body string",
    )
    rows = {r.customerid: r for r in csv_records.read_csv_records(drops).collect()}
    assert rows["c1"].storelocation == 'a"' * 20000
    problems = {r.record_no: (r.field_count, r.problem) for r in csv_records.malformed_records(drops).collect()}
    assert problems == {2: (20001, "too_many_fields"), 3: (2, "too_few_fields")}
