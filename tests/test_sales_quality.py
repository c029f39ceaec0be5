"""Returns, spelling variants and late files on hand-worked rows."""

import collections
import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.test_csv import python_records
from tillflow import schema as S
from tillflow.operators import cleaning, ingest, mix, returns, standardize
from tillflow.sources import csv_records
from tillflow.sources.tables import read_csv_drops, read_staging


def staging_of(spark, rows):
    """Staging rows from (customer, product, quantity, time, payment, store)."""
    full = [(c, p, q, Decimal(5), t, pay, store, "Books", Decimal(0), Decimal(5 * q)) for c, p, q, t, pay, store in rows]
    return spark.createDataFrame(full, S.STAGING_SCHEMA)


def test_returns_find_the_latest_earlier_sale(spark):
    rows = [
        ("c1", "A", 2, "1/1/2024 10:00", "Cash", "S1"),
        ("c1", "A", 3, "1/3/2024 10:00", "Cash", "S2"),
        ("c1", "A", -1, "1/3/2024 10:00", "Cash", "S3"),  # the sale of the same minute does not count
        ("c1", "A", -1, "1/3/2024 10:01", "Cash", "S3"),
        ("c1", "A", -2, "1/4/2024 10:00", "Cash", "S3"),  # exactly a day after the second sale
        ("c1", "A", -1, "12/31/2023 9:00", "Cash", "S3"),  # before any sale
        ("c1", "B", -1, "1/5/2024 9:00", "Cash", "S3"),  # another product
        ("c1", "A", -2, "1/4/2024 10:00", "Cash", "S3"),  # the same return again
        ("c1", "A", 0, "1/4/2024 9:00", "Cash", "S3"),  # neither sale nor return
    ]
    found = returns.match_returns_to_sales(staging_of(spark, rows)).collect()
    got = {(r.productid, r.return_time.strftime("%m-%d %H:%M")): (r.sale_store, r.days_to_return) for r in found}
    assert len(found) == 5
    assert got == {
        ("A", "01-03 10:00"): ("S1", 2),
        ("A", "01-03 10:01"): ("S2", 0),
        ("A", "01-04 10:00"): ("S2", 1),
        ("A", "12-31 09:00"): (None, None),
        ("B", "01-05 09:00"): (None, None),
    }


def test_most_frequent_spelling_wins(spark):
    times = [f"1/1/2024 10:{m:02d}" for m in range(8)]
    payments = ["Gift Card", "Gift  Card", "gift card", "GIFT CARD ", "gift card", "A & B", "a and b", "a and b"]
    rows = [("c1", "A", 1, t, p, "1 Main St\n Town, ZZ") for t, p in zip(times, payments, strict=True)]
    rows.append(("C1 ", "a", 1, times[0], "Gift Card", "1 Main St, Town ZZ"))  # the first sale in another spelling
    found = standardize.standardize_transactions(staging_of(spark, rows)).collect()
    assert len(found) == 8
    assert {(r.customerid, r.productid, r.storelocation) for r in found} == {("c1", "A", "1 Main St Town, ZZ")}
    # Once tidied, Gift Card is used three times (once by the repeated sale) and gift card twice.
    assert collections.Counter(r.paymentmethod for r in found) == {"Gift Card": 5, "a and b": 3}


def test_large_spelling_maps_give_the_same(spark, sf0001, monkeypatch):
    staging = read_staging(spark, sf0001)
    want = collections.Counter(map(tuple, standardize.standardize_transactions(staging).collect()))
    monkeypatch.setattr(standardize, "BROADCAST_ENTRIES", 0)
    assert collections.Counter(map(tuple, standardize.standardize_transactions(staging).collect())) == want


def test_late_files_restate_months(spark, sf0001):
    drops = read_csv_drops(spark, sf0001)
    files = sorted(drops.collect(), key=lambda r: (r.landed_at, r.file_name))
    # Complete records per file and record number, by the rules of cleaning; the order of arrival is worked out here.
    typed = csv_records.staging_rows(drops, keep=("file_name", "record_no"))
    minute = cleaning.parse_transaction_time(typed.filter("quantity > 0 AND price > 0")).dropna()
    complete = {(r.file_name, r.record_no): r for r in minute.collect()}
    seen, added = set(), collections.Counter()
    for file in files:
        for number in range(1, len(python_records(file.body)) + 1):
            r = complete.get((file.file_name, number))
            if r and (key := (r.customerid, r.productid, r.transactiondate)) not in seen:
                seen.add(key)
                added[r.transactiondate.date().replace(day=1), file.landed_at.date().replace(day=1)] += r.totalamount
    found = ingest.revenue_restated_by_late_files(drops).collect()
    assert {(r.sale_month, r.landed_month): r.added_revenue for r in found} == dict(added)
    for r in found:
        assert r.revenue_to_date == sum(v for (sale, landed), v in added.items() if sale == r.sale_month and landed <= r.landed_month)


@pytest.mark.parametrize(("discounts", "slope"), [((0, 10, 20), 0.1), ((10, 10, 10), None)])
def test_discount_effect_compares_within_groups(spark, discounts, slope):
    """Units rise by one for ten points of discount in both products, which differ in level."""
    rows = [(p, base + d // 10, Decimal(d)) for p, base in (("A", 1), ("B", 50)) for d in discounts]
    clean = spark.createDataFrame(rows, "productid string, quantity int, discountapplied decimal(5,2)").withColumns(
        {S.CATEGORY: F.lit("Books"), S.YEAR: F.lit(2024), S.MONTH: F.lit(1), S.DATE: F.lit(datetime.date(2024, 1, 1))}
    )
    found = mix.discount_effect_on_units(clean).first()
    assert (found.transactions, found.groups, found.units_per_point) == (6, 2, slope)
    assert found.standard_error == (None if slope is None else pytest.approx(0, abs=1e-6))


def test_only_rows_that_share_their_key_are_compared(spark):
    rows = spark.range(20_000).selectExpr("CASE WHEN id < 30 THEN id DIV 3 ELSE id END AS customer", "id")
    left = cleaning.sharing_a_key(rows, ["customer"])
    assert left.columns == rows.columns
    ids = {r.id for r in left.collect()}
    assert set(range(30)) <= ids
    assert len(ids) < 100
